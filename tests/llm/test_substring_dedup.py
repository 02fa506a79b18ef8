"""Test substring deduplication against a reference that indexes every sliding window."""

from collections import Counter

import pytest

from chalkline.llm.substring_dedup import dedup_substrings, find_repeated_spans
from tests.llm import plain
from tests.llm.samples import table


def outcome(result_df):
    rows = result_df.select("doc_id", "text", "n_words", "n_removed").collect()
    return Counter(
        (doc_id, " ".join(plain.split_words(text)), *counts)
        for doc_id, text, *counts in rows
    )


def make_word_sequence(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_dedup_matches_reference_on_edge_case_documents(session, odd):
    result_df = dedup_substrings(table(session, odd, clashing=True))
    assert outcome(result_df) == Counter(plain.dedup_substrings(odd))
    assert {"spans", "a.b"} < set(
        result_df.columns
    ) and "N_WORDS" not in result_df.columns


@pytest.mark.parametrize("width", [4, 13])
def test_detects_minimum_length_duplicate_at_every_alignment(spark, width):
    docs = [(0, make_word_sequence(0, 1000))]
    for shift in range(2 * width):
        passage = make_word_sequence(37 * shift, 37 * shift + width - shift % 2)
        docs.append((shift + 1, f"pad{shift} " * (shift % 3) + passage))
    expected = plain.dedup_substrings(docs, width)
    assert outcome(dedup_substrings(table(spark, docs), width)) == Counter(expected)
    assert sum(row[3] for row in expected) == width * width


def test_removes_maximal_spans_and_preserves_surrounding_bytes(spark):
    docs_df = table(
        spark,
        [
            (1, make_word_sequence(0, 60)),
            (2, f" Intro:\t{make_word_sequence(3, 58)}\n\nThe  end.\n"),
        ],
    )
    [row] = find_repeated_spans(docs_df).collect()
    assert (row.doc, list(map(tuple, row.spans))) == (2, [(1, 56)])
    assert (
        dedup_substrings(docs_df).where("doc_id = 2").first().text
        == " Intro:\tThe  end.\n"
    )


def test_empty_input_returns_empty_result(empty_table):
    assert dedup_substrings(empty_table).isEmpty()
