"""Compare near-duplicate grouping with an exact pairwise Jaccard reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from chalkline.llm import jaccard_join
from chalkline.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_groups,
    jaccard_links,
)
from tests.llm import plain
from tests.llm.samples import apply_random_edits, generate_text, table
from tests.support.tables import bag


def test_groups_match_reference_on_edge_cases(session, odd):
    expected = plain.jaccard_groups(odd)
    assert bag(jaccard_groups(table(session, odd, clashing=True))) == Counter(expected)
    assert 20 < len({component_id for _, _, component_id in expected}) < len(odd) - 20


def test_links_all_similar_shingle_sets_and_each_exact_duplicate_once(spark, odd):
    min_ids, expected = {}, Counter()
    docs = sorted(dict(odd).items(), key=lambda doc: plain.place(doc[0]))
    for doc_id, text in docs:
        if grams := frozenset(plain.shingles(text, 5)):
            expected[doc_id, min_ids.setdefault(grams, doc_id), 1.0] += (
                min_ids[grams] != doc_id
            )
    for (left, other_id), (right, doc_id) in combinations(min_ids.items(), 2):
        similarity = len(left & right) / (len(left) + len(right) - len(left & right))
        expected[doc_id, other_id, similarity] += similarity >= 0.75
    assert bag(jaccard_links(table(spark, docs + docs[:9]))) == +expected


@pytest.mark.parametrize("threshold", [0.6, 0.75])
def test_groups_match_reference_when_most_pairs_are_near_threshold(spark, threshold):
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwx"
    docs = [(n, " ".join(rng.sample(letters, rng.randint(3, 14)))) for n in range(250)]
    groups_df = jaccard_groups(table(spark, docs), shingle_words=1, threshold=threshold)
    assert bag(groups_df) == Counter(plain.jaccard_groups(docs, 1, threshold))


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs compared in each pass."""
    pair_counts = []
    original_links = jaccard_join._links

    def spy_on_links(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", spy_on_links)
    return pair_counts


def test_large_near_duplicate_group_needs_few_comparisons(spark, compared):
    rng = random.Random(3)
    original = generate_text(rng, 200)
    docs = [
        (doc_id, apply_random_edits(rng, original, doc_id % 3))
        for doc_id in range(1500)
    ]
    assert bag(jaccard_groups(table(spark, docs)).select("component_id")) == {
        (0,): len(docs)
    }
    assert sum(compared) < 5 * len(docs)


def test_loosely_connected_group_without_original_needs_few_comparisons(
    spark, compared
):
    rng = random.Random(4)
    original = generate_text(rng, 150)
    docs = [
        (doc_id, apply_random_edits(rng, original, 4 + doc_id % 4))
        for doc_id in range(400)
    ]
    assert bag(jaccard_groups(table(spark, docs))) == Counter(
        plain.jaccard_groups(docs)
    )
    assert sum(compared) < 10 * len(docs)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    def make_text(start, end):
        return " ".join(f"w{number}" for number in range(start, end))

    # Adjacent documents share 6 of 8 shingles, exactly the threshold; the ends share only 5 of 9.
    chain = [
        (7, make_text(0, 11)),
        (9, make_text(1, 12)),
        (8, make_text(2, 13)),
        (7, make_text(0, 11)),
    ]
    other_docs = [(1, make_text(4, 15)), (2, None), (3, ""), (3, "")]
    other_docs += [(None, "alone"), (None, make_text(0, 11))]
    docs_df = table(spark, chain + other_docs, clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert bag(deduped_df.select("doc_id", "size")) == {
        (x, "size"): 1 for x in (1, 2, 3, 7, None)
    }


def test_empty_input_returns_no_groups(empty_table):
    assert jaccard_groups(empty_table).isEmpty()
