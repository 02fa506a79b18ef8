"""Compare line deduplication with a dictionary-based reference implementation."""

import zlib
from collections import Counter

from chalkline.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.llm import plain
from tests.llm.samples import table
from tests.support.tables import bag

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def test_line_dedup_matches_reference_on_edge_cases(session, odd):
    result_df = dedup_lines(table(session, odd, clashing=True))
    expected = [(*row, "keep", "a.b") for row in plain.dedup_lines(odd)]
    assert bag(result_df.select(*RESULT_COLUMNS, "keep", "`a.b`")) == Counter(expected)
    assert sum(row[3] for row in expected) > 50


def test_counts_lines_across_range_partitions(in_pieces):
    in_pieces.conf.set("spark.sql.shuffle.partitions", "16")
    hot = "h" * 40
    common = "é" * 40
    rare = "f" * 40
    short = "s" * 39 + " "
    docs = [
        (
            n,
            "\n".join(
                [hot, short] + [common] * (n < 5) + [rare] * (n < 4) * 3 + [hot.upper()]
            ),
        )
        for n in range(12)
    ]
    result_df = dedup_lines(table(in_pieces, docs))
    assert bag(result_df.select(RESULT_COLUMNS)) == Counter(plain.dedup_lines(docs))


def test_builds_compressed_bitmaps_only_for_documents_with_dropped_lines(spark):
    docs = [(1, "footer\n" + "\n" * 9_999), (2, "footer"), (3, "other")]
    [bitmap] = build_keep_bitmaps(table(spark, docs), min_chars=3, min_docs=2).collect()
    assert bitmap.doc == 1 and len(bitmap.keep) < 50
    assert zlib.decompress(bitmap.keep) == b"\x7f" + b"\xff" * 1249 + b"\x80"


def test_empty_input_returns_no_rows(empty_table):
    assert dedup_lines(empty_table).isEmpty()
