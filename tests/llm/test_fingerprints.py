"""Compare Order MinHash with a SQL reference and with the exact similarity it estimates."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, posexplode

from chalkline.llm.fingerprints import (
    signature_similarity,
    order_minhash,
    with_fingerprints,
)
from tests.llm.samples import apply_random_edits, generate_text, table
from tests.support.tables import bag

REFERENCE_SQL = r"""
WITH words AS (
    SELECT doc_id, posexplode(split(coalesce(text, ''), '\\s+')) AS (at, word) FROM {docs}
),
kmers AS (
    SELECT doc_id, at, xxhash64(word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS kmer
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY at)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id, kmer ORDER BY at) - 1 AS earlier FROM kmers
),
hashed AS (
    SELECT *, if(earlier = 0, kmer, xxhash64(kmer & {bits}, earlier)) & {bits} AS hash,
        explode(sequence(0, 7)) AS component
    FROM numbered
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY doc_id, component ORDER BY hash < component * ({bits} div 8), hash
    ) AS place
    FROM hashed
)
SELECT doc_id, component, hash(array(min_by(kmer, at), max_by(kmer, at)))
FROM ranked WHERE place <= 2 GROUP BY doc_id, component
"""


def similarity(left_text, right_text):
    """Return the probability that two random k-mers appear in both texts in the same order.

    Repeated k-mers are distinguished by occurrence number.
    """

    def index_kmers(text):
        words = re.split(r"[ \t-\r]+", text)
        occurrences = Counter()
        positions = {}
        for pos in range(len(words)):
            occurrences[kmer := tuple(words[pos : pos + 3])] += 1
            positions[kmer, occurrences[kmer]] = pos
        return positions

    left = index_kmers(left_text)
    right = index_kmers(right_text)
    n_concordant = sum(
        a < b for a, b in combinations((right[x] for x in left if x in right), 2)
    )
    union_size = len(left.keys() | right.keys())
    return n_concordant / (union_size * (union_size - 1) / 2)


def test_signatures_match_reference_sql(spark, odd):
    df = table(
        spark, [(n, text) for n, (_, text) in enumerate(odd) if len(text or "") < 9_000]
    )
    signatures_df = df.select(
        "doc_id", posexplode(order_minhash(col("text"), n_components=8))
    )
    assert bag(signatures_df) == bag(
        spark.sql(REFERENCE_SQL, docs=df, bits=(2**31 - 1) << 31)
    )


def test_similarity_estimate_reflects_edits_reordering_and_repetition(spark):
    rng = random.Random(5)
    first = generate_text(rng, 600)
    second = generate_text(rng, 600)
    phrase = generate_text(rng, 20)
    pairs = [
        (first + second, apply_random_edits(rng, first + second, n_edits))
        for n_edits in (0, 20, 150)
    ]
    pairs += [
        (first + second, second + first),
        (phrase * 30, phrase * 60),
        (first, second),
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    signatures = (order_minhash(pairs_df[name], n_components=400) for name in "ab")
    estimates = [
        row[0] for row in pairs_df.select(signature_similarity(*signatures)).collect()
    ]
    assert estimates == pytest.approx([similarity(*pair) for pair in pairs], abs=0.08)
    assert (
        estimates[0] == 1
        and estimates[3] < 0.6
        and estimates[4] < 0.4
        and estimates[5] == 0
    )


def test_equal_texts_get_equal_fingerprints_without_python_udfs(odd_table, odd, capsys):
    fingerprinted_df = with_fingerprints(odd_table)
    rows = fingerprinted_df.select("doc_id", "text", "fingerprint").collect()
    assert Counter(row[:2] for row in rows) == Counter(odd)
    assert all(re.fullmatch("[0-9a-f]{512}", row.fingerprint) for row in rows)
    distinct_texts = {text or "" for _, text in odd}
    assert len({(row.text or "", row.fingerprint) for row in rows}) == len(
        distinct_texts
    )
    fingerprinted_df.explain()
    assert not re.search("Python|InArrow|InPandas", capsys.readouterr().out)


def test_empty_input_returns_no_rows(empty_table):
    assert with_fingerprints(empty_table).isEmpty()
