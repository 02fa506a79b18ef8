"""Test quality metrics and Kneser-Ney scores against reference code, and filtering against labels."""

import math
from collections import Counter, defaultdict
from functools import partial

import pytest
from pyspark.sql.functions import avg, col, expr, length, lit

from chalkline.llm import jobs, kneser_ney
from chalkline.llm.corpus import read_corpus
from chalkline.llm.lookups import MAX_BROADCAST_SETTING, with_lookups
from chalkline.llm.quality import QualityRules, assess_quality, drop_low_quality
from tests.llm import plain
from tests.llm.samples import table
from tests.support.tables import bag


class ReferenceKneserNey:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[n] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate(count_freqs):
        if all(count_freqs[k] for k in range(1, 5)):
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            discounts = [
                k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                for k in range(1, 4)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, *kneser_ney.FALLBACK_DISCOUNTS]

    def ngrams(self, text):
        start = [kneser_ney.START] * (self.order - 1)
        end = kneser_ney.END
        return plain.sliding_windows([*start, *text.encode(), end], self.order)

    def probability(self, ngram):
        if not ngram:
            return 1 / kneser_ney.N_SYMBOLS
        counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        suffix = ngram[1:]
        if not counts:
            return self.probability(suffix)
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        discounted_count = count - discounts[min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(suffix)) / sum(
            counts.values()
        )


def test_kneser_ney_matches_reference_on_seen_and_unseen_texts(session, small_dir):
    docs = [
        (row.doc_id, row.text[:400]) for row in read_corpus(session, small_dir).take(90)
    ]
    docs += [(1002, ""), (1005, "Ünseen 🎓 bytes")]
    docs_df = table(session, docs).withColumn("language", col("doc_id") % 3 - 1)
    model = kneser_ney.train_kneser_ney(
        docs_df.where("doc_id < 70 AND language < 1"), order=4
    )
    score_fn = partial(kneser_ney.log_probabilities, 4)
    scores_df = with_lookups(
        docs_df, [model.shares], score_fn, "log10_probability double", ["doc_id"]
    )

    train_texts = [
        [text for doc_id, text in docs if doc_id < 70 and doc_id % 3 == lang < 2]
        for lang in range(3)
    ]
    ref_models = [ReferenceKneserNey(texts, 4) for texts in train_texts]
    expected = {
        doc_id: sum(
            math.log10(ref_models[doc_id % 3].probability(x))
            for x in ref_models[0].ngrams(text)
        )
        for doc_id, text in docs
    }
    assert dict(scores_df.collect()) == pytest.approx(expected)
    assert ref_models[0].discounts[4][1:] != list(kneser_ney.FALLBACK_DISCOUNTS)
    assert sum(
        ref_models[0].probability((*b" th", x)) for x in range(255)
    ) == pytest.approx(1)


def test_training_text_scores_are_independent_of_broadcast_limit(in_pieces, small_dir):
    docs = [
        (row.doc_id, row.text[:400])
        for row in read_corpus(in_pieces, small_dir).take(60)
    ]
    docs += [
        (1002, ""),
        (1005, "Rare 🎓 bytes"),
        (1005, "Rare 🎓 bytes"),
        (1006, "a" * 300),
    ]
    in_pieces.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    docs_df = table(in_pieces, docs).withColumn("language", col("doc_id") % 2 - 1)
    model = kneser_ney.train_kneser_ney(docs_df, order=4)

    def score_with_limit(limit):
        in_pieces.conf.set(MAX_BROADCAST_SETTING, str(limit))
        scores_df = kneser_ney.score_own_texts(
            model, docs_df, lambda x: x.to_pydict(), "doc_id long", []
        )
        return bag(scores_df)

    ref_models = [
        ReferenceKneserNey([text for doc_id, text in docs if doc_id % 2 == lang], 4)
        for lang in range(2)
    ]
    expected = {
        doc_id: sum(
            math.log10(ref_models[doc_id % 2].probability(x))
            for x in ref_models[0].ngrams(text)
        )
        for doc_id, text in docs
    }
    baseline = score_with_limit(1 << 30)
    assert baseline == score_with_limit(8_000) == score_with_limit(
        0
    ) and baseline.total() == len(docs)
    assert dict(baseline.keys()) == pytest.approx(expected, abs=2e-5)


def test_model_trained_on_trusted_texts_rejects_duplicated_noise(spark, small_dir):
    prose_df = (
        read_corpus(spark, small_dir).where("lang = 'en'").select("doc_id", "text")
    )
    # Synthetic noise, repeated enough to get low perplexity from a model trained on all documents.
    noise = " ".join(f"q{i * 7919 % 9973:x}zk" for i in range(40))
    docs_df = prose_df.union(table(spark, [(-1, noise)] * 200))
    rows = (
        assess_quality(docs_df, trusted=prose_df)
        .where("NOT base_failed")
        .distinct()
        .collect()
    )
    [row] = [row for row in rows if row.doc_id == -1]
    assert row.log_perplexity > row.band_upper and not row.kept
    assert sum(row.kept for row in rows) > 0.8 * len(rows)


def test_metrics_match_reference_on_edge_case_documents(odd_table, odd):
    lang_col = expr("CASE pmod(doc_id, 3) WHEN 0 THEN 'en' WHEN 1 THEN '' END")
    rows = assess_quality(odd_table.withColumn("lang", lang_col)).collect()
    assert Counter(row[:6] for row in rows) == Counter(
        (doc_id, *plain.text_metrics(text)) for doc_id, text in odd
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        in_band = (
            not row.base_failed
            and row.band_lower <= row.log_perplexity <= row.band_upper
        )
        assert row.kept is in_band


def test_perplexity_bands_keep_prose_and_reject_low_quality_missed_by_base_rules(
    spark, medium_dir
):
    quality_df = jobs.quality_verdicts(spark, medium_dir).where("NOT base_failed")
    labelled_df = quality_df.join(read_corpus(spark, medium_dir, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2
    assert quality_df.select("band_upper").distinct().count() == 4


def test_cluster_of_similar_texts_does_not_widen_perplexity_band(spark, medium_dir):
    prose = (
        read_corpus(spark, medium_dir)
        .where("lang = 'en'")
        .select("doc_id", "text")
        .collect()
    )
    labels = dict(
        read_corpus(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    clean_docs = [
        text.split()
        for doc_id, text in prose
        if labels.get(doc_id) == 1 and len(text.split()) > 60
    ]
    prefix = " ".join(clean_docs[0][:40])
    words = [word for doc in clean_docs[1:] for word in doc]
    # Synthetic clusters, each a third of its corpus: near-duplicates, and texts too dissimilar to qualify.
    indices = range(1, len(prose) // 2)
    near_duplicates = [(-n, f"{prefix} {n}") for n in indices]
    similar_docs = [
        (-n, " ".join([prefix, *words[10 * n : 10 * n + 10]])) for n in indices
    ]
    near_duplicates_df = table(spark, prose + near_duplicates).withColumn(
        "lang", lit("near")
    )
    similar_df = table(spark, prose + similar_docs).selectExpr(
        "doc_id + 1000000", "text", "'loose'"
    )
    rows = (
        assess_quality(near_duplicates_df.union(similar_df))
        .where("NOT base_failed")
        .collect()
    )
    for offset in (0, 1_000_000):
        bad_kept, good_kept = (
            [row.kept for row in rows if labels.get(row.doc_id - offset) == q]
            for q in (0, 1)
        )
        assert sum(good_kept) > 0.98 * len(good_kept) and sum(bad_kept) < 0.2 * len(
            bad_kept
        )


def test_band_is_capped_using_median_that_counts_near_duplicates_once(spark, small_dir):
    prose_df = (
        read_corpus(spark, small_dir).where("lang = 'en'").select("doc_id", "text")
    )
    words = max(
        (row.text.split() for row in prose_df.collect()), key=lambda x: len(set(x))
    )
    # Synthetic texts: prose, prose with noise, and 50 near-duplicates of pure noise.
    noise = [f"q{i * 7919 % 9973:x}zk" for i in range(60)]
    texts = [
        words[:40],
        words[40:60] + noise[40:],
        *([*noise[:40], str(n)] for n in range(50)),
    ]
    docs_df = table(spark, list(enumerate(map(" ".join, texts))))
    _, median_row, *near_duplicates = sorted(
        assess_quality(docs_df, trusted=prose_df).collect()
    )
    assert not any(row.base_failed or row.kept for row in near_duplicates)
    max_upper_bound = (1 + QualityRules().max_widening) * median_row.log_perplexity
    assert median_row.band_upper == pytest.approx(max_upper_bound, abs=0.01)


def test_exact_duplicates_do_not_change_quality_results(spark, small_dir):
    prose_df = (
        read_corpus(spark, small_dir).where("lang = 'en'").select("doc_id", "text")
    )
    baseline = assess_quality(prose_df).collect()
    texts = dict(prose_df.collect())
    first, second, *_ = sorted(
        (row for row in baseline if row.kept), key=lambda row: (row.n_words, row)
    )
    # Duplicate the first text under new IDs and the second under its original ID.
    new_id_copies = [(-n, texts[first.doc_id]) for n in range(1, 2001)]
    same_id_copies = [(second.doc_id, texts[second.doc_id])] * 2000
    result_df = assess_quality(
        prose_df.union(table(spark, new_id_copies + same_id_copies))
    )
    assert bag(result_df) == Counter(
        [*baseline, *((n, *first[1:]) for n, _ in new_id_copies), *[second] * 2000]
    )


def test_keeps_clean_text_with_many_near_duplicates(spark, small_dir):
    prose_df = (
        read_corpus(spark, small_dir).where("lang = 'en'").select("doc_id", "text")
    )
    clean_df = prose_df.join(
        read_corpus(spark, small_dir, "labels").where("quality = 1"), "doc_id"
    )
    clean_doc = (
        clean_df.where("length(text) > 400").orderBy(length("text"), "doc_id").first()
    )
    # Generate near-duplicates by appending a number to the text.
    docs_df = prose_df.union(
        table(spark, [(-1, f"{clean_doc.text} {n}") for n in range(2000)])
    )
    cluster_df = assess_quality(docs_df).where(col("doc_id").isin(-1, clean_doc.doc_id))
    assert bag(cluster_df.select("kept")) == {(True,): 2001}


def test_drops_low_perplexity_filler_and_preserves_columns(spark, small_dir):
    prose = (
        read_corpus(spark, small_dir)
        .where("lang = 'en'")
        .select("doc_id", "text")
        .collect()
    )
    # Synthetic filler: three distinct words, ordered so that no sliding window repeats.
    filler = " ".join(["qqq", "zzz", "xxx"][int(digit) % 3] for digit in str(7**60))
    docs_df = table(spark, [*prose, *[(-1, filler)] * 30], clashing=True)
    [row] = assess_quality(docs_df).where("doc_id = -1").distinct().collect()
    assert not row.base_failed and row.log_perplexity < row.band_lower
    filtered_df = drop_low_quality(docs_df)
    ids = bag(filtered_df.select("doc_id"))
    assert (
        filtered_df.columns == docs_df.columns
        and (-1,) not in ids
        and len(ids) > len(prose) / 2
    )


def test_empty_input_returns_empty_result(empty_table):
    assert assess_quality(empty_table).isEmpty()
