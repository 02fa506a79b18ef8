"""Compare language model scores with reference scores computed from exact counts."""

import math
import random
from collections import Counter

import pytest

from chalkline.llm import jobs
from chalkline.llm.lm_scoring import score_documents, train_language_model
from chalkline.llm.lookups import MAX_BROADCAST_SETTING
from tests.llm import plain
from tests.llm.samples import table
from tests.support.tables import bag


def count_rounded_rows(rows):
    return Counter(
        tuple(round(x, 5) if isinstance(x, float) else x for x in row) for row in rows
    )


def smoothed_score(text, counts, order, prior):
    """Compute the reference score from exact n-gram counts quantised to power-of-two buckets."""
    padded = [None, *plain.tokens(text)]
    n_tokens = sum(n for x, n in counts.items() if len(x) == 1)
    denominator = n_tokens + sum(len(gram) == 1 for gram in counts) + 1

    def get_count(gram):
        if len(gram) == 1 or not counts[gram]:
            return counts[gram]
        bucket_min = 2 ** (counts[gram].bit_length() - 1)
        return min((3 * bucket_min - 1) / 2, get_count(gram[1:]), get_count(gram[:-1]))

    score = 0
    for end in range(2, len(padded) + 1):
        probability = (counts[padded[end - 1],] + 1) / denominator
        for n in range(2, min(order, end) + 1):
            gram = tuple(padded[end - n : end])
            probability = (get_count(gram) + prior * probability) / (
                get_count(gram[:-1]) + prior
            )
        score += math.log10(probability)
    return score


def test_unigram_scores_match_reference_on_edge_cases(session, odd):
    model = train_language_model(table(session, odd[:40], clashing=True))
    scores = score_documents(table(session, odd, clashing=True), model).collect()
    assert count_rounded_rows(row[:4] for row in scores) == count_rounded_rows(
        plain.unigram_scores(odd, odd[:40])
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_scores_match_quantised_reference_with_oversized_filter(spark):
    rng = random.Random(4)
    docs = [
        (n, " ".join(rng.choices("aabcdefG", k=rng.randrange(30)))) for n in range(60)
    ]
    counts = Counter((token,) for _, text in docs[:40] for token in plain.tokens(text))
    for _, text in docs[:40]:
        counts.update(
            x
            for n in (2, 3)
            for x in plain.sliding_windows([None, *plain.tokens(text)], n)
        )
    model = train_language_model(table(spark, docs[:40]), order=3, bits_per_event=400)
    scores_df = score_documents(table(spark, docs), model, prior=2).select(
        "doc_id", "score"
    )
    expected = [(doc_id, smoothed_score(text, counts, 3, 2)) for doc_id, text in docs]
    assert count_rounded_rows(scores_df.collect()) == count_rounded_rows(expected)


def test_broadcast_and_shuffled_lookups_give_the_same_scores(in_pieces, odd):
    docs_df = table(in_pieces, odd)
    model = train_language_model(docs_df)
    shuffle_scores = bag(score_documents(docs_df, model))
    in_pieces.conf.unset(MAX_BROADCAST_SETTING)
    assert (
        model.ngrams.n_shards > 5
        and bag(score_documents(docs_df, model)) == shuffle_scores
    )


def test_word_order_affects_scores_of_unseen_texts(spark):
    train_docs = [(n, f"the class meets in room {n} every week") for n in range(300)]
    sentence = "the class meets in room x every week"
    unseen_docs = [(1, sentence), (2, " ".join(reversed(sentence.split())))]
    model = train_language_model(table(spark, train_docs))
    natural, reversed_ = sorted(
        score_documents(table(spark, unseen_docs), model).collect()
    )
    assert natural.unigram_score == pytest.approx(reversed_.unigram_score)
    assert natural.score > natural.unigram_score > reversed_.score


def test_job_excludes_held_out_documents_from_training(spark, small_dir):
    rows = jobs.language_model_scores(spark, small_dir).collect()
    train_rows = [row for row in rows if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert any(row.n_known < row.n_tokens for row in rows if row.held_out)


def test_model_trained_on_empty_input_has_no_known_tokens(spark, empty_table):
    model = train_language_model(empty_table)
    assert score_documents(empty_table, model).isEmpty()
    assert bag(score_documents(table(spark, [(1, "a b")]), model)) == {
        (1, 3, 0, 0.0, 0.0): 1
    }
