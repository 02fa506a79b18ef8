"""Test the classifier chain on held-out rows. The offensive words used here are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from chalkline.llm.corpus import read_corpus
from chalkline.llm.logistic import (
    L1_PENALTY,
    L2_PENALTY,
    SparseFeature,
    fit_logistic,
    compute_margins,
    sigmoid,
)
from chalkline.llm.toxicity import classify_documents, train_chain
from tests.llm.samples import generate_text, table
from tests.support.tables import bag


def test_detects_toxic_documents_in_holdout_set(spark, medium_dir):
    docs_df = read_corpus(spark, medium_dir)
    labels_df = read_corpus(spark, medium_dir, "labels")
    train_labels_df = labels_df.where("doc_id % 4 <> 0").withColumn(
        "spam", 1 - col("quality")
    )
    scores_df = classify_documents(
        docs_df, train_chain(docs_df, train_labels_df, ["spam", "toxic"])
    )
    holdout_df = scores_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    confusion_matrix = bag(holdout_df.selectExpr("toxic = 1", "toxic_score >= 0.5"))
    assert confusion_matrix[True, True] > 2 * confusion_matrix[True, False]
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False]


def test_later_classifier_uses_earlier_predictions(spark):
    rng, docs, labels = random.Random(6), [], []
    for doc_id in range(900):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        toxic_terms = [f"{rng.choice('bcd')}lorg"] * is_insult + [
            f"{rng.choice('fgh')}rax!"
        ] * is_threat
        docs.append((doc_id, generate_text(rng, 30) + " ".join(toxic_terms)))
        labels.append((doc_id, is_insult, is_threat, is_insult or is_threat))
    train_labels_df = spark.createDataFrame(
        labels[:600], ["doc_id", "insult", "threat", "toxic"]
    )
    # Three terms per model can cover the insults or the threats, but not both.
    chain = train_chain(
        table(spark, docs), train_labels_df, train_labels_df.columns[1:], max_terms=3
    )
    predicted = chain.predict(pa.array([text for _, text in docs[600:]])) >= 0.5
    assert (predicted == np.array(labels[600:])[:, 1:]).all()
    assert chain.links[2].earlier.max() > 3


def test_overfitted_classifier_gets_low_weight_in_next_classifier(spark):
    # Duplicates share a fold, so each text's only word is unseen in out-of-fold prediction.
    docs = [(doc_id, f"t{doc_id // 4}") for doc_id in range(800)]
    labels_df = spark.range(800).selectExpr(
        "id AS doc_id", "id div 4 % 2 AS a", "a AS b"
    )
    chain = train_chain(table(spark, docs), labels_df, ["a", "b"])
    assert chain.predict(pa.array(["t1"]))[0, 0] > 0.8
    assert chain.links[1].earlier[0] < 1


def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd_table, odd):
    labels = [(doc_id, i % 2) for i, (doc_id, _) in enumerate(odd)] + [
        (7, None),
        (-999, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int").withColumn(
        "text", lit(1)
    )
    chain = train_chain(odd_table, labels, ["toxic"], max_examples=100)
    rows = classify_documents(odd_table, chain).collect()
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in odd)
    assert all(0 <= row.toxic_score <= 1 for row in rows)


def test_empty_training_set_flags_no_documents(spark, empty_table):
    labels_df = spark.createDataFrame([], "doc_id long, spam int, toxic int")
    chain = train_chain(empty_table, labels_df, ["spam", "toxic"])
    assert classify_documents(empty_table, chain).isEmpty()
    assert chain.predict(pa.array(["anything", ""])).max() < 0.001


def test_fitted_weights_minimise_regularised_loss():
    rng = np.random.default_rng(0)
    inputs = rng.random((2000, 6)) < 0.2
    labels = (rng.random(2000) < sigmoid(inputs @ [3, -2, 1, 0, 0, 0] - 1)).astype(int)
    features = [
        SparseFeature(np.flatnonzero(column), np.ones(column.sum()))
        for column in inputs.T
    ]
    bias, weights = fit_logistic(features, labels, np.ones(2000, bool))

    def compute_loss(weights):
        margins = compute_margins(features, bias, weights, 2000)
        penalty = (
            L1_PENALTY * np.abs(weights).sum() + L2_PENALTY / 2 * weights @ weights
        )
        return (np.logaddexp(0, margins) - labels * margins).sum() + penalty

    assert all(
        compute_loss(weights) < compute_loss(weights + step)
        for step in [*np.eye(6) / 20, *np.eye(6) / -20]
    )
