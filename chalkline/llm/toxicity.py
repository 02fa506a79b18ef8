"""Multi-label toxicity classification with a linear classifier chain (Read et al., 2011).

Each category has a logistic regression model whose features are the terms of a text and the
probabilities of the preceding categories. Training on in-sample probabilities would overweight
them, so each model uses out-of-fold predictions, whose errors resemble those on unseen texts.

Spark counts the terms in the labelled sample and selects the most informative ones. Only those are
used for fitting, and the trained chain scores the corpus in a single pass without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from chalkline.llm.arrays import (
    to_list_array,
    mix64,
    offsets_to_row_indices,
    mark_run_starts,
)
from chalkline.llm.corpus import Columns, map_blocks, sanitize_text
from chalkline.llm.logistic import SparseFeature, fit_logistic, compute_margins, sigmoid
from chalkline.llm.staging import stage_dataframe
from chalkline.llm.words import Words, is_alphanumeric, is_punctuation
from chalkline.sources.scratch import scratch_scope

# A word's prefix is a separate term, so inflected forms share a feature.
STEM_BYTES = 5


class CategoryClassifier(NamedTuple):
    """One category's model: a bias, plus weights for each preceding category and each term."""

    bias: float
    earlier: np.ndarray
    terms: np.ndarray


@dataclass(frozen=True)
class ClassifierChain:
    """A trained chain: one classifier in `links` per category, in order, over hashed `terms`."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        rows, term_indices = _find_selected_terms(texts, self.terms)
        probabilities = np.zeros((len(texts), 0))
        for classifier in self.links:
            term_scores = np.bincount(rows, classifier.terms[term_indices], len(texts))
            category_probs = sigmoid(
                classifier.bias + probabilities @ classifier.earlier + term_scores
            )
            probabilities = np.column_stack([probabilities, category_probs])
        return probabilities


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 40_000,
    max_terms: int = 1_000,
    n_folds: int = 3,
) -> ClassifierChain:
    """Fit a classifier chain to the binary `categories` columns of `labels`, in that order.

    Training uses at most `max_examples` labelled documents, sampled by id hash. Each model uses
    the `max_terms` terms most correlated with its category in its training folds.

    Label rows with a null or no matching document are dropped. Duplicate labels are merged with a
    logical OR, and documents with the same id are deduplicated to the minimum text. A category
    with no positive examples gets a probability near 0 for every text.
    """
    if not 1 <= len(categories) <= 16 or n_folds < 2:
        raise ValueError("a chain needs 1 to 16 categories and at least two folds")
    with scratch_scope(docs.sparkSession):
        examples = stage_dataframe(
            _sample_examples(docs, labels, categories, max_examples, n_folds)
        )
        terms_by_model = _select_top_terms(
            examples, len(categories), max_terms, n_folds
        )
        terms = np.unique(np.concatenate([*terms_by_model.values()]))
        encode_terms = partial(_to_term_indices, terms)
        table = map_blocks(
            examples, encode_terms, "terms array<int>", ["doc_id", "fold", "marks"]
        )
        table = table.toArrow().sort_by("doc_id")
    indices_by_model = {
        model: np.searchsorted(terms, hashes)
        for model, hashes in terms_by_model.items()
    }
    classifiers = _fit_classifiers(
        table, len(terms), indices_by_model, len(categories), n_folds
    )
    return ClassifierChain(tuple(categories), terms, classifiers)


def classify_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score every row, returning `doc_id` and a `<category>_score` probability per category.

    Null texts are treated as empty and have no terms. Ids may be null or duplicated, and other
    columns are ignored.
    """
    score_columns = [f"{category}_score" for category in chain.categories]

    def score_block(block: pa.RecordBatch) -> Columns:
        return dict(zip(score_columns, chain.predict(block["text"]).T))

    added_schema = ", ".join(f"`{name}` double" for name in score_columns)
    return map_blocks(
        docs.select("doc_id", sanitize_text()), score_block, added_schema, ["doc_id"]
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, stem and run of punctuation."""
    texts = pc.utf8_lower(texts)
    words = Words(texts, is_alphanumeric)
    punctuation = Words(texts, is_punctuation)
    has_stem = words.ends - words.starts > STEM_BYTES
    rows = np.concatenate([words.rows, words.rows[has_stem], punctuation.rows])
    hashes = np.concatenate(
        [
            words.hashes(),
            mix64(words.hashes(STEM_BYTES)[has_stem]),
            punctuation.hashes(),
        ]
    )
    return rows, hashes.view(np.int64)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first << 32 | second)
    pairs = pairs[mark_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _find_selected_terms(
    texts: pa.Array, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row, index into `selected`) pairs for the terms found, sorted by row."""
    rows, hashes = _extract_terms(texts)
    term_indices = (
        pc.index_in(pa.array(hashes), pa.array(selected)).fill_null(-1).to_numpy()
    )
    return _distinct_pairs(rows[term_indices >= 0], term_indices[term_indices >= 0])


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int,
    n_folds: int,
) -> DataFrame:
    """Sample training examples as `doc_id`, `text`, `fold` and `marks` (a category bitmask)."""
    bits = (
        (labels[name].cast("int") > 0).cast("int") * 2**i
        for i, name in enumerate(categories)
    )
    label_masks = labels.select("doc_id", sum(bits).alias("marks")).dropna()
    label_masks = label_masks.groupBy("doc_id").agg(bit_or("marks").alias("marks"))
    matched_labels = label_masks.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", sanitize_text()).join(broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id", "marks").agg(F.min("text").alias("text"))
    # Assign identical texts to the same fold to prevent leakage between folds.
    return texts.withColumn("fold", pmod(F.hash("text"), lit(n_folds)))


def _count_terms(block: pa.RecordBatch) -> Columns:
    """Compute each term's document frequency per fold and label bitmask."""
    rows, hashes = _extract_terms(block["text"])
    encoded = pc.dictionary_encode(pa.array(hashes))
    rows, codes = _distinct_pairs(rows, encoded.indices.to_numpy())
    group_keys = block["fold"].to_numpy() << 16 | block["marks"].to_numpy()
    keys, counts = np.unique(codes << 32 | group_keys[rows], return_counts=True)
    term = encoded.dictionary.take(keys >> 32)
    return {
        "term": term,
        "fold": keys >> 16 & 0xFFFF,
        "marks": keys & 0xFFFF,
        "n": counts,
    }


def _select_top_terms(
    examples: DataFrame, n_categories: int, max_terms: int, n_folds: int
) -> dict[tuple[int, int], np.ndarray]:
    """Select the most correlated terms per category and held-out fold (`n_folds` means none)."""
    models = [
        (category, fold)
        for category in range(n_categories)
        for fold in range(n_folds + 1)
    ]
    sums = [
        expr(f"sum(if(fold <> {x}, n, 0)) AS all_{x}") for x in range(n_folds + 1)
    ] + [
        expr(
            f"sum(if(fold <> {fold}, n * getbit(marks, {category}), 0)) AS marked_{category}_{fold}"
        )
        for category, fold in models
    ]
    totals = examples.withColumn("n", lit(1)).agg(*sums).fillna(0).first()

    def build_score_sql(category: int, fold: int) -> str:
        count_col = f"all_{fold}"
        positive_col = f"marked_{category}_{fold}"
        covariance = f"{positive_col} * {totals[count_col]} - {count_col} * {totals[positive_col]}"
        deviation = f"sqrt({count_col} * ({totals[count_col]} + 1 - {count_col}))"
        return f"if({positive_col} > 1, ({covariance}) / {deviation}, 0)"

    counts = map_blocks(
        examples, _count_terms, "term long, fold int, marks int, n long"
    )
    scores_sql = f"posexplode(array({', '.join(build_score_sql(*x) for x in models)})) AS (model, merit)"
    scored = (
        counts.groupBy("term")
        .agg(*sums)
        .selectExpr("term", scores_sql)
        .where("merit > 0")
    )
    rank = row_number().over(Window.partitionBy("model").orderBy(desc("merit"), "term"))
    top_terms = (
        scored.withColumn("rank", rank)
        .where(f"rank <= {max_terms}")
        .toArrow()
        .sort_by("rank")
    )
    terms = top_terms["term"].to_numpy()
    model_ids = top_terms["model"].to_numpy()
    return {
        model: terms[model_ids == model_id] for model_id, model in enumerate(models)
    }


def _to_term_indices(selected: np.ndarray, block: pa.RecordBatch) -> Columns:
    rows, term_indices = _find_selected_terms(block["text"], selected)
    offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    return {"terms": to_list_array(term_indices.astype(np.int32), offsets)}


def _fit_classifiers(
    examples: pa.Table,
    n_terms: int,
    indices_by_model: dict[tuple[int, int], np.ndarray],
    n_categories: int,
    n_folds: int,
) -> tuple[CategoryClassifier, ...]:
    term_lists = examples["terms"].combine_chunks()
    rows = offsets_to_row_indices(term_lists.offsets.to_numpy())
    terms = term_lists.flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    postings = np.split(
        rows[order], np.searchsorted(terms[order], np.arange(1, n_terms))
    )
    folds = examples["fold"].to_numpy()
    label_masks = examples["marks"].to_numpy()
    classifiers, chain_features = [], []
    for category in range(n_categories):
        out_of_fold = np.zeros(len(folds))
        # The last iteration trains on all folds and produces the final model.
        for fold in range(n_folds + 1):
            term_features = [
                SparseFeature(postings[x], np.ones(len(postings[x])))
                for x in indices_by_model[category, fold]
            ]
            bias, weights = fit_logistic(
                [*chain_features, *term_features],
                label_masks >> category & 1,
                folds != fold,
            )
            margins = compute_margins(
                [*chain_features, *term_features], bias, weights, len(folds)
            )
            out_of_fold[folds == fold] = sigmoid(margins[folds == fold])
        term_weights = np.zeros(n_terms)
        term_weights[indices_by_model[category, n_folds]] = weights[category:]
        classifiers.append(CategoryClassifier(bias, weights[:category], term_weights))
        chain_features.append(SparseFeature(np.arange(len(folds)), out_of_fold))
    return tuple(classifiers)
