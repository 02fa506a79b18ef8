"""Score texts with a word n-gram model backed by a log-frequency Bloom filter.

All n-grams in the training texts are counted, without pruning. The filter uses about ten bits per
n-gram, so it can be broadcast for much larger corpora than the raw counts could. Unigrams are
counted exactly because there are few of them and their counts cap the error from false positives.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chalkline.llm.arrays import GOLDEN_GAMMA, mix64, row_sums, offsets_to_row_indices
from chalkline.llm.corpus import Columns, sanitize_text
from chalkline.llm.hash_tables import HashTable, count_keys, estimate_shard_count
from chalkline.llm.layouts import LogFrequencyFilter, SortedArrays
from chalkline.llm.lookups import LookupRequest, with_lookups
from chalkline.llm.words import Words

# End-of-text token. It also serves as the context for the first word of each text.
_END_TOKEN_HASH = np.uint64(1)

_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class BloomLanguageModel:
    """An n-gram model with exact counts of `tokens` and quantised `ngrams` counts up to `order`."""

    tokens: HashTable
    ngrams: HashTable
    order: int


def train_language_model(
    docs: DataFrame, order: int = 2, bits_per_event: int = 10, base: float = 2.0
) -> BloomLanguageModel:
    """Count the n-grams in all texts, quantising the counts to powers of `base`.

    Each text is tokenized into ASCII-lowercased words plus an end token, so a null or empty text
    has one token. Duplicate rows are counted each time they occur.
    """
    if order < 2:
        raise ValueError("order must be at least 2")

    def hash_tokens(block: pa.RecordBatch) -> np.ndarray:
        return _HashedTokens(block).hashes

    def hash_ngrams(block: pa.RecordBatch) -> np.ndarray:
        return _HashedTokens(block).ngrams(order)

    texts = docs.select(sanitize_text())
    n_shards = estimate_shard_count(texts, order - 1)
    layout = LogFrequencyFilter(bits_per_event, base=base)
    token_counts = count_keys(texts, hash_tokens, n_shards, SortedArrays())
    return BloomLanguageModel(
        token_counts, count_keys(texts, hash_ngrams, n_shards, layout), order
    )


def score_documents(
    docs: DataFrame, model: BloomLanguageModel, prior: float = 500.0
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `unigram_score` and `score` for every row.

    Both scores are log10 probabilities of the whole text. The unigram score uses add-one smoothing
    with one extra vocabulary entry for all unknown tokens. `score` refines it at each order with a
    Dirichlet prior: `(count(context, token) + prior * p_lower_order) / (count(context) + prior)`.

    Null texts are treated as empty, ids may be null or duplicated, and other columns are ignored.
    A model trained on an empty corpus scores every text as 0.
    """
    denominator = model.tokens.total + model.tokens.n_keys + 1
    build_request = partial(
        _request_ngram_counts, model.order, model.ngrams.layout, denominator, prior
    )
    texts = docs.select("doc_id", sanitize_text())
    return with_lookups(
        texts, [model.tokens, model.ngrams], build_request, _SCORE_SCHEMA, ["doc_id"]
    )


class _HashedTokens:
    """Token hashes for a block of texts, concatenated into a flat array."""

    def __init__(self, block: pa.RecordBatch):
        words = Words(pc.ascii_lower(block["text"]))
        self.hashes = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN_HASH)
        self.bounds = words.bounds + np.arange(len(words.bounds))

    def ends_ngram(self, n: int) -> np.ndarray:
        """Return whether each token has `n - 1` tokens of context, including the start marker."""
        return (
            np.arange(len(self.hashes))
            - self.bounds[offsets_to_row_indices(self.bounds)]
            >= n - 2
        )

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hashes of all bigrams, then all trigrams, and so on up to `order`."""
        hashes_by_order, ngram_hashes = [], self.hashes
        for n in range(2, order + 1):
            ngram_hashes = mix64(np.roll(ngram_hashes, 1) * GOLDEN_GAMMA + self.hashes)
            hashes_by_order.append(ngram_hashes[self.ends_ngram(n)])
        return np.concatenate(hashes_by_order)


def _request_ngram_counts(
    order: int,
    layout: LogFrequencyFilter,
    denominator: float,
    prior: float,
    block: pa.RecordBatch,
) -> LookupRequest:
    tokens = _HashedTokens(block)

    def compute_scores(token_counts: np.ndarray, levels: np.ndarray) -> Columns:
        smoothed_probs = unigram_probs = (token_counts + 1) / denominator
        counts = token_counts
        remaining_counts = layout.typical_count(levels)
        for n in range(2, order + 1):
            has_context = tokens.ends_ngram(n)
            estimated_counts = np.zeros(len(has_context))
            estimated_counts[has_context], remaining_counts = np.split(
                remaining_counts, [has_context.sum()]
            )
            context_counts = np.roll(counts, 1) * has_context
            # An n-gram cannot be more frequent than its (n-1)-gram prefix or suffix.
            counts = np.minimum(estimated_counts, np.minimum(context_counts, counts))
            smoothed_probs = (counts + prior * smoothed_probs) / (
                context_counts + prior
            )
        return {
            "n_tokens": np.diff(tokens.bounds),
            "n_known": row_sums(token_counts > 0, tokens.bounds),
            "unigram_score": row_sums(np.log10(unigram_probs), tokens.bounds),
            "score": row_sums(np.log10(smoothed_probs), tokens.bounds),
        }

    return LookupRequest([tokens.hashes, tokens.ngrams(order)], compute_scores)
