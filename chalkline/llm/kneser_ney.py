"""Byte-level interpolated modified Kneser-Ney language models (Chen and Goodman, 1998).

One model is trained per language. Byte-level models need no vocabulary or whitespace tokenization,
and grow far more slowly than the corpus. Each n-gram is packed into one integer with its last byte
least significant, so Spark can derive contexts and lower orders with shifts and masks.

Training texts contain no unseen n-grams, so they are scored with one precomputed interpolated
probability per byte. Any other text needs two lookups for every order.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    least,
    lit,
    log10,
    log2,
    rint,
    when,
)

from chalkline.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    row_sums,
    from_binary_array,
)
from chalkline.llm.corpus import Columns, iter_blocks, map_arrow_partitions
from chalkline.llm.hash_tables import (
    Entries,
    HashTable,
    batch_by_key_count,
    build_hash_table,
    sum_by_key,
)
from chalkline.llm.layouts import SortedArrays
from chalkline.llm.lookups import LookupRequest, broadcast_limit, with_lookups
from chalkline.llm.staging import stage_dataframe

# Sentinel bytes that never occur in UTF-8. Every byte except START can be predicted.
START, END = 0xFF, 0xFE
N_SYMBOLS = 255

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Log probabilities are quantized to negative multiples of this, so sums are order-independent.
_LOG_STEP = 2.0**-24

DescribeFn = Callable[[pa.RecordBatch], Columns]


@dataclass(frozen=True)
class KneserNeyModel:
    """Staged n-grams of all orders.

    `share` is an n-gram's discounted probability and `leftover` is its context's backoff weight.
    """

    grams: DataFrame
    order: int

    @cached_property
    def shares(self) -> HashTable:
        """Sorted-array hash table of all discounted probabilities and backoff weights."""
        unpivot_expr = "stack(2, 0, gram, share, 1, context, leftover) AS (is_context, symbols, value)"
        entries = self.grams.selectExpr("language", "n", "is_first", unpivot_expr)
        return build_hash_table(
            entries.where("is_context = 0 OR is_first"), _to_entries
        )


class _EncodedNgrams(NamedTuple):
    """Dictionary-encoded n-grams of a block's `rows` in one language.

    `places` holds indices into the `distinct` n-grams, and `bounds` holds the row offsets.
    """

    language: int
    rows: np.ndarray
    distinct: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def train_kneser_ney(
    texts: DataFrame, order: int, is_copy: Column | bool = False
) -> KneserNeyModel:
    """Train one model per `language` (a long integer) on every byte of its `text` values.

    Rows matching `is_copy` only contribute n-grams absent from the other rows, with a count of 1.
    """
    if not 2 <= order <= 7:
        raise ValueError("order must be between 2 and 7")
    texts = texts.select("language", "text", lit(is_copy).alias("is_copy"))
    ngrams = stage_dataframe(
        _with_lower_orders(stage_dataframe(_count_ngrams(texts, order)), order)
    )
    ngrams = ngrams.join(
        stage_dataframe(_estimate_discounts(ngrams)), ["language", "n"]
    )
    ngrams = ngrams.selectExpr(
        "*",
        "discounts[int(least(count, 3)) - 1] AS discount",
        "shiftright(gram, 8) AS context",
    )
    # Window partitions stay small: a context has at most one row per symbol.
    context_window = Window.partitionBy("language", "n", "context")
    context_total = F.sum("count").over(context_window)
    discounted = ngrams.withColumns(
        {
            "share": (col("count") - col("discount")) / context_total,
            "leftover": F.sum("discount").over(context_window) / context_total,
            "is_first": col("gram") == F.min("gram").over(context_window),
        }
    )
    return KneserNeyModel(
        stage_dataframe(discounted.drop("discounts", "discount")), order
    )


def score_own_texts(
    model: KneserNeyModel,
    texts: DataFrame,
    describe: DescribeFn,
    added: str,
    carry: Sequence[str],
) -> DataFrame:
    """Apply `describe` as in `map_blocks`, and add the `log10_probability` of each training text.

    The most frequent n-grams are broadcast, up to the broadcast limit. A second pass looks up only
    the occurrences of any remaining n-grams, so text is never shuffled regardless of model size.
    The split point does not affect the results.
    """
    entries = stage_dataframe(_interpolate_probabilities(model))
    is_common = col("count") > _find_rare_count_threshold(entries)
    common, rare = (
        entries.where(condition).drop("count") for condition in (is_common, ~is_common)
    )
    build_request = partial(_request_common_ngrams, model.order, describe)
    added = f"{added}, log10_probability double, rare binary"
    scored = with_lookups(
        texts, [build_hash_table(common, _to_entries)], build_request, added, carry
    )
    if rare.isEmpty():
        return scored.drop("rare")
    tables = [build_hash_table(rare, _to_entries)]
    carry_columns = scored.columns[:-2]
    return with_lookups(
        stage_dataframe(scored),
        tables,
        _request_rare_ngrams,
        "log10_probability double",
        carry_columns,
        sized_by="rare",
    )


def score_other_texts(
    model: KneserNeyModel,
    texts: DataFrame,
    describe: DescribeFn,
    added: str,
    carry: Sequence[str],
) -> DataFrame:
    """Score arbitrary texts, with the same output columns as `score_own_texts`.

    Unknown languages fall back to a uniform distribution over bytes.
    """
    build_request = partial(_request_all_orders, model.order, describe)
    return with_lookups(
        texts,
        [model.shares],
        build_request,
        f"{added}, log10_probability double",
        carry,
    )


def log_probabilities(order: int, block: pa.RecordBatch) -> LookupRequest:
    """Build the `shares` lookup for the `log10_probability` of each `text` in its `language`."""
    groups = _encode_ngrams_by_language(order, block)
    keys = []
    for language, _, distinct, _, _ in groups:
        for n in range(1, order + 1):
            suffix = distinct & np.uint64(256**n - 1)
            keys += [
                _hash_ngram_keys(language, n, 0, suffix),
                _hash_ngram_keys(language, n, 1, suffix >> 8),
            ]

    def finalize(values: np.ndarray) -> Columns:
        totals = np.zeros(len(block))
        for _, rows, distinct, indices, offsets in groups:
            group_values, values = np.split(values, [2 * order * len(distinct)])
            probability = np.full(len(distinct), 1 / N_SYMBOLS)
            for discounted_prob, backoff in group_values.reshape(
                order, 2, len(distinct)
            ):
                probability = (
                    discounted_prob + np.where(backoff > 0, backoff, 1) * probability
                )
            totals[rows] = row_sums(np.log10(probability).take(indices), offsets)
        return {"log10_probability": totals}

    return LookupRequest([np.concatenate(keys)], finalize)


def _request_all_orders(
    order: int, describe: DescribeFn, block: pa.RecordBatch
) -> LookupRequest:
    keys, finalize = log_probabilities(order, block)
    return LookupRequest(keys, lambda values: {**describe(block), **finalize(values)})


def _request_common_ngrams(
    order: int, describe: DescribeFn, block: pa.RecordBatch
) -> LookupRequest:
    """Build a lookup that sums common n-gram log probabilities and lists `rare` keys per text."""
    groups = _encode_ngrams_by_language(order, block)
    keys = [
        _hash_ngram_keys(group.language, order, 0, group.distinct) for group in groups
    ]

    def finalize(values: np.ndarray) -> Columns:
        totals, rare_keys = np.zeros(len(block)), []
        for (_, rows, _, indices, offsets), group_keys in zip(groups, keys):
            group_values, values = np.split(values, [len(group_keys)])
            log_probs = group_values.take(indices)
            totals[rows] = row_sums(log_probs, offsets)
            misses = np.flatnonzero(log_probs == 0)
            rare_keys.append(
                to_binary_array(
                    group_keys[indices[misses]], np.searchsorted(misses, offsets)
                )
            )
        rare_by_row = pa.concat_arrays(rare_keys).take(
            np.argsort(np.concatenate([x.rows for x in groups]))
        )
        return {**describe(block), "log10_probability": totals, "rare": rare_by_row}

    return LookupRequest([np.concatenate(keys)], finalize)


def _request_rare_ngrams(block: pa.RecordBatch) -> LookupRequest:
    keys, offsets = from_binary_array(block["rare"], np.uint64)
    partial_sums = block["log10_probability"].to_numpy()
    return LookupRequest(
        [keys],
        lambda values: {"log10_probability": partial_sums + row_sums(values, offsets)},
    )


def _interpolate_probabilities(model: KneserNeyModel) -> DataFrame:
    """Return highest-order n-gram entries with their `count` and interpolated log probability."""
    ngrams = model.grams.withColumn("ending", expr("gram % shiftleft(1L, 8 * (n - 1))"))
    interpolated = ngrams.where("n = 1").withColumn("lower", lit(1 / N_SYMBOLS))
    probability = expr("share + leftover * lower")
    for n in range(2, model.order + 1):
        # Join skew is bounded: a suffix has at most one row per symbol.
        lower_order = interpolated.select("language", "gram", probability).toDF(
            "language", "ending", "lower"
        )
        interpolated = ngrams.where(col("n") == n).join(
            lower_order, ["language", "ending"]
        )
    log_prob = least(rint(log10(probability) / _LOG_STEP), lit(-1.0)) * _LOG_STEP
    entry_columns = ["language", "n", "0 AS is_context", "gram AS symbols", "value"]
    return interpolated.withColumn("value", log_prob).selectExpr(
        *entry_columns, "count"
    )


def _find_rare_count_threshold(entries: DataFrame) -> int:
    """Find a count threshold above which all entries fit in one broadcast.

    The histogram collected to the driver has at most 505 buckets.
    """
    capacity = broadcast_limit(entries.sparkSession) // SortedArrays.bytes_per_key
    histogram = entries.groupBy(floor(8 * log2("count"))).agg(
        F.max("count"), count("*")
    )
    for _, max_count, n_entries in sorted(histogram.collect(), reverse=True):
        capacity -= n_entries
        if capacity < 0:
            return max_count
    return 0


def _encode_ngrams_by_language(
    order: int, block: pa.RecordBatch
) -> list[_EncodedNgrams]:
    groups = []
    for language, rows, ngrams, offsets in _ngrams_by_language(order, block):
        encoded = pc.dictionary_encode(pa.array(ngrams))
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        groups.append(_EncodedNgrams(language, rows, distinct, indices, offsets))
    return groups


def _ngrams_by_language(order: int, block: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each language with its row indices, the n-gram ending at each byte, and row offsets."""
    languages = block["language"].to_numpy()
    texts = block["text"].cast(pa.binary())
    for language in np.unique(languages):
        rows = np.flatnonzero(languages == language)
        sentinels = bytes([START] * (order - 1)), bytes([END])
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(*sentinels, texts.take(rows))
        )
        padded = np.concatenate([np.zeros(7, np.uint8), data])
        byte_windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
        ngrams = byte_windows.astype(np.uint64)[data != START]
        ngrams &= np.uint64(256**order - 1)
        yield language, rows, ngrams, offsets - (order - 1) * np.arange(len(offsets))


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_block(block: pa.RecordBatch) -> Iterator[tuple[int, Entries]]:
        for weight, mask in (1, pc.invert(block["is_copy"])), (0, block["is_copy"]):
            for language, _, ngrams, _ in _ngrams_by_language(
                order, block.filter(mask)
            ):
                distinct, counts = np.unique(ngrams, return_counts=True)
                yield language, (distinct, weight * counts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            chunk for block in iter_blocks(batches) for chunk in count_block(block)
        )
        for chunk_batch in batch_by_key_count(chunks, lambda chunk: len(chunk[1][0])):
            by_language = defaultdict(list)
            for language, entries in chunk_batch:
                by_language[language].append(entries)
            for language, entries in by_language.items():
                ngrams, counts = sum_by_key(entries)
                yield {
                    "language": np.full(len(ngrams), language),
                    "gram": ngrams,
                    "count": counts,
                }

    counts = map_arrow_partitions(
        texts, count_partition, "language long, gram long, count long"
    )
    return counts.groupBy("language", "gram").agg(
        expr("greatest(sum(count), 1) AS count")
    )


def _with_lower_orders(highest_order: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding symbols)."""
    extensions = highest_order.selectExpr(
        "language", "gram", f"explode(sequence(1, {order - 1})) AS n"
    )
    extensions = extensions.withColumn(
        "gram", expr("gram % shiftleft(1L, 8 * (n + 1))")
    ).distinct()
    suffixes = extensions.withColumn("gram", expr("gram % shiftleft(1L, 8 * n)"))
    lower_orders = suffixes.groupBy("language", "n", "gram").count()
    return lower_orders.unionByName(highest_order.withColumn("n", lit(order)))


def _estimate_discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate the three `discounts` per language and order from the counts of counts."""
    counts_of_counts = ngrams.groupBy("language", "n").agg(
        *(count_if(col("count") == k).alias(f"t{k}") for k in range(1, 5))
    )
    estimates = (
        f"{k} - {k + 1} * try_divide(t1, t1 + 2 * t2) * try_divide(t{k + 1}, t{k}) AS d{k}"
        for k in range(1, 4)
    )
    is_valid = expr("d1 > 0 AND d2 > 0 AND d3 > 0 AND t4 > 0")
    discounts = when(is_valid, array("d1", "d2", "d3")).otherwise(
        lit([*FALLBACK_DISCOUNTS])
    )
    return counts_of_counts.selectExpr("*", *estimates).select(
        "language", "n", discounts.alias("discounts")
    )


def _hash_ngram_keys(language, n, is_context, symbols: np.ndarray) -> np.ndarray:
    language, slot = (
        np.atleast_1d(x).astype(np.uint64) for x in (language, 2 * n + is_context)
    )
    return mix64(mix64(language + slot * GOLDEN_GAMMA) + symbols.view(np.uint64))


def _to_entries(rows: pa.RecordBatch) -> Entries:
    key_columns = "language", "n", "is_context", "symbols"
    return (
        _hash_ngram_keys(*(rows[name].to_numpy() for name in key_columns)),
        rows["value"].to_numpy(),
    )
