"""Order MinHash signatures (Marçais et al., 2019), using only built-in Spark expressions.

Plain MinHash treats a text as a set, so it cannot detect reordered paragraphs or repetition. Here
each word k-mer is tagged with its occurrence number. Each signature component selects the few
tagged k-mers with the smallest hashes, sorts them by position in the text, and hashes the
resulting tuple. Two texts match on a component only if they contain those k-mers in the same
order, so signature similarity correlates with edit distance.

The per-component hash functions are rotations of one hash, so all components share a single sort.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    get,
    length,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

# An entry packs a 31-bit hash above a 31-bit position, so entries sort as plain integers.
_POSITION_MASK = 2**31 - 1
_HASH_MASK = _POSITION_MASK << 31


def with_fingerprints(docs: DataFrame, **options: int) -> DataFrame:
    """Add the Order MinHash `signature` of `text` and its hex-encoded `fingerprint`.

    Options are passed to `order_minhash`. Rows are processed independently, so null ids, duplicate
    ids and duplicate rows need no special handling. Existing `signature` and `fingerprint` columns
    are overwritten; all other columns are preserved.
    """
    signatures_df = docs.withColumn("signature", order_minhash(col("text"), **options))
    return signatures_df.withColumn("fingerprint", signature_to_hex(col("signature")))


def order_minhash(
    text: Column, kmer_words: int = 3, tuple_size: int = 2, n_components: int = 64
) -> Column:
    """Compute the signature of a whole text as an array of `n_components` integers.

    Text is split on runs of ASCII whitespace, and null is treated as empty. A k-mer starts at every
    word and is truncated at the end of the text, so even an empty text has a signature.
    """
    if min(kmer_words, tuple_size, n_components) < 1:
        raise ValueError("kmer_words, tuple_size and n_components must be at least 1")

    def build_signature(words: Column, steps: Column) -> Column:
        def hash_kmer(position: Column) -> Column:
            return xxhash64(
                *(get(words, position + offset) for offset in range(kmer_words))
            )

        def compute_component(ranked: Column, index: Column) -> Column:
            start = count_below(ranked, index * (_HASH_MASK // n_components), steps)
            min_indices = _evaluate_once(
                start, lambda i: sequence(i, i + (tuple_size - 1))
            )
            n_kmers = size(ranked)
            positions = transform(
                min_indices, lambda i: _unpack_position(get(ranked, i % n_kmers))
            )
            return F.hash(transform(sort_array(positions), hash_kmer))

        kmers = sort_array(transform(words, lambda _, i: _pack_entry(hash_kmer(i), i)))
        rehashed_kmers = _evaluate_once(
            kmers, lambda entries: _rehash_by_occurrence(entries, steps)
        )
        component_indices = sequence(lit(0), lit(n_components - 1))
        return _evaluate_once(
            sort_array(rehashed_kmers),
            lambda ranked: transform(
                component_indices, lambda i: compute_component(ranked, i)
            ),
        )

    return _evaluate_once(
        split(coalesce(text.cast("string"), lit("")), r"\s+"),
        lambda words: _evaluate_once(
            binary_search_steps(words), lambda steps: build_signature(words, steps)
        ),
    )


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of components on which two signatures match, from 0 to 1."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return size(matches) / size(left)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a string with eight hex digits per component."""
    digits = transform(
        signature, lambda x: lpad(F.hex(x.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return lower(array_join(digits, ""))


def binary_search_steps(values: Column) -> Column:
    """Return the step sizes for a binary search of the array, as descending powers of two."""
    max_power = length(F.bin(size(values))) - 1
    return transform(
        sequence(max_power, lit(0)), lambda power: F.pow(2, power).cast("int")
    )


def count_below(sorted_values: Column, limit: Column, steps: Column) -> Column:
    """Count the values less than `limit` in a sorted array, given its `binary_search_steps`."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_values, count + step - 1) < limit, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def _rehash_by_occurrence(kmers: Column, steps: Column) -> Column:
    """Rehash each repeated k-mer with its occurrence number.

    `kmers` must be sorted, so that equal k-mers are adjacent and ordered by position.
    """

    def rehash_entry(entry: Column, index: Column) -> Column:
        kmer_hash = entry.bitwiseAND(_HASH_MASK)
        occurrence = index - count_below(kmers, kmer_hash, steps)
        rehashed = _pack_entry(xxhash64(kmer_hash, occurrence), _unpack_position(entry))
        return when(get(kmers, index - 1) >= kmer_hash, rehashed).otherwise(entry)

    return transform(kmers, rehash_entry)


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(_HASH_MASK).bitwiseOR(position.cast("long"))


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK).cast("int")


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, even if `body` references it for every element of an array."""
    return get(transform(array(value), body), 0)
