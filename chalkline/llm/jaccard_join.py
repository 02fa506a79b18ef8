"""An exact Jaccard join of word n-gram sets using vertical partitioning (Rong et al., 2017).

Shingles are ordered globally, rarest first, and that ordering is partitioned into fragments. The
overlap of two sets is computed independently in each fragment, then summed per pair.

Two sets can only match if their prefixes share a shingle. Comparing all such pairs would be
quadratic in the number of near-duplicates, so each set is first compared with one similarly sized
pivot per shingle, which connects most duplicates at linear cost. Every remaining candidate pair is
then verified, unless its sets are already connected or the bitmap filter rules it out (Sandes et
al., 2020). This second pass makes the groups exact.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    struct,
)

from chalkline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    row_sums,
    offsets_to_row_indices,
    mark_run_starts,
    window_hashes,
)
from chalkline.llm.corpus import (
    DOC_KEY_COLUMNS,
    Columns,
    with_doc_keys,
    restore_columns,
)
from chalkline.llm.hash_tables import count_keys, estimate_shard_count
from chalkline.llm.layouts import LogFrequencyFilter
from chalkline.llm.lookups import LookupRequest, broadcast_if_small, with_lookups
from chalkline.llm.staging import stage_dataframe, stage_and_clean_up
from chalkline.llm.words import Words
from chalkline.operators.components import find_component_roots

# Level 0 guarantees that a shingle occurs in only one text. Other errors only affect its rank.
_FREQUENCY_FILTER = LogFrequencyFilter(min_count=2)

# A shingle's rank in the global order is its frequency level, followed by bits of its hash.
_HASH_BITS = 57
# A fragment is a range of ranks covering half of a frequency level.
_FRAGMENT_BITS = _HASH_BITS - 1

# Links are contracted in parallel until at most this many remain.
_LINKS_PER_TASK = 10_000

# A bitmap has one bit per hash bucket, set if the bucket has an odd number of shared shingles.
_BITMAP_WORDS = 16

_PROFILE_SCHEMA = (
    "size long, digest binary, n_shared long, ranks array<long>, bitmap array<long>"
)
_SIZE_FILTER_SQL = "a.size <= b.reach AND b.size <= a.reach"


def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles` and `component_id` for every row.

    Each text is represented by its distinct shingles of `shingle_words` words, with ASCII letters
    lowercased. A shorter text is a single shingle; a null or blank text has none and never matches.
    Two rows are linked if their Jaccard similarity is at least `threshold`, and `component_id` is
    the smallest id in the connected component. Shingles are compared by hash.

    Rows with duplicate ids are compared like any others. `component_id` is null only if every id in
    the group is null. Other columns are ignored.
    """
    groups = _compute_groups(docs, shingle_words, threshold)
    return groups.selectExpr(
        "doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row with the smallest id from each of the `jaccard_groups`, with all its columns.

    Identical rows are deduplicated even if they have no words. Null text becomes an empty string.
    """
    groups = _compute_groups(docs, shingle_words, threshold)
    is_leader = expr("doc = leader.doc AND variant = leader.variant")
    duplicates = stage_dataframe(
        groups.where(~is_leader).select(DOC_KEY_COLUMNS).distinct()
    )
    deduped = with_doc_keys(docs).join(
        broadcast_if_small(duplicates), DOC_KEY_COLUMNS, "anti"
    )
    has_unique_keys = (
        groups.where(is_leader)
        .groupBy(DOC_KEY_COLUMNS)
        .count()
        .where("count > 1")
        .isEmpty()
    )
    return restore_columns(
        deduped if has_unique_keys else deduped.dropDuplicates(DOC_KEY_COLUMNS), docs
    )


def jaccard_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return the matching pairs as `doc_id`, the smaller `other_id` and their `similarity`.

    Rows with identical sets are linked only to the first of them, which represents them in all
    other links. Every link between distinct sets is returned, so `jaccard_groups` is far cheaper
    for a corpus with large groups of near-duplicates. Edge cases follow `jaccard_groups`.
    """
    share = _as_fraction(threshold)

    def build_links() -> DataFrame:
        profiles = _build_profiles(docs, shingle_words, share)
        sets = _deduplicate_sets(profiles)
        postings = _prefix_postings(sets, share).withColumn("root", col("node"))
        links = _links(
            stage_dataframe(_unconnected_pairs(postings, sets, share)), sets, share
        )
        for side in "ab":
            links = links.join(
                sets.select("node", "leader").toDF(side, f"row_{side}"), side
            )
        exact_links = profiles.selectExpr(
            "digest", "leader AS row_a", "1D AS similarity"
        ).distinct()
        exact_links = exact_links.join(
            sets.selectExpr("digest", "leader AS row_b"), "digest"
        )
        all_links = links.drop("a", "b").unionByName(
            exact_links.where("row_a <> row_b").drop("digest")
        )
        id_exprs = (
            "greatest(row_a, row_b).doc_id AS doc_id",
            "least(row_a, row_b).doc_id AS other_id",
        )
        return all_links.selectExpr(*id_exprs, "similarity")

    return stage_and_clean_up(docs.sparkSession, build_links)


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _compute_groups(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return each row's key, `doc_id` and set `size`, and the key and id of its group `leader`."""
    share = _as_fraction(threshold)

    def build_groups() -> DataFrame:
        profiles = _build_profiles(docs, shingle_words, share)
        sets = _deduplicate_sets(profiles)
        roots = _find_components(sets, share)
        members = sets.select("node", "digest", "leader").join(roots, "node", "left")
        members = stage_dataframe(members.withColumn("root", coalesce("root", "node")))
        leaders = stage_dataframe(
            members.groupBy("root").agg(F.min("leader").alias("leader"))
        )
        leader_by_digest = stage_dataframe(
            members.drop("leader").join(leaders, "root").select("digest", "leader")
        )
        rows = profiles.withColumnRenamed("leader", "alone").join(
            leader_by_digest, "digest", "left"
        )
        return rows.selectExpr(
            *DOC_KEY_COLUMNS, "doc_id", "size", "coalesce(leader, alone) AS leader"
        )

    return stage_and_clean_up(docs.sparkSession, build_groups)


def _build_profiles(docs: DataFrame, shingle_words: int, share: Fraction) -> DataFrame:
    """Summarize each row's shingle set as `size`, `digest`, `n_shared`, `ranks` and `bitmap`.

    The last three describe the shingles that also occur in other rows, with ranks in ascending
    order. These shingles are omitted if there are too few to meet the similarity threshold `share`.
    Every row starts as its own `leader`.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    rows = with_doc_keys(docs).select(*DOC_KEY_COLUMNS, "rest.doc_id", "text")
    texts = rows.select("text")
    frequencies = count_keys(
        texts,
        lambda block: _shingle_sets(shingle_words, block)[0],
        estimate_shard_count(texts),
        _FREQUENCY_FILTER,
    )
    build_request = partial(_rank_shingles, shingle_words, share)
    profiles = stage_dataframe(
        with_lookups(
            rows,
            [frequencies],
            build_request,
            _PROFILE_SCHEMA,
            [*DOC_KEY_COLUMNS, "doc_id"],
        )
    )
    return profiles.withColumn("leader", struct(*DOC_KEY_COLUMNS, "doc_id"))


def _shingle_sets(width: int, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the row offsets."""
    words = Words(pc.ascii_lower(block["text"]))
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    is_valid = words.starts_window(width)
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count >= width:
            shingles[start : start + count - width + 1].sort()
        elif count:
            shingles[start] = xxhash.xxh3_64_intdigest(hashes[start : start + count])
            is_valid[start] = True
    is_distinct = is_valid & mark_run_starts(shingles, words.rows)
    return shingles[is_distinct], lengths_to_offsets(
        row_sums(is_distinct, words.bounds)
    )


def _rank_shingles(width: int, share: Fraction, block: pa.RecordBatch) -> LookupRequest:
    shingles, offsets = _shingle_sets(width, block)

    def finalize(levels: np.ndarray) -> Columns:
        sizes = np.diff(offsets)
        n_shared = row_sums(levels > 0, offsets)
        is_candidate = n_shared * share.denominator >= sizes * share.numerator
        keep_mask = (levels > 0) & np.repeat(is_candidate, sizes)
        hash_bits = (shingles[keep_mask] >> (64 - _HASH_BITS)).view(np.int64)
        ranks = levels[keep_mask].astype(np.int64) << _HASH_BITS | hash_bits
        rank_offsets = lengths_to_offsets(n_shared * is_candidate)
        for row in np.flatnonzero(is_candidate):
            ranks[rank_offsets[row] : rank_offsets[row + 1]].sort()
        digests = [
            xxhash.xxh3_128_digest(row_shingles)
            for row_shingles in np.split(shingles, offsets[1:-1])
        ]
        return {
            "size": sizes,
            "digest": digests,
            "n_shared": np.diff(rank_offsets),
            "ranks": to_list_array(ranks, rank_offsets),
            "bitmap": _build_bitmaps(ranks, rank_offsets),
        }

    return LookupRequest([shingles], finalize)


def _build_bitmaps(ranks: np.ndarray, offsets: np.ndarray) -> pa.Array:
    word_offsets = _BITMAP_WORDS * np.arange(len(offsets))
    words = np.zeros(word_offsets[-1], np.int64)
    word_indices = (
        word_offsets[offsets_to_row_indices(offsets)] + (ranks >> 6) % _BITMAP_WORDS
    )
    np.bitwise_xor.at(words, word_indices, 1 << (ranks & 63))
    return to_list_array(words, word_offsets)


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Assign one `node` id per distinct shingle set, dropping sets that cannot match any row."""
    grouped = profiles.where("n_shared > 0").groupBy("digest", "size", "n_shared")
    agg_exprs = (F.first(name).alias(name) for name in ("ranks", "bitmap"))
    sets = grouped.agg(F.min("leader").alias("leader"), *agg_exprs)
    return stage_dataframe(sets.withColumn("node", monotonically_increasing_id()))


def _find_components(sets: DataFrame, share: Fraction) -> DataFrame:
    """Map each linked `node` to the `root` of its connected component."""
    postings = _prefix_postings(sets, share)
    with_pivots = postings.selectExpr("struct(node, size, reach) AS a", "pivot AS b")
    pivot_pairs = stage_dataframe(_candidate_node_pairs(with_pivots))
    pivot_links = stage_dataframe(_links(pivot_pairs, sets, share).select("a", "b"))
    roots = stage_dataframe(
        find_component_roots(pivot_links, max_edges=_LINKS_PER_TASK)
    )
    checked_pairs = pivot_pairs.union(pivot_pairs.select("b", "a"))
    with_roots = postings.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    remaining_pairs = stage_dataframe(
        _unconnected_pairs(with_roots, sets, share).join(
            checked_pairs, ["a", "b"], "anti"
        )
    )
    if remaining_pairs.isEmpty():
        return roots
    new_links = stage_dataframe(_links(remaining_pairs, sets, share).select("a", "b"))
    if new_links.isEmpty():
        return roots
    return find_component_roots(pivot_links.union(new_links), max_edges=_LINKS_PER_TASK)


def _prefix_postings(sets: DataFrame, share: Fraction) -> DataFrame:
    """Build an inverted index of prefix shingles, with a `pivot` set per shingle and size class.

    If a shingle is the first that two sets share, their overlap is bounded by the number of
    shingles left in either set from that position. This gives an upper bound on the size of a
    matching set, stored as `reach`.
    """
    numerator = share.numerator
    denominator = share.denominator
    min_overlap = f"(size * {numerator} + {denominator - 1}) div {denominator}"
    prefix = f"slice(ranks, 1, int(n_shared - {min_overlap} + 1))"
    # Size class boundaries vary by shingle so that they do not split a group.
    size_class = "int(log(1.3, size) + rank % 1024 / 1024) AS size_class"
    postings = sets.selectExpr(
        "*", f"posexplode({prefix}) AS (place, rank)"
    ).selectExpr(
        "rank",
        size_class,
        "node",
        "size",
        f"(n_shared - place) * {numerator + denominator} div {numerator} - size AS reach",
    )
    # The set with the fewest rarer shingles is the most representative, and likely the original.
    pivot_score = (
        "shiftleft(reach * 4096 div size, 30) + pmod(xxhash64(node), 1073741824)"
    )
    pivot_fields = (
        expr(f"max_by({x}, {pivot_score}) AS {x}") for x in ("node", "size", "reach")
    )
    shingle_window = Window.partitionBy("rank")
    class_stats = postings.groupBy("rank", "size_class").agg(
        struct(*pivot_fields).alias("pivot"),
        F.sum(F.count("*")).over(shingle_window).alias("n_sets"),
        F.min(F.min("size")).over(shingle_window).alias("least_size"),
        F.max(F.max("reach")).over(shingle_window).alias("most_reach"),
    )
    shared_postings = postings.join(
        stage_dataframe(class_stats.where("n_sets > 1")), ["rank", "size_class"]
    )
    candidates = shared_postings.where("reach >= least_size AND size <= most_reach")
    return stage_dataframe(candidates.select("rank", "node", "size", "reach", "pivot"))


def _unconnected_pairs(
    postings: DataFrame, sets: DataFrame, share: Fraction
) -> DataFrame:
    """Return all candidate pairs that differ in `root`, joining groups before their members."""
    staged_postings = stage_dataframe(postings.drop("pivot"))
    agg_exprs = [
        "min(size) AS size",
        "max(reach) AS reach",
        "count(*) AS n",
        "min(node) AS node",
    ]
    groups = stage_dataframe(
        staged_postings.groupBy("rank", "root").agg(*map(expr, agg_exprs))
    )
    cross_group_ranks = stage_dataframe(
        groups.groupBy("rank").count().where("count > 1")
    )
    bitmaps = sets.select("node", "n_shared", "bitmap")
    groups, members = (
        stage_dataframe(
            df.join(cross_group_ranks, "rank", "semi").join(bitmaps, "node")
        )
        for df in (groups, staged_postings)
    )

    def as_join_side(df: DataFrame, side: str) -> DataFrame:
        fields = struct(*(x for x in df.columns if x not in ("rank", "root")))
        return df.select("rank", col("root").alias(f"root_{side}"), fields.alias(side))

    pairs = as_join_side(groups, "a").join(as_join_side(groups, "b"), "rank")
    pairs = pairs.where("a.n > b.n OR a.n = b.n AND root_a < root_b")
    for side in "ba":
        pairs = pairs.where(
            f"{_SIZE_FILTER_SQL} AND (a.n > 1 OR {_bitmap_filter_sql(share)})"
        )
        pairs = pairs.drop(side).join(
            as_join_side(members, side), ["rank", f"root_{side}"]
        )
    return _candidate_node_pairs(pairs.where(_bitmap_filter_sql(share)))


def _bitmap_filter_sql(share: Fraction) -> str:
    """Build a SQL predicate that prunes pairs using an upper bound on their overlap.

    Each bit that differs between two bitmaps implies a shingle present in only one of the sets.
    """
    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(_BITMAP_WORDS)
    )
    max_overlap = f"((a.n_shared + b.n_shared - ({hamming_distance})) div 2)"
    numerator = share.numerator
    denominator = share.denominator
    return (
        f"{max_overlap} * {numerator + denominator} >= (a.size + b.size) * {numerator}"
    )


def _candidate_node_pairs(postings: DataFrame) -> DataFrame:
    candidates = postings.where(f"a.node <> b.node AND {_SIZE_FILTER_SQL}")
    return candidates.select("a.node", "b.node").toDF("a", "b").distinct()


def _links(pairs: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Sum the per-fragment overlaps of each pair and keep the pairs that meet the threshold.

    A set that occurs in very many pairs is on side `b`. That join runs last, when the rows are at
    full size, and against a staged table, so that Spark can detect and split skewed partitions.
    """
    paired_nodes = pairs.select(explode(array("a", "b")).alias("node")).distinct()
    segments = stage_dataframe(
        _split_into_segments(sets.join(paired_nodes, "node", "semi"))
    )

    def alias_segments(side: str) -> DataFrame:
        return segments.toDF(side, f"size_{side}", "fragment", f"segment_{side}")

    segment_pairs = pairs.join(alias_segments("a"), "a").join(
        alias_segments("b"), ["b", "fragment"]
    )
    overlap = F.sum(size(array_intersect("segment_a", "segment_b"))).alias("overlap")
    pair_overlaps = segment_pairs.groupBy("a", "b", "size_a", "size_b").agg(overlap)
    union_size = "(size_a + size_b - overlap)"
    matches = pair_overlaps.where(
        f"overlap * {share.denominator} >= {union_size} * {share.numerator}"
    )
    return matches.selectExpr("a", "b", f"overlap / {union_size} AS similarity")


def _split_into_segments(sets: DataFrame) -> DataFrame:
    """Split sets at fragment boundaries into rows of `node`, `size`, `fragment` and `segment`."""
    fragments = f"transform(ranks, rank -> int(shiftright(rank, {_FRAGMENT_BITS})))"
    with_fragments = sets.selectExpr(
        "node", "size", "ranks", f"{fragments} AS fragments"
    )
    first = "int(array_position(fragments, fragment))"
    last = "size(ranks) + 1 - int(array_position(reverse(fragments), fragment))"
    return with_fragments.selectExpr(
        "*", "explode(array_distinct(fragments)) AS fragment"
    ).selectExpr(
        "node",
        "size",
        "fragment",
        f"slice(ranks, {first}, {last} - {first} + 1) AS segment",
    )
