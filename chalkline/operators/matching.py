"""Duplicate and near-duplicate detection without enumerating pairs of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from chalkline.sources.scratch import materialize


def prefilter_singletons(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key hash occurs only once.

    This is a cheap prefilter for duplicate detection. A hash collision can let a unique row
    through, but duplicates are never dropped.
    """
    hashed_df = df.withColumn("_group", xxhash64(*keys))
    repeated_df = materialize(
        hashed_df.groupBy("_group").count().where("count > 1").select("_group")
    )
    return hashed_df.join(repeated_df, "_group", "semi").drop("_group")


def with_one_edit_neighbours(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add aggregates over each text's neighbours: texts in its group at edit distance 1.

    `texts_df` has one row per group and `text`, with a `weight` and a `label` that is null or
    unique in its group. An edit inserts, deletes or replaces one code point. The result adds
    `near_weight`, the neighbours' total weight, and `near_label`, their smallest label.

    Two texts are neighbours when they match the same single-wildcard pattern, such as `Alg_bra`,
    where the wildcard matches one character (`fills` is true) or none. Aggregating by pattern
    then covers all matching texts at once.
    """
    texts_df = materialize(
        texts_df.withColumn("text_id", monotonically_increasing_id())
    )
    neighbours_df = _neighbours_by_pattern(
        _build_wildcard_patterns(texts_df, keys), keys
    )
    return (
        texts_df.join(neighbours_df, "text_id", "left")
        .fillna({"near_weight": 0})
        .drop("text_id")
    )


def _build_wildcard_patterns(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per text and candidate wildcard pattern.

    A pattern consists of the wildcard position (`hole`), the remainder of its segment (`rest`) and
    the text outside that segment (`frame`). Long frames are hashed to limit the cost per position.
    """
    frame_sql = "concat(left(text, low), right(text, positions - high))"
    # Inside a generator, these are evaluated once per segment instead of once per position.
    segment_sql = f"""inline(array(struct(
        if(length({frame_sql}) < 64, {frame_sql}, sha2({frame_sql}, 256)) AS frame,
        substring(text, low + 1, high - low - if(fills, 0, 1)) AS inside,
        right(left(text, low), 1) AS before
    )))"""
    segments_df = (
        _find_candidate_ranges(texts_df, keys)
        .join(texts_df, "text_id")
        .selectExpr("*", segment_sql)
    )
    return segments_df.selectExpr(
        "*", "explode(sequence(0, high - low - 1)) AS offset"
    ).selectExpr(
        *keys,
        "text_id",
        "weight",
        "label",
        "fills",
        "frame",
        "low + offset AS hole",
        "if(fills, concat(left(inside, offset), substring(inside, offset + 2)), inside) AS rest",
        # Deleting any character in a run of repeats gives the same text, so count only the first.
        "fills AND if(offset = 0, before, substring(inside, offset, 1))"
        " <> substring(inside, offset + 1, 1) AS leads",
    )


def _neighbours_by_pattern(patterns_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each text's substitution, insertion and deletion neighbours by shared pattern."""
    # A pattern has at most one text per code point, which bounds the window partition size.
    window = Window.partitionBy(*keys, "frame", "hole", "rest")
    agg_exprs = {}
    for prefix, condition in {
        "filling": "fills",
        "leading": "leads",
        "short": "NOT fills",
    }.items():
        agg_exprs[f"{prefix}_weight"] = expr(f"sum(if({condition}, weight, 0))").over(
            window
        )
        agg_exprs[f"{prefix}_label"] = expr(f"min(if({condition}, label, NULL))").over(
            window
        )
    second_min_label = expr(
        "min(if(fills AND label > filling_label, label, NULL))"
    ).over(window)
    return (
        patterns_df.withColumns(agg_exprs)
        .withColumn("runner_up", second_min_label)
        .selectExpr(
            "text_id",
            "if(fills, filling_weight - weight + if(leads, short_weight, 0), leading_weight) AS n",
            "if(label = filling_label, runner_up, filling_label) AS other_label",
            "if(fills, least(other_label, if(leads, short_label, NULL)), leading_label) AS best",
        )
        .groupBy("text_id")
        .agg(F.sum("n").alias("near_weight"), F.min("best").alias("near_label"))
    )


def _find_candidate_ranges(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the wildcard position ranges [`low`, `high`) where a text may have a neighbour.

    Pattern positions are split into a few segments. Neighbours match on everything outside the
    segment containing the wildcard, which rules out almost all other texts.
    """
    segments_df = (
        texts_df.selectExpr("*", "explode(array(true, false)) AS fills")
        .selectExpr("*", "length(text) + if(fills, 0, 1) AS positions")
        .where("positions > 0")
        .selectExpr(
            "*",
            "int(ceil(positions / greatest(2, ceil(sqrt(positions) / 2)))) AS width",
        )
        .selectExpr("*", "explode(sequence(0, positions - 1, width)) AS low")
        .selectExpr("*", "least(low + width, positions) AS high")
        .selectExpr(
            "text_id",
            "fills",
            "positions",
            "low",
            "high",
            f"xxhash64({', '.join(keys)}, positions, low,"
            " left(text, low), right(text, positions - high)) AS outside",
        )
    )
    candidate_hashes_df = (
        segments_df.groupBy("outside")
        .agg(expr("count(*) > 1 AND any(fills) AS in_question"))
        .where("in_question")
    )
    return segments_df.join(materialize(candidate_hashes_df), "outside", "semi")
