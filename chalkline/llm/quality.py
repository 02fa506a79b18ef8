"""Filter out documents that are too short, too repetitive, or outliers within their language.

Outliers are detected by perplexity under a per-language Kneser-Ney model, trained on the corpus or
on trusted texts. Keyword lists and symbol noise score far higher than prose, and filler far lower.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by, struct, xxhash64

from chalkline.llm.arrays import (
    GOLDEN_GAMMA,
    row_sums,
    offsets_to_row_indices,
    dilate_mask,
    window_hashes,
)
from chalkline.llm.corpus import (
    DOC_KEY_COLUMNS,
    Columns,
    with_doc_keys,
    restore_columns,
)
from chalkline.llm.jaccard_join import jaccard_groups
from chalkline.llm.kneser_ney import (
    score_other_texts,
    score_own_texts,
    train_kneser_ney,
)
from chalkline.llm.lookups import broadcast_if_small
from chalkline.llm.staging import stage_dataframe, stage_and_clean_up
from chalkline.llm.words import Words, is_alphanumeric

# Characters counted as symbols, and the window size in words for detecting repetition.
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_ROW_KEYS = [*DOC_KEY_COLUMNS, "language"]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    A document needs at least `min_words` words, with at most `max_repeat_percent` in repeated
    spans. Its per-word log perplexity, under a byte n-gram model of the given `order`, must fall
    within its language's band of `lower_ratio` to `upper_ratio` times the median. For diverse
    corpora the band widens to `spread` interquartile ranges beyond the quartiles, but no further
    from the median than `max_widening` times the median. The smaller median-to-quartile distance
    is used on both sides, so a cluster of similar texts on one side does not widen the band.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    order: int = 5
    lower_ratio: float = 0.33
    upper_ratio: float = 1.25
    spread: float = 3.0
    max_widening: float = 0.5


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, quality metrics, pass/fail flags, perplexity and its band for every row.

    - `n_words`, `word_chars` and `n_symbols` count words, their code points, and `SYMBOLS`.
    - `n_dup_lines` counts non-blank lines that duplicate an earlier line in the same text.
    - `n_repeat_words` counts words in windows of `REPEAT_WORDS` words that repeat within the text.
    - `log_perplexity` is in base 10, and its accepted band is `band_lower` to `band_upper`.
    - `base_failed` flags short or repetitive texts; `kept` flags the others if within their band.

    The model is trained on `trusted` if provided, and on `docs` otherwise. Each duplicate group is
    counted once per language, so duplicating a text does not increase its probability.

    Null texts are treated as empty and fail. A null or missing `lang` is treated as a separate
    language, and a language's only text is always within its band. Bands are computed from texts
    that pass the base rules, using one per group of exact and near duplicates (`jaccard_groups`).
    Ids may be null or duplicated, and other columns are ignored.
    """
    results = _evaluate_rules(docs, rules, trusted)
    perplexity_columns = ["log_perplexity", "band_lower", "band_upper"]
    return results.select(
        "doc_id", *_METRIC_COLUMNS, "base_failed", "kept", *perplexity_columns
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their original columns."""
    rejected = stage_dataframe(
        _evaluate_rules(docs, rules, trusted)
        .where("NOT kept")
        .select(_ROW_KEYS)
        .distinct()
    )
    return restore_columns(
        _with_language(docs).join(broadcast_if_small(rejected), _ROW_KEYS, "anti"), docs
    )


def _with_language(docs: DataFrame) -> DataFrame:
    lang = col("rest.lang") if "lang" in docs.columns else lit(None)
    return with_doc_keys(docs).withColumn("language", xxhash64(lang.cast("string")))


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, trusted: DataFrame | None
) -> DataFrame:
    training_docs, score_texts = (
        (docs, score_own_texts) if trusted is None else (trusted, score_other_texts)
    )

    def run_passes() -> DataFrame:
        duplicate_groups = _find_duplicate_groups(docs)
        texts = _training_texts(
            training_docs,
            duplicate_groups if trusted is None else _find_duplicate_groups(trusted),
        )
        model = train_kneser_ney(texts, rules.order, is_copy=col("is_copy"))
        keyed_docs = _with_language(docs).select(*_ROW_KEYS, "rest.doc_id", "text")
        metrics_schema = ", ".join(
            f"{name} long" for name in [*_METRIC_COLUMNS, "n_predicted"]
        )
        scored = score_texts(
            model, keyed_docs, _compute_metrics, metrics_schema, [*_ROW_KEYS, "doc_id"]
        )
        scored = scored.withColumn(
            "log_perplexity", expr("-log10_probability / n_predicted")
        )
        repetitive_expr = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
        base_failed = expr(f"n_words < {rules.min_words} OR {repetitive_expr}")
        scored = stage_dataframe(scored.withColumn("base_failed", base_failed))
        with_bands = scored.join(
            stage_dataframe(_compute_perplexity_bands(scored, duplicate_groups, rules)),
            "language",
            "left",
        )
        in_band = col("log_perplexity").between(col("band_lower"), col("band_upper"))
        return with_bands.withColumn("kept", ~col("base_failed") & in_band)

    return stage_and_clean_up(docs.sparkSession, run_passes)


def _find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return the `group` of each `variant` that has an exact or near duplicate."""
    groups = jaccard_groups(with_doc_keys(docs).selectExpr("variant AS doc_id", "text"))
    variants = groups.selectExpr("doc_id AS variant", "component_id AS group")
    variants = stage_dataframe(variants.groupBy("variant", "group").count())
    duplicate_group_ids = stage_dataframe(
        variants.where("count > 1 OR variant <> group").select("group").distinct()
    )
    return stage_dataframe(
        variants.drop("count").join(
            broadcast_if_small(duplicate_group_ids), "group", "semi"
        )
    )


def _training_texts(docs: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Return `language`, `text` and `is_copy`, which is false for one row per group and language.

    Only canonical texts whose id is also duplicated need a shuffle, as their rows share one key.
    """
    keyed_docs = _with_language(docs).select(*_ROW_KEYS, "text")
    members = keyed_docs.select(_ROW_KEYS).join(
        broadcast_if_small(duplicate_groups), "variant"
    )
    members = stage_dataframe(members.groupBy(*_ROW_KEYS, "group").count())
    member_key = struct("variant", "doc")
    canonical_keys = stage_dataframe(
        members.groupBy("language", "group").agg(F.min(member_key).alias("leader"))
    )
    with_canonical = members.join(
        broadcast_if_small(canonical_keys), ["language", "group"]
    )
    duplicate_flags = with_canonical.withColumn(
        "is_copy", member_key != col("leader")
    ).where("is_copy OR count > 1")
    duplicate_flags = stage_dataframe(duplicate_flags.select(*_ROW_KEYS, "is_copy"))
    flagged = keyed_docs.join(broadcast_if_small(duplicate_flags), _ROW_KEYS, "left")
    texts = flagged.where("is_copy IS NOT false")
    if not duplicate_flags.where("NOT is_copy").isEmpty():
        texts = texts.union(flagged.where("NOT is_copy").distinct())
    return texts.selectExpr("language", "text", "is_copy IS true AS is_copy")


def _compute_perplexity_bands(
    scored: DataFrame, duplicate_groups: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each language's band from a histogram, to avoid sending all its rows to one task."""
    perplexity_bin = F.round("log_perplexity", 2).alias("level")
    binned = (
        scored.where("NOT base_failed")
        .select("language", "variant", perplexity_bin)
        .distinct()
    )
    groups = (
        binned.join(duplicate_groups, "variant", "left")
        .groupBy("language", coalesce("group", "variant"))
        .agg(min_by("level", "variant").alias("level"))
    )
    histogram = groups.groupBy("language", "level").count()
    quartiles = expr("percentile(level, array(0.25, 0.5, 0.75), count) AS q")
    quartile_distance_expr = "least(q[1] - q[0], q[2] - q[1])"
    half_width_expr = f"least({1 + 2 * rules.spread} * {quartile_distance_expr}, {rules.max_widening} * q[1])"
    return (
        histogram.groupBy("language")
        .agg(quartiles)
        .selectExpr(
            "language",
            f"least({rules.lower_ratio} * q[1], q[1] - {half_width_expr}) AS band_lower",
            f"greatest({rules.upper_ratio} * q[1], q[1] + {half_width_expr}) AS band_upper",
        )
    )


def _compute_metrics(block: pa.RecordBatch) -> Columns:
    texts = block["text"]
    words = Words(texts)
    n_whitespace = np.diff(words.text_bounds) - row_sums(
        words.ends - words.starts, words.bounds
    )
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_whitespace,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_bounds)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        # Normalize perplexity by alphanumeric runs only, so separators cannot dilute it.
        "n_predicted": Words(texts, is_alphanumeric).counts + 1,
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    line_codes = pc.dictionary_encode(lines.values).indices.to_numpy()
    keys = np.sort(
        (offsets_to_row_indices(lines.offsets.to_numpy()) << 32 | line_codes)[has_word]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.starts_window(REPEAT_WORDS))
    window_keys = (
        window_hashes(words.hashes(), REPEAT_WORDS)
        + words.rows.view(np.uint64) * GOLDEN_GAMMA
    )
    _, inverse, counts = np.unique(
        window_keys[starts], return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(window_keys), bool)
    is_repeated[starts] = counts[inverse] > 1
    return row_sums(dilate_mask(is_repeated, REPEAT_WORDS), words.bounds)
