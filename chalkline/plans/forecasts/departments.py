"""Predict a course's department from its name, for the export that has no department field.

Course names are mostly boilerplate around one discriminative word, so the model is a decision list
(Yarowsky: Decision lists for lexical ambiguity resolution, 1994). Each word maps to the department
that uses it most, and a course is classified by its most reliable word. The list is stored as a
table and applied with a join, so neither the vocabulary nor the departments need to fit in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit, split, upper

from chalkline.functions.text import ascii_lower, parse_int, trim_padding
from chalkline.operators.histograms import value_counts
from chalkline.operators.summaries import label_of_max
from chalkline.sources.exports import DEPT_SCHEDULE, SCHEDULE, ExportLayout

HOLDOUT_MODULUS = 5
# Pseudocount of negative examples added to each word, which down-weights rare words.
RELIABILITY_SMOOTHING = 2

_MODEL_SCHEMA = "word string, dept string, reliability double"


def _classes(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    is_well_formed = (col("n_fields") <= len(layout.fields)) & parse_int(
        "enrolled"
    ).isNotNull()
    return lines.where(is_well_formed & (col("course_num") != ""))


def tokenize_course_names(schedule: DataFrame) -> DataFrame:
    """Tokenize course names in the nine-field export into distinct (`course_num`, `word`) rows.

    Every course also gets an empty token, which matches the model's fallback rule.
    """
    names = _classes(schedule, SCHEDULE).select("course_num", "course_name").distinct()
    tokens = split(concat(lit(" "), ascii_lower("course_name")), r"[^\p{L}\p{M}\p{N}]+")
    return names.select("course_num", explode(tokens).alias("word")).distinct()


def label_courses(tokens: DataFrame, dept_schedule: DataFrame) -> DataFrame:
    """Label each course with `known_dept`, its most frequent department in `dept_schedule`.

    `held_out` flags the holdout set, chosen from the labeled courses by a hash of `course_num`.
    """
    raw_dept_counts = value_counts(
        _classes(dept_schedule, DEPT_SCHEDULE), ["course_num"], "dept"
    )
    labels = (
        raw_dept_counts.groupBy("course_num", upper(trim_padding("dept")).alias("dept"))
        .agg(F.sum("n").alias("n"))
        .where("dept <> ''")
        .groupBy("course_num")
        .agg(label_of_max("dept", "n").alias("known_dept"))
    )
    holdout_condition = (
        f"known_dept IS NOT NULL AND pmod(xxhash64(course_num), {HOLDOUT_MODULUS}) = 0"
    )
    courses = tokens.select("course_num").distinct().join(labels, "course_num", "left")
    return courses.withColumn("held_out", expr(holdout_condition))


def train_departments(tokens: DataFrame, courses: DataFrame, path: str) -> None:
    """Train the decision list on the courses that have a `known_dept` and write it to `path`."""
    labels = courses.where("known_dept IS NOT NULL").selectExpr(
        "course_num", "known_dept AS dept"
    )
    word_dept_counts = value_counts(tokens.join(labels, "course_num"), ["word"], "dept")
    rules = word_dept_counts.groupBy("word").agg(
        label_of_max("dept", "n").alias("dept"),
        (F.max("n") / (F.sum("n") + RELIABILITY_SMOOTHING)).alias("reliability"),
    )
    rules.write.parquet(path)


def predict_departments(tokens: DataFrame, path: str) -> DataFrame:
    """Return each course's `predicted_dept`, or no rows if the model had no training examples."""
    rules = tokens.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path)
    fallback = rules.where("word = ''").first()
    # Every course has the empty token, so apply its rule as a literal to avoid a skewed join.
    fallback_candidates = tokens.where(
        lit(fallback is not None) & (col("word") == "")
    ).withColumns(
        {name: lit(fallback and fallback[name]) for name in ("dept", "reliability")}
    )
    candidates = (
        tokens.where("word <> ''").join(rules, "word").unionByName(fallback_candidates)
    )
    predicted_dept = label_of_max("dept", "reliability").alias("predicted_dept")
    return candidates.groupBy("course_num").agg(predicted_dept)
