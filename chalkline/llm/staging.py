"""Stage intermediate tables for multi-pass jobs and free their disk space early."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.scratch import materialize, scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_dataframe(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and read it back.

    Failure recovery then starts from the staged table, so Spark is configured to delete upstream
    shuffle files immediately instead of waiting for garbage collection.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def stage_and_clean_up(
    spark: SparkSession, run_passes: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `run_passes`, then delete the intermediate tables it staged."""
    path = scratch_folder(spark, "outcome")
    with scratch_scope(spark):
        return stage_dataframe(run_passes(), path)
