"""SparkSession builder with default settings tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affects query results.
SPARK_DEFAULTS = {
    # Split skewed join partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid falling back to sort-based aggregation for per-semester or per-campus sketches.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streams have no watermark, so state never expires and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs and micro-batches reuse more compiled stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the spark-submit setting."""
    settings = {**SPARK_DEFAULTS, **(overrides or {})}
    builder = SparkSession.builder.appName("chalkline").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()
