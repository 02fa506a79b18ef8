"""Partition sizing for stages whose memory use far exceeds their shuffle read size."""

import math
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources import folders

# About 100,000 sections in Parquet, or a few hundred megabytes once expanded across the week.
INPUT_BYTES_PER_TASK = 2 << 20


def partition_for_expansion(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the size of the input files.

    Spark sizes tasks by compressed shuffle bytes, which makes them far too large when the rows are
    then exploded, sorted and grouped. DataFrames without input files use the session's number of
    shuffle partitions.
    """
    spark = df.sparkSession
    files = df.inputFiles()
    if not files:
        return df.repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
        )
    n_partitions = _estimate_partition_count(spark, files)
    return df.repartition(
        max(n_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def copartition(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides of a join or cogroup, scaling the partition count with file size.

    Each task holds both sorted sides, and often the result too. Inputs that need at most one
    partition per core are returned unchanged.
    """
    spark = left_df.sparkSession
    n_partitions = _estimate_partition_count(
        spark, {*left_df.inputFiles(), *right_df.inputFiles()}
    )
    if n_partitions <= spark.sparkContext.defaultParallelism:
        return left_df, right_df
    return left_df.repartition(n_partitions, *keys), right_df.repartition(
        n_partitions, *keys
    )


def _estimate_partition_count(spark: SparkSession, uris: Iterable[str]) -> int:
    files = (folders.resolve_hadoop_path(spark, unquote(uri)) for uri in uris)
    n_bytes = sum(
        file_system.getFileStatus(path).getLen() for file_system, path in files
    )
    return math.ceil(n_bytes / INPUT_BYTES_PER_TASK)
