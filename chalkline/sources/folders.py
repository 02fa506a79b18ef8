"""Utilities for Hadoop-compatible file systems: local, HDFS and object stores."""

from contextlib import closing

from pyspark.sql import SparkSession

# Marker file that Spark writes to the output directory once all tasks have committed.
SUCCESS_MARKER = "_SUCCESS"
# Writer options that enable the marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_PARQUET_MAGIC = b"PAR1"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with FileExistsError if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains the success marker of a completed write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_size_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size of a directory in bytes, including subdirectories."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def is_parquet_file(spark: SparkSession, path: str) -> bool:
    """Return whether the file starts and ends with the Parquet magic bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    file_size = fs.getFileStatus(hadoop_path).getLen()
    if file_size < 3 * len(_PARQUET_MAGIC):
        return False
    with closing(fs.open(hadoop_path)) as stream:
        header = stream.readInt()
        stream.seek(file_size - len(_PARQUET_MAGIC))
        return header == stream.readInt() == int.from_bytes(_PARQUET_MAGIC)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    require_absent(spark, target)
    fs, target_path = resolve_hadoop_path(spark, target)
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")
