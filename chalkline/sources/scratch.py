"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names.

A written table outlives any executor. Unlike a cached or checkpointed one it also has a known
size and separate columns, so Spark broadcasts it only when it really is small and reads only
the columns that the next step needs. Spark can also split a hot key in a join with it, which it
cannot do in a join with an aggregate that is still being computed.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from chalkline.sources import folders

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local sessions. It is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="chalkline-", ignore_cleanup_errors=True)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return root or _local_temp_dir().name


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path and register it for cleanup in the active scope, if any."""
    path = f"{_scratch_root(spark).rstrip('/')}/chalkline-{label}-{uuid.uuid4().hex}"
    scoped_paths = _folders_in_scope.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within this context.

    Results must be written or collected before the context exits.
    """
    scoped_paths: list[str] = []
    token = _folders_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = folders.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet directory (a scratch path by default) and read it back."""
    spark = df.sparkSession
    path = path or scratch_folder(spark, "table")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
