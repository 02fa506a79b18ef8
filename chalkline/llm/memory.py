"""Limit executor memory use outside the JVM heap, which Spark neither tracks nor spills."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

# These settings do not affect results.
_SMALL_BUFFER_CONFIG = {
    # The JVM and the Python worker each hold several copies of a batch and retain that memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20),
    # Vectored reads retain a native buffer the size of a column chunk in each reader thread.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def use_small_buffers(spark: SparkSession) -> None:
    """Configure the session to use small buffers, without overriding existing settings.

    The settings are not restored, because Spark only reads them when the caller runs an action.
    """
    for name, value in _SMALL_BUFFER_CONFIG.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)


@contextmanager
def task_memory() -> Iterator[None]:
    """Share the system allocator between Arrow and NumPy, and release unused memory on exit.

    Workers outlive their tasks and would otherwise retain the peak memory of both allocators.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()
