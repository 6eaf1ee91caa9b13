"""Memory management for Python workers, which are reused across tasks and share executor memory."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 6_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless a limit is already configured.

    Spark's default is ten times larger, and both the JVM and Python hold multiple copies of a
    batch. The setting is read at execution time, so it must stay set; it does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def then_release(results: Iterator) -> Iterator:
    """Yield a task's results, then release unused memory to the operating system.

    Otherwise the allocators retain freed memory and the worker stays at its peak memory usage.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a bounded batch size, releasing worker memory after each task."""
    limit_batches(rows.sparkSession)
    return rows.mapInArrow(lambda batches: then_release(function(batches)), schema)
