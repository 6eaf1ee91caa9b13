"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result truncates its lineage, protects it from executor loss and gives Spark
accurate size statistics, so later joins broadcast it only if it really is small.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagflow.sources.folders import Folder, ManagedFolder

# Keep row groups small so that one task's output can be split across several read tasks.
_ROW_GROUP_BYTES = 8 * 1024 * 1024
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the `spark.checkpoint.dir` folder. Only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = ManagedFolder(
            Folder(spark, Path(tempfile.gettempdir()).as_uri()), "tagflow"
        )
        temp_folder.remove_at_exit()
        context.setCheckpointDir(temp_folder.path)
        path = context.getCheckpointDir()
    return Folder(spark, path)


def create_temp_location(spark: SparkSession, purpose: str) -> str:
    """Create a path for a job with no configured location. It is deleted on application exit."""
    return create_scratch_folder(spark, purpose).path


def create_scratch_folder(
    spark: SparkSession, purpose: str = "scratch"
) -> ManagedFolder:
    """Create an empty subfolder of the checkpoint folder that is deleted on application exit."""
    folder = ManagedFolder(get_checkpoint_folder(spark), f"tagflow-{purpose}")
    folder.remove_at_exit()
    return folder


@dataclass(frozen=True)
class ScratchTable:
    """A materialized intermediate table and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    measured: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the files early to free space; `rows` cannot be read afterwards."""
        self.folder.remove()


def write_scratch(rows: DataFrame, **aggregates: Column) -> ScratchTable:
    """Materialize rows until the application exits, computing `aggregates` in the same pass."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark)
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    observed = rows.observe(observation, F.count("*").alias("_rows"), *metric_exprs)
    writer = observed.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(folder.path, mode="append")
    metrics = dict(observation.get)
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    return ScratchTable(materialized, metrics.pop("_rows"), metrics, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the checkpoint folder and read them back, so they are computed only once."""
    return write_scratch(rows).rows


def read_scratch_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read tables with the same schema in one scan, so the query plan does not grow per table."""
    first = tables[0].rows
    return first.sparkSession.read.schema(first.schema).parquet(
        *(t.folder.path for t in tables)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write instead of waiting for garbage collection.

    Peak disk usage for a chain of intermediate tables is then that of its largest step rather
    than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
