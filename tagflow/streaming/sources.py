"""Helpers for reading tables as streams."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagflow.schemas import INPUT_TABLES
from tagflow.sources.folders import Folder
from tagflow.sources.run_log import RunLog
from tagflow.sources.scratch import write_scratch
from tagflow.sources.tables import scan_table, table_path

_REPLAY_FILE_BYTES = 8 * 1024 * 1024


def stream_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder and its subfolders.

    A stored log's folder is read with `RunLog.stream` so that its corrections are included.
    """
    if RunLog.lies_in(Folder(spark, path)):
        return RunLog(spark, path).stream(files_per_batch)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Stream an input table in about `num_batches` batches to backfill a streaming job.

    The table is read in place, unless it has too few files to be split into batches.
    """
    df = scan_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        num_files = num_batches * math.ceil(
            Folder(spark, path).size() / (num_batches * _REPLAY_FILE_BYTES)
        )
        path = write_scratch(df.repartition(num_files)).folder.path
    return stream_folder(
        spark, path, INPUT_TABLES[table_name], math.ceil(num_files / num_batches)
    )


def replay_rows(df: DataFrame, num_batches: int = 2) -> DataFrame:
    """Stream a DataFrame as one file per task, in `num_batches` batches if there are enough files."""
    scratch_table = write_scratch(df)
    files_per_batch = math.ceil(len(scratch_table.folder.names()) / num_batches)
    return stream_folder(
        df.sparkSession, scratch_table.folder.path, df.schema, files_per_batch
    )
