"""Read the input tables with their declared schemas."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructField, StructType

from tagflow.functions.times import instant
from tagflow.schemas import INPUT_TABLES, require_columns
from tagflow.sources.folders import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def scan_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read the columns declared in `schema` from Parquet data.

    Spark would fill a missing column with nulls, so the stored schema is validated first.
    """
    require_columns(spark.read.parquet(paths[0]).schema, schema, paths[0])
    return spark.read.schema(schema).parquet(*paths).select(schema.names)


def scan_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input table by name.

    With `missing_ok`, return an empty DataFrame if the table has not been written yet. All other
    errors are raised.
    """
    schema = INPUT_TABLES[name]
    path = table_path(data_dir, name)
    if missing_ok and not Folder(spark, path).holds_data():
        return empty_table(spark, schema)
    return scan_parquet(spark, schema, path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.range(1).select(*(_literal(None, field) for field in schema)).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. parameters or check results) without a Python worker."""
    if not rows:
        return empty_table(spark, schema)
    structs = [struct(*map(_literal, row, schema)) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def _literal(value: object, field: StructField) -> Column:
    literal = instant(value) if isinstance(value, datetime) else lit(value)
    return literal.cast(field.dataType).alias(field.name)
