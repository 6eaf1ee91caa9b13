"""Helpers for exposing stored tables as views in the Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tagflow.schemas import require_columns


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def file_table_sql(file_format: str, path: str) -> str:
    """Return a SQL table reference that queries files directly.

    Unlike with a catalog table, the file listing is refreshed for every query.
    """
    return f"{file_format}.`{path.replace('`', '``')}`"


def empty_table_sql(schema: StructType) -> str:
    """Return a SQL query with the given schema and no rows."""
    nulls = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return f"SELECT {', '.join(nulls)} WHERE false"


def create_or_replace_view(
    spark: SparkSession,
    name: str,
    query: str,
    schema: StructType,
    properties: Mapping[str, str],
) -> None:
    """Create or redefine a persistent view.

    If an existing view has a different schema, raise SchemaMismatch and leave it unchanged.
    """
    if spark.catalog.tableExists(name):
        require_columns(spark.table(name).schema, schema, name)
        redefine_view(spark, name, query)
    else:
        spark.sql(f"CREATE VIEW {name} AS {query}")
    if properties:
        pairs = ", ".join(
            f"{quoted(key)} = {quoted(value)}" for key, value in properties.items()
        )
        spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ({pairs})")


def redefine_view(spark: SparkSession, name: str, query: str) -> None:
    """Atomically replace a view's query for all sessions."""
    spark.sql(f"ALTER VIEW {name} AS {query}")
