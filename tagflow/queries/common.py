"""Shared helpers and constants for the named queries."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tagflow.operators.cleaning import artists_clean, build_clean_without_text
from tagflow.plans.deploy import Deployment
from tagflow.plans.warehouse import Warehouse
from tagflow.sources.scratch import create_temp_location
from tagflow.sources.tables import scan_table

# The default reference time, fixed so that time-dependent queries are reproducible, and the start
# of the preceding month.
AS_OF = datetime(2025, 7, 1, 6, tzinfo=UTC)
LAST_MONTH = datetime(2025, 6, 1, tzinfo=UTC)

AS_OF_SQL = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"


def strip_sql(expr: str) -> str:
    """Return DuckDB SQL that strips leading and trailing Unicode whitespace from `expr`."""
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw log of artist observations."""
    return scan_table(spark, data_dir, "artists_raw")


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the log."""
    return artists_clean(read_log(spark, data_dir))


def read_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table for queries that need no biography or provenance columns."""
    return build_clean_without_text(read_log(spark, data_dir))


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a temporary warehouse in the shared directory and load the given input tables."""
    warehouse = Warehouse(spark, create_temp_location(spark, "warehouse"))
    warehouse.load(data_dir, *table_names)
    return warehouse


def create_temp_deployment(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Deployment:
    """Wrap a warehouse from `create_temp_warehouse` in a `Deployment` with a unique prefix."""
    return Deployment(
        create_temp_warehouse(spark, data_dir, *table_names),
        prefix=f"trial_{uuid4().hex}_",
    )
