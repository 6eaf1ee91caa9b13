"""Validate and cast rows staged as strings before they are appended to the log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, substring, trim, when

from tagflow.config import MAX_BIO_CHARS
from tagflow.functions.text import parse_integer
from tagflow.functions.times import parse_instant
from tagflow.schemas import ARTISTS_RAW, STAGED_ARTISTS, require_columns


def reject_reason() -> Column:
    """Return the name of a staged row's first invalid column, or null if the row is valid."""
    reason = when(isnull("run_id"), "run_id")
    reason = reason.when(parse_instant(col("run_ts")).isNull(), "run_ts")
    for col_name in ("listeners", "playcount"):
        reason = reason.when(
            isnotnull(col_name) & _parse_count(col_name).isNull(), col_name
        )
    return reason


def conform_rows(staged: DataFrame) -> DataFrame:
    """Cast staged rows to the log schema and add `reject_reason`. Invalid values become null."""
    require_columns(staged.schema, STAGED_ARTISTS, "staged rows")
    return staged.select(STAGED_ARTISTS.names).withColumns(
        {
            "run_ts": parse_instant(col("run_ts")),
            "listeners": _parse_count("listeners"),
            "playcount": _parse_count("playcount"),
            "bio_summary": substring("bio_summary", 1, MAX_BIO_CHARS),
            "reject_reason": reject_reason(),
        }
    )


def filter_accepted_rows(conformed: DataFrame) -> DataFrame:
    """Return the rows that passed validation, projected to the log's columns."""
    return conformed.filter(isnull("reject_reason")).select(ARTISTS_RAW.names)


def _parse_count(col_name: str) -> Column:
    return parse_integer(trim(col_name))
