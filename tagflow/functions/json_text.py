"""Strict JSON parsing.

Spark's parser accepts single quotes, NaN and trailing content. Here these indicate a corrupt
payload, so they must be rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    floor,
    from_json,
    get,
    lit,
    schema_of_variant,
    to_json,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_valid_json(text: Column | str, schema: str) -> Column:
    """Parse already validated JSON; fields that do not match the schema become null."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in a `select` so Spark does not re-evaluate it in downstream filters.

    Predicate pushdown inlines projected expressions into filters, but does not inline generators.
    """
    return explode(array(expr))


def is_valid_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value; never null.

    The text is parsed as the first element of an array, with its checksum as the second. The
    checksum is read back at that index only if the value has no trailing content.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), checksum, lit("]"))
    return get(parse_valid_json(wrapped, "array<string>"), 1).eqNullSafe(checksum)


def variant_to_string(variant: Column) -> Column:
    """Extract a string from a variant; return null for any other type.

    The variant is referenced twice, so it is wrapped in an array to be parsed only once.
    """
    strings = F.filter(array(variant), lambda x: schema_of_variant(x) == "STRING")
    return get(strings, 0).cast("string")


def variant_to_long(variant: Column) -> Column:
    """Convert an integer-valued variant to bigint; return null for strings or fractional values."""
    number = to_json(variant).try_cast("decimal(38,18)")
    return when(number == floor(number), number.try_cast("bigint"))
