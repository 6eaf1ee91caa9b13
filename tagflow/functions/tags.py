"""Column expressions for tag arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    instr,
    length,
    lit,
    lower,
    sort_array,
    transform,
    translate,
    when,
)

from tagflow.functions.json_text import is_valid_json, parse_valid_json
from tagflow.functions.text import strip_text


def empty_tags() -> Column:
    """Return an empty tag array."""
    return array().cast("array<string>")


def parse_tags(text: Column) -> Column:
    """Parse a JSON array as strings, preserving order, duplicates and nulls; null if invalid."""
    # If the first closing bracket is the last character, there can be no trailing content. This
    # fast path skips the validation parse for nearly every row.
    ends_with_array = instr(text, "]") == length(text)
    return parse_valid_json(
        when(ends_with_array | is_valid_json(text), text), "array<string>"
    )


def is_empty_json_array(text: Column) -> Column:
    """Return whether the text is an empty JSON array, without parsing it."""
    return translate(text, " \t\n\r", "") == "[]"


def normalize_tags(names: Column) -> Column:
    """Normalize tags for the log: drop null and empty names, then strip and lowercase the rest."""
    non_empty = F.filter(names, lambda name: name != "")
    return coalesce(
        transform(non_empty, lambda name: lower(strip_text(name))), empty_tags()
    )


def tag_count(tags: Column | str) -> Column:
    """Return the number of tags, or null for a null array."""
    return array_size(tags).cast("bigint")


def tag_set(tags: Column | str) -> Column:
    """Return the distinct non-null tags sorted by code point; empty for a null array."""
    null_singleton = array(lit(None).cast("string"))
    return sort_array(array_except(coalesce(tags, empty_tags()), null_singleton))


def tags_changed(old: Column | str, new: Column | str) -> Column:
    """Return whether two tag arrays differ, ignoring order but counting duplicates and nulls."""
    return sort_array(coalesce(old, empty_tags())) != sort_array(
        coalesce(new, empty_tags())
    )
