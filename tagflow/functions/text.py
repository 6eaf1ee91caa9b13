"""Column expressions for cleaning names, counts and biographies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    concat,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    split,
    substring,
    substring_index,
    trim,
    when,
)

from tagflow.config import MAX_BIO_CHARS

# All Unicode whitespace characters; the highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The source API appends a backlink to every biography.
LINK_START = "<a href"

# Scripts written without spaces between words, and English suffixes removed by search stemming.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー\p{IsThai}\p{IsLao}\p{IsKhmer}]"
)
_SUFFIX_PATTERN = r"(?<=[a-z]{3})(?:ings?|ies|ied|es|ed|e|(?<![aeiou])y|(?<![su])s)(?![\p{L}\p{M}\p{N}])"


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def has_text(text: Column | str) -> Column:
    """Return whether the text has a non-space character; never null. Tabs count as text."""
    return isnotnull(text) & (trim(text) != "")


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; return null for anything else."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def to_count(text: Column | str) -> Column:
    """Parse a count from the source API, defaulting to 0 if it is missing or malformed."""
    return coalesce(parse_integer(strip_text(text)), lit(0))


def clean_bio(text: Column, max_chars: int = MAX_BIO_CHARS) -> Column:
    """Remove a biography's trailing link, strip whitespace and truncate to `max_chars`."""
    before_link = substring_index(coalesce(text, lit("")), LINK_START, 1)
    return substring(strip_text(before_link), 1, max_chars)


def bio_hash(text: Column | str) -> Column:
    """Return the hex SHA-256 of the stored text, used to detect biography changes."""
    return sha2(text, 256)


def words(text: Column | str) -> Column:
    """Split text in any script into lowercase words, preserving order and duplicates."""
    return array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def extract_search_terms(text: Column | str) -> Column:
    """Extract search terms from the text, preserving duplicates.

    Terms are stemmed words plus, for scripts written without spaces, all character bigrams and
    individual Han ideographs.
    """
    stems = regexp_replace(
        regexp_replace(lower(text), f"{_UNSPACED_SCRIPT_PATTERN}+", " "),
        _SUFFIX_PATTERN,
        "",
    )
    bigrams = regexp_extract_all(text, lit(f"(?=({_UNSPACED_SCRIPT_PATTERN}{{2}}))"))
    return concat(words(stems), bigrams, regexp_extract_all(text, lit(r"(\p{IsHan})")))
