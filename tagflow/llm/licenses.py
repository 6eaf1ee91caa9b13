"""License detection by hashing canonicalized text, using only built-in Spark expressions."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from tagflow.llm.batches import to_valid_utf8
from tagflow.llm.license_texts import (
    OPENING_WORDS,
    WHOLE_TEXT_DIGESTS,
    list_license_variants,
)
from tagflow.operators.skew import auto_salted_join
from tagflow.sources.scratch import write_scratch

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Maps spelling variants to their canonical form. Variants are replaced even inside longer words.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}

_INLINE_SEPARATOR = r"[^\p{L}\p{N}©(\n]*+"
_ANY_SEPARATOR = r"[^\p{L}\p{N}]++"

# A copyright statement starts a line, after any comment markers, and has a symbol, year,
# placeholder or holder name. After "Copyright", these words indicate line-wrapped license text
# rather than a holder name.
_NON_HOLDER_WORDS = "Act|And|Holder|Law|Licen[cs]e|Notice|Owner|Statement|Treaty"
_COPYRIGHT_START = (
    r"(?:(?i:copyright[ \t:]*+(?:©|\(c\)|\d{4}|[<\[{])|©|\(c\) *+\d{4})"
    rf"|Copyright[ \t:]++(?:by |the )?(?!(?:{_NON_HOLDER_WORDS})s?\b)\p{{Lu}})"
)
# The statement stops at the end of the line or sentence, or where a license text begins.
_COPYRIGHT_END = (
    r"(?<!\b\p{Lu})(?<!\b[DM]r)\.[ \t]++(?!Inc|Ltd|KG|Copyright)(?=\p{Lu})|(?=\n|\z)"
    rf"|(?=(?i:{'|'.join(OPENING_WORDS)}))"
)
_RIGHTS_RESERVED = rf"{_INLINE_SEPARATOR}(?:\n{_INLINE_SEPARATOR})?(?i:all{_ANY_SEPARATOR}rights{_ANY_SEPARATOR}reserved)"
_COPYRIGHT_STATEMENT = rf"\n{_INLINE_SEPARATOR}{_COPYRIGHT_START}[^\n]*?(?:{_COPYRIGHT_END})(?:{_RIGHTS_RESERVED})?"
_LIST_NUMBER = rf"\n{_INLINE_SEPARATOR}\(?(?:\d{{1,2}}|[a-h]|i{{1,3}})[.)][ \t]"
_PUNCTUATION = r"[^\p{L}\p{N}\n ]++"


def canonical_lines(text: Column) -> Column:
    """Return the non-empty lines, lowercased, with punctuation removed and spelling normalized.

    List numbers and copyright statements, including a trailing "all rights reserved", are removed.
    Any other text on the same line as a copyright statement is preserved.
    """
    normalized = lower(
        regexp_replace(concat(lit("\n"), text), _COPYRIGHT_STATEMENT, "\n")
    )
    normalized = regexp_replace(
        replace(normalized, lit("&"), lit(" and ")), _LIST_NUMBER, "\n"
    )
    normalized = regexp_replace(
        regexp_replace(normalized, _PUNCTUATION, " "), "  +", " "
    )
    normalized = _normalize_spelling(normalized, EQUIVALENT_SPELLINGS)
    return array_remove(transform(split(normalized, "\n"), lambda line: trim(line)), "")


def canonical_digest(lines: Column) -> Column:
    """Return the SHA-256 digest of canonical lines, independent of line wrapping."""
    multiword_spellings = {
        variant: canonical
        for variant, canonical in EQUIVALENT_SPELLINGS.items()
        if " " in variant
    }
    return sha2(_normalize_spelling(array_join(lines, " "), multiword_spellings), 256)


def _normalize_spelling(text: Column, spellings: dict[str, str]) -> Column:
    for variant, canonical in spellings.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue. Each row has a `license` and its `text` or canonical `digest`."""
    rows = [{"license": name, "text": text} for name, text in list_license_variants()]
    rows += [{"license": name, "digest": digest} for name, digest in WHOLE_TEXT_DIGESTS]
    schema = pa.schema(dict.fromkeys(("license", "text", "digest"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, canonical `digest` and matching licenses from the catalogue.

    `license` is the license that matches the full text, or null; a single changed word prevents a
    match. `notices` is a sorted list of the licenses that match a full line. If several licenses
    have the same canonical text, the first by name is used. A custom `catalogue` must follow the
    schema of `standard_licenses`, except that `digest` is optional.

    Null text is treated as empty and never matches. The output is deduplicated by id, including
    null, and digest. Other columns are not read, and empty input produces no rows.
    """
    catalogue = standard_licenses(docs.sparkSession) if catalogue is None else catalogue
    precomputed_digest = col("digest") if "digest" in catalogue.columns else lit(None)
    variants = catalogue.withColumn("lines", canonical_lines(to_valid_utf8("text")))
    lookup_table = write_scratch(
        variants.filter(precomputed_digest.isNotNull() | (size("lines") > 0))
        .groupBy(
            coalesce(precomputed_digest, canonical_digest(col("lines"))).alias("probe")
        )
        .agg(F.min("license").alias("found")),
        size=F.sum(octet_length(concat("probe", "found"))),
    )
    can_broadcast = (lookup_table.measured["size"] or 0) <= MAX_BROADCAST_BYTES

    # Explode single-element arrays so Spark does not recompute the document digest for every line.
    lines = explode(array(canonical_lines(to_valid_utf8(text_column))))
    digest = explode(array(canonical_digest(col("lines"))))
    join_keys = array_prepend(
        transform("lines", lambda line: sha2(line, 256)), col("digest")
    )
    is_full_text = col("line") == 0
    doc_hashes = (
        docs.select(col(id_column).alias("id"), lines.alias("lines"))
        .select("id", "lines", digest.alias("digest"))
        .select("id", "digest", posexplode(join_keys).alias("line", "probe"))
    )
    if can_broadcast:
        joined = doc_hashes.join(broadcast(lookup_table.rows), "probe", "left")
    else:
        joined = auto_salted_join(
            doc_hashes, lookup_table.rows, ["probe"], spread_by="id", how="left"
        )
    return (
        joined.filter(is_full_text | isnotnull("found"))
        .groupBy(col("id").alias(id_column), "digest")
        .agg(
            F.max(when(is_full_text, col("found"))).alias("license"),
            sort_array(collect_set(when(~is_full_text, col("found")))).alias("notices"),
        )
    )
