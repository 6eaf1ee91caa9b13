"""Incrementally update the stored biography embeddings with as few encoder calls as possible.

Vectors from different encoders are not comparable, so the table stores its encoder's fingerprint.
This metadata is committed atomically with the vectors, and every write here checks it first.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, desc, isnull, struct, when

from tagflow.functions.text import has_text
from tagflow.operators.skew import prefilter, top_per_group
from tagflow.operators.vectors.embedding import (
    Encoder,
    hashed_words,
    missing_bios,
    outdated_bios,
    build_embedding_rows,
)
from tagflow.operators.vectors.fingerprint import Fingerprint
from tagflow.operators.vectors.provenance import (
    DIFFERENT,
    NO_TEXT,
    REPRODUCED,
    vector_provenance,
)
from tagflow.sources.scratch import write_scratch
from tagflow.sources.stored import AppendLog, KeyedTable, new_batch_name
from tagflow.sources.tables import empty_table


class EncoderMismatch(ValueError):
    """Raised when an encoder differs from the one that produced the vector table."""


class EncoderRecord(NamedTuple):
    """A table's encoder metadata. `made_all` is False if it was pre-populated without metadata."""

    fingerprint: Fingerprint
    made_all: bool

    def as_properties(self) -> dict:
        return {"encoder": asdict(self.fingerprint), "made_all": self.made_all}


def stored_encoder(table: KeyedTable) -> EncoderRecord | None:
    """Return a table's encoder metadata, or None before its first bootstrap, merge or migration."""
    props = table.properties()
    return (
        EncoderRecord(Fingerprint(**props["encoder"]), props["made_all"])
        if props
        else None
    )


def require_encoder(table: KeyedTable, encoder: Encoder) -> EncoderRecord:
    """Return the encoder metadata to write. Raises EncoderMismatch if the table's encoder differs."""
    fingerprint = Fingerprint.of(table.spark, encoder)
    stored = stored_encoder(table)
    if stored and not stored.fingerprint.matches(fingerprint):
        raise EncoderMismatch(
            f"the vectors in {table.folder.path} come from {stored.fingerprint.name}, "
            f"and this {fingerprint.name} gives others; migrate the table to change its encoder"
        )
    return stored or EncoderRecord(
        fingerprint, table.read().select("artist_name").isEmpty()
    )


def adopt_encoder(
    table: KeyedTable, log: DataFrame, encoder: Encoder
) -> dict[str, int]:
    """Verify and record the encoder of a pre-populated table, and return row counts per verdict.

    Every stored biography is re-embedded. If any vector differs, or the table has vectors but none
    can be verified, raises EncoderMismatch without making changes. Otherwise, later writes with
    other encoders are rejected. No vectors are written.
    """
    metadata = require_encoder(table, encoder)
    provenance = vector_provenance(table.read(), log, encoder)
    counts = dict(provenance.groupBy("verdict").count().collect())
    if DIFFERENT in counts or (NO_TEXT in counts and REPRODUCED not in counts):
        raise EncoderMismatch(
            f"{metadata.fingerprint.name} does not reproduce the vectors in {table.folder.path}: "
            f"{counts}; migrate the table to give it one encoder"
        )
    verified = metadata._replace(made_all=metadata.made_all or NO_TEXT not in counts)
    table.merge(
        empty_table(table.spark, table.schema), properties=verified.as_properties()
    )
    return counts


def bootstrap_embeddings(
    table: KeyedTable,
    clean: DataFrame,
    clock: datetime,
    encoder: Encoder = hashed_words,
    batch: str | None = None,
) -> int:
    """Embed artists missing from the table, creating it if needed, and return the number added.

    Raises EncoderMismatch if `encoder` differs from the table's, even with nothing to embed.
    """
    return _embed_and_merge(
        table, missing_bios(clean, table.read()), clock, encoder, batch
    )


def merge_embeddings(
    table: KeyedTable,
    clean: DataFrame,
    clock: datetime,
    encoder: Encoder = hashed_words,
    batch: str | None = None,
) -> int:
    """Embed and upsert new and changed biographies, and return their count. Never deletes rows.

    Raises EncoderMismatch if `encoder` differs from the table's, even with nothing to embed.
    """
    return _embed_and_merge(
        table, outdated_bios(clean, table.read()), clock, encoder, batch
    )


def merge_changed_artists(
    table: KeyedTable,
    changed: DataFrame,
    clock: datetime,
    encoder: Encoder = hashed_words,
    look_up: Callable[[DataFrame], DataFrame] | None = None,
) -> int:
    """Like `merge_embeddings` for a subset of clean rows, without shuffling other artists' hashes.

    If `look_up` is provided to fetch stored hashes by name, the other hashes are not read at all.
    """
    bios = changed.filter(has_text("bio_summary")).select(
        "artist_name", "bio_summary", "run_id"
    )
    staged = write_scratch(bios)
    names = staged.rows.select("artist_name")
    if not staged.count:
        existing = empty_table(table.spark, table.schema)
    elif look_up:
        existing = look_up(names)
    else:
        existing = prefilter(table.read(), col("artist_name"), names, staged.count)
    count = _embed_and_merge(
        table, outdated_bios(staged.rows, existing), clock, encoder, batch=None
    )
    staged.discard()
    return count


def _embed_and_merge(
    table: KeyedTable,
    bios: DataFrame,
    clock: datetime,
    encoder: Encoder,
    batch: str | None,
) -> int:
    metadata = require_encoder(table, encoder)
    return table.merge(
        build_embedding_rows(bios, clock, encoder),
        batch,
        properties=metadata.as_properties(),
    )


def quarantine_vectors(
    quarantine: AppendLog, table: KeyedTable, vectors: DataFrame
) -> int:
    """Quarantine vectors before their removal, skipping any quarantined by an earlier attempt."""
    dedup_key = struct("artist_name", "bio_hash", "embedded_at", "source_run_id").alias(
        "identity"
    )
    existing_keys = restorable_vectors(quarantine, table).select(dedup_key)
    new_rows = vectors.select("*", dedup_key).join(
        existing_keys, "identity", "left_anti"
    )
    return quarantine.append(new_rows, _encoder_prefix(table) + new_batch_name())


def restorable_vectors(quarantine: AppendLog, table: KeyedTable) -> DataFrame:
    """Return the rows that were quarantined under the table's current encoder."""
    prefix = _encoder_prefix(table)
    return quarantine.read_batches(
        [n for n in quarantine.batches() if n.startswith(prefix)]
    )


def restore_vectors(table: KeyedTable, vectors: DataFrame) -> int:
    """Restore the latest vector for each artist missing from the table, and return the count.

    `vectors` should be a subset of `restorable_vectors`.
    """
    missing = vectors.join(table.read(), "artist_name", "left_anti")
    newest_first = [desc("embedded_at"), "bio_hash", "source_run_id"]
    return table.merge(top_per_group(missing, ["artist_name"], newest_first, 1))


def _encoder_prefix(table: KeyedTable) -> str:
    """Return a batch name prefix for the table's encoder, or a fixed one if provenance is unknown."""
    metadata = stored_encoder(table)
    fingerprint = (
        asdict(metadata.fingerprint) if metadata and metadata.made_all else None
    )
    return hashlib.sha256(json.dumps(fingerprint).encode()).hexdigest()[:16] + "-"


def merge_actions(table: KeyedTable, batch: str) -> DataFrame:
    """Describe the vector table after a merge, with each row's `action` and vector `dims`."""

    def select_metadata(df: DataFrame, alias: str) -> DataFrame:
        dims = array_size("bio_embedding").alias("dims")
        row = struct("bio_hash", "embedded_at", "source_run_id", dims)
        return df.select("artist_name", row.alias(alias))

    old = select_metadata(table.read(before=batch), "old")
    new = select_metadata(table.changes(batch), "new")
    action = (
        when(isnull("new"), "kept").when(isnull("old"), "inserted").otherwise("updated")
    )
    merged = old.join(new, "artist_name", "full").withColumn(
        "row", coalesce("new", "old")
    )
    return merged.select("artist_name", action.alias("action"), "row.*")
