"""Exact substring deduplication: remove every long substring that is repeated in a corpus.

Texts are split into overlapping fragments and partitioned by anchor, so equal substrings land in
the same shard. Identical fragments are counted and shuffled only once. Each shard builds a suffix
array by external induced sorting; adjacent suffixes with a long enough common prefix are repeats.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from tagflow.llm.batches import (
    with_arrow_columns,
    to_binary,
    flatten_bytes,
    slice_batches,
    map_batches,
    lengths_to_offsets,
    row_key,
    temp_column_name,
)
from tagflow.llm.bypass import split_by_keys
from tagflow.llm.fragments import cut_fragments
from tagflow.llm.induced_sort import Workspace, sort_suffixes
from tagflow.operators.skew import salted_join
from tagflow.sources.scratch import ScratchTable, releasing_shuffles, write_scratch

# Shard encoding: 0 terminates the text, 1 terminates a fragment, and byte values are offset by 2.
_SEPARATOR, _FIRST_BYTE = 1, 2
_RANGES_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning the suffix sort across tasks. They do not affect results.

    Shards hold about `shard_bytes`; once `max_shards` is reached, they can outgrow memory. An
    anchor with more than `fragments_per_anchor` distinct fragments is split using wider anchors.
    """

    shard_bytes: int = 6 * 1024 * 1024
    max_shards: int = 100_000
    fragments_per_anchor: int = 512
    space: Workspace = Workspace()


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Add each document's removed byte ranges as `spans` and its remaining bytes as `kept`.

    A byte is removed if it is part of a substring of `min_bytes` that also occurs at another
    position, in the same document or a different one. All occurrences are removed, including
    overlapping ones, and matches never cross document boundaries. With `whole_characters`, spans
    are widened so that `kept` is valid UTF-8.

    Returns one row per input row, so empty input gives empty output. Texts that are null, empty or
    shorter than `min_bytes` have no spans, and `kept` is empty for a null text. IDs may be null or
    duplicated; duplicate rows count as repeats. Existing `spans` and `kept` columns are replaced.
    Identical fragments are detected by a 128-bit hash.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("key"), to_binary(text_column).alias("bytes"))
    anchor_widths = sorted({ceil(min_bytes / 6), ceil(min_bytes * 0.92), min_bytes})
    with releasing_shuffles(docs.sparkSession):
        repeats = _find_repeated_ranges(texts, min_bytes, anchor_widths, sharding)

    candidates, bypassed = split_by_keys(
        docs, id_column, repeats.rows.select("key.id"), repeats.count
    )
    key_column = temp_column_name()
    ranges_column = temp_column_name()
    joined = candidates.join(
        repeats.rows.toDF(key_column, ranges_column), key == col(key_column), "left"
    )
    deduplicated = with_arrow_columns(
        joined,
        [to_binary(text_column), col(ranges_column)],
        partial(_remove_spans, whole_characters=whole_characters),
        f"spans {_RANGES_TYPE}, kept binary",
    )
    unchanged = bypassed.withColumns(
        {"spans": array().cast(_RANGES_TYPE), "kept": to_binary(text_column)}
    )
    return deduplicated.drop(key_column, ranges_column).unionByName(unchanged)


def strip_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove repeated substrings from the text at character boundaries, preserving all columns.

    Rows reduced to only whitespace are dropped. Rows without repeats are returned unchanged.
    """
    other_columns = struct("*").dropFields(f"`{text_column}`")
    packed = docs.select(other_columns, id_column, text_column).toDF(
        "row", "doc_id", "text"
    )
    deduplicated = remove_repeats(packed, min_bytes, whole_characters=True)
    is_unchanged = F.size("spans") == 0
    remaining_text = col("kept").cast("string")
    text = when(is_unchanged, col("text")).otherwise(remaining_text)
    columns = [
        text if name == text_column else col("row")[name] for name in docs.columns
    ]
    return (
        deduplicated.filter(is_unchanged | remaining_text.rlike(r"\S"))
        .select(*columns)
        .toDF(*docs.columns)
    )


def _find_repeated_ranges(
    texts: DataFrame, width: int, anchor_widths: Sequence[int], sharding: ShardingConfig
) -> ScratchTable:
    """Return each `key` whose `bytes` contain repeated windows, with `ranges` covering them all."""
    fragments = _find_candidate_fragments(texts, width, anchor_widths[0])
    distinct_fragments = write_scratch(
        fragments.rows.groupBy("anchor", "digest", "length").agg(
            count("*").alias("copies"), F.min(struct("key", "start")).alias("first")
        )
    )
    unresolved = _get_unresolved_fragments(
        distinct_fragments.rows, texts, sharding.fragments_per_anchor
    )
    matched = _match_fragments(unresolved, width, anchor_widths[1:], sharding)

    full_range = array(struct(lit(0).alias("start"), col("length").alias("end")))
    fragment_ranges = when(col("copies") > 1, full_range).otherwise(col("ranges"))
    repeated = write_scratch(
        distinct_fragments.rows.join(matched, "digest", "left")
        .select("digest", "copies", fragment_ranges.alias("ranges"))
        .filter(isnotnull("ranges"))
    )
    occurrences = salted_join(
        fragments.rows, repeated.rows, ["digest"], weight="copies", spread_by="key"
    ).select("key", col("start").alias("origin"), inline("ranges"))
    absolute_range = struct(
        *((col("origin") + col(bound)).alias(bound) for bound in ("start", "end"))
    )
    result = write_scratch(
        occurrences.groupBy("key").agg(collect_set(absolute_range).alias("ranges"))
    )
    for table in (fragments, distinct_fragments, unresolved, repeated):
        table.discard()
    return result


def _find_candidate_fragments(
    texts: DataFrame, width: int, anchor_width: int
) -> ScratchTable:
    """Return the positions of fragments that share an anchor; only these can contain a repeat."""
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, start int, length int, anchor long, digest binary"
    split_texts = partial(cut_fragments, width=width, anchor_width=anchor_width)
    fragments = write_scratch(map_batches(texts, split_texts, schema))
    shared_anchors = write_scratch(
        fragments.rows.groupBy("anchor").count().filter(col("count") > 1)
    )
    prefiltered, _ = split_by_keys(
        fragments.rows,
        "anchor",
        shared_anchors.rows.select("anchor"),
        shared_anchors.count,
    )
    candidates = salted_join(
        prefiltered, shared_anchors.rows, ["anchor"], weight="count", spread_by="key"
    )
    result = write_scratch(candidates.drop("count"))
    fragments.discard()
    shared_anchors.discard()
    return result


def _get_unresolved_fragments(
    fragments: DataFrame, texts: DataFrame, fragments_per_anchor: int
) -> ScratchTable:
    """Fetch the bytes of each distinct fragment whose anchor is not resolved by duplicate counts."""
    anchors = write_scratch(
        fragments.groupBy("anchor")
        .agg(count("*").alias("variety"), F.min("copies").alias("rarest"))
        .filter("variety > 1 AND rarest = 1")
    )
    fragments_by_key = (
        salted_join(
            fragments, anchors.rows, ["anchor"], weight="variety", spread_by="digest"
        )
        .withColumn("hot", col("variety") > fragments_per_anchor)
        .groupBy("first.key")
        .agg(collect_list(struct("anchor", "digest", "hot", "first.start", "length")))
        .toDF("key", "wanted")
    )
    content = col("bytes").substr(col("start") + 1, col("length"))
    fetched = (
        texts.join(fragments_by_key, "key")
        .select("bytes", inline("wanted"))
        .select("anchor", "digest", "hot", content.alias("bytes"))
        .distinct()
    )
    result = write_scratch(fetched, size=F.sum(length("bytes")), hot=count_if("hot"))
    anchors.discard()
    return result


def _match_fragments(
    unresolved: ScratchTable,
    width: int,
    wider_anchors: Sequence[int],
    sharding: ShardingConfig,
) -> DataFrame:
    """Return the repeated `ranges` of each fragment, keyed by `digest`.

    Fragments with hot anchors are processed recursively as a separate corpus. Recursion stops at
    the latest when anchors are as wide as a window, as fragments sharing one are then identical.
    """
    is_hot = col("hot") & lit(bool(wider_anchors))
    num_shards = min(
        1 + (unresolved.measured["size"] or 0) // sharding.shard_bytes,
        sharding.max_shards,
    )
    matched = map_batches(
        unresolved.rows.filter(~is_hot)
        .repartition(num_shards, "anchor")
        .select("digest", "bytes"),
        partial(_match_shard, width=width, space=sharding.space),
        f"digest binary, ranges {_RANGES_TYPE}",
    )
    if not (wider_anchors and unresolved.measured["hot"]):
        return matched
    hot_fragments = unresolved.rows.filter(is_hot).select(
        col("digest").alias("key"), "bytes"
    )
    return matched.union(
        _find_repeated_ranges(hot_fragments, width, wider_anchors, sharding).rows
    )


def _match_shard(
    batches: Iterator[pa.RecordBatch], width: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    """Sort one shard's suffixes and yield ranges where adjacent ones share a `width`-byte prefix."""
    with space.stream() as spool:
        size, schema = 0, pa.schema({"digest": pa.binary(), "bytes": pa.binary()})
        with pa.ipc.new_stream(spool, schema) as writer:
            for batch in slice_batches(batches, "bytes", 16 * space.block):
                writer.write_batch(batch.cast(schema))
                size += len(flatten_bytes(batch["bytes"])[0]) + batch.num_rows

        symbols = space.zeros(size + 1, np.uint16)
        for _, batch_symbols, offsets in _iter_spooled_symbols(spool):
            symbols[offsets[0] : offsets[-1]] = batch_symbols
        suffix_array, lcp = sort_suffixes(symbols, _FIRST_BYTE + 256, width, space)
        is_repeated = space.zeros(size + 1, bool)
        for block in space.blocks(size + 1):
            ranks = np.flatnonzero(lcp[block] >= width) + block.start
            is_repeated[suffix_array[ranks]] = is_repeated[suffix_array[ranks - 1]] = (
                True
            )

        for digests, _, offsets in _iter_spooled_symbols(spool):
            windows = np.flatnonzero(is_repeated[offsets[0] : offsets[-1]]) + offsets[0]
            yield _ranges_by_fragment(digests, offsets, windows, width)


def _iter_spooled_symbols(
    spool: IO[bytes],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each spooled batch's digests, symbols and offsets into the shard's text."""
    spool.seek(0)
    base_offset = 0
    for batch in pa.ipc.open_stream(spool):
        data, offsets = flatten_bytes(batch["bytes"])
        symbols = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        yield batch["digest"], symbols, base_offset + offsets + np.arange(len(offsets))
        base_offset += len(symbols)


def _ranges_by_fragment(
    digests: pa.Array, offsets: np.ndarray, windows: np.ndarray, width: int
) -> pa.RecordBatch:
    """Merge consecutive windows into ranges, excluding windows that cross a fragment separator."""
    rows = np.searchsorted(offsets, windows, "right") - 1
    in_bounds = windows + width < offsets[rows + 1]
    windows = windows[in_bounds]
    rows = rows[in_bounds]
    is_range_start = np.diff(windows, prepend=-2) > 1
    starts = (windows - offsets[rows]).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [starts[is_range_start], starts[np.roll(is_range_start, -1)] + width],
        ["start", "end"],
    )
    fragment_indices, counts = np.unique(rows[is_range_start], return_counts=True)
    range_lists = pa.ListArray.from_arrays(lengths_to_offsets(counts), spans)
    return pa.record_batch(
        {"digest": digests.take(fragment_indices), "ranges": range_lists}
    )


def _remove_spans(
    texts: pa.Array, found: pa.Array, whole_characters: bool
) -> tuple[list, list]:
    """Merge each text's ranges into maximal spans; return the spans and the remaining bytes."""
    all_spans, remaining_texts = [], []
    for text, text_ranges in zip(texts.to_pylist(), found.to_pylist()):
        spans, segments, cursor = [], [], 0
        for start, end in sorted(
            (span["start"], span["end"]) for span in text_ranges or ()
        ):
            while whole_characters and start > 0 and text[start] & 0xC0 == 0x80:
                start -= 1
            while whole_characters and end < len(text) and text[end] & 0xC0 == 0x80:
                end += 1
            if start > cursor or not spans:
                segments.append(text[cursor:start])
                spans.append({"start": start})
            spans[-1]["end"] = cursor = max(cursor, end)
        all_spans.append(spans)
        remaining_texts.append(b"".join([*segments, text[cursor:]]))
    return all_spans, remaining_texts
