"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy keys."""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tagflow.functions.matrices import rechunk_batches
from tagflow.llm.batches import (
    with_arrow_columns,
    to_binary,
    slice_batches,
    lengths_to_offsets,
    ranges,
    row_key,
    temp_column_name,
)
from tagflow.llm.bypass import split_by_keys
from tagflow.llm.golay import MAX_DISTANCE, fuzzy_keys
from tagflow.operators.network.components import (
    EDGES_PER_CHUNK,
    connected_components,
    min_component_labels,
)
from tagflow.operators.skew import prefilter, salted_join
from tagflow.sources.scratch import materialize, releasing_shuffles, write_scratch

HASH_SEED = 42
BLOCK_ROWS = 2048
_SHINGLES_PER_STEP = 32_768
# Fingerprints per chunk, and the most a chunk emits per key. Above that, only a count is emitted.
_CHUNK_ROWS, _HOLDERS_PER_CHUNK = 8192, 64


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(0, np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add or replace the 64-bit `fingerprint` column, computed over each full text.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hashes of more than half of the shingles, counting duplicates. A text with fewer than
    `shingle_words` words forms a single shingle; a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_arrow_columns(
        docs, [to_binary(text_column)], compute_fingerprints, "fingerprint long"
    )


def build_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges spanning each connected component of nearby distinct `fingerprint` values.

    Fingerprints that share a fuzzy key are compared within a task, which emits one edge per
    connected fingerprint rather than every matching pair. Keys are computed and shuffled once.
    Only oversized buckets need a second pass: they are split into blocks of `block_rows`, and each
    pair of blocks (a tile) is processed independently.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys cover distances from 0 to {MAX_DISTANCE}")
    projected = fingerprints.select("fingerprint")
    preaggregated = projected.mapInArrow(
        _emit_preaggregated_keys, "key long, fingerprint long, holders long"
    )
    ordered = preaggregated.repartition("key").sortWithinPartitions("key")
    build_buckets = partial(_group_into_buckets, block_rows=block_rows)
    is_oversized = size("members") == 0
    grouped = ordered.mapInArrow(
        build_buckets, "key long, holders long, members array<long>"
    )
    buckets = write_scratch(grouped, crowded=count_if(is_oversized))
    tiles = buckets.rows.filter(~is_oversized).select("members")
    if count := buckets.measured["crowded"]:
        oversized = buckets.rows.filter(is_oversized).drop("members")
        tiles = tiles.union(
            _tile_oversized_buckets(projected, oversized, count, block_rows)
        )
    return tiles.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance), "a long, b long"
    )


def _tile_oversized_buckets(
    fingerprints: DataFrame, oversized: DataFrame, count: int, block_rows: int
) -> DataFrame:
    """Split oversized buckets into blocks and return the `members` of each pair of blocks."""
    keyed = fingerprints.mapInArrow(_keyed, "key long, fingerprint long")
    prefiltered = prefilter(keyed, col("key"), oversized.select("key"), count)
    num_blocks = ceil(col("holders") / block_rows)
    replicated = salted_join(
        prefiltered, oversized, ["key"], weight="holders", spread_by="fingerprint"
    ).select(
        "key",
        "fingerprint",
        pmod(xxhash64("fingerprint"), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    tiles = replicated.groupBy("key", least("own", "other"), greatest("own", "other"))
    return tiles.agg(collect_list("fingerprint").alias("members")).select("members")


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in rechunk_batches(batches, _CHUNK_ROWS):
        fingerprints = chunk["fingerprint"].to_numpy()
        keys, rows = fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[rows]})


def _emit_preaggregated_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Like `_keyed`, but collapse each hot key in a chunk to one row, with its count in `holders`."""
    for keyed in _keyed(batches):
        keyed = keyed.take(np.argsort(keyed["key"].to_numpy()))
        starts, lengths = _find_key_runs(keyed["key"].to_numpy())
        is_hot = lengths > _HOLDERS_PER_CHUNK
        counts = np.repeat(~is_hot, lengths).astype(np.int64)
        counts[starts[is_hot]] = lengths[is_hot]
        yield keyed.append_column("holders", pa.array(counts)).filter(counts > 0)


def _group_into_buckets(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Group sorted rows by shared key, listing `members` only if all are present and fit a block."""
    carryover = np.empty((3, 0), np.int64)
    sentinel = np.full((3, 1), -1)
    arrays = (
        np.stack([c.to_numpy() for c in batch.columns])
        for batch in batches
        if len(batch)
    )
    for rows in chain(arrays, [sentinel]):
        keys, fingerprints, counts = rows = np.hstack([carryover, rows])
        starts, lengths = _find_key_runs(keys)
        sizes = np.add.reduceat(counts, starts)
        is_complete = (lengths == sizes) & (sizes <= block_rows)
        # The last bucket may continue in the next batch.
        carryover = (
            rows[:, starts[-1] :] if is_complete[-1] else [keys[-1:], [0], sizes[-1:]]
        )
        is_shared = np.append(sizes[:-1] > 1, False)
        flat_members = fingerprints[np.repeat(is_shared & is_complete, lengths)]
        members = pa.ListArray.from_arrays(
            lengths_to_offsets((lengths * is_complete)[is_shared]), flat_members
        )
        buckets = {
            "key": keys[starts[is_shared]],
            "holders": sizes[is_shared],
            "members": members,
        }
        yield pa.record_batch(buckets)


def _find_key_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return starts, np.diff(starts, append=len(keys))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tile, vectorised across tiles, and yield spanning edges."""
    for batch in slice_batches(batches, "members", 65_536):
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        nodes, node_indices = np.unique(members, return_inverse=True)
        remaining_in_tile = np.repeat(sizes, sizes) - ranges(1, sizes)
        root = np.arange(len(nodes))
        active = np.arange(len(members))
        for offset in range(1, sizes.max()):
            active = active[remaining_in_tile[active] >= offset]
            differing_bits = (members[active] ^ members[active + offset]).view(
                np.uint64
            )
            matches = active[np.bitwise_count(differing_bits) <= max_distance]
            left = root[node_indices[matches]]
            right = root[node_indices[matches + offset]]
            if (left != right).any():
                root = min_component_labels(len(nodes), left, right)[root]
        is_non_root = root != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[root[is_non_root]]})


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ID, `fingerprint` and `component_id` (the smallest ID in its group).

    Fingerprints within Hamming distance `max_distance` are grouped transitively. Null and blank
    texts have fingerprint 0 and are grouped normally. Duplicate rows are all returned.
    `component_id` is null only if every ID in the component is null. Other columns are not read,
    and empty input gives empty output.
    """
    return _with_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    ).select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest ID in each near-duplicate group, with all its columns.

    Ties are broken by text hash; among rows with the same ID and text, an arbitrary one is kept.
    Rows in singleton groups bypass the deduplication join.
    """
    grouped = _with_representatives(
        docs, shingle_words, max_distance, id_column, text_column
    )
    duplicates = write_scratch(
        grouped.filter(col("members") > 1).select("key", "leader")
    )
    candidates, bypassed = split_by_keys(
        docs, id_column, duplicates.rows.select("key.id"), duplicates.count
    )
    key_column = temp_column_name()
    keys_to_drop = (
        duplicates.rows.filter("key <> leader")
        .select(col("key").alias(key_column))
        .distinct()
    )
    # Cast the key to the stored type up front; casting in the join would shuffle the texts again.
    join_key = row_key(id_column, text_column).cast(
        keys_to_drop.schema[key_column].dataType
    )
    deduplicated = candidates.withColumn(key_column, join_key).dropDuplicates(
        [key_column]
    )
    return bypassed.union(
        deduplicated.join(keys_to_drop, key_column, "left_anti").drop(key_column)
    )


def _with_representatives(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, group size (`members`) and representative (`leader`)."""
    keyed = docs.select(row_key(id_column, text_column), text_column).toDF(
        "key", "text"
    )
    with releasing_shuffles(docs.sparkSession):
        fingerprinted = materialize(
            with_fingerprints(keyed, shingle_words).drop("text")
        )
        # Exact duplicates share a fingerprint, so each set of them is searched only once.
        distinct = materialize(
            fingerprinted.groupBy("fingerprint").agg(
                F.count("*").alias("rows"),
                F.min(struct(isnull("key.id").alias("no_id"), "key")).alias("first"),
            )
        )
        # Many keys yield the same edge. Contraction is fastest on distinct edges in full chunks.
        edges = write_scratch(build_spanning_edges(distinct, max_distance).distinct())
        labels = connected_components(
            edges.rows.coalesce(1 + edges.count // EDGES_PER_CHUNK)
        )
        labelled = materialize(
            distinct.join(
                labels.toDF("fingerprint", "label"), "fingerprint", "left"
            ).withColumn("label", coalesce("label", "fingerprint"))
        )
        groups = labelled.groupBy("label").agg(
            F.count("*").alias("size"),
            F.sum("rows").alias("members"),
            F.min("first")["key"].alias("leader"),
        )
        assignments = salted_join(
            labelled, groups, ["label"], weight="size", spread_by="fingerprint"
        )
        assignments = materialize(
            assignments.select("fingerprint", "rows", "members", "leader")
        )
    return salted_join(
        fingerprinted, assignments, ["fingerprint"], weight="rows", spread_by="key"
    )
