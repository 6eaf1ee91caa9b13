"""Sharded multi-index hashing of binary codes (Norouzi, Punjani and Fleet, 2012).

A code is split into m substrings, each with its own hash table. Step t of a search probes table
t mod m with all keys that differ from the query's in exactly t div m bits. By the pigeonhole
principle, any code not found in steps 0 to t differs from the query in more than t bits.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tagflow.llm.batches import flatten_bytes, lengths_to_offsets, ranges
from tagflow.sources.scratch import ScratchTable

_MIN_SUBSTRING_BITS, _MAX_SUBSTRING_BITS = 4, 18


class MultiIndex:
    """Hash tables indexing one shard's codes, sized for about one code per key."""

    def __init__(self, codes: np.ndarray):
        """Build the index from `codes`, a byte matrix with one row per code."""
        self.bits = 8 * codes.shape[1]
        self.words = to_uint64_words(codes).T.copy()
        self.width = min(
            max(len(codes).bit_length() - 1, _MIN_SUBSTRING_BITS), _MAX_SUBSTRING_BITS
        )
        self.substrings = np.array_split(
            np.arange(self.bits), ceil(self.bits / self.width)
        )
        num_tables = len(self.substrings)

        keys = self.keys(codes).ravel()
        self.rows = (np.argsort(keys, kind="stable") // num_tables).astype(np.int32)
        self.sizes = np.bincount(keys, minlength=num_tables << self.width)
        self.starts = lengths_to_offsets(self.sizes)

        key_counts = np.array([1 << len(substring) for substring in self.substrings])
        table_ids = np.repeat(np.arange(num_tables), key_counts)
        flip_masks = ranges(0, key_counts)
        steps = np.bitwise_count(flip_masks).astype(np.int64) * num_tables + table_ids
        order = np.argsort(steps, kind="stable")
        self.probe_tables = table_ids[order]
        self.probe_flips = flip_masks[order]
        self.step_starts = np.searchsorted(steps[order], np.arange(self.bits + 2))
        self._seen_by = np.zeros(len(codes), np.int64)
        self._searches = 0

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's key per table, with the table id in the bits above the substring."""
        bits = np.unpackbits(codes, axis=1)
        columns = [
            bits[:, substring] @ (1 << np.arange(len(substring)))
            | table_id << self.width
            for table_id, substring in enumerate(self.substrings)
        ]
        return np.column_stack(columns)

    def within(self, code: np.ndarray, keys: np.ndarray, radius: int) -> np.ndarray:
        """Return the row indices within Hamming distance `radius` of `code`, in ascending order."""
        is_candidate = np.zeros(self.words.shape[1], bool)
        is_candidate[self._probe(keys, 0, min(radius, self.bits))] = True
        rows = np.flatnonzero(is_candidate)
        return rows[self._distances(code, rows) <= radius]

    def nearest(
        self, code: np.ndarray, keys: np.ndarray, count: int
    ) -> tuple[np.ndarray, ...]:
        """Return the `count` nearest rows and their distances, breaking ties by lowest row index.

        The search stops at the first step that covers the distance of the farthest result.
        """
        self._searches += 1
        size = len(self._seen_by)
        top_k = np.empty(0, np.int64)
        for step in range(self.bits + 1):
            rows = self._probe(keys, step, step)
            rows = rows[self._seen_by[rows] != self._searches]
            self._seen_by[rows] = self._searches
            top_k = np.sort(
                np.append(top_k, self._distances(code, rows) * size + rows)
            )[:count]
            if len(top_k) == min(count, size) and top_k[-1] // size <= step:
                break
        return top_k % size, top_k // size

    def _probe(self, keys: np.ndarray, first_step: int, last_step: int) -> np.ndarray:
        probes = slice(self.step_starts[first_step], self.step_starts[last_step + 1])
        probe_keys = keys.take(self.probe_tables[probes]) ^ self.probe_flips[probes]
        return self.rows.take(
            ranges(self.starts.take(probe_keys), self.sizes.take(probe_keys))
        )

    def _distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        distances = np.zeros(len(rows), np.int64)
        for column, word in zip(self.words, to_uint64_words(code[None])[0]):
            distances += np.bitwise_count(column.take(rows) ^ word)
        return distances


def to_uint64_words(codes: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to zero-padded rows of 64-bit words."""
    padded = np.zeros((len(codes), 8 * ceil(codes.shape[1] / 8)), np.uint8)
    padded[:, : codes.shape[1]] = codes
    return padded.view(np.uint64)


def to_code_matrix(codes: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length codes to a byte matrix with one row per code."""
    return flatten_bytes(codes.combine_chunks())[0].reshape(len(codes), -1)


def deduplicate_by_id(
    df: DataFrame, id_column: str, value: Column, alias: str
) -> DataFrame:
    """Drop nulls and return the minimum value per id, in the columns `id` and `alias`."""
    pairs = df.select(col(id_column).cast("long").alias("id"), value.alias(alias))
    return pairs.dropna().groupBy("id").agg(F.min(alias).alias(alias))


@dataclass(frozen=True)
class TilingConfig:
    """Number of indexed rows and queries per task. These settings do not affect results."""

    shard_rows: int
    block_rows: int
    least_shard_rows: int = 4096

    def search(
        self,
        items: ScratchTable,
        queries: ScratchTable,
        search_shard: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Run every query block against every shard. Shards are passed in sorted by `id`.

        Both sides are hash-partitioned by their unique ids, so duplicate codes do not cause skew.
        """
        n_cores = items.rows.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(1, ceil(queries.count / self.block_rows))
        parallel_shards = min(
            ceil(n_cores / n_blocks), items.count // self.least_shard_rows
        )
        n_shards = max(1, ceil(items.count / self.shard_rows), parallel_shards)

        def group_by_tile(
            df: DataFrame, hash_col: str, buckets: int, copy_col: str, copies: int
        ):
            df = df.withColumn(hash_col, pmod(xxhash64("id"), lit(buckets)))
            df = df.withColumn(copy_col, explode(sequence(lit(0), lit(copies - 1))))
            df = df.withColumn(
                "tile", col("block").cast("long") * n_shards + col("shard")
            )
            n_partitions = min(4 * n_shards * n_blocks, 100_000)
            return (
                df.drop(hash_col, copy_col)
                .repartition(n_partitions, "tile")
                .groupBy("tile")
            )

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not (shard.num_rows and block.num_rows):
                return schema.empty_table()
            return search_shard(shard.sort_by("id"), block).cast(schema)

        item_groups = group_by_tile(items.rows, "shard", n_shards, "block", n_blocks)
        query_groups = group_by_tile(queries.rows, "block", n_blocks, "shard", n_shards)
        return item_groups.cogroup(query_groups).applyInArrow(
            search_tile, from_arrow_schema(schema)
        )


def build_matches_table(
    block: pa.Table, matches: list[tuple[np.ndarray, np.ndarray]], schema: pa.Schema
) -> pa.Table:
    """Flatten each query's matched ids and scores into a table with one row per match."""
    ids, scores = zip(*matches)
    query_ids = np.repeat(
        block["id"].to_numpy(), [len(matched_ids) for matched_ids in ids]
    )
    return pa.table(
        [query_ids, np.concatenate(ids), np.concatenate(scores)], names=schema.names
    )
