"""Global multi-index hashing, with the hash tables partitioned across the cluster.

Substring width is sized for the whole index, and a key's leading bits select a *cell*, or partition
of its table. Each code has one posting per table. A query is routed only to the cells its steps can
reach, and probes them with its remaining budget of bit flips. Steps are numbered as in
`multi_index`, so steps 0 to t find every code within Hamming distance t.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tagflow.functions.matrices import rechunk_batches
from tagflow.llm.batches import lengths_to_offsets, ranges
from tagflow.llm.multi_index import to_uint64_words, to_code_matrix
from tagflow.operators.skew import salted_join
from tagflow.sources.scratch import materialize, write_scratch

# Takes a cell's queries and items and returns a cost function of (query row indices, item row
# indices, distances). Each query keeps its lowest-cost matches.
CostFunctionFactory = Callable[[pa.Table, pa.Table], Callable[..., np.ndarray]]

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "cost": pa.float64()}
)
_MIN_SUBSTRING_BITS = 4
_CHUNK_SIZE = 1 << 16
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme that splits each code into one key per table, and tables into cells."""

    bits: int
    tables: int
    cell_bits: int
    cell_rows: int

    @classmethod
    def of(cls, bits: int, num_rows: int, cell_rows: int) -> "Layout":
        """Size a layout for about one key per row per table and a mean cell size <= `cell_rows`."""
        num_tables = ceil(bits / max(num_rows.bit_length() + 1, _MIN_SUBSTRING_BITS))
        cell_bits = (ceil(num_rows / cell_rows) - 1).bit_length()
        return cls(bits, num_tables, min(cell_bits, bits // num_tables), cell_rows)

    def reach(self, last_step: int) -> int:
        """Return the number of cells a query is routed to by steps 0 through `last_step`."""
        return sum(
            comb(self.cell_bits, step // self.tables) for step in range(last_step + 1)
        )

    def substring(self, table: int) -> np.ndarray:
        return np.array_split(np.arange(self.bits), self.tables)[table]

    def slot_bits(self, table: int) -> int:
        return len(self.substring(table)) - self.cell_bits

    def places(self, codes: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each code's cell id (unique across tables) and its slot within that cell."""
        keys = np.full(len(codes), table, np.int64)
        for bit in self.substring(table).tolist():
            keys = keys << 1 | codes[:, bit // 8] >> (7 - bit % 8) & 1
        return np.divmod(keys, 1 << self.slot_bits(table))

    def masks(self) -> np.ndarray:
        """Return the bitmask of each table's substring as uint64 words."""
        bit_masks = [
            np.isin(np.arange(self.bits), self.substring(t)) for t in range(self.tables)
        ]
        return to_uint64_words(np.packbits(bit_masks, axis=1))

    def send(self, df: DataFrame, steps: range) -> DataFrame:
        """Replicate each row once per `cell` reached by `steps`, up to the row's own `bound`."""

        def replicate_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in rechunk_batches(
                batches, ceil(_CHUNK_SIZE / self.reach(steps[-1]))
            ):
                codes = to_code_matrix(chunk["code"])
                max_steps = np.minimum(chunk["bound"].to_numpy(), steps[-1])
                for table in range(self.tables):
                    base_cells = self.places(codes, table)[0]
                    radii = (max_steps - table) // self.tables
                    radii[radii * self.tables + table < steps[0]] = -1
                    for weight in range(min(radii.max(), self.cell_bits) + 1):
                        row_idx = np.flatnonzero(radii >= weight)
                        flips = _bit_flip_masks(self.cell_bits, weight)
                        cells = pa.array((base_cells[row_idx, None] ^ flips).ravel())
                        replicated = chunk.take(np.repeat(row_idx, len(flips)))
                        yield from replicated.append_column("cell", cells).to_batches()

        return df.mapInArrow(
            replicate_rows, StructType(list(df.schema)).add("cell", "long")
        )


class CellIndex:
    """Materialized postings of items with a unique `id` and a `code`. Other columns are kept."""

    def __init__(self, items_df: DataFrame, layout: Layout):
        self.layout = layout
        unbounded_df = items_df.withColumn("bound", lit(layout.bits))
        self.postings = materialize(
            layout.send(unbounded_df, range(layout.tables)).drop("bound")
        )
        self.sizes = materialize(
            self.postings.groupBy("cell").agg(count("*").alias("items"))
        )

    def search(
        self,
        queries_df: DataFrame,
        steps: range,
        k: int,
        cost_factory: CostFunctionFactory,
    ) -> DataFrame:
        """Return each query's `k` lowest-cost matches per cell, among those first found by `steps`.

        Queries have an `id`, a `code` and a `bound` on the match distance. Cells that no query
        reaches are not shuffled. Skewed cells are split into tiles, so a task holds at most about
        `cell_rows` rows from each side.
        """
        layout = self.layout
        routed_df = self.layout.send(queries_df, steps)
        num_splits = {
            side: F.ceil(col(side) / layout.cell_rows) for side in ("items", "queries")
        }
        query_counts_df = routed_df.groupBy("cell").agg(count("*").alias("queries"))
        grid = write_scratch(
            self.sizes.join(query_counts_df, "cell"),
            tiles=F.sum(num_splits["items"] * num_splits["queries"]),
        )
        num_partitions = min(4 * (grid.measured["tiles"] or 1), _MAX_TASKS)
        tile_keys = ["cell", *num_splits]

        def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
            df = salted_join(df, grid.rows, ["cell"], weight=side, spread_by="id")
            df = df.withColumn(side, pmod(xxhash64("id"), num_splits[side]))
            df = df.withColumn(
                other_side, explode(sequence(lit(0), num_splits[other_side] - 1))
            )
            return df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)

        def search_tile(items: pa.Table, queries: pa.Table) -> pa.Table:
            if not (items.num_rows and queries.num_rows):
                return _MATCH_SCHEMA.empty_table()
            cell = _Cell(layout, items)
            chunks = rechunk_batches(queries.to_batches(), ceil(_CHUNK_SIZE / k))
            return pa.concat_tables(
                cell.cheapest(chunk, steps, k, cost_factory) for chunk in chunks
            )

        cogrouped = group_by_tile(self.postings, "items", "queries").cogroup(
            group_by_tile(routed_df, "queries", "items")
        )
        return cogrouped.applyInArrow(search_tile, from_arrow_schema(_MATCH_SCHEMA))


class _Cell:
    """In-memory partition of a hash table, with its items sorted by slot."""

    def __init__(self, layout: Layout, items: pa.Table):
        self.layout = layout
        self.number = items["cell"][0].as_py()
        self.table = self.number >> layout.cell_bits
        _, slots = layout.places(to_code_matrix(items["code"]), self.table)
        self.items = items.take(np.argsort(slots))
        self.words = to_uint64_words(to_code_matrix(self.items["code"]))
        self.sizes = np.bincount(slots, minlength=1 << layout.slot_bits(self.table))
        self.starts = lengths_to_offsets(self.sizes)

    def cheapest(
        self, queries: pa.Table, steps: range, k: int, cost_factory: CostFunctionFactory
    ) -> pa.Table:
        codes = to_code_matrix(queries["code"])
        bounds = queries["bound"].to_numpy()
        query_ids = queries["id"].to_numpy()
        item_ids = self.items["id"].to_numpy()
        words = to_uint64_words(codes)
        masks = self.layout.masks()
        cost_fn = cost_factory(queries, self.items)
        results = [_MATCH_SCHEMA.empty_table()]
        num_buffered = 0
        for step, query_rows, item_rows in self._meetings(codes, bounds, steps):
            diff_bits = words.take(query_rows, axis=0) ^ self.words.take(
                item_rows, axis=0
            )
            distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
            in_range = np.flatnonzero(distances <= bounds.take(query_rows))
            radii = np.bitwise_count(diff_bits[in_range, None] & masks).sum(
                axis=2, dtype=np.int64
            )
            is_first_hit = (radii * len(masks) + np.arange(len(masks))).min(
                axis=1
            ) == step
            new_idx = in_range[
                is_first_hit
                & (query_ids[query_rows[in_range]] != item_ids[item_rows[in_range]])
            ]
            if len(new_idx):
                costs = cost_fn(
                    query_rows[new_idx], item_rows[new_idx], distances[new_idx]
                ).astype(np.float64)
                matches = [
                    query_ids[query_rows[new_idx]],
                    item_ids[item_rows[new_idx]],
                    costs,
                ]
                results.append(pa.table(matches, schema=_MATCH_SCHEMA))
            if (num_buffered := num_buffered + len(new_idx)) > 4 * _CHUNK_SIZE:
                results = [_top_k_per_query(results, k)]
                num_buffered = 0
        return _top_k_per_query(results, k)

    def _meetings(
        self, codes: np.ndarray, bounds: np.ndarray, steps: range
    ) -> Iterator[tuple]:
        """Yield bounded-size batches of candidate pairs as (step, query indices, item indices)."""
        cells, slots = self.layout.places(codes, self.table)
        cell_distances = np.bitwise_count(cells ^ self.number).astype(np.int64)
        batch_size = min(_CHUNK_SIZE, self.layout.cell_rows)
        table_steps = [
            step for step in steps if step % self.layout.tables == self.table
        ]
        for weight in range(self.layout.slot_bits(self.table) + 1):
            probe_steps = (cell_distances + weight) * self.layout.tables + self.table
            if not (
                is_active := np.isin(probe_steps, table_steps) & (probe_steps <= bounds)
            ).any():
                continue
            flips = _bit_flip_masks(self.layout.slot_bits(self.table), weight)
            for step in np.unique(probe_steps[is_active]):
                query_rows = np.flatnonzero(is_active & (probe_steps == step))
                for chunk in _split_by_weight(
                    query_rows, np.full(len(query_rows), len(flips)), _CHUNK_SIZE
                ):
                    probed_slots = (slots[chunk, None] ^ flips).ravel()
                    sizes = self.sizes.take(probed_slots)
                    for hits in _split_by_weight(
                        np.flatnonzero(sizes), sizes[sizes > 0], batch_size
                    ):
                        item_rows = ranges(
                            self.starts.take(probed_slots[hits]), sizes[hits]
                        )
                        yield step, np.repeat(
                            chunk[hits // len(flips)], sizes[hits]
                        ), item_rows


def _bit_flip_masks(num_bits: int, weight: int) -> np.ndarray:
    """Return all `num_bits`-bit integers with Hamming weight `weight`."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << num_bits)) == weight)


def _split_by_weight(
    values: np.ndarray, weights: np.ndarray, chunk_size: int
) -> list[np.ndarray]:
    """Split `values` wherever the cumulative weight reaches another multiple of `chunk_size`."""
    return np.split(
        values, np.flatnonzero(np.diff(np.cumsum(weights) // chunk_size)) + 1
    )


def _top_k_per_query(results: list[pa.Table], k: int) -> pa.Table:
    sort_keys = [(name, "ascending") for name in ("query_id", "cost", "id")]
    matches = pa.concat_tables(results).combine_chunks().sort_by(sort_keys)
    _, counts = np.unique(matches["query_id"].to_numpy(), return_counts=True)
    return matches.filter(ranges(0, counts) < k)
