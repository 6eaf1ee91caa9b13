"""Best-fit-decreasing packing of pieces into training sequences (Ding et al., 2024).

Pieces of equal length are interchangeable, as are bins with equal free space. The global packing
can therefore be planned from the corpus's length histogram, whose size depends only on the
capacity. Each piece's position is then derived from its rank among pieces of the same length.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from tagflow.operators.skew import running_total
from tagflow.sources.scratch import write_scratch


class BinRange(NamedTuple):
    """Consecutive bins that each hold `per_bin` equal-length pieces, starting at `offset`."""

    first_bin: int
    bins: int
    per_bin: int
    offset: int


class OpenBins:
    """Open bins grouped by free space and indexed by a max segment tree.

    A leaf stores its free-space value if any bin has exactly that much left, and an internal node
    stores the maximum of its children. The best-fit bin for a piece is found by descending left
    whenever the left child has enough space.
    """

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[range]] = defaultdict(list)

    def place(self, length: int, num_pieces: int) -> Iterator[BinRange]:
        """Assign equal-length pieces to their best-fit bins, opening new bins as needed.

        A bin remains the best fit until no more pieces fit, so ranges of bins are filled in bulk.
        """
        while num_pieces:
            free_space = self._tightest(length)
            per_bin = min((free_space or self.capacity) // length, num_pieces)
            bins = self._take(free_space, num_pieces // per_bin)
            free_space = free_space or self.capacity
            num_pieces = num_pieces - per_bin * len(bins)
            if remaining_space := free_space - per_bin * length:
                self.by_room[remaining_space].append(bins)
                self._update(remaining_space)
            yield BinRange(bins.start, len(bins), per_bin, self.capacity - free_space)

    def _tightest(self, length: int) -> int:
        if self.tree[1] < length:
            return 0
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.tree[2 * node] < length)
        return node - self.leaves

    def _take(self, free_space: int, max_bins: int) -> range:
        if not free_space:
            self.count += max_bins
            return range(self.count - max_bins, self.count)
        bins = self.by_room[free_space].pop()
        if len(bins) > max_bins:
            self.by_room[free_space].append(bins[max_bins:])
        self._update(free_space)
        return bins[:max_bins]

    def _update(self, free_space: int) -> None:
        node = self.leaves + free_space
        max_space = free_space if self.by_room[free_space] else 0
        while node and self.tree[node] != max_space:
            self.tree[node] = max_space
            node, max_space = node // 2, max(max_space, self.tree[node ^ 1])


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces by `length`, adding a `sequence_id` and a gapless `offset` within the sequence.

    The result matches a single longest-first pass over all pieces, regardless of input size.
    Equal-length pieces are assigned in input order, and duplicate rows each get a position.
    Raises ValueError if a length is null, below 1 or above `capacity`. Existing output columns are
    overwritten, and empty input returns no rows.
    """
    is_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    indexed_df = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"),
        col("length").cast("long"),
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("serial"),
    )
    staged = write_scratch(indexed_df, misfits=count_if(~is_valid_length))
    if staged.measured["misfits"]:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    histogram = dict(staged.rows.groupBy("length").count().collect())
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(
        _plan_bins(histogram, capacity)
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_bins(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length_starts, range_starts, bin_ranges = broadcast_plan.value
        piece_indices = length_starts[lengths.to_numpy()] + ranks.to_numpy() - 1
        range_indices = np.searchsorted(range_starts, piece_indices, "right") - 1
        bin_range = BinRange(*bin_ranges[range_indices].T)
        bins, slots = np.divmod(
            piece_indices - range_starts[range_indices], bin_range.per_bin
        )
        positions = [
            bin_range.first_bin + bins,
            bin_range.offset + slots * lengths.to_numpy(),
        ]
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    ranked_df = running_total(
        staged.rows,
        ["length"],
        ["serial"],
        bucket=col("part"),
        value=lit(1),
        name="rank",
    )
    return ranked_df.withColumn("place", assign_bins("length", "rank")).select(
        "piece.*", "place.*"
    )


def _plan_bins(histogram: Mapping[int, int], capacity: int) -> tuple[np.ndarray, ...]:
    """Return the first piece index per length, the same per bin range, and the bin ranges."""
    bins, length_starts, ranges, total = (
        OpenBins(capacity),
        np.zeros(capacity + 1, np.int64),
        [],
        0,
    )
    for length, count in sorted(histogram.items(), reverse=True):
        length_starts[length], total = total, total + count
        ranges += bins.place(length, count)
    range_starts = np.cumsum(
        [0, *(bin_range.bins * bin_range.per_bin for bin_range in ranges)]
    )
    return length_starts, range_starts, np.array(ranges, np.int64)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its packed `ids` and piece `lengths` for attention masks.

    `packed_df` must include `ids` from `token_pieces`. Group size is bounded by one sequence.
    """
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["length"].alias("lengths"),
    )
