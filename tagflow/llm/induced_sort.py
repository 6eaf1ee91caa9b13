"""Build a shard's suffix array and longest common prefix (LCP) array by external induced sorting.

A suffix is *S-type* (`RISING`) if it is smaller than the next suffix and *L-type* (`FALLING`)
otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Once the
LMS suffixes are sorted, one pass through a priority queue sorts the L-type suffixes and a second
pass sorts the S-type suffixes. The LMS suffixes are sorted recursively, on a reduced text of at
most half the length (Nong, Zhang and Chan, 2009; extended to LCP arrays and external memory by
Bingmann, Fischer and Osipov, 2013).

Every array that grows with the shard is allocated from a `Workspace` and processed block by block,
so memory usage is independent of the shard size.
"""

import os
import tempfile
from dataclasses import dataclass
from typing import IO

import numpy as np

FALLING, RISING = 0, 1

# A typed symbol is 2 * symbol + type. The sentinel is symbol 0 and S-type, so 0 marks empty slots.
_AWAITED, _END_MARK = 0, 1
# Maximum number of preceding symbols cached per queue entry, and the bits available to pack them.
_CARRIED_SYMBOLS, _CARRIED_BITS = 6, 63


@dataclass(frozen=True)
class Workspace:
    """Per-task scratch storage. Arrays up to `array_bytes` stay in memory; larger ones go to disk.

    Spill files are anonymous and are deleted when the task ends, so a retry recomputes from its
    input. They are created in `folder`, which defaults to the Spark executor's spill directory.
    """

    array_bytes: int = 64 * 1024 * 1024
    block: int = 1 << 16
    folder: str | None = None

    def zeros(self, count: int, dtype: np.dtype | type) -> np.ndarray:
        if count * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.zeros(count, dtype)
        with tempfile.TemporaryFile(dir=self._spill_folder()) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=count))

    def stream(self) -> IO[bytes]:
        return tempfile.SpooledTemporaryFile(
            self.array_bytes + 1, dir=self._spill_folder()
        )

    def blocks(self, count: int, start: int = 0) -> list[slice]:
        return [
            slice(offset, min(offset + self.block, count))
            for offset in range(start, count, self.block)
        ]

    def _spill_folder(self) -> str | None:
        return (
            self.folder or os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        )


def sort_suffixes(
    symbols: np.ndarray, alphabet_size: int, max_lcp: int, space: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP of each suffix with its predecessor in that array.

    `symbols` must be less than `alphabet_size` and end with a unique 0 sentinel. LCP values are
    capped at `max_lcp`.
    """
    if len(symbols) == 1:
        return np.zeros(1, np.int64), np.zeros(1, np.int64)
    text, bounds = _classify_suffixes(symbols, alphabet_size, space)
    lms_starts, lms_lcp = _sort_lms_suffixes(text, bounds, max_lcp, space)
    queue = SuffixQueue(text, bounds, max_lcp, space)
    queue.induce(lms_starts, lms_lcp)

    # Typed symbols can differ in the last run of a common prefix, so extend using the raw symbols.
    starts, lcp = queue.start, queue.common[:-1]
    for block in space.blocks(len(starts), 1):
        previous = starts[block.start - 1 : block.stop - 1]
        lcp[block] = _extend_lcp(symbols, previous, starts[block], lcp[block], max_lcp)
    return starts, lcp


class SuffixQueue:
    """A disk-backed priority queue of (suffix start, preceding symbols, LCP) entries.

    Entries are ordered by the suffix's first symbol, then by insertion order. Symbol counts are
    known up front, so each symbol has an append-only bucket in the backing arrays, and popping is
    a sequential scan. A `max_lcp` of 0 disables LCP computation.

    The preceding symbols are packed into one word, with the nearest in the lowest bits. A popped
    entry consumes that symbol and passes the rest to the entry it induces. The text is therefore
    read for the LMS suffixes, and after that only when an LMS substring does not fit in one word.
    """

    def __init__(
        self, text: np.ndarray, bounds: np.ndarray, max_lcp: int, space: Workspace
    ):
        self.text = text
        self.bounds = bounds
        self.limit = max_lcp
        self.space = space
        self.start = space.zeros(len(text), _index_dtype(len(text)))
        self.before = space.zeros(len(text), np.int64)
        self.bits = (len(bounds) - 2).bit_length()
        self.depths = 1 + np.arange(min(_CARRIED_BITS // self.bits, _CARRIED_SYMBOLS))
        self.weights = 1 << self.bits * (self.depths - 1)
        self.common = space.zeros(len(text) + 1, np.min_scalar_type(max_lcp + 1))
        self.tail = space.zeros(len(bounds) - 1, np.int64)
        self.last_source = space.zeros(len(bounds) - 1, np.int64)

    def induce(self, lms_starts: np.ndarray, lms_lcp: np.ndarray | None = None) -> None:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        self._reset(FALLING)
        for block in self.space.blocks(len(lms_starts)):
            starts = lms_starts[block]
            order, symbols, offsets = _group_by_symbol(
                self.text[starts], np.arange(len(starts))
            )
            lcp = lms_lcp[block][order] if self.limit else 0
            self._push(
                symbols, offsets, starts[order], self._read_before(starts)[order], lcp
            )
        self._drain(FALLING)
        self._reset(RISING)
        self._turn()
        self._drain(RISING)
        self._turn()
        self.start[0] = len(self.text) - 1

    def types(self, block: slice) -> np.ndarray:
        """Return the suffix type that each slot in `block` is reserved for."""
        first, last = (
            np.searchsorted(self.bounds, [block.start, block.stop - 1], "right") - 1
        )
        sizes = np.diff(np.clip(self.bounds[first : last + 2], block.start, block.stop))
        return np.repeat((np.arange(first, last + 1) & 1).astype(np.uint8), sizes)

    def _reset(self, suffix_type: int) -> None:
        for block in self.space.blocks(len(self.tail)):
            ends = self.bounds[1:][block]
            self.tail[block] = (
                self.bounds[block] if suffix_type == FALLING else len(self.text) - ends
            )
            self.last_source[block] = -1
        # In the first pass, S-type slots without an LMS suffix hold the sentinel and are skipped.
        for block in self.space.blocks(len(self.text)):
            is_s_type = self.types(block) == RISING
            self.before[block][is_s_type] = (
                _END_MARK if suffix_type == FALLING else _AWAITED
            )

    def _turn(self) -> None:
        """Reverse the queue, toggling between ascending and descending pop order."""
        self.start, self.before = self.start[::-1], self.before[::-1]
        self.common = self.common[::-1]

    def _read_before(self, starts: np.ndarray) -> np.ndarray:
        return self.text.take(starts[:, None] - self.depths, mode="wrap") @ self.weights

    def _handed_on(self, packed_symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the packed preceding symbols for induced entries, refilling exhausted words.

        No typed symbol is 0, so a zero word means that all cached symbols have been consumed.
        """
        remaining = packed_symbols >> self.bits
        if len(exhausted := (remaining == 0).nonzero()[0]):
            remaining[exhausted] = self._read_before(starts[exhausted])
        return remaining

    def _push(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        packed_symbols: np.ndarray,
        lcp: np.ndarray | int,
    ) -> None:
        counts = offsets[1:] - offsets[:-1]
        slots = (self.tail[symbols] - offsets[:-1]).repeat(counts) + np.arange(
            len(starts)
        )
        self.tail[symbols] += counts
        self.start[slots] = starts
        self.before[slots] = packed_symbols
        self.common[slots] = lcp

    def _ready(self, head: int, batch_size: int) -> slice:
        """Return up to `batch_size` slots to pop from `head`, stopping at the first empty slot."""
        window = self.before[head : head + batch_size]
        gap = int(window.argmin())
        return slice(head, head + (gap if window[gap] == _AWAITED else len(window)))

    def _drain(self, suffix_type: int) -> None:
        """Pop every suffix, and push its predecessor in the text if that is of `suffix_type`."""
        last_slot_by_lcp = np.full(self.limit + 1, -1)
        head = 0
        batch_size = 1
        while head < len(self.text):
            batch = self._ready(head, batch_size)
            slot = head if suffix_type == FALLING else len(self.text) - 1 - head
            symbol = int(self.bounds.searchsorted(slot, "right")) - 1
            if num_pending := self._awaited_repetitions(batch, symbol, suffix_type):
                self._push_repetitions(batch, symbol, num_pending, last_slot_by_lcp)
                batch = slice(head, batch.stop + num_pending)
            packed_symbols = self.before[batch]
            preceding = packed_symbols & ((1 << self.bits) - 1)
            can_induce = (preceding & 1) == suffix_type
            sources = (
                can_induce & (preceding != symbol) if num_pending else can_induce
            ).nonzero()[0]
            if len(sources):
                sources, symbols, offsets = _group_by_symbol(
                    preceding[sources], sources
                )
                lcp = self.limit and self._prefixes(
                    batch, sources, symbols, offsets, last_slot_by_lcp
                )
                starts = self.start[batch][sources] - 1
                remaining = self._handed_on(packed_symbols[sources], starts)
                self._push(symbols, offsets, starts, remaining, lcp)
            if self.limit:
                last_slot_by_lcp[self.common[batch]] = np.arange(
                    batch.start, batch.stop
                )
            head = batch.stop
            batch_size = min(
                self.space.block, 64 + max(2 * len(preceding), batch_size // 2)
            )

    def _awaited_repetitions(self, batch: slice, symbol: int, suffix_type: int) -> int:
        """Count the bucket slots only this batch can fill, or 0 if the work exceeds one block."""
        bucket_start, bucket_end = self.bounds[symbol : symbol + 2].tolist()
        if suffix_type == RISING:
            bucket_start, bucket_end = (
                len(self.text) - bucket_end,
                len(self.text) - bucket_start,
            )
        is_only_source = (
            symbol & 1 == suffix_type
            and bucket_start <= batch.start
            and self.tail[symbol] == batch.stop
        )
        num_pending = bucket_end - batch.stop
        return (
            num_pending
            if is_only_source
            and num_pending * (batch.stop - batch.start) <= self.space.block
            else 0
        )

    def _push_repetitions(
        self, batch: slice, symbol: int, num_pending: int, last_slot_by_lcp: np.ndarray
    ) -> None:
        """Bulk-push all suffixes formed by prepending repeats of `symbol` to those in the batch.

        Row d of the grid is the batch with d + 1 repeats prepended, so its LCPs are d + 1 longer.
        """
        symbols = np.array([symbol])
        depths = np.arange(num_pending)[:, None]
        grid = self.start[batch] - 1 - depths
        valid_indices = np.flatnonzero(
            np.logical_and.accumulate(self.text[grid] == symbol)
        )
        lcp = 0
        if self.limit:
            sources = np.arange(batch.stop - batch.start)
            base_lcp = self._prefixes(
                batch, sources, symbols, np.array([0, len(sources)]), last_slot_by_lcp
            )
            grid_lcp = np.minimum(base_lcp + depths, self.limit).ravel()[
                : valid_indices[-1] + 1
            ]
            lcp = np.minimum.reduceat(grid_lcp, np.append(0, valid_indices[:-1] + 1))
        starts = grid.ravel()[valid_indices]
        self._push(
            symbols, np.array([0, num_pending]), starts, self._read_before(starts), lcp
        )

    def _prefixes(
        self,
        batch: slice,
        sources: np.ndarray,
        symbols: np.ndarray,
        offsets: np.ndarray,
        last_slot_by_lcp: np.ndarray,
    ) -> np.ndarray:
        """Compute the LCP values of the induced suffixes.

        The LCP of adjacent suffixes in a bucket is 1 plus the minimum LCP popped between their
        sources. `last_slot_by_lcp` records where each LCP value was last popped before this batch.
        """
        batch_lcp = self.common[batch.start : batch.stop + 1].copy()
        group_starts = offsets[:-1]
        min_lcp = np.empty(len(sources), np.int64)
        min_lcp[1:] = np.minimum.reduceat(batch_lcp, sources + 1)[:-1]

        previous = self.last_source[symbols]
        min_before_batch = np.maximum.accumulate(last_slot_by_lcp).searchsorted(
            previous, "right"
        )
        min_within_batch = np.minimum.accumulate(batch_lcp)[sources[group_starts]]
        min_lcp[group_starts] = np.where(
            previous < 0, -1, np.minimum(min_before_batch, min_within_batch)
        )
        self.last_source[symbols] = batch.start + sources[offsets[1:] - 1]
        return np.minimum(min_lcp + 1, self.limit)


def _group_by_symbol(
    symbols: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group ascending indices by symbol; return the indices, group symbols and group offsets."""
    keys = symbols.astype(np.int64) << 24 | indices
    keys.sort()
    sorted_symbols = keys >> 24
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(sorted_symbols[1:], sorted_symbols[:-1], out=is_boundary[1:-1])
    offsets = is_boundary.nonzero()[0]
    return keys & 0xFFFFFF, sorted_symbols[offsets[:-1]], offsets


def _classify_suffixes(
    symbols: np.ndarray, alphabet_size: int, space: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text encoded as typed symbols, and the bucket boundaries of those symbols."""
    text = space.zeros(len(symbols), _index_dtype(2 * alphabet_size))
    bounds = space.zeros(2 * alphabet_size + 1, np.int64)
    text[-1], bounds[_END_MARK + 1] = _END_MARK, 1
    for block in reversed(space.blocks(len(symbols) - 1)):
        current = symbols[block]
        following = symbols[1:][block]
        run_ends = np.flatnonzero(np.append(current != following, True))
        is_s_type = np.append(current < following, text[block.stop] & 1 == RISING)[
            run_ends
        ]
        types = np.repeat(is_s_type, np.diff(run_ends, prepend=-1))[:-1]
        text[block] = current.astype(text.dtype) * 2 + types
        np.add.at(bounds[1:], text[block], 1)
    for block in space.blocks(len(bounds), 1):
        bounds[block] = np.cumsum(bounds[block]) + bounds[block.start - 1]
    return text, bounds


def _sort_lms_suffixes(
    text: np.ndarray, bounds: np.ndarray, max_lcp: int, space: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of the sorted LMS suffixes and their LCPs over typed symbols."""
    lms_starts = space.zeros(len(text) // 2 + 1, _index_dtype(len(text)))
    count = 0
    for block in space.blocks(len(text) - 1):
        positions = (
            np.flatnonzero(text[1:][block] & 1 > text[block] & 1) + block.start + 1
        )
        lms_starts[count : count + len(positions)] = positions
        count += len(positions)
    lms_starts = lms_starts[:count]

    ranks, order, alphabet_size = _rank_lms_substrings(text, bounds, lms_starts, space)
    if alphabet_size < count:
        order, reduced_lcp = sort_suffixes(
            ranks, alphabet_size, max_lcp // 2 + 1, space
        )
    else:
        reduced_lcp = space.zeros(count, np.uint8)

    starts = space.zeros(count, lms_starts.dtype)
    lms_lcp = space.zeros(count, _index_dtype(max_lcp))
    starts[0] = lms_starts[-1]
    for block in space.blocks(count, 1):
        starts[block] = lms_starts[order[block]]
        known_lcp = np.minimum(
            lms_starts[order[block] + reduced_lcp[block]] - starts[block], max_lcp
        )
        previous = starts[block.start - 1 : block.stop - 1]
        lms_lcp[block] = _extend_lcp(text, previous, starts[block], known_lcp, max_lcp)
    return starts, lms_lcp


def _rank_lms_substrings(
    text: np.ndarray, bounds: np.ndarray, lms_starts: np.ndarray, space: Workspace
) -> tuple[np.ndarray, np.ndarray, int]:
    """Rank the LMS substrings. Induced sorting orders them regardless of the initial LMS order.

    Returns each substring's rank, the LMS indices in rank order, and the number of distinct ranks.
    """
    queue = SuffixQueue(text, bounds, 0, space)
    queue.induce(lms_starts)
    lms_index_lookup = space.zeros(len(text) // 2 + 1, lms_starts.dtype)
    for block in space.blocks(len(lms_starts)):
        lms_index_lookup[lms_starts[block] // 2] = np.arange(block.start, block.stop)

    order = space.zeros(len(lms_starts), lms_starts.dtype)
    count = 0
    for block in space.blocks(len(text)):
        positions = queue.start[block][queue.types(block) > queue.before[block] & 1]
        order[count : count + len(positions)] = lms_index_lookup[positions // 2]
        count += len(positions)

    ranks = space.zeros(len(lms_starts), lms_starts.dtype)
    for block in space.blocks(len(lms_starts), 1):
        current = order[block]
        previous = order[block.start - 1 : block.stop - 1]
        lengths = lms_starts[current + 1] - lms_starts[current] + 1
        lcp = _extend_lcp(
            text,
            lms_starts[previous],
            lms_starts[current],
            np.zeros_like(lengths),
            lengths,
        )
        ranks[current] = ranks[previous[0]] + np.cumsum(lcp < lengths)
    return ranks, order, int(ranks[order[-1]]) + 1


def _extend_lcp(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray,
    max_lcp: np.ndarray | int,
) -> np.ndarray:
    """Extend the known LCP of each suffix pair by comparing symbols, up to `max_lcp`."""
    lcp = known_lcp.astype(np.int64)
    limits = np.broadcast_to(max_lcp, known_lcp.shape)
    active = np.flatnonzero(lcp < limits)
    while len(active):
        offsets = lcp[active]
        active = active[text[left[active] + offsets] == text[right[active] + offsets]]
        lcp[active] += 1
        active = active[lcp[active] < limits[active]]
    return lcp


def _index_dtype(max_value: int) -> type:
    return np.int32 if max_value < 2**31 else np.int64
