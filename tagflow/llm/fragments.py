"""Split texts into fragments so that identical byte windows can be co-located in one shard.

A window's *anchor* is its minimizer: the smallest hash among its substrings of a fixed, shorter
width. It depends only on the window's bytes, and adjacent windows usually share it (Roberts et al.,
2004). A *fragment* is a run of consecutive windows with the same anchor. Every window belongs to
exactly one fragment, and the anchor of a duplicated window has at least two fragments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tagflow.llm.batches import flatten_bytes, slice_batches, ranges, splitmix64

_SLICE_BYTES = 1024 * 1024
_WINDOWS_PER_BLOCK = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cut_fragments(
    batches: Iterator[pa.RecordBatch], width: int, anchor_width: int
) -> Iterator[pa.RecordBatch]:
    """Expand (key, bytes) rows into one (key, start, length, anchor, digest) row per fragment."""
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        if len(data) < width:
            continue
        changes, anchors, recurrences = _find_anchor_changes(data, width, anchor_width)
        starts = np.union1d(changes, offsets[:-1][offsets[:-1] < len(data)])
        next_idx = np.searchsorted(recurrences, starts, "right")
        starts = np.union1d(starts, recurrences[next_idx[next_idx < len(recurrences)]])
        rows = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - width + 1
        )

        # Only periodic text keeps one anchor for more than `max_windows` windows. Splitting it at
        # multiples of the period produces identical fragments.
        max_windows = width - anchor_width + 1
        recurs_at = np.append(recurrences, len(data))[
            np.searchsorted(recurrences, starts, "right")
        ]
        strides = max_windows - max_windows % np.minimum(
            recurs_at - starts, max_windows
        )
        counts = np.maximum(0, -((starts - stops) // strides))
        rows, starts, stops, strides = np.repeat(
            [rows, starts, stops, strides], counts, axis=1
        )
        starts += ranges(0, counts) * strides
        lengths = np.minimum(stops - starts, strides) + width - 1

        view, spans = memoryview(data), zip(
            starts.tolist(), (starts + lengths).tolist()
        )
        digests = [xxhash.xxh3_128_digest(view[start:end]) for start, end in spans]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors[np.searchsorted(changes, starts, "right") - 1].view(
                    np.int64
                ),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _find_anchor_changes(
    data: np.ndarray, width: int, anchor_width: int
) -> list[np.ndarray]:
    """Return the offsets where the anchor changes, the new anchors, and the recurrence offsets.

    An anchor recurs when its substring slides out of the window and an identical one replaces it.
    """
    changes, anchors, recurrences = [], [], []
    for start in range(0, len(data) - width + 1, _WINDOWS_PER_BLOCK):
        hashes = data[start : start + _WINDOWS_PER_BLOCK + width].astype(np.uint64)
        for step in _doubling_steps(anchor_width):
            mixed = hashes[:-step] * _HASH_MULTIPLIER
            mixed ^= mixed >> np.uint64(29)
            mixed += hashes[step:]
            hashes = mixed
        minima = hashes = splitmix64(hashes)
        for step in _doubling_steps(width - anchor_width + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        unchanged = minima[1:] == minima[:-1]
        change_idx = np.flatnonzero(np.append(start == 0, ~unchanged))
        changes.append(change_idx + start)
        anchors.append(minima[change_idx])
        recurrences.append(
            np.flatnonzero(unchanged & (hashes[: len(unchanged)] == minima[1:]))
            + start
            + 1
        )
    return [np.concatenate(parts) for parts in (changes, anchors, recurrences)]


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that build a sliding aggregate over `width` elements by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step
