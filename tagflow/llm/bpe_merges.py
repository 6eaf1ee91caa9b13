"""Vectorized pre-tokenization and BPE merging for batches of short words."""

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tagflow.llm.batches import split_bytes, flatten_bytes, lengths_to_offsets, ranges

ID_TYPE = np.dtype("<u4")
# Each merge shifts the rest of its piece, so the cost is quadratic in this length.
MAX_PIECE_LENGTH = 64

_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A letter, a digit and a symbol. A character that is split from all three is whitespace.
_PROBE_CHARS = "a1!"
_WHITESPACE_CLASS = len(_PROBE_CHARS) + 1
_NO_MERGE = np.iinfo(np.uint32).max // MAX_PIECE_LENGTH


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


class PreTokenizer:
    """Vectorized byte-level pre-tokenizer. Each character's class is probed once and cached."""

    def __init__(self, pattern: ByteLevel):
        self.pattern = pattern
        self.kinds = np.zeros(0x110000, np.uint8)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the piece boundaries in a buffer of concatenated texts."""
        is_text_edge = np.zeros(len(data) + 1, bool)
        is_text_edge[offsets] = True
        char_starts = np.flatnonzero(is_char_start(data))
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        classes = self._kinds_of(code_points)
        is_last_space = (
            (classes[:-1] == _WHITESPACE_CLASS)
            & (classes[1:] != _WHITESPACE_CLASS)
            & ~is_text_edge[char_starts[1:]]
        )
        is_leading_space = is_last_space & (code_points[:-1] == ord(" "))
        is_boundary = is_text_edge.copy()
        is_boundary[
            char_starts[1:][(classes[1:] != classes[:-1]) & ~is_leading_space]
        ] = True
        is_boundary[char_starts[:-1][is_last_space]] = True
        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTION_SUFFIXES:
            pos = apostrophes + 1
            for letter in suffix:
                pos = (
                    pos[~is_text_edge[pos] & (data.take(pos, mode="clip") == letter)]
                    + 1
                )
            is_boundary[pos - len(suffix)], is_boundary[pos] = False, True
        return np.flatnonzero(is_boundary)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(code_points[self.kinds.take(code_points) == 0]):
            piece_counts = [
                len(self.pattern.pre_tokenize_str(probe + chr(code_point)))
                for probe in _PROBE_CHARS
            ]
            self.kinds[code_point] = [*piece_counts, 1].index(1) + 1
        return self.kinds.take(code_points)


class MergeTable:
    """A vocabulary's BPE merge rules in rank order. `alphabet` maps each byte to its token."""

    def __init__(self, model: dict, alphabet: list[str]):
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = np.array(
            [(vocab[a] << 32 | vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        )
        keys, merged_ids = rules.reshape(-1, 2).T
        keep_mask = ~pd.Index(keys).duplicated(keep="last")
        self.pairs = pd.Index(keys[keep_mask])
        self.merged = merged_ids[keep_mask].astype(ID_TYPE)
        self.byte_ids = np.array([vocab[token] for token in alphabet], ID_TYPE)
        self.byte_ranks = self._ranks(
            self.byte_ids.repeat(256), np.tile(self.byte_ids, 256)
        )

    def apply(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces of up to `MAX_PIECE_LENGTH` bytes as packed token ids.

        Pieces with the same token count form the columns of one matrix. Each iteration applies
        the lowest-ranked merge in every column, leftmost on ties, and batches the results with
        the pieces that were one token shorter.
        """
        data, offsets = flatten_bytes(pieces)
        ids = self.byte_ids.take(data)
        lengths = np.diff(offsets)
        ranks = self.byte_ranks.take(data.astype(np.uint16) << 8 | np.roll(data, -1))
        counts = lengths.copy()
        max_length = lengths.max(initial=0)
        piece_idx = np.empty(0, np.int64)
        state = np.empty((2, max_length, 0), ID_TYPE)
        for width in range(max_length, 0, -1):
            positions = np.arange(width, dtype=ID_TYPE)[:, None]
            new_piece_idx = np.flatnonzero(lengths == width)
            byte_idx = offsets[new_piece_idx] + positions
            piece_idx = np.concatenate([piece_idx, new_piece_idx])
            state = np.concatenate(
                [state, [ids.take(byte_idx), ranks.take(byte_idx)]], axis=2
            )
            state[1, -1] = _NO_MERGE
            best_rank, merge_pos = np.divmod(
                (state[1] * MAX_PIECE_LENGTH + positions).min(axis=0), MAX_PIECE_LENGTH
            )
            done = np.flatnonzero(best_rank == _NO_MERGE)
            active = np.flatnonzero(best_rank != _NO_MERGE)
            ids[offsets[piece_idx[done]] + positions] = state[0].take(done, axis=1)
            counts[piece_idx[done]] = width
            piece_idx = piece_idx[active]
            state = self._merged_at(
                state.take(active, axis=2),
                merge_pos[active].astype(int),
                best_rank[active],
            )
        return split_bytes(
            ids.take(ranges(offsets[:-1], counts)), lengths_to_offsets(counts)
        )

    def _merged_at(
        self, state: np.ndarray, pos: np.ndarray, merge_ranks: np.ndarray
    ) -> np.ndarray:
        """Apply one merge per column and return the updated tokens and adjacent-pair ranks."""
        width = state.shape[1] - 1
        columns = np.arange(len(pos))
        is_before = np.arange(width)[:, None] < pos
        tokens, ranks = state = (
            state[:, 1:] + (state[:, :-1] - state[:, 1:]) * is_before
        )
        tokens[pos, columns] = merged = self.merged.take(merge_ranks)
        ranks[pos - 1, columns] = self._ranks(tokens[pos - 1, columns], merged)
        ranks[pos, columns] = self._ranks(
            merged, tokens[np.minimum(pos + 1, width - 1), columns]
        )
        return state

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.minimum(ranks.astype(ID_TYPE), _NO_MERGE)
