"""Per-task byte-level BPE codec: encode text, decode token ids, and concatenate encoded texts."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagflow.functions.text import WHITESPACE
from tagflow.llm.batches import split_bytes, flatten_bytes, lengths_to_offsets
from tagflow.llm.bpe_merges import (
    ID_TYPE,
    MAX_PIECE_LENGTH,
    MergeTable,
    PreTokenizer,
    is_char_start,
)

# Tokens re-encoded on each side of a concatenation boundary: the initial window size, and the size
# at which the window slides forward instead of growing.
FIRST_WINDOW, WIDEST_WINDOW = 32, 4_096

_WORDS_PER_CALL = 1_024
# A pre-tokenizer boundary depends on four characters on either side, each up to four bytes long.
_PATTERN_REACH = 16

# Vocabularies map these bytes to themselves, and all other bytes to characters from U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_STAND_INS = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=0x100))
_WRITTEN_AS = {byte: code_point for code_point, byte in _STAND_INS.items()}
_ALPHABET = [chr(_WRITTEN_AS.get(byte, byte)) for byte in range(256)]
_MAY_END_SPACE = np.isin(np.arange(256), [space.encode()[-1] for space in WHITESPACE])


def require_byte_level(definition: dict) -> None:
    """Raise ValueError unless the tokenizer is plain byte-level BPE (lossless, deterministic)."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("the tokenizer must be plain byte-level BPE")


class Codec:
    """Tokenizer wrapper that stores token bytes and merge rules as arrays for vectorized use."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        special = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        bytes_by_id = {
            token_id: special.get(token_id)
            or token.translate(_STAND_INS).encode("latin-1")
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        # An extra empty entry at the end is the sentinel for all unknown ids.
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())
        data, offsets = flatten_bytes(self.spellings)
        self.sizes = np.diff(offsets)
        self.is_whole = is_char_start(data.take(offsets[:-1], mode="clip"))
        # Maximum distance in bytes over which cutting a text can affect its pre-tokenization.
        self.reach = _PATTERN_REACH + max(map(len, special.values()), default=0)
        special_has_space = any(b" " in token for token in special.values())
        self.spaces_split = (
            self.tokenizer.pre_tokenizer.use_regex and not special_has_space
        )
        model = json.loads(definition)["model"]
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self.splitter = PreTokenizer(pre_tokenizer)
        self.merges = None
        if pre_tokenizer.use_regex and all(
            token in model["vocab"] for token in _ALPHABET
        ):
            self.merges = MergeTable(model, _ALPHABET)
        escaped = (
            "".join(f"\\x{byte:02x}" for byte in token) for token in special.values()
        )
        self.any_special = "|".join(escaped)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids.

        Tokens never cross a word boundary, so each distinct word is encoded only once.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.spaces_split:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_MAY_END_SPACE.take(data[:-1])
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_bytes(data, word_offsets).dictionary_encode()
        packed, packed_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return split_bytes(
            packed, packed_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def decode(self, packed: pa.Array) -> list[str]:
        """Decode each row's packed token ids to text."""
        data, offsets = flatten_bytes(packed)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("packed ids take four bytes each")
        ids = np.minimum(data.view(ID_TYPE), len(self.spellings) - 1)
        token_bytes, token_offsets = flatten_bytes(self.spellings.take(ids))
        texts = split_bytes(
            token_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        ).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token ids of two concatenated texts, re-encoding only around the boundary.

        A token sequence is a text's encoding if and only if no adjacent pair would merge
        differently in isolation. The re-encoded window can therefore be spliced into either side
        at any token they share at the same offset, at least `reach` bytes from every cut. The
        window grows until both sides have such a token. A long run of one character may never
        align, in which case the window slides forward.
        """
        lookbehind = lookahead = FIRST_WINDOW
        while len(right):
            start = max(len(left) - lookbehind, 0)
            stop = min(lookahead, len(right))
            while start and not self.is_whole[left[start]]:
                start -= 1
            while stop < len(right) and not self.is_whole[right[stop]]:
                stop += 1
            tail, head = left[start:], right[:stop]
            window_bytes, _ = flatten_bytes(
                self.spellings.take(np.concatenate([tail, head]))
            )
            window = self._encode([window_bytes.tobytes().decode()])
            before = self._agreement(tail, window) if start else (0, 0)
            after = (
                self._agreement(head[::-1], window[::-1])
                if stop < len(right)
                else (0, 0)
            )
            if before and after:
                middle = window[before[1] : len(window) - after[1]]
                return np.concatenate(
                    [left[: start + before[0]], middle, right[stop - after[0] :]]
                )
            if before and lookahead >= WIDEST_WINDOW:
                left = np.concatenate([left[: start + before[0]], window[before[1] :]])
                right = right[stop:]
            elif before:
                lookahead *= 2
            else:
                lookbehind *= 2
        return left

    def _agreement(
        self, side: np.ndarray, window: np.ndarray
    ) -> tuple[int, int] | None:
        """Find the first safe splice point of two encodings that start at the same edge.

        Return the shared token's index in each encoding, or None if there is no such token.
        """
        offsets = lengths_to_offsets(self.sizes[side])
        window_offsets = lengths_to_offsets(self.sizes[window])
        window_idx = np.searchsorted(window_offsets[:-1], offsets[:-1], "right") - 1
        is_shared = (window_offsets[window_idx] == offsets[:-1]) & (
            window[window_idx] == side
        )
        safe_idx = np.flatnonzero(
            is_shared
            & (offsets[:-1] >= self.reach)
            & (offsets[1:] <= offsets[-1] - self.reach)
        )
        return (safe_idx[0], window_idx[safe_idx[0]]) if len(safe_idx) else None

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if not self.merges:
            return self._tokenized(words)
        if not self.any_special:
            return self._merged(words)
        has_special = np.asarray(pc.match_substring_regex(words, self.any_special))
        return self._tokenized_where(has_special, words, otherwise=self._merged)

    def _merged(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        piece_offsets = self.splitter.cuts(data, offsets)
        pieces = split_bytes(data, piece_offsets).dictionary_encode()
        is_long = np.diff(flatten_bytes(pieces.dictionary)[1]) > MAX_PIECE_LENGTH
        ids = self._tokenized_where(
            is_long, pieces.dictionary, otherwise=self.merges.apply
        )
        packed, packed_offsets = flatten_bytes(ids.take(pieces.indices))
        return split_bytes(
            packed, packed_offsets[np.searchsorted(piece_offsets, offsets)]
        )

    def _tokenized_where(
        self,
        mask: np.ndarray,
        texts: pa.Array,
        otherwise: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        if not mask.any():
            return otherwise(texts)
        ids = [otherwise(texts.filter(~mask)), self._tokenized(texts.filter(mask))]
        indices = np.where(mask, len(ids[0]) + np.cumsum(mask), np.cumsum(~mask)) - 1
        return pa.concat_arrays(ids).take(indices)

    def _tokenized(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids using the underlying tokenizer."""
        words = texts.view(pa.large_string()).to_numpy(zero_copy_only=False)
        batches = np.split(words, range(_WORDS_PER_CALL, len(words), _WORDS_PER_CALL))
        ids = np.concatenate([self._encode(batch.tolist()) for batch in batches])
        return split_bytes(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.sizes[ids]), flatten_bytes(texts)[1]
            ),
        )

    def _encode(self, texts: list[str]) -> np.ndarray:
        """Encode each text independently and return the concatenated token ids."""
        encoding = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)
