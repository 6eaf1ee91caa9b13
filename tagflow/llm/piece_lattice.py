"""Segmentation sampling from the lattice of a SentencePiece vocabulary (Kudo, 2018).

The forward pass sums the weights of all segmentations of each prefix. The backward pass samples the
last piece in proportion to its share of that sum, then the piece before it, and so on. Texts are
first split at boundaries that no piece can span, so that identical words share one forward pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tagflow.llm.batches import (
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    splitmix64,
)

_SPACE_MARK = "▁"
_WORDS_PER_LATTICE = 500_000

# Low enough that byte fallback is only used where no piece covers the byte.
_FALLBACK_WEIGHT = -1000.0


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log probability of each piece, and a trie of the reversed pieces.

    Trie node i + 1 is reached by `trie_edges[i]`, encoded as 256 * parent + byte, and maps to the
    piece `trie_pieces[i]`, or -1 if none. `spanned` marks the byte pairs that occur inside a piece.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    is_fallback: np.ndarray
    trie_edges: np.ndarray
    trie_pieces: np.ndarray
    spanned: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model. Byte fallback is required for lossless decoding."""
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        is_fallback = np.array([model.is_byte(i) for i in ids])
        if is_fallback.sum() != 256:
            raise ValueError(f"{model_file} has no byte fallback")
        surfaces = [_piece_to_bytes(model, i) for i in ids]

        edge_to_node: dict[int, int] = {}
        node_to_piece: dict[int, int] = {}
        spanned = np.zeros((256, 256), bool)
        for piece_id in np.argsort(~is_fallback, kind="stable").tolist():
            node, surface = 0, list(surfaces[piece_id])
            for byte in reversed(surface):
                node = edge_to_node.setdefault(256 * node + byte, len(edge_to_node) + 1)
            node_to_piece[node] = piece_id
            spanned[surface[:-1], surface[1:]] = True
        return cls(
            pa.array(surfaces, pa.large_binary()),
            _log_probs(np.array([model.get_score(i) for i in ids])),
            is_fallback,
            np.array(list(edge_to_node)),
            np.array(
                [node_to_piece.get(node, -1) for node in edge_to_node.values()],
                np.int32,
            ),
            spanned.ravel(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, stripping one leading space and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.surfaces))
        data, ends = flatten_bytes(
            self.surfaces.take(pa.array(flat_ids, mask=~in_vocab))
        )
        texts = split_bytes(
            data, ends[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        trimmed = pc.binary_replace_slice(texts, 0, 1, "")
        decoded = pc.if_else(pc.starts_with(texts, " "), trimmed, texts)
        return decoded.cast(pa.binary())


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if (
        model.is_control(piece_id)
        or model.is_unknown(piece_id)
        or model.is_unused(piece_id)
    ):
        return b""
    return piece.replace(_SPACE_MARK, " ").encode()


def _log_probs(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE ranks to log probabilities by Zipf's law."""
    if (scores != scores.round()).any():
        return scores
    ranks = 1 + np.minimum(-scores, len(scores))
    return -np.log(ranks * np.sum(1 / np.arange(1, len(scores) + 1)))


class SegmentationSampler:
    """Samples segmentations with probability proportional to their likelihood ** `alpha`."""

    def __init__(self, vocabulary: Vocabulary, alpha: float):
        self.vocabulary = vocabulary
        self.trie = pd.Index(vocabulary.trie_edges)
        self.weights = alpha * vocabulary.log_probs
        self.weights[vocabulary.is_fallback] = _FALLBACK_WEIGHT

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample piece ids for each text. The result depends only on the text's bytes and seed."""
        prefixed = pc.binary_join_element_wise(b" ", texts, b"")
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, b""), texts, prefixed))
        if not len(data):
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self.vocabulary.spanned.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)

        # Each piece's random draw depends on the row's seed and the piece's end offset in the row.
        streams = splitmix64(seeds.view(np.uint64)) - offsets[:-1].astype(np.uint64)
        streams = np.repeat(streams, np.diff(np.searchsorted(splits, offsets)))
        sampled_ids = np.full(len(data), -1, np.int32)
        for first in range(0, len(streams), _WORDS_PER_LATTICE):
            stop = first + _WORDS_PER_LATTICE
            for starts, pieces in self._draw(
                data, splits[first : stop + 1], streams[first:stop]
            ):
                sampled_ids[starts] = pieces
        starts = np.flatnonzero(sampled_ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), sampled_ids[starts]
        )

    def _draw(
        self, data: np.ndarray, splits: np.ndarray, streams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start offsets and ids of sampled pieces, working backwards from each word's end."""
        words = split_bytes(data, splits).dictionary_encode()
        lattice = _Lattice(words.dictionary, self)
        nodes = lattice.last_nodes[words.indices.to_numpy()]
        ends = splits[1:]
        while len(nodes):
            draws = (
                splitmix64(streams + ends.view(np.uint64)) >> np.uint64(11)
            ) * 2.0**-53
            edges = lattice.draw_edges(nodes, draws)
            nodes = lattice.sources[edges]
            ends = ends - lattice.lengths[edges]
            yield ends, lattice.pieces[edges]
            active = np.flatnonzero(nodes >= 0)
            nodes = nodes[active]
            ends = ends[active]
            streams = streams[active]


class _Lattice:
    """Forward-filtered lattices of distinct words, with a node per byte and an edge per piece.

    Nodes are ordered by their depth in the word, so the forward pass takes one vectorized step per
    depth for all words. The edges into node i are `firsts[i]` to `firsts[i + 1]`, and node -1 is
    the start of every word.
    """

    def __init__(self, words: pa.Array, sampler: SegmentationSampler):
        data, offsets = flatten_bytes(words)
        sizes = np.diff(offsets)
        depths = ranges(0, sizes)
        level_offsets = lengths_to_offsets(np.bincount(depths))
        node_ids = level_offsets[depths] + np.repeat(
            np.argsort(np.argsort(-sizes)), sizes
        )
        self.last_nodes = node_ids[offsets[1:] - 1]
        self._match_pieces(data, depths, node_ids, sampler)

        log_sums = np.zeros(len(data) + 1)
        self.shares = sampler.weights[self.pieces]
        in_degrees = np.diff(self.firsts)
        for lo, hi in zip(level_offsets.tolist(), level_offsets[1:].tolist()):
            edges = slice(self.firsts[lo], self.firsts[hi])
            edge_starts = self.firsts[lo:hi] - edges.start
            counts = in_degrees[lo:hi]
            path_scores = self.shares[edges] + log_sums[self.sources[edges]]
            maxima = np.maximum.reduceat(path_scores, edge_starts)
            exps = np.exp(path_scores - maxima.repeat(counts))
            sums = np.add.reduceat(exps, edge_starts)
            log_sums[lo:hi], self.shares[edges] = maxima + np.log(
                sums
            ), exps / sums.repeat(counts)

    def _match_pieces(
        self,
        data: np.ndarray,
        depths: np.ndarray,
        node_ids: np.ndarray,
        sampler: SegmentationSampler,
    ) -> None:
        """Build edges by trie matching backwards from every byte, with one-byte edges first."""
        matches = []
        in_degrees = np.zeros(len(data), np.int32)
        ends = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        while len(ends):
            lookback = len(matches)
            states = sampler.trie.get_indexer(256 * states + data[ends - lookback])
            pieces = sampler.vocabulary.trie_pieces[states]
            matched = np.flatnonzero((states >= 0) & (pieces >= 0))
            has_prefix = depths[ends] > lookback
            nodes = node_ids[ends[matched]]
            sources = np.where(
                has_prefix[matched], node_ids[ends[matched] - lookback - 1], -1
            )
            matches.append((nodes, in_degrees[nodes], sources, pieces[matched]))
            in_degrees[nodes] += 1
            active = np.flatnonzero((states >= 0) & has_prefix)
            ends, states = ends[active], states[active] + 1

        self.firsts = lengths_to_offsets(in_degrees)
        self.sources, self.pieces, self.lengths = np.empty(
            (3, self.firsts[-1]), np.int32
        )
        for length, (nodes, ranks, sources, pieces) in enumerate(matches, 1):
            edges = self.firsts[nodes] + ranks
            self.sources[edges], self.pieces[edges], self.lengths[edges] = (
                sources,
                pieces,
                length,
            )

    def draw_edges(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Select an incoming edge for each node by inverse CDF sampling with its uniform draw."""
        edges = self.firsts[nodes + 1] - 1
        first_edges = self.firsts[nodes]
        pending, residuals = np.arange(len(nodes)), draws
        while len(pending):
            candidates = edges[pending]
            residuals = residuals - self.shares[candidates]
            unresolved = np.flatnonzero(
                (residuals >= 0) & (candidates > first_edges[pending])
            )
            pending = pending[unresolved]
            residuals = residuals[unresolved]
            edges[pending] -= 1
        return edges
