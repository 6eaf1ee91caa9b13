"""Fuzzy join keys that match 64-bit fingerprints within a Hamming distance of 3.

The binary Golay code decodes any 23-bit word to one of 4,096 codewords. Each fingerprint is split
into three segments. An even-parity segment is hashed to the index of its codeword; an odd-parity
segment is also hashed to the indices of its one-bit neighbours, for at most six indices. Segments
that differ in one bit have opposite parities, so they share an index.

Three bit errors either leave one segment intact and another with at most one error, or put one
error in each segment. The first case is covered by keys that pair an exact segment with an index
of another segment, and the second by keys that combine one index from each segment. This gives
about 50 keys per fingerprint, and two unrelated fingerprints share 2 ** -23 keys on average.
"""

from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial of the (23, 12) Golay code, and the shift and width of each segment.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_table() -> np.ndarray:
    """Build the lookup table from syndrome to error pattern.

    The Golay code is perfect, so each syndrome has exactly one pattern of at most three bits.
    """
    bit_positions = (
        bits for weight in range(4) for bits in combinations(range(_LENGTH), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_positions])
    return errors[np.argsort(_compute_syndromes(errors))]


_ERROR_PATTERNS = _build_error_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each 23-bit word."""
    return (words ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS


def nearby_codeword_indices(segments: np.ndarray, width: int) -> np.ndarray:
    """Return each segment's distinct codeword indices, padded to six columns with -1."""
    flip_masks = (
        np.append(0, 1 << np.arange(width)) * (np.bitwise_count(segments) & 1)[:, None]
    )
    indices = np.sort(decode((segments[:, None] ^ flip_masks).astype(np.int32)))
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -6:]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all join keys and, for each key, the row index of its fingerprint."""
    exact = [fingerprints >> shift & ((1 << width) - 1) for shift, width in _SEGMENTS]
    fuzzy = [
        nearby_codeword_indices(segment, width)
        for segment, (_, width) in zip(exact, _SEGMENTS)
    ]
    key_families = [(exact[i], [fuzzy[j]]) for i, j in permutations(range(3), 2)]
    # One error in each segment flips all three parities, so their pairwise XORs are unchanged.
    parity_a, parity_b, parity_c = (
        np.bitwise_count(segment).astype(np.int64) & 1 for segment in exact
    )
    key_families.append(((parity_a ^ parity_b) << 1 | parity_a ^ parity_c, fuzzy))

    all_keys, all_rows = [], []
    for family_id, (keys, index_tables) in enumerate(key_families):
        rows = np.arange(len(fingerprints))
        for indices in index_tables:
            key_positions, columns = np.nonzero(indices[rows] >= 0)
            rows = rows[key_positions]
            keys = keys[key_positions] << _INDEX_BITS | indices[rows, columns]
        all_keys.append(keys * len(key_families) + family_id)
        all_rows.append(rows)
    return np.concatenate(all_keys), np.concatenate(all_rows)
