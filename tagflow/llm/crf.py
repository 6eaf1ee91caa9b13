"""Linear-chain conditional random field (CRF) for word-level language identification.

A word's emission score for a language is the sum of the weights of its character n-grams, prefixes,
suffixes and word list memberships. Learned transition weights link adjacent labels (Lafferty,
McCallum and Pereira, 2001). All functions are vectorized over batches of texts.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagflow.llm.batches import split_bytes, flatten_bytes, lengths_to_offsets, ranges

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
WORDS_PER_RUN = 24

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHAINS_PER_STEP, _LEARNING_RATE = 192, 0.25


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order. A word is a run of letters and combining marks."""

    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenize texts into lowercase UTF-32 words, with code point offsets within each text."""
        code_points = np.frombuffer(
            (" ".join(texts) + " ").encode("utf-32-le"), np.uint32
        )
        to_lower, is_letter = _build_char_tables(code_points)
        lowercased = to_lower.take(code_points)
        in_word = lowercased != 0
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        spellings = split_bytes(lowercased[in_word], lengths_to_offsets(ends - starts))
        if not is_letter[code_points[starts]].all():
            has_letter = np.logical_or.reduceat(is_letter.take(code_points), starts)
            starts = starts[has_letter]
            ends = ends[has_letter]
            spellings = spellings.filter(has_letter)
        text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        counts = np.diff(np.searchsorted(starts, text_offsets))
        shift = np.repeat(text_offsets[:-1], counts)
        return cls(counts, starts - shift, ends - shift, spellings)


def _build_char_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: lowercase form (0 unless a letter or mark), and is-letter."""
    is_letter = np.zeros(code_points.max() + 1, bool)
    to_lower = np.zeros(len(is_letter), np.uint32)
    for code in np.flatnonzero(np.bincount(code_points)).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            to_lower[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    return to_lower, is_letter


class Features:
    """Hashed n-gram and affix features for a batch of words, plus each word's lexicon index."""

    def __init__(self, spellings: pa.Array, lexicon: pa.Array):
        data, offsets = flatten_bytes(spellings)
        chars = data.view(np.uint32)
        offsets = offsets // 4
        self.firsts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.entries = (
            pc.index_in(spellings, lexicon).fill_null(len(lexicon)).to_numpy()
        )

        self.ngrams, ngram_hash = [], np.uint32(1)
        remaining = np.repeat(offsets[1:], self.lengths) - np.arange(len(chars))
        for shift in range(MAX_NGRAM_LENGTH):
            ngram_hash = _extended(
                ngram_hash, np.roll(chars, -shift) * (remaining > shift)
            )
            self.ngrams.append(ngram_hash >> (32 - FEATURE_BITS))

        self.affixes = []
        for start, step, affix_hash in (self.firsts, 1, 1 << 24), (
            offsets[1:] - 1,
            -1,
            1 << 25,
        ):
            for i in range(MAX_AFFIX_LENGTH):
                char = chars.take(start + step * i, mode="clip")
                affix_hash = _extended(affix_hash, char * (self.lengths > i))
                self.affixes.append(affix_hash >> (32 - FEATURE_BITS))


def _extended(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> 15)) + chars) * _HASH_MULTIPLIER


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights. Row i of `listed` flags the languages whose word lists contain `lexicon[i]`."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    feature_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: Features) -> np.ndarray:
        ngram_scores = sum(
            self.feature_weights.take(ids, axis=0) for ids in features.ngrams
        )
        affix_scores = sum(
            self.feature_weights.take(ids, axis=0) for ids in features.affixes
        )
        lexicon_scores = (
            self.listed.take(features.entries, axis=0) @ self.lexicon_weights
        )
        return (
            np.add.reduceat(ngram_scores, features.firsts)
            + affix_scores
            + lexicon_scores
        )

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability per language, conditioned on its whole text."""
        distinct = words.spellings.dictionary_encode()
        scores = self.scores(Features(distinct.dictionary, self.lexicon))
        emissions = _scores_to_potentials(scores).take(
            distinct.indices.to_numpy(), axis=0
        )
        return forward_backward(emissions, words.counts, np.exp(self.transitions))[0]


def _scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def forward_backward(
    emissions: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    count_moves: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and, if `count_moves` is set, expected transition counts.

    `emissions` holds the potentials of the concatenated sequences. They are reordered time-major,
    longest sequence first, so that one matrix product advances every sequence by one word.
    """
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    step_offsets = lengths_to_offsets(batch_sizes)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_idx = step_offsets[ranges(0, lengths)] + np.repeat(ranks, lengths)
    order = np.empty_like(packed_idx)
    order[packed_idx] = np.arange(len(packed_idx))

    emissions = emissions.take(order, axis=0)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    normalizers = np.ones_like(emissions)
    ones = np.ones_like(transitions)
    expected_counts = np.zeros_like(transitions)
    offsets = step_offsets.tolist()

    initial = forward[: np.count_nonzero(lengths)]
    initial /= initial.dot(ones)
    for prev_start, start, stop in zip(offsets, offsets[1:], offsets[2:]):
        current = forward[start:stop]
        current *= forward[prev_start : prev_start + stop - start].dot(transitions)
        current /= current.dot(ones, out=normalizers[start:stop])
    emissions /= normalizers
    for prev_start, start, stop in zip(
        offsets[-3::-1], offsets[-2::-1], reversed(offsets)
    ):
        message = emissions[start:stop] * backward[start:stop]
        prev_rows = slice(prev_start, prev_start + stop - start)
        backward[prev_rows] = message.dot(transitions.T)
        if count_moves:
            expected_counts += forward[prev_rows].T.dot(message)
    forward *= backward
    forward /= forward.dot(ones)
    return forward.take(packed_idx, axis=0), expected_counts * transitions


def sample_word_runs(text: str, words: Words, count: int, seed: int) -> Iterator[str]:
    """Yield `count` random runs of up to `WORDS_PER_RUN` consecutive words from one text."""
    rng = np.random.default_rng(seed)
    num_words = len(words.starts)
    lengths = np.minimum(
        rng.integers(1, WORDS_PER_RUN, count, endpoint=True), num_words
    )
    for first, length in (
        zip(rng.integers(num_words - lengths + 1), lengths) if num_words else ()
    ):
        yield text[words.starts[first] : words.ends[first + length - 1]]


def fit(
    runs: Sequence[tuple[str, str]],
    word_lists: Sequence[tuple[str, bytes]],
    steps: int,
    seed: int,
) -> LanguageModel:
    """Train with AdaGrad, maximizing the likelihood of sequences spliced from monolingual runs.

    `runs` holds (language, text) pairs and `word_lists` holds (language, spelling) pairs.
    """
    labels = np.array([label for label, _ in runs], object)
    languages, run_labels = np.unique(labels, return_inverse=True)
    words = Words.of([text for _, text in runs])
    num_labels = len(languages)
    word_labels = np.repeat(run_labels, words.counts)

    lexicon = pa.array(
        [word for _, word in word_lists], pa.large_binary()
    ).dictionary_encode()
    membership = np.zeros((len(lexicon.dictionary) + 1, num_labels), bool)
    entry_labels = np.searchsorted(
        languages, np.array([label for label, _ in word_lists], object)
    )
    membership[lexicon.indices.to_numpy(), entry_labels] = True

    weights = [
        np.zeros((rows, num_labels), np.float32)
        for rows in (1 << FEATURE_BITS, num_labels, num_labels)
    ]
    model = LanguageModel(list(languages), lexicon.dictionary, membership, *weights)
    grad_sq_sums = [np.full_like(param, 1e-2) for param in weights]
    rng = np.random.default_rng(seed)
    for _ in range(steps if len(word_labels) else 0):
        word_idx, lengths = _build_mixed_sequences(words.counts, rng)
        features = Features(words.spellings.take(word_idx), model.lexicon)
        grads = _compute_gradient(model, features, word_labels[word_idx], lengths)
        for param, grad_sq_sum, grad in zip(weights, grad_sq_sums, grads):
            grad_sq_sum += grad * grad
            param += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum)
    return model


def _build_mixed_sequences(
    counts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Concatenate random pairs of runs and return the word indices and sequence lengths."""
    runs = rng.choice(np.flatnonzero(counts), 2 * _CHAINS_PER_STEP)
    return ranges(lengths_to_offsets(counts)[runs], counts[runs]), counts[runs].reshape(
        -1, 2
    ).sum(axis=1)


def _compute_gradient(
    model: LanguageModel, features: Features, labels: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the feature, lexicon and transition gradients (observed minus expected counts)."""
    emissions = _scores_to_potentials(model.scores(features))
    transitions = np.exp(model.transitions)
    marginals, expected_counts = forward_backward(
        emissions, lengths, transitions, count_moves=True
    )
    one_hot = np.eye(len(transitions), dtype=np.float32)[labels]
    residuals = one_hot - marginals

    ids = np.concatenate(features.ngrams + features.affixes)
    char_residuals = np.repeat(residuals, features.lengths, axis=0)
    contributions = np.concatenate(
        [char_residuals] * len(features.ngrams) + [residuals] * len(features.affixes)
    )
    feature_grads = [
        np.bincount(ids, column, 1 << FEATURE_BITS) for column in contributions.T
    ]
    next_idx = np.flatnonzero(ranges(0, lengths))
    return [
        np.column_stack(feature_grads).astype(np.float32),
        model.listed[features.entries].T @ residuals,
        one_hot[next_idx - 1].T @ one_hot[next_idx] - expected_counts,
    ]
