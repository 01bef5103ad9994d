"""Character n-gram extraction and interpolated Kneser-Ney models backed by sorted hash arrays.

N-grams are stored as rows of a code point matrix: column 0 is the predicted character and column ``j`` is the
character ``j`` positions before it. Zero marks a word boundary.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from podiumfit.llm.batches import (
    get_bytes_and_offsets,
    find_sorted,
    lengths_to_offsets,
    segment_sums,
)

# Probability mass left over after all orders is spread uniformly over this many characters.
_ALPHABET_SIZE = 4096


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row."""
    hashes = np.zeros(len(matrix), np.uint64)
    for code_points in matrix.T:
        hashes += code_points
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


@dataclass(frozen=True)
class CharacterNgrams:
    """Dictionary-encoded character n-grams: ``codes`` index the distinct ``grams``, and ``offsets`` delimit words."""

    grams: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    n_letters: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, order: int) -> CharacterNgrams:
        """Extract one n-gram per lowercased Unicode letter or mark, plus one for the boundary ending each run."""
        padded = pc.utf8_replace_slice(words, 2**31, 2**31, " ")
        code_points = np.frombuffer(
            get_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        word_offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        alphabet = np.flatnonzero(np.bincount(code_points, minlength=1))
        normalized = np.zeros(code_points.max(initial=0) + 1, np.uint32)
        is_letter = np.zeros(code_points.max(initial=0) + 1, bool)
        normalized[alphabet] = [
            _normalize_code_point(code_point) for code_point in alphabet.tolist()
        ]
        is_letter[alphabet] = [
            chr(code_point).isalpha() for code_point in alphabet.tolist()
        ]

        columns = np.zeros((order, len(code_points)), np.uint32)
        columns[0] = normalized[code_points]
        columns[1, 1:] = columns[0, :-1]
        for lag in range(2, order):
            columns[lag, 1:] = columns[lag - 1, :-1] * (columns[1, 1:] > 0)
        target_positions = np.flatnonzero(columns[0] | columns[1])
        encoded = pa.array(hash_rows(columns.T)[target_positions]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        gram_positions = np.zeros(len(encoded.dictionary), np.int64)
        gram_positions[codes] = target_positions
        offsets = np.searchsorted(target_positions, word_offsets)
        return cls(
            columns[:, gram_positions].T,
            codes,
            offsets,
            segment_sums(is_letter[code_points], word_offsets),
        )


@dataclass(frozen=True)
class _NgramLevel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``) for one order."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated Kneser-Ney model (Chen and Goodman, 1998), with levels ordered from unigrams upwards."""

    levels: tuple[_NgramLevel, ...]

    @classmethod
    def fit(cls, grams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit the model on distinct n-grams and their counts. Lower orders use continuation counts."""
        levels, counts = [], counts.astype(np.float64)
        for order in range(grams.shape[1], 0, -1):
            keys, first_idx, inverse = np.unique(
                hash_rows(grams[:, :order]), return_index=True, return_inverse=True
            )
            grams = grams[first_idx, :order]
            counts = np.bincount(inverse, counts)
            n_singletons = (counts == 1).sum() + 1
            n_doubletons = (counts == 2).sum() + 1
            discount = n_singletons / (n_singletons + 2 * n_doubletons)
            contexts, context_idx = np.unique(
                hash_rows(grams[:, 1:]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            probs = (counts - discount) / totals[context_idx]
            backoffs = discount * np.bincount(context_idx) / totals
            levels.append(
                _NgramLevel(
                    keys,
                    probs.astype(np.float32),
                    contexts,
                    backoffs.astype(np.float32),
                )
            )
            counts = np.ones(len(grams))
        return cls(tuple(reversed(levels)))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return ``-log2 P(character | context)`` for each n-gram."""
        probs = np.full(len(grams), 1 / _ALPHABET_SIZE)
        for order, level in enumerate(self.levels, start=1):
            found, indices = find_sorted(level.contexts, hash_rows(grams[:, 1:order]))
            probs[found] *= level.leftovers[indices]
            found, indices = find_sorted(level.grams, hash_rows(grams[:, :order]))
            probs[found] += level.shares[indices]
        return -np.log2(probs)
