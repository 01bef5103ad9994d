"""A weighted automaton with failure arcs for the subset of a corpus-wide n-gram model used by one block of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from podiumfit.llm.batches import (
    EncodedWords,
    find_sorted,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

# The end-of-text token is also the next text's initial history. Words are never empty, so it cannot collide with one.
_END, _END_WORD = 0, b""
_ROOT = 0
_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Parameters for two-stage smoothing (Zhai and Lafferty, 2002), which requires only n-gram counts.

    ``P(w | h) = (c(h w) + m P(w | shorter h)) / (c(h) + m)`` with ``m = prior + share * c(h)``. The base case is an
    add-one smoothed unigram model with a single entry for all out-of-vocabulary words.
    """

    prior: float = 100.0
    share: float = 1.0


@dataclass(frozen=True)
class NgramLevel:
    """The distinct n-grams of one order. ``history`` and ``suffix`` are indices into the (n-1)-gram level."""

    keys: np.ndarray
    word: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    training_counts: np.ndarray


def _extend_ngram_keys(history_keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    mixed = history_keys * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(29)) + word_keys


class TokenBlock:
    """A block of texts as a flat token array, with an end-of-text token after each text, plus their n-grams."""

    def __init__(self, texts: pa.Array, trains: np.ndarray, order: int):
        words = EncodedWords.of(pc.ascii_lower(texts))
        self.tokens = np.insert(words.codes + 1, words.offsets[1:], _END)
        self.offsets = lengths_to_offsets(words.counts + 1)
        self.order = order
        vocabulary = [
            _END_WORD,
            *words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        ]
        word_keys = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        n_words = len(word_keys)
        train_mask = np.repeat(trains, words.counts + 1)
        root_ids = np.zeros(n_words, np.int32)
        counts = np.bincount(self.tokens[train_mask], minlength=n_words)
        self.levels = [
            NgramLevel(word_keys, np.arange(n_words), root_ids, root_ids, counts)
        ]

        ngram_ids = self.tokens
        for length in range(2, order + 1):
            prev_ids = np.roll(ngram_ids, 1)
            prev_ids[self.offsets[:-1]] = _END if length == 2 else -1
            mask = prev_ids >= 0
            pairs, codes = np.unique(
                prev_ids[mask].astype(np.int64) * n_words + self.tokens[mask],
                return_inverse=True,
            )
            history, word = (
                part.astype(np.int32) for part in np.divmod(pairs, n_words)
            )
            suffix = np.zeros(len(pairs), np.int32)
            suffix[codes] = ngram_ids[mask]
            counts = np.bincount(codes[train_mask[mask]], minlength=len(pairs))
            keys = _extend_ngram_keys(self.levels[-1].keys[history], word_keys[word])
            self.levels.append(NgramLevel(keys, word, history, suffix, counts))
            ngram_ids = np.full(len(self.tokens), -1, np.int32)
            ngram_ids[mask] = codes

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per distinct token, over the tokens of each text."""
        return segment_sums(values[self.tokens], self.offsets)


class BackoffAutomaton:
    """An automaton over n-gram histories. Arcs consume a word; failure arcs back off by dropping the oldest word.

    ``counts`` holds the n-gram counts in the full training corpus for each level of the block.
    Weights are base-10 logarithms. The root has an arc for every word, so backoff always terminates.
    """

    def __init__(
        self,
        block: TokenBlock,
        counts: Sequence[np.ndarray],
        n_tokens: int,
        n_types: int,
        smoothing: Smoothing,
    ):
        self._n_words = len(counts[0])
        # The root is state 0, followed level by level by the n-grams shorter than the model order.
        first_state = lengths_to_offsets([1, *map(len, counts)])
        probabilities = (counts[0] + 1) / (n_tokens + n_types + 1)
        self.unigram_weights = np.log10(probabilities)
        words = block.levels[0].word
        arcs = [
            (
                words,
                self.unigram_weights,
                first_state[1] + words if block.order > 1 else np.zeros_like(words),
            )
        ]
        failure_arcs = [(np.zeros(1), np.array([_ROOT]))]
        for length, level in enumerate(block.levels[1:], start=2):
            history_counts = counts[length - 2]
            ngram_counts = counts[length - 1]
            mass = smoothing.prior + smoothing.share * history_counts
            totals = history_counts + mass
            failure_arcs.append(
                (
                    np.log10(mass / totals),
                    first_state[length - 2] + block.levels[length - 2].suffix,
                )
            )
            probabilities = (
                ngram_counts + mass[level.history] * probabilities[level.suffix]
            ) / totals[level.history]
            seen = np.flatnonzero(ngram_counts)
            sources = first_state[length - 1] + level.history[seen]
            ngram_states = first_state[length] + seen
            suffix_states = first_state[length - 1] + level.suffix[seen]
            targets = ngram_states if length < block.order else suffix_states
            arcs.append(
                (
                    sources * self._n_words + level.word[seen],
                    np.log10(probabilities[seen]),
                    targets,
                )
            )
        self._arc_keys, self._arc_weights, self._arc_targets = map(
            np.concatenate, zip(*arcs)
        )
        self._failure_weights, self._failure_targets = map(
            np.concatenate, zip(*failure_arcs)
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and the summed weights of the traversed arcs."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            found, arcs = find_sorted(
                self._arc_keys, states[pending] * self._n_words + words[pending]
            )
            matched, pending = pending[found], pending[~found]
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return states, weights

    def score(self, block: TokenBlock) -> np.ndarray:
        """Return the log probability of each text, computed in one vectorized left-to-right pass over all texts.

        Long texts are split into parallel lanes. A state depends only on the last ``order - 1`` tokens, so each
        lane recovers its exact initial state by consuming those tokens without scoring them.
        """
        lane_offsets = lengths_to_offsets(-(-np.diff(block.offsets) // _LANE_TOKENS))
        rows = offsets_to_segment_ids(lane_offsets)
        starts = (
            block.offsets[rows]
            + (np.arange(len(rows)) - lane_offsets[rows]) * _LANE_TOKENS
        )
        min_pos = block.offsets[rows] - 1 - starts
        lengths = np.minimum(block.offsets[rows + 1] - starts, _LANE_TOKENS)
        states = np.full(len(rows), _ROOT)
        log_probs = np.zeros(len(rows))
        for pos in range(1 - block.order, lengths.max(initial=0)):
            lanes = np.flatnonzero((min_pos <= pos) & (pos < lengths))
            states[lanes], weights = self.step(
                states[lanes], block.tokens[starts[lanes] + pos]
            )
            log_probs[lanes] += weights * (pos >= 0)
        return segment_sums(log_probs, lane_offsets)
