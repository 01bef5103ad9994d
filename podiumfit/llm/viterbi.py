"""Batch word segmentation by Viterbi search, reusing computation across common prefixes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

_MAX_CACHED_STEPS = 500_000
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10


class _Memo(dict):
    """A dict that computes and caches each value on first access."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: str) -> object:
        value = self[key] = self._compute(key)
        return value


def _merge_step(scores: Mapping[str, float], piece: str, previous: str) -> float:
    """Return zero if BPE encodes ``previous + piece`` as exactly those two pieces, otherwise negative infinity.

    The only segmentation in which every adjacent pair passes this check is the word's BPE encoding (Berglund and
    van der Merwe, 2023). BPE scores are merge ranks, so summing them would select a different segmentation.
    """
    symbols = list(previous + piece)
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -math.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        if (best_score := max(pair_scores)) == -math.inf:
            break
        idx = pair_scores.index(best_score)
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return 0.0 if symbols == ([previous, piece] if previous else [piece]) else -math.inf


class SharedPrefixViterbi:
    """Finds the best segmentation of words into the pieces in ``scores``, falling back to single characters.

    The transition score is the next piece's log-probability, or :func:`_merge_step` if ``by_merges`` is set.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores, self._by_merges = scores, by_merges
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(2, len(piece) + 1)
        }
        self._steps, self._contexts = _Memo(self._steps_into), _Memo(self._context)

    def _steps_into(self, piece: str) -> _Memo:
        """Return the transition scores into ``piece``, keyed by the previous piece."""
        if self._by_merges:
            return _Memo(partial(_merge_step, self._scores, piece))
        return _Memo(lambda _: self._scores.get(piece, self._unknown_score))

    def _context(self, text: str) -> tuple[_Memo, list[tuple[int, str, _Memo]]]:
        """Return the next contexts and the pieces ending here, given a word's longest suffix that is a piece prefix."""

        def get_next_context(character: str) -> tuple:
            suffix = text + character
            while len(suffix) > 1 and suffix not in self._beginnings:
                suffix = suffix[1:]
            return self._contexts[suffix]

        suffixes = (text[start:] for start in range(len(text)))
        pieces = [
            piece for piece in suffixes if len(piece) == 1 or piece in self._scores
        ]
        return _Memo(get_next_context), [
            (-len(piece), piece, self._steps[piece]) for piece in pieces
        ]

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word, breaking ties in favour of the longer last piece.

        Sorted order is a depth-first traversal of the words' trie. The stack holds the forward score and last piece
        for each node on the current path, so the prefix shared with the previous word is not recomputed.
        """
        if sum(map(len, self._steps.values())) > _MAX_CACHED_STEPS:
            for transition_scores in self._steps.values():
                transition_scores.clear()
        min_score = -math.inf
        max_score = 0.0 if self._by_merges else math.inf
        prev_word = ""
        stack = [(0.0, "", self._contexts[""][0])]
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del stack[prefix_len + 1 :]
            contexts = stack[-1][2]
            for character in word[prefix_len:]:
                (contexts, candidates), best_score = contexts[character], min_score
                for offset, piece, transition_scores in candidates:
                    forward_score, prev_piece, _ = stack[offset]
                    if (
                        score := forward_score + transition_scores[prev_piece]
                    ) > best_score:
                        best_score, best_piece = score, piece
                        if score == max_score:
                            break
                stack.append((best_score, best_piece, contexts))
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(piece := stack[end][1])
                end -= len(piece)
            yield pieces[::-1]
