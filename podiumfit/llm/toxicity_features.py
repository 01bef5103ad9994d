"""Dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from podiumfit.llm.batches import (
    EncodedWords,
    to_list_array,
    get_bytes_and_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

# A lexicon has three kinds of terms: whole words, and long and short fixed-length prefixes.
TERM_PREFIX_LENGTHS = {"word": None, "long_stem": 6, "short_stem": 4}

Lexicon = Mapping[str, Mapping[str, float]]

FEATURES = (
    *(
        f"{kind}_{metric}"
        for kind in TERM_PREFIX_LENGTHS
        for metric in ("evidence", "density", "strongest")
    ),
    "second_person_proximity",
    "obfuscated_hits",
    "second_person_rate",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself youre u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros
""".split()

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL"


def _normalize_word(word: str) -> str:
    letters = (
        "".join(filter(str.isalpha, word.translate(_LEETSPEAK_TABLE)))
        if any(map(str.isalpha, word))
        else ""
    )
    return re.sub(r"([a-z])\1{2,}", r"\1", letters)


def normalize_spellings(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase words without punctuation or obfuscation (``St00pid``, ``i.d.i.o.t``), and obfuscation flags."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), _EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(
        trimmed, f"{_REPEATED_LETTER_PATTERN}|{_OBFUSCATION_PATTERN}"
    )
    needs_normalizing = pc.or_(is_obfuscated, pc.invert(pc.utf8_is_alpha(trimmed)))
    normalized = pa.array(
        map(_normalize_word, trimmed.filter(needs_normalizing).to_pylist()),
        trimmed.type,
    )
    return pc.replace_with_mask(
        trimmed, needs_normalizing, normalized
    ), is_obfuscated.to_numpy(zero_copy_only=False)


def extract_terms(words: pa.Array) -> dict[str, pa.Array]:
    """Return the term (whole word or prefix) for each normalised word, keyed by term kind."""
    return {
        kind: pc.utf8_slice_codeunits(words, 0, n) if n else words
        for kind, n in TERM_PREFIX_LENGTHS.items()
    }


def _second_person_proximity(
    hits: np.ndarray, pronoun_hits: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return the inverse distance from each hit position to the nearest second-person pronoun in the same text."""
    proximity = np.zeros(len(hits))
    if len(pronoun_hits):
        next_idx = np.searchsorted(pronoun_hits, hits)
        for neighbours in (
            pronoun_hits.take(next_idx - 1, mode="clip"),
            pronoun_hits.take(next_idx, mode="clip"),
        ):
            same_text = row_ids[neighbours] == row_ids[hits]
            proximity = np.maximum(
                proximity, same_text / np.maximum(np.abs(neighbours - hits), 1)
            )
    return proximity


def dense_features(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    """Compute each text's ``FEATURES`` array using the term weights in ``lexicon``. Texts with no words get zeros."""
    words = EncodedWords.of(texts)
    normalized, is_obfuscated = normalize_spellings(words.vocabulary)
    row_ids = offsets_to_segment_ids(words.offsets)
    n_words = np.maximum(words.counts, 1)

    def sum_by_row(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids[positions], values, len(texts))

    columns = []
    in_lexicon = np.zeros(len(normalized), bool)
    for kind, terms in extract_terms(normalized).items():
        lexicon_idx = (
            pc.index_in(terms, pa.array(list(lexicon[kind]), terms.type))
            .fill_null(-1)
            .to_numpy()
        )
        weights = np.array([*lexicon[kind].values(), 0.0])[lexicon_idx]
        hits = np.flatnonzero((weights > 0)[words.codes])
        # Repeated words increase the density feature but count only once towards the evidence feature.
        unique_hits = hits[
            np.unique(
                row_ids[hits] * len(normalized) + words.codes[hits], return_index=True
            )[1]
        ]
        max_weights = np.zeros(len(texts))
        np.maximum.at(
            max_weights, row_ids[unique_hits], weights[words.codes[unique_hits]]
        )
        columns += [
            sum_by_row(unique_hits, weights[words.codes[unique_hits]]),
            sum_by_row(hits) / n_words,
            max_weights,
        ]
        in_lexicon |= weights > 0

    is_pronoun = pc.is_in(
        normalized, pa.array(SECOND_PERSON, normalized.type)
    ).to_numpy(zero_copy_only=False)
    hits = np.flatnonzero(in_lexicon[words.codes])
    pronoun_hits = np.flatnonzero(is_pronoun[words.codes])
    columns += [
        sum_by_row(hits, _second_person_proximity(hits, pronoun_hits, row_ids)),
        sum_by_row(hits, is_obfuscated[words.codes[hits]]),
    ]

    data, offsets = get_bytes_and_offsets(words.vocabulary)
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False) & (
        np.diff(offsets) > 1
    )
    n_exclamations = segment_sums(data == ord("!"), offsets)
    n_punctuation = segment_sums(
        np.isin(np.arange(256), list(string.punctuation.encode()))[data], offsets
    )
    columns += [
        words.totals(values) / n_words
        for values in (
            is_pronoun,
            is_upper,
            n_exclamations,
            n_punctuation,
            is_obfuscated,
        )
    ]
    return to_list_array(np.column_stack(columns))
