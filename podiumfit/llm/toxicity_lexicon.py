"""Learns a lexicon of words and stems that indicate toxicity, for any language in the labelled sample."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, expr, flatten, size

from podiumfit.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    offsets_to_segment_ids,
    text_slices,
)
from podiumfit.llm.toxicity_features import Lexicon, normalize_spellings, extract_terms

N_FOLDS = 5
MAX_CANDIDATES = 50_000

# A toxic example is covered once the lexicon contains this many of its terms of a given kind.
_REQUIRED_COVERAGE = {"word": 3, "long_stem": 2, "short_stem": 1}
# Each clean example containing a term offsets this many toxic examples.
_CLEAN_PENALTY = 2
_MIN_GAIN = 2

_CLEAN_COUNTS = [f"clean_{fold}" for fold in range(N_FOLDS)]


@dataclass(frozen=True)
class Candidate:
    """A candidate term, with the ids of the toxic examples and per-fold counts of the clean examples containing it."""

    kind: str
    term: str
    toxic: list[int]
    n_clean: list[int]


def _extract_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        words = EncodedWords.of(chunk["text"])
        ids = chunk["example"].to_numpy()
        labels = chunk["label"].to_numpy()
        for kind, vocab_terms in extract_terms(
            normalize_spellings(words.vocabulary)[0]
        ).items():
            terms = vocab_terms.dictionary_encode()
            n_terms = len(terms.dictionary)
            codes = terms.indices.to_numpy().astype(np.int64)
            pairs = np.unique_counts(
                codes[words.codes] * len(chunk) + offsets_to_segment_ids(words.offsets)
            ).values
            term_idx, row_idx = np.divmod(pairs, len(chunk))
            is_toxic = labels[row_idx] > 0
            offsets = lengths_to_offsets(
                np.bincount(term_idx[is_toxic], minlength=n_terms)
            )
            fold_term_idx = (
                ids[row_idx[~is_toxic]] % N_FOLDS * n_terms + term_idx[~is_toxic]
            )
            n_clean = np.bincount(fold_term_idx, minlength=N_FOLDS * n_terms).reshape(
                N_FOLDS, n_terms
            )
            columns = [
                pa.repeat(kind, n_terms),
                terms.dictionary,
                pa.ListArray.from_arrays(offsets, ids[row_idx[is_toxic]]),
            ]
            yield pa.record_batch(
                [*columns, *n_clean], ["kind", "term", "toxic", *_CLEAN_COUNTS]
            )


def find_candidates(examples: DataFrame) -> list[Candidate]:
    """Return the top ``MAX_CANDIDATES`` terms that occur mainly in the toxic rows of a bounded sample.

    The sample must have ``text``, ``label`` and an integer ``example`` id. A row's fold is its id modulo ``N_FOLDS``.
    """
    schema = "kind string, term string, toxic array<long>, " + ", ".join(
        f"{name} long" for name in _CLEAN_COUNTS
    )
    terms = (
        examples.mapInArrow(_extract_term_occurrences, schema)
        .groupBy("kind", "term")
        .agg(
            flatten(collect_list("toxic")).alias("toxic"),
            array(*map(F.sum, _CLEAN_COUNTS)).alias("n_clean"),
        )
    )
    # Exclude the largest per-fold clean count to keep every term that an out-of-fold lexicon could select.
    gain = size("toxic") - _CLEAN_PENALTY * expr(
        "aggregate(n_clean, 0L, (a, b) -> a + b) - array_max(n_clean)"
    )
    ranked_terms = terms.filter((gain >= _MIN_GAIN) & (col("term") != "")).orderBy(
        gain.desc(), "kind", "term"
    )
    return [
        Candidate(**row)
        for row in ranked_terms.limit(MAX_CANDIDATES).toArrow().to_pylist()
    ]


def _greedy_set_cover(
    candidates: Iterable[Candidate], min_coverage: int, without_fold: int | None
) -> dict[str, float]:
    heap, coverage, weights = [], Counter(), {}
    for candidate in candidates:
        toxic_ids = [
            example_id
            for example_id in candidate.toxic
            if example_id % N_FOLDS != without_fold
        ]
        cost = _CLEAN_PENALTY * sum(
            n for fold, n in enumerate(candidate.n_clean) if fold != without_fold
        )
        heapq.heappush(heap, (cost - len(toxic_ids), candidate.term, toxic_ids, cost))
    while heap and -heap[0][0] >= _MIN_GAIN:
        neg_cached_gain, term, toxic_ids, cost = heapq.heappop(heap)
        gain = (
            sum(coverage[example_id] < min_coverage for example_id in toxic_ids) - cost
        )
        if gain < -neg_cached_gain:
            heapq.heappush(heap, (-gain, term, toxic_ids, cost))
        else:
            weights[term] = math.log(len(toxic_ids) - cost)
            coverage.update(toxic_ids)
    return weights


def build_lexicon(
    candidates: list[Candidate], without_fold: int | None = None
) -> Lexicon:
    """Select and weight terms of each kind by greedy set cover of the toxic examples outside ``without_fold``.

    A term's gain counts only the examples not yet covered by higher-ranked terms. This excludes rare, benign
    words from a toxic text with many near-duplicates, which raw frequencies would misclassify as toxic.
    """
    return {
        kind: _greedy_set_cover(
            (candidate for candidate in candidates if candidate.kind == kind),
            min_coverage,
            without_fold,
        )
        for kind, min_coverage in _REQUIRED_COVERAGE.items()
    }
