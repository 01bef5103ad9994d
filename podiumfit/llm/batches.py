"""Executor-side helpers for processing Arrow batches of bounded size."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20
MAX_CACHED_WORDS = 1_000_000

TextFunction = Callable[[pa.Array], pa.Array]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in the segments delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search the sorted ``keys`` for each query. Return a match mask and the indices of the matched keys."""
    indices = np.searchsorted(keys, queries)
    found = indices < len(keys)
    found[found] = keys[indices[found]] == queries[found]
    return found, indices[found]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array into binary values at ``offsets``, given in elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )


def bounded_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield consecutive row slices whose total size exceeds ``SLICE_BYTES`` by at most one row."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1).tolist(),
        len(sizes),
    ]
    yield from (
        slice(start, stop) for start, stop in pairwise(boundaries) if stop > start
    )
    # Python workers are reused across tasks and would otherwise retain the memory of their largest batch.
    pa.default_memory_pool().release_unused()


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return :func:`bounded_slices` based on the byte length of each text."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy())


def map_texts(
    text: Column, prepare: Callable[[], TextFunction], data_type: str
) -> Column:
    """Transform a text column in bounded slices with an Arrow UDF, treating nulls as empty strings.

    ``prepare`` runs once per task and returns the function to apply to each slice.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Reference cycles may keep the state prepared by this worker's previous task in memory.
        gc.collect()
        transform = prepare()
        for texts in batches:
            for row_slice in text_slices(texts):
                yield transform(texts[row_slice].fill_null(""))

    return arrow_udf(compute, data_type)(text.cast("string"))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 200_000
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``min_rows`` rows, keeping each key in one table."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= min_rows:
            table = pa.Table.from_batches(pending)
            keys = table[key].to_numpy()
            if last_key_start := int(np.searchsorted(keys, keys[-1])):
                yield table[:last_key_start]
                pending = table[last_key_start:].to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts, so that each ``vocabulary`` entry is processed only once."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words. ``texts`` must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts)
        mask = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(mask).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(mask)[parts.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per vocabulary word, over the words of each text."""
        return segment_sums(values[self.codes], self.offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning zero for empty segments."""
    totals = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return totals


class CachedWordEncoder:
    """Tokenizes texts word by word, calling ``encode_words`` only for cache misses.

    ``encode_words`` maps distinct words to binary values of little-endian 32-bit token ids.
    """

    def __init__(self, encode_words: TextFunction):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets for texts in the format of :func:`get_bytes_and_offsets`.

        ``is_word_start`` marks the first byte of each word; tokens never span these boundaries.
        """
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = get_bytes_and_offsets(
            self._recall(words.dictionary).take(words.indices)
        )
        return ids.view("<i4"), word_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _recall(self, words: pa.Array) -> pa.Array:
        # Frequent words tend to appear early, so evict the newest cache entries and keep the oldest.
        cached_words = self._words[:MAX_CACHED_WORDS]
        cached_ids = self._ids[:MAX_CACHED_WORDS]
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([cached_words, uncached_words])
        self._ids = pa.concat_arrays(
            [cached_ids, self._encode_words(uncached_words.cast(pa.string()))]
        )
        return self._ids.take(indices)
