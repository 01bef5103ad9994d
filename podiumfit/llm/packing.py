"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

The three steps are :func:`tokenize_and_chunk`, :func:`assign_to_sequences` and :func:`assemble_sequences`. Token ids
are stored in binary columns as little-endian 32-bit integers, the format that data loaders read.
"""

from __future__ import annotations

import json
import logging
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from podiumfit.errors import ConfigurationError
from podiumfit.functions.names import column, quoted, unique_column_name
from podiumfit.llm.batches import (
    CachedWordEncoder,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    text_slices,
)
from podiumfit.llm.bin_completion import SEARCH_STEPS, PackingPlan, plan_bins
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize

logger = logging.getLogger(__name__)

SEQUENCE_TOKENS = 1024

# Chunks are ranked within roughly this many equally sized groups, regardless of the length distribution.
_RANK_GROUPS = 32_768
_WORDS_PER_CALL = 64


def _splits_at_spaces(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, which starts a token at each single space between words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


class _TextEncoder:
    """Encode text to the same ids as the wrapped tokenizer, caching per-word results for byte-level BPE."""

    def __init__(self, tokenizer_json: str, use_word_cache: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = (
            CachedWordEncoder(self._encode_words) if use_word_cache else None
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._wordwise is None:
            return self._encode_whole(texts)
        data, offsets = get_bytes_and_offsets(texts)
        # Split at spaces not preceded by whitespace. Non-ASCII whitespace starts with one of these UTF-8 lead bytes.
        maybe_whitespace = data <= 0x20
        maybe_whitespace[1:] |= data[:-1] == 0xC2
        maybe_whitespace[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
        is_word_start = data == 0x20
        is_word_start[1:] &= ~maybe_whitespace[:-1]
        return self._wordwise.encode(data, offsets, is_word_start)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [encode([text])[0].ids for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), "<i4"), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Words that start with a space and have no trailing whitespace tokenize independently, so they can be batched
        into one tokenizer call.
        """
        is_batchable = pc.match_substring_regex(
            words, r"(?s)^ .*[^\pZ\p{Cc}]$"
        ).to_numpy(zero_copy_only=False)
        data, offsets = get_bytes_and_offsets(words)
        is_batch_start = np.arange(len(offsets)) % _WORDS_PER_CALL == 0
        is_batch_start |= np.append(~is_batchable, True) | np.append(
            True, ~is_batchable
        )
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[is_batch_start]).cast(pa.string())
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document in full, append ``eos_token_id``, and split into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter than ``capacity``. The output columns are the id, ``piece`` (0-based
    chunk index), ``start`` (token offset within the document), ``length`` and ``ids``.

    Null or empty text produces one chunk containing only the EOS token. Rows with null or duplicate ids are processed
    normally, other columns are not read, and empty input returns an empty result. ``tokenizer_path`` is a
    ``tokenizers`` file that only needs to be readable on the driver.
    """
    if capacity < 1:
        raise ConfigurationError("A sequence must hold at least one token.")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_word_cache = _splits_at_spaces(json.loads(tokenizer_json))

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _TextEncoder(tokenizer_json, use_word_cache)
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            ids, offsets = encoder.encode(rows["text"].fill_null(""))
            ids = np.insert(ids, offsets[1:], eos_token_id)
            n_tokens = np.diff(offsets) + 1
            doc_chunk_offsets = lengths_to_offsets(-(-n_tokens // capacity))
            doc_indices = offsets_to_segment_ids(doc_chunk_offsets)
            chunk_indices = np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
            ends = ((n_tokens - 1) % capacity + 1)[
                doc_indices
            ] + chunk_indices * capacity
            lengths = np.minimum(ends, capacity)
            values = [
                rows["id"].take(doc_indices),
                chunk_indices.astype(np.int32),
                ends - lengths,
                lengths,
            ]
            yield pa.record_batch(
                [*values, to_binary_array(ids, lengths_to_offsets(lengths))],
                output_columns,
            )

    texts = docs.select(
        column(id_column).alias("id"), column(text_column).cast("string").alias("text")
    )
    output_columns = [id_column, "piece", "start", "length", "ids"]
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_batches,
        f"{quoted(id_column)} {id_type}, piece int, start long, length long, ids binary",
    )


def _iter_slots(plan: PackingPlan) -> Iterator[tuple[int, dict[str, int]]]:
    """Yield the range of chunk ranks and their target positions for each length in each packing pattern."""
    n_sequences, n_assigned = 0, Counter()
    for pattern, n_bins in sorted(plan.fillings.items(), reverse=True):
        offset = 0
        for length, chunks_per_bin in Counter(pattern).items():
            rank_range = {
                "first_rank": n_assigned[length],
                "end_rank": n_assigned[length] + chunks_per_bin * n_bins,
            }
            yield length, {
                **rank_range,
                "each": chunks_per_bin,
                "first_sequence": n_sequences,
                "offset": offset,
            }
            n_assigned[length] += chunks_per_bin * n_bins
            offset += chunks_per_bin * length
        n_sequences += n_bins


def _rank_within_length(
    chunks: DataFrame, counts: np.ndarray, rank_column: str
) -> DataFrame:
    """Add a 0-based rank among chunks of equal length, salting frequent lengths to avoid skew."""
    salt_column = unique_column_name("group", chunks)
    offset_column = unique_column_name("before", chunks)
    row_hash = xxhash64(
        *(column(name) for name, data_type in chunks.dtypes if "map<" not in data_type)
    )
    n_salts = lit((counts * _RANK_GROUPS // max(counts.sum(), 1) + 1).astype(np.int64))
    salted = chunks.withColumn(
        salt_column, pmod(row_hash, n_salts[col("length").cast("int")])
    )
    group_sizes = salted.groupBy("length", salt_column).count()
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_column)
    ) - col("count")
    # Small enough to broadcast: at most _RANK_GROUPS rows, plus one per length.
    group_offsets = broadcast(
        group_sizes.coalesce(1).select(
            "length", salt_column, n_preceding.alias(offset_column)
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", salt_column).orderBy(row_hash)
    )
    return (
        salted.join(group_offsets, ["length", salt_column])
        .withColumn(rank_column, col(offset_column) + row_number - 1)
        .drop(salt_column, offset_column)
    )


def assign_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, search_steps: int = SEARCH_STEPS
) -> DataFrame:
    """Bin-pack chunks by ``length``, adding a 0-based ``sequence_id`` and an ``offset`` to each row.

    Packing is global and aims to minimize the number of sequences. Bin completion builds a plan from the length
    histogram, and the n-th chunk of each length is assigned to the n-th slot for that length. Chunks of equal length
    are ordered by row hash, so the result is independent of partitioning. Duplicate rows each get their own slot, and
    empty input returns an empty result.

    Raises ``ConfigurationError`` if any length is null or outside the range 1 to ``capacity``.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ConfigurationError(
            f"{counts[0]} pieces do not have a length from 1 to {capacity}."
        )

    rank_column = unique_column_name("rank", chunks)
    slot_column = unique_column_name("slot", chunks)
    slot_type = "struct<first_rank: long, end_rank: long, each: long, first_sequence: long, offset: long>"
    plan = plan_bins(counts, search_steps)
    logger.info(
        "Packing into %d sequences; no plan has fewer than %d.",
        plan.n_bins,
        plan.lower_bound,
    )
    # Small enough to broadcast: the plan has only a few patterns per length, regardless of the number of chunks.
    slots = inline_table(
        chunks.sparkSession,
        _iter_slots(plan),
        f"length long, {slot_column} {slot_type}",
    )
    joined = _rank_within_length(chunks, counts, rank_column).join(
        broadcast(slots), "length"
    )
    relative_rank = f"({rank_column} - {slot_column}.first_rank)"
    return joined.filter(
        f"{rank_column} >= {slot_column}.first_rank AND {rank_column} < {slot_column}.end_rank"
    ).select(
        *map(column, chunks.columns),
        expr(
            f"{slot_column}.first_sequence + {relative_rank} DIV {slot_column}.each"
        ).alias("sequence_id"),
        expr(
            f"{slot_column}.offset + {relative_rank} % {slot_column}.each * length"
        ).alias("offset"),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and chunk start ``offsets``."""
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
    )
    ids = aggregate("parts", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"]))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        col("parts.offset").alias("offsets"),
    )
