"""Text scoring with a distributed n-gram language model trained on the same corpus.

The model keeps every training n-gram, so it grows with the corpus and is never collected to a single node.
Texts are partitioned into *blocks* of bounded size, and n-grams are hash-partitioned into the same number of *shards*:

1. Each block sends its distinct n-grams and their local training counts to the shards that own them.
2. Each shard sums the counts and responds to every block with the global totals of the n-grams it requested.
3. Each block builds a backoff automaton from those n-grams and uses it to score its texts.

N-grams are pre-aggregated within each block, so frequent words do not create hot keys. Messages depend only on which
rows a block contains, not on their order, so task retries are deterministic.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from podiumfit.errors import ConfigurationError
from podiumfit.functions.names import column
from podiumfit.llm.backoff_automaton import BackoffAutomaton, Smoothing, TokenBlock
from podiumfit.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from podiumfit.llm.expressions import null_to_empty
from podiumfit.operators.skew import get_shuffle_partitions
from podiumfit.sources.workspace import materialize

ORDER = 2
BLOCK_BYTES = 10 << 20

_ROW_OVERHEAD_BYTES = 32
_REQUEST_SCHEMA = (
    "shard int, block int, length int, keys binary, small binary, large binary"
)
_RESPONSE_SCHEMA = "shard int, block int, length int, small binary, large binary"
_OVERFLOW_MARKER = 255


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each message's counts as one byte each, plus eight bytes for the few that overflow."""
    is_large = counts >= _OVERFLOW_MARKER
    return {
        "small": to_binary_array(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": to_binary_array(
            counts[is_large].astype(np.int64), lengths_to_offsets(is_large)[offsets]
        ),
    }


def _concat_binary_field(messages: pa.Table, field: str, dtype: type) -> np.ndarray:
    return get_bytes_and_offsets(messages[field].combine_chunks())[0].view(dtype)


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    counts = _concat_binary_field(messages, "small", np.uint8).astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = _concat_binary_field(
        messages, "large", np.int64
    )
    return counts


def _tokenize_block(rows: pa.Table, order: int) -> TokenBlock:
    return TokenBlock(rows["text"].combine_chunks(), rows["trains"].to_numpy(), order)


def _build_count_requests(rows: pa.Table, order: int, n_shards: int) -> pa.Table:
    """Build a block's count requests. Shards own key ranges, so each request is a slice of the sorted keys."""
    requests = []
    for length, level in enumerate(_tokenize_block(rows, order).levels, start=1):
        sort_idx = np.argsort(level.keys)
        keys = level.keys[sort_idx]
        sizes = np.bincount(((keys >> 32) * n_shards >> 32).astype(np.int64))
        shards = np.flatnonzero(sizes).astype(np.int32)
        offsets = lengths_to_offsets(sizes[shards])
        headers = {
            "block": pa.repeat(rows["block"][0], len(shards)),
            "length": np.full_like(shards, length),
        }
        counts = _pack_counts(level.training_counts[sort_idx], offsets)
        requests.append(
            pa.table(
                {
                    "shard": shards,
                    **headers,
                    "keys": to_binary_array(keys, offsets),
                    **counts,
                }
            )
        )
    return pa.concat_tables(requests)


def _build_count_responses(requests: pa.Table) -> pa.Table:
    """Build a shard's responses: the corpus-wide counts of each request's keys, in the order requested."""
    data, offsets = get_bytes_and_offsets(requests["keys"].combine_chunks())
    codes = np.unique(data.view(np.uint64), return_inverse=True)[1]
    totals = np.bincount(codes, _unpack_counts(requests)).astype(np.int64)
    headers = {name: requests[name] for name in ("shard", "block", "length")}
    return pa.table({**headers, **_pack_counts(totals[codes], offsets // 8)})


def _vocabulary_size(requests: pa.Table) -> pa.Table:
    """Count the total and distinct training tokens in a shard."""
    unigrams = requests.filter(pc.field("length") == 1)
    keys = _concat_binary_field(unigrams, "keys", np.uint64)
    counts = _unpack_counts(unigrams)
    return pa.table(
        {"n_tokens": [int(counts.sum())], "n_types": [len(pc.unique(keys[counts > 0]))]}
    )


def _scores(
    rows: pa.Table, responses: pa.Table, order: int, smoothing: Smoothing
) -> pa.Table:
    block, counts = _tokenize_block(rows, order), []
    for length, level in enumerate(block.levels, start=1):
        level_responses = responses.filter(pc.field("length") == length).sort_by(
            "shard"
        )
        counts.append(np.zeros(len(level.keys), np.int64))
        counts[-1][np.argsort(level.keys)] = _unpack_counts(level_responses)
    corpus_stats = responses["corpus"][0].as_py()
    automaton = BackoffAutomaton(
        block, counts, corpus_stats["n_tokens"], corpus_stats["n_types"], smoothing
    )
    return pa.table(
        {
            "key": rows["key"],
            "trains": rows["trains"],
            "n_tokens": np.diff(block.offsets),
            "n_known": block.totals(counts[0] > 0).astype(np.int64),
            "train_tokens": np.full(len(rows), corpus_stats["n_tokens"]),
            "base_score": block.totals(automaton.unigram_weights),
            "score": automaton.score(block),
        }
    )


def _assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add a ``block`` id that is stable across task retries, and return the DataFrame and the number of blocks."""
    row_hash = xxhash64("key", "text")
    row_bytes = octet_length("text") + _ROW_OVERHEAD_BYTES
    sizes = df.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("all_copies"), F.max(row_bytes).alias("one_copy")
    )
    total_bytes, max_dup_bytes = (
        sizes.selectExpr("sum(all_copies)", "max(all_copies - one_copy)")
        .fillna(0)
        .first()
    )
    if max_dup_bytes > block_bytes:
        # Duplicates of a single row would overflow their block, so materialize unique ids and hash those instead.
        df = materialize(df.withColumn("copy", monotonically_increasing_id()))
        row_hash = xxhash64("copy")
    n_blocks = max(math.ceil(total_bytes / block_bytes), get_shuffle_partitions(df))
    return (
        df.select(
            "key",
            "trains",
            "text",
            pmod(row_hash, lit(n_blocks)).cast("int").alias("block"),
        ),
        n_blocks,
    )


def score_with_corpus_model(
    docs: DataFrame,
    trains: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train an n-gram model on the rows where ``trains`` is true, and score every row.

    Tokens are the ASCII-lowercased words of the full text, plus one end token. The output columns are the id,
    ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``
    (the text's log10 probability under the add-one unigram model and the full model, respectively), and
    ``perplexity``. N-grams are identified by 64-bit hashes. Each additional order shuffles about nine bytes per token.

    Null or empty text yields only the end token. Duplicate rows are each counted and scored, null ids are kept,
    and other columns are not read. With no training rows, every token is out of vocabulary and every score is zero.
    """
    if order < 1 or smoothing.prior <= 0 or smoothing.share < 0:
        raise ConfigurationError(
            "The order and the prior must be positive, and the share must not be negative."
        )
    rows = docs.select(
        column(id_column).alias("key"),
        coalesce(trains, lit(False)).alias("trains"),
        null_to_empty(column(text_column).cast("string")).alias("text"),
    )
    rows, n_blocks = _assign_blocks(rows, block_bytes)

    def repartition_and_group(df: DataFrame, partition_column: str) -> DataFrame:
        return df.repartitionById(n_blocks, partition_column).groupBy(partition_column)

    blocks = repartition_and_group(rows, "block")
    shards = repartition_and_group(
        blocks.applyInArrow(
            lambda block: _build_count_requests(block, order, n_blocks), _REQUEST_SCHEMA
        ),
        "shard",
    )
    shard_stats = shards.applyInArrow(_vocabulary_size, "n_tokens long, n_types long")
    corpus_stats = shard_stats.agg(
        struct(*(F.sum(name).alias(name) for name in shard_stats.columns))
    ).scalar()
    responses = repartition_and_group(
        shards.applyInArrow(_build_count_responses, _RESPONSE_SCHEMA).withColumn(
            "corpus", corpus_stats
        ),
        "block",
    )

    schema = f"key {rows.schema['key'].dataType.simpleString()}, trains boolean, "
    schema += "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scores = blocks.cogroup(responses).applyInArrow(
        lambda block, block_responses: _scores(
            block, block_responses, order, smoothing
        ),
        schema,
    )
    return scores.withColumn(
        "perplexity", expr("pow(10, -score / n_tokens)")
    ).withColumnRenamed("key", id_column)
