"""Test sequence packing: token ids against the tokenizer, and bin packing plans against exhaustive search."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from podiumfit.errors import ConfigurationError
from podiumfit.llm import batches, jobs
from podiumfit.llm.bin_completion import best_fit, bin_count_lower_bound, plan_bins
from podiumfit.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_to_sequences,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows


def min_bin_count(sizes, capacity):
    """Compute the minimum bin count by dynamic programming over all subsets of the items."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(sizes)):
        predecessors = [
            (best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in predecessors
            )
        )
    return best[-1][0]


def assert_all_items_packed(bin_patterns, counts):
    packed_counts = Counter()
    for pattern, n_bins in bin_patterns.items():
        assert sum(pattern) < len(counts)
        packed_counts.update(
            {size: copies * n_bins for size, copies in Counter(pattern).items()}
        )
    assert packed_counts == {size: count for size, count in enumerate(counts) if count}


def expected_pieces(tokenizer_path, ids, texts, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in zip(ids, texts):
        tokens = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(
            range((len(tokens) - 1) % capacity + 1, len(tokens) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, tokens[start:end].tobytes()


def assert_contiguous(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(1, 40), st.integers(8, 19)), max_size=10))
def test_plans_are_optimal(sizes):
    counts = np.bincount(np.array(sizes, int), minlength=41)
    plan = plan_bins(counts)
    assert_all_items_packed(plan.fillings, counts)
    assert (
        bin_count_lower_bound(counts)
        <= plan.lower_bound
        == plan.n_bins
        == min_bin_count(sizes, 40)
    )


def test_search_beats_best_fit_on_worst_case_input_at_scale():
    counts = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 10**10
    )
    assert (best_fit(counts).total(), plan_bins(counts).n_bins) == (
        11 * 10**10,
        9 * 10**10,
    )


def test_packs_all_items_when_search_budget_is_exhausted():
    counts = np.bincount(
        np.random.default_rng(0).integers(200, 500, 100_000), minlength=1025
    )
    plan = plan_bins(counts, search_steps=300)
    assert_all_items_packed(plan.fillings, counts)
    assert plan.lower_bound < plan.n_bins <= best_fit(counts).total()


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_chunk_token_ids_match_tokenizer(spark, tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    monkeypatch.setattr(batches, "MAX_CACHED_WORDS", 100)
    alphabet = [
        *"ast'1.    \n\t\x1f\x85\u00a0\u1680\u180e\u2003\u2028\u200b\u3000é梦",
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS, "one", "one", *random_texts(alphabet, 1500, 20)]
    ids = [None, 7, 7, *range(len(texts) - 3)]
    docs = with_conflicting_columns(documents(spark, texts, ids)).coalesce(2)
    path = f"{tokenizer_dir}/{name}"
    assert_rows(
        tokenize_and_chunk(docs, path, 2, capacity=500),
        expected_pieces(path, ids, texts, 500),
    )


def test_sequences_contain_every_chunk_at_its_offset(spark, tokenizer_dir):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *["the same text"] * 40,
        *random_texts("ab ", 100, 80),
    ]
    docs = documents(spark, texts, [None] * len(texts)).coalesce(1)
    assigned_df = assign_to_sequences(
        tokenize_and_chunk(
            docs, f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}", 2, capacity=16
        ),
        16,
    )
    rows = assigned_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }
    assert assert_contiguous(rows, 16) == len(sequences)
    for row in rows:
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )


def test_assignment_is_independent_of_partitioning_and_preserves_other_columns(spark):
    columns = [
        "id",
        "if(id % 3 = 0, 7, id % 20 + 1) AS length",
        "1 AS count",
        "2 AS _rank",
        "3 AS offset",
    ]
    chunks_df = spark.range(3000).selectExpr(*columns)
    rows = assign_to_sequences(chunks_df, 20).collect()
    assert_contiguous(rows, 20)
    assert {(row["count"], row["_rank"]) for row in rows} == {(1, 2)}
    assert_rows(assign_to_sequences(chunks_df.repartition(5), 20), rows)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.build_packing_manifest(documents(spark, [])).count() == 0
    with pytest.raises(ConfigurationError, match="3 pieces"):
        assign_to_sequences(
            spark.sql("SELECT explode(array(1, 0, 21, NULL)) AS length"), 20
        )


def test_job_is_within_one_sequence_of_the_lower_bound(
    spark, sample_dir, sample_texts, tokenizer_dir
):
    rows = jobs.pack_documents(spark, sample_dir).collect()
    chunks = expected_pieces(
        f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}",
        range(len(sample_texts)),
        sample_texts,
        1024,
    )
    assert sorted(row[:5] for row in rows) == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    ]
    counts = np.bincount([row.length for row in rows], minlength=1025)
    assert assert_contiguous(rows, 1024) <= min(
        best_fit(counts).total(), bin_count_lower_bound(counts) + 1
    )
