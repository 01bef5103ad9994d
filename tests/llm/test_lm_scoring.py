"""Test backoff automaton scores against a token-by-token implementation of the smoothing formula."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from podiumfit.llm import jobs, jobs_sql
from podiumfit.llm.backoff_automaton import BackoffAutomaton, Smoothing, TokenBlock
from podiumfit.llm.lm_scoring import score_with_corpus_model
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_texts,
    run_sql,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows

END_MARKER = " "
SMOOTHING = Smoothing(prior=2.0, share=0.25)


def reference_scores(texts, train_mask, order):
    sequences = [
        (END_MARKER, *split_words(ascii_lower(text)), END_MARKER) for text in texts
    ]
    counts = Counter(
        tokens[start : end + 1]
        for tokens, is_train in zip(sequences, train_mask)
        for end in range(1, len(tokens) if is_train else 0)
        for start in range(max(end + 1 - order, 0), end + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (n_train_tokens + len(unigram_counts) + 1)
        backoff_mass = SMOOTHING.prior + SMOOTHING.share * counts[ngram[:-1]]
        return (counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            counts[ngram[:-1]] + backoff_mass
        )

    n_train_tokens = sum(unigram_counts)
    for tokens in sequences:
        ngrams = [
            tokens[max(end + 1 - order, 0) : end + 1] for end in range(1, len(tokens))
        ]
        unigram_score, ngram_score = (
            math.fsum(math.log10(probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, order)
        )
        yield len(ngrams), sum(
            counts[ngram[-1:]] > 0 for ngram in ngrams
        ), n_train_tokens, unigram_score, ngram_score


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_smoothing_formula(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        *random_texts(["a ", "B ", "b\n", "c ", "é "], 150, 30),
    ]
    ids = [None, None, *(i % 100 for i in range(len(texts) - 2))]
    train_mask = [doc_id is not None and doc_id % 3 > 0 for doc_id in ids]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    options = {"order": order, "smoothing": SMOOTHING, "block_bytes": 30_000}
    scores = score_with_corpus_model(docs, col("doc_id") % 3 > 0, **options)
    expected = [
        (doc_id, is_train, *row)
        for doc_id, is_train, row in zip(
            ids, train_mask, reference_scores(texts, train_mask, order)
        )
    ]
    assert_rows(scores.drop("perplexity"), expected)


def test_transition_probabilities_sum_to_one_in_every_state():
    block = TokenBlock(
        pa.array(["a b a c", "b b a", "", "unknown"]),
        np.array([True, True, True, False]),
        order=3,
    )
    counts = [level.training_counts for level in block.levels]
    automaton = BackoffAutomaton(
        block, counts, counts[0].sum(), np.count_nonzero(counts[0]), SMOOTHING
    )
    word_ids = np.arange(len(counts[0]))
    states = automaton.step(np.zeros(1, int), word_ids[:1])[0]
    for _ in range(3):
        next_states, log_probs = automaton.step(
            np.repeat(states, len(word_ids)), np.tile(word_ids, len(states))
        )
        assert (10**log_probs).reshape(len(states), -1).sum(axis=1) == pytest.approx(1)
        states = next_states.reshape(len(states), -1)[:, 1:].ravel()


def test_duplicate_rows_do_not_skew_partitions(spark):
    texts = ["a b a"] * 2000
    docs = documents(spark, texts, [1] * 2000)
    scores = score_with_corpus_model(
        docs, lit(True), smoothing=SMOOTHING, block_bytes=9000
    )
    rows = scores.select("score", spark_partition_id().alias("task")).collect()
    assert max(Counter(row.task for row in rows).values()) < 400
    assert [row.score for row in rows] == pytest.approx(
        [row[-1] for row in reference_scores(texts, [True] * 2000, 2)]
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_with_corpus_model(documents(spark, []), lit(True)).collect() == []
    scores = score_with_corpus_model(documents(spark, ["a b", None]), lit(False))
    assert_rows(
        scores, [(0, False, 3, 0, 0, 0.0, 0.0, 1.0), (1, False, 1, 0, 0, 0.0, 0.0, 1.0)]
    )


def test_job_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    result = jobs.score_fluency(spark, sample_dir)
    assert_rows(
        result.drop("score", "perplexity"),
        run_sql(sample_dir, "documents", jobs_sql.UNIGRAM_SCORES_SQL),
    )
    unigram_score, ngram_score = (
        result.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert unigram_score < ngram_score < 0
