"""Test toxicity features against hand-computed values, and model accuracy on held-out texts. All insults are synthetic."""

import random
import zlib

import pyarrow as pa
import pytest

from podiumfit.llm import jobs
from podiumfit.llm.toxicity import THRESHOLD, train_toxicity_model
from podiumfit.llm.toxicity_features import FEATURES, dense_features
from podiumfit.llm.toxicity_lexicon import Candidate, build_lexicon
from podiumfit.sources.inline import inline_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_synthetic_text,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import get_query_plan

INSULTS = ["snollygoster", "blatherskite", "ninnyhammer", "fopdoodle"]


def generate_post(seed, insults=()):
    words = generate_synthetic_text(
        "ka lo mi su ten dra vo", 40 + seed % 80, seed
    ).split()
    for insult in insults:
        words.insert(random.Random(seed).randrange(len(words)), insult)
    return " ".join(words)


def labels(spark, rows):
    return inline_table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_post(
            seed, random.Random(seed).sample(INSULTS, 2) if seed % 6 == 0 else ()
        )
        for seed in range(600)
    ]
    label_rows = [(seed, int(seed % 6 == 0)) for seed in range(600)] + [
        (600 + n, 0) for n in range(len(EDGE_CASE_TEXTS))
    ]
    docs = with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS))
    return train_toxicity_model(
        docs.union(docs),
        labels(spark, [*label_rows, (0, 0), (1, None), (None, 1), (9999, 1)]),
    )


def test_features_match_hand_computed_values():
    lexicon = {"word": {"fopdoodle": 2.0}, "long_stem": {}, "short_stem": {"ninn": 1.0}}
    texts = pa.array(["YOU utter f0pd00dle!! ninny", "fopdoodle fopdoodle", "", "you"])
    first, second, empty, _ = (
        dict(zip(FEATURES, row)) for row in dense_features(lexicon, texts).to_pylist()
    )
    assert {name: value for name, value in first.items() if value} == {
        "word_evidence": 2,
        "word_density": 1 / 4,
        "word_strongest": 2,
        "short_stem_evidence": 1,
        "short_stem_density": 1 / 4,
        "short_stem_strongest": 1,
        "second_person_proximity": 1 / 2 + 1 / 3,
        "obfuscated_hits": 1,
        "second_person_rate": 1 / 4,
        "capitals_rate": 1 / 4,
        "exclamation_rate": 2 / 4,
        "punctuation_rate": 2 / 4,
        "obfuscation_rate": 1 / 4,
    }
    assert (
        second["word_evidence"],
        second["word_density"],
        second["second_person_proximity"],
    ) == (2, 1, 0)
    assert not any(empty.values())


def test_lexicon_excludes_benign_words_from_heavily_duplicated_toxic_text():
    insults = [
        Candidate("word", word, list(range(100)), [0] * 5) for word in INSULTS[:3]
    ]
    benign_words = [
        Candidate("word", f"rare{i}", list(range(60)), [0] * 5) for i in range(50)
    ]
    assert set(build_lexicon(insults + benign_words)["word"]) == set(INSULTS[:3])


def test_classifies_unseen_texts_including_obfuscated_and_trailing_insults(
    spark, model
):
    clean = [generate_post(seed) for seed in range(1000, 1100)]
    toxic = [generate_post(seed, INSULTS[seed % 3 :][:2]) for seed in range(2000, 2030)]
    toxic += [
        generate_post(1, ["Sn0llyg0ster!", "f.o.p.d.o.o.d.l.e"]),
        " ".join([*clean * 5, *INSULTS]),
    ]
    scores = dict(
        model.score(documents(spark, clean + toxic)).select("text", "score").collect()
    )
    assert (
        max(scores[text] for text in clean)
        < THRESHOLD
        <= min(scores[text] for text in toxic)
    )


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS))
    )
    scored_df = model.score(docs)
    assert scored_df.columns == docs.columns and "Exchange" not in get_query_plan(
        scored_df
    )
    assert [0 <= row.score < THRESHOLD for row in scored_df.collect()] == [
        True
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert model.drop_toxic(docs).collect() == docs.collect()
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("verdicts", "score"), [([], 0.0), ([(0, 0), (1, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, verdicts, score):
    docs = documents(spark, ["a", None, "c"])
    scored_df = train_toxicity_model(docs, labels(spark, verdicts)).score(docs)
    assert [row.score for row in scored_df.collect()] == [score] * 3


def test_job_is_accurate_on_held_out_documents(
    spark, corpus_dir, corpus, corpus_labels
):
    rows = jobs.score_toxicity(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    outcomes = [
        (corpus_labels[r.doc_id]["toxic"], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in corpus_labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) >= 0.75 and tp / (tp + fp) >= 0.9
