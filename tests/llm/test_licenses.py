"""Test license scanning against a brute-force phrase search. The test documents are synthetic."""

import re

import pytest
from pyspark.sql.functions import col

from podiumfit.errors import ConfigurationError
from podiumfit.llm import jobs
from podiumfit.llm.license_templates import NOTICES, Template
from podiumfit.llm.licenses import inverse_document_frequencies, scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, get_query_plan

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def expected_license_mentions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def collect_license_matches(spark, texts):
    return [
        row.licenses
        for row in scan_licenses(documents(spark, texts), NOTICES)
        .orderBy("doc_id")
        .collect()
    ]


def test_job_matches_brute_force_without_python_udfs_or_shuffle(
    spark, tmp_path, sample_texts
):
    fragments = [
        "under the ",
        "MIT ",
        "License, ",
        "apache_",
        "version 2",
        ".0 ",
        "CC-",
        "by ",
        "nc\n",
        "é",
        "K",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts,
        EDGE_CASE_TEXTS[-1] + " CC BY-NC",
        "cc by nc cc by nc",
        "by nc",
        "mit license",
    ]
    texts += random_texts(
        [*fragments, *(f" {phrase} " for phrase in LICENSE_PHRASES)], 500, 12
    )
    ids = [None, *(i % 300 for i in range(len(texts) - 1))]
    with_conflicting_columns(documents(spark, texts, ids)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = jobs.scan_document_licenses(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result))
    assert_rows(
        result.drop("labels", "score"),
        [
            (doc_id, *expected_license_mentions(text))
            for doc_id, text in zip(ids, texts)
        ],
    )
    for row in result.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_every_notice_template_matches_its_own_text(spark):
    matches_per_doc = collect_license_matches(
        spark,
        [
            re.sub(r"[\[\]]", "", f"Some prose first.\n{notice.text} And more.")
            for notice in NOTICES
        ],
    )
    for template_index, (notice, matches) in enumerate(zip(NOTICES, matches_per_doc)):
        assert (notice.label, template_index, 1.0) in {
            (match.label, match.template, match.score) for match in matches
        }


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    reworded, no_version, distant_version, lgpl, split_phrase = collect_license_matches(
        spark,
        [
            "GNU General Public License (the GPL), in version 3",
            "licensed under the GNU General Public License",
            "GNU General Public License " + "and so on " * 10 + "version 3",
            "licensed under the GNU Lesser General Public License, version 3",
            "all the rights are reserved",
        ],
    )
    assert [(match.label, match.first_word) for match in reworded] == [
        ("gpl-3", 0)
    ] and 0 < reworded[0].score < 1
    assert no_version == distant_version == split_phrase == [] and [
        match.label for match in lgpl
    ] == ["lgpl"]


def test_rare_words_have_higher_idf(spark):
    docs = documents(spark, ["the the mit", "The", None])
    idf = inverse_document_frequencies(docs, col("text"), ["the", "mit", "gnu"])
    assert 0 < idf["the"] < idf["mit"] < idf["gnu"]


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert collect_license_matches(spark, []) == []
    with pytest.raises(ConfigurationError, match="key phrase"):
        scan_licenses(documents(spark, []), [Template("x", "no brackets")])
