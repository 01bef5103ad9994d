"""Test the output of each corpus pipeline stage, including on edge-case and empty tables."""

import zlib

from pyspark.sql.functions import col, lit

import corpus_pipeline
from podiumfit.llm import jobs
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_synthetic_text,
    with_conflicting_columns,
)


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(
    spark, corpus_dir, corpus, corpus_labels
):
    clean_ids = {
        doc_id
        for doc_id, label in corpus_labels.items()
        if label["quality"] and not label["toxic"]
    }
    toxic_ids = {doc_id for doc_id, label in corpus_labels.items() if label["toxic"]}
    longest_text = max((corpus[doc_id]["text"] for doc_id in clean_ids), key=len)
    # Inject synthetic documents that the pipeline should drop.
    foreign_language_id = 5001
    near_duplicate_id = 5002
    no_letters_id = 5003
    injected_texts = {
        foreign_language_id: generate_synthetic_text("жи ща ну вол", 200, 1),
        near_duplicate_id: longest_text + " the",
        no_letters_id: "1 2 3",
    }
    docs = jobs.read_corpus_table(spark, corpus_dir, "documents")
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [
            *injected_texts.items(),
            *((None, t) for t in EDGE_CASE_TEXTS),
        ]
    ]
    docs = with_conflicting_columns(
        docs.union(docs.filter("doc_id < 50")).union(
            inline_table(spark, rows, docs.schema)
        )
    )

    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        docs = filtered_df
        ids_per_stage.append(
            [row.doc_id for row in docs.select("doc_id").dropna().collect()]
        )
    non_toxic_ids, known_language_ids, deduplicated_ids = ids_per_stage
    assert len(toxic_ids & set(non_toxic_ids)) <= 0.25 * len(toxic_ids) and set(
        injected_texts
    ) <= set(non_toxic_ids)
    assert len(clean_ids & set(known_language_ids)) >= 0.98 * len(clean_ids) and set(
        injected_texts
    ) & set(known_language_ids) == {near_duplicate_id}
    assert near_duplicate_id not in deduplicated_ids and len(
        {corpus[doc_id]["text"] for doc_id in deduplicated_ids}
    ) == len(deduplicated_ids)
    assert len(deduplicated_ids) >= 0.98 * len(
        {
            corpus[doc_id]["text"]
            for doc_id in set(known_language_ids) - {near_duplicate_id}
        }
    )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert sorted(
        row.doc_id for row in packed_df.filter("piece = 0").dropna().collect()
    ) == sorted(deduplicated_ids)


def test_every_stage_handles_empty_input(spark, sample_dir):
    docs = jobs.read_corpus_table(spark, sample_dir, "documents").limit(0)
    assert [
        stage(spark, docs, sample_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 4


def test_pipeline_produces_packed_sequences_end_to_end(spark, tmp_path):
    rows = [(doc_id, "Hello world", "en") for doc_id in range(1, 9)]
    inline_table(spark, rows, "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.range(9).select(
        col("id").alias("doc_id"), lit(0).alias("toxic")
    ).write.parquet(f"{tmp_path}/labels")
    expected_token_bytes = b"".join(
        token.to_bytes(4, "little") for token in (15496, 995, 2)
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == [
        (1, 0, 0, 3, zlib.crc32(expected_token_bytes), 0, 0)
    ]
    sequences = corpus_pipeline.write_sequences(
        spark, str(tmp_path), str(tmp_path / "sequences")
    )
    assert sequences.collect() == [(0, 3, expected_token_bytes, [0])]
