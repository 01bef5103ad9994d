"""Turn raw documents into packed training sequences: filter by toxicity and language, deduplicate, then pack.

Each stage takes a session, the previous stage's output, and the table directory. Its result is materialized as
Parquet in shared storage, so executor loss recomputes at most part of one stage. The filtering stages preserve the
input schema regardless of column names, and empty input produces empty output.

Run ``corpus_pipeline.py <tables> <output>`` to write the token ids of the sequences to a dataset.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from podiumfit.llm import jobs
from podiumfit.llm.simhash import drop_near_duplicates
from podiumfit.session import start_session
from podiumfit.sources.datasets import publish
from podiumfit.sources.workspace import materialize, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null texts are scored as empty strings. If there are no labels, all documents are kept.
    """
    return jobs.build_toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages."""
    return jobs.build_language_identifier(docs).drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster linked by a Hamming distance of at most 3."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 1,024-token sequence. A null text becomes a single end-of-text token."""
    return jobs.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def _apply(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    return _apply(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but publish the sequences' token ids to ``output`` and clean up all intermediate tables."""
    with scratch_scope(spark):
        return publish(
            jobs.build_packed_sequences(_apply(STAGES[:-1], spark, sf_dir)), output
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument(
        "tables", help="folder or URI that holds the tables documents and labels"
    )
    parser.add_argument("output", help="folder or URI for the sequences")
    arguments = parser.parse_args()
    print(
        f"{write_sequences(start_session(), arguments.tables, arguments.output).count()} sequences"
    )
