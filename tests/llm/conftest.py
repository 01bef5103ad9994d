"""Shared fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus_dir():
    """Return a data directory with enough documents for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def corpus_labels(corpus_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
