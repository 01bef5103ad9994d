"""Job entry points for the corpus operators. Each takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    when,
)

from podiumfit.errors import ConfigurationError
from podiumfit.llm import toxicity, url_filter
from podiumfit.llm.expressions import in_fold
from podiumfit.llm.language_id import LanguageIdentifier, train_language_identifier
from podiumfit.llm.license_templates import MENTIONS, NOTICES
from podiumfit.llm.licenses import scan_licenses
from podiumfit.llm.lm_scoring import score_with_corpus_model
from podiumfit.llm.neighbours import nearest_neighbours
from podiumfit.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_to_sequences,
)
from podiumfit.llm.quality import evaluate_quality
from podiumfit.llm.simhash import near_duplicate_groups
from podiumfit.llm.subwords import encode_and_verify, read_subword_model
from podiumfit.sources.inline import inline_table
from podiumfit.sources.tables import load, require_table_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
QUERY_EVERY = 100

# Crawl policy rules as (host, path, verdict).
SITE_POLICY = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Holdout split for each model as (number of folds, fold excluded from training).
TOXICITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (4, 2)
NGRAM_HOLDOUT = (7, 2)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a table in ``data_dir``."""
    return load(spark, require_table_path(spark, data_dir, table))


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            "Pass tokenizer_dir, or set TOKENIZER_DIR to the folder of tokenizer files."
        )
    return os.path.join(directory, filename)


def _is_held_out(holdout: tuple[int, int]) -> Column:
    return in_fold(col("doc_id"), *holdout)


def build_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table in ``data_dir``, excluding the holdout fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(
        docs, labels.filter(~_is_held_out(TOXICITY_HOLDOUT))
    )


def build_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a language identifier using the ``lang`` column as labels, excluding the holdout fold."""
    return train_language_identifier(docs.filter(~_is_held_out(LANGUAGE_HOLDOUT)))


def _chunk_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_and_chunk(
        docs, _tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence assignment of each document chunk, with a CRC-32 checksum in place of its token ids."""
    return assign_to_sequences(
        _chunk_documents(docs, tokenizer_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def build_packed_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed training sequences with their token ids."""
    return assemble_sequences(
        assign_to_sequences(_chunk_documents(docs, tokenizer_dir))
    )


def encode_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to the original text."""
    model = read_subword_model(_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = docs.select(
        "doc_id", encode_and_verify(col("text"), model).alias("pieces")
    )
    return encoded.select(
        "doc_id",
        "pieces.ids",
        array_size("pieces.ids").alias("n_tokens"),
        "pieces.round_trip",
    )


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from the site policy ``rule``, falling back to the default ``pattern`` rules."""
    sites = inline_table(spark, SITE_POLICY, "host string, path string, verdict string")
    rules = url_filter.site_rules(sites).unionByName(url_filter.default_rules(spark))
    evaluated = url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )
    is_site_rule = col("rule_kind") == url_filter.SITE
    rule = when(is_site_rule, col("rule")).alias("rule")
    pattern = when(~is_site_rule, col("rule")).alias("pattern")
    return evaluated.select("page_id", "host", "path", rule, "verdict", pattern)


def pack_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the manifest for packing document chunks into 1,024-token sequences."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    scored = build_toxicity_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _is_held_out(TOXICITY_HOLDOUT).alias("held_out"), "score", predicted
    )


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether they are typical for its language and source."""
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under an n-gram model trained on six of the corpus's seven folds."""
    scores = score_with_corpus_model(
        read_corpus_table(spark, data_dir, "documents"), ~_is_held_out(NGRAM_HOLDOUT)
    )
    return scores.withColumn("trains", ~col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a confidence score and a flag for text matching no known language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    identified = build_language_identifier(docs).identify(docs)
    return identified.select(
        "doc_id",
        _is_held_out(LANGUAGE_HOLDOUT).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def find_similar_embeddings(
    spark: SparkSession, data_dir: str, *, query_every: int = QUERY_EVERY
) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0)
    )


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document, from short mentions only (the base columns) and from all templates."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents"), MENTIONS + NOTICES
    )
    matches = col("licenses")
    mentions = F.filter(matches, lambda match: match["template"] < len(MENTIONS))

    def format_labels(license_matches: Column) -> Column:
        return array_join(sort_array(array_distinct(license_matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["first_word"]).alias("first_word"),
        array_max(mentions["first_word"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )
