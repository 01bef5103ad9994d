"""Test subword encoding and decoding against the SentencePiece library and with round-trip checks."""

import itertools
import random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from podiumfit.errors import ConfigurationError
from podiumfit.llm import jobs
from podiumfit.llm.subwords import decode_pieces, encode_pieces, read_subword_model
from podiumfit.llm.viterbi import SharedPrefixViterbi
from podiumfit.sources.inline import inline_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    random_texts,
    with_conflicting_columns,
)
from tests.support.compare import get_query_plan

PIECE_TYPES = ModelProto.SentencePiece


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return f"{tokenizer_dir}/{jobs.PIECE_MODEL}"


def write_unigram_model(path, extra_pieces=()):
    """Write a unigram model with a fixed vocabulary over three letters and arbitrary scores."""
    rng, model = random.Random(5), ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.name = "identity"
    for piece, piece_type in [
        ("<unk>", PIECE_TYPES.UNKNOWN),
        ("<s>", PIECE_TYPES.CONTROL),
        ("</s>", PIECE_TYPES.CONTROL),
        *extra_pieces,
    ]:
        model.pieces.add(piece=piece, type=piece_type)
    for piece in "▁ a b c ▁a ▁c ab bc ca abc cab ▁ab ▁bca".split():
        model.pieces.add(piece=piece, score=-rng.randint(64, 640) / 64)
    path.write_bytes(model.SerializeToString())
    return str(path)


def encode_texts(spark, texts, path):
    docs = with_conflicting_columns(documents(spark, texts)).coalesce(2)
    rows = docs.select(
        "doc_id", encode_pieces(col("text"), read_subword_model(path))
    ).collect()
    return [ids for _, ids in sorted(rows)]


def test_bpe_ids_match_sentencepiece(spark, model_path, sample_texts):
    texts = [
        *EDGE_CASE_TEXTS,
        *sample_texts[:40],
        " " * 70 + "a▁▁b",
        *random_texts("aeinst  \n\r.;)é梦", 400, 40),
    ]
    processor = SentencePieceProcessor(model_file=model_path)
    assert encode_texts(spark, texts, model_path) == [
        None if text is None else processor.encode(text) for text in texts
    ]


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    path = write_unigram_model(tmp_path / "unigram.model")
    texts = random_texts("aabbcc ?", 500, 25)
    assert encode_texts(spark, texts, path) == SentencePieceProcessor(
        model_file=path
    ).encode(texts)


def test_prefix_sharing_does_not_change_segmentation():
    viterbi = SharedPrefixViterbi(
        {"a": -2, "b": -2, "ab": -3, "ba": -2.5, "aba": -6, "bab": -4}, by_merges=False
    )
    words = sorted(
        "".join(letters)
        for n in range(1, 8)
        for letters in itertools.product("ab", repeat=n)
    )
    assert list(viterbi.segment(words)) == [
        next(viterbi.segment([word])) for word in words
    ]


def test_decoding_matches_sentencepiece(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(1)
    id_sequences = [[1, *processor.encode(text), 2] for text in EDGE_CASE_TEXTS[1:]]
    id_sequences += [
        rng.choices([0, 1, 2, 35, *range(259, 300)], k=length % 6)
        for length in range(200)
    ]
    cases = [(ids, processor.decode(ids)) for ids in id_sequences]
    cases += [
        (None, None),
        ([None, -1, 10**6], processor.decode([0, 0, 0])),
        ([3 + 0xFF], "\ufffd"),
    ]
    df = inline_table(spark, cases, "ids array<int>, expected string").coalesce(1)
    for row in df.withColumn(
        "text", decode_pieces(col("ids"), read_subword_model(model_path))
    ).collect():
        assert row.text == row.expected, row.ids


def test_job_round_trips_every_document_without_a_shuffle(
    spark, sample_dir, sample_texts
):
    result = jobs.encode_documents(spark, sample_dir)
    assert "Exchange" not in get_query_plan(result)
    assert [
        row.round_trip and row.n_tokens == len(row.ids) for row in result.collect()
    ] == [True] * len(sample_texts)


def test_handles_empty_input(spark, model_path):
    assert encode_texts(spark, [], model_path) == []


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ConfigurationError, match="<sep>"):
        read_subword_model(
            write_unigram_model(
                tmp_path / "custom.model", [("<sep>", PIECE_TYPES.USER_DEFINED)]
            )
        )
