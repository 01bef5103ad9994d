"""SentencePiece encoding and decoding of text columns, for unigram and BPE models.

The SentencePiece library only normalises the text. Segmentation is a Viterbi search over the distinct marker-delimited
words of each batch, so no text is shuffled and a frequent word is segmented once per task.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8, when
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from podiumfit.errors import ConfigurationError
from podiumfit.llm.batches import (
    TextFunction,
    CachedWordEncoder,
    to_binary_array,
    bounded_slices,
    get_bytes_and_offsets,
    map_texts,
    lengths_to_offsets,
)
from podiumfit.llm.viterbi import SharedPrefixViterbi

WORD_MARK = "▁"


@dataclass(frozen=True)
class SubwordModel:
    """Model data sent to tasks. ``surfaces`` maps ids to text; ``first_surfaces`` applies at the start of a text."""

    serialized: bytes
    by_merges: bool
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]
    first_surfaces: list[bytes]


def read_subword_model(path: str) -> SubwordModel:
    """Read a SentencePiece model file. The file only needs to exist on the driver."""
    serialized = Path(path).read_bytes()
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    if model.trainer_spec.model_type not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
        raise ConfigurationError("Only unigram and byte-pair models are supported.")
    strip_leading_space = (
        model.normalizer_spec.add_dummy_prefix
        or model.normalizer_spec.remove_extra_whitespaces
    )
    scores = {}
    ids = {}
    byte_ids = {}
    unknown_id = 0
    surfaces = []
    first_surfaces = []
    for token_id, entry in enumerate(model.pieces):
        surface = first_surface = b""
        if entry.type == piece_types.NORMAL and not re.search(
            f"[^{WORD_MARK}]{WORD_MARK}", entry.piece
        ):
            scores[entry.piece], ids[entry.piece] = entry.score, token_id
            surface = entry.piece.replace(WORD_MARK, " ").encode()
            first_surface = (
                surface.removeprefix(b" ") if strip_leading_space else surface
            )
        elif entry.type == piece_types.BYTE:
            surface = first_surface = bytes.fromhex(entry.piece[3:5])
            byte_ids[surface[0]] = token_id
        elif entry.type == piece_types.UNKNOWN:
            surface = first_surface = model.trainer_spec.unk_surface.encode()
            unknown_id = token_id
        elif entry.type != piece_types.CONTROL:
            raise ConfigurationError(
                f"Cannot use '{entry.piece}': it is user-defined, unused or spans two words."
            )
        surfaces.append(surface)
        first_surfaces.append(first_surface)
    by_merges = model.trainer_spec.model_type == TrainerSpec.BPE
    return SubwordModel(
        serialized,
        by_merges,
        scores,
        ids,
        byte_ids,
        unknown_id,
        surfaces,
        first_surfaces,
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Flag the first byte of each run of word boundary markers in UTF-8 text."""
    first, second, third = WORD_MARK.encode()
    mask = np.zeros(len(data), bool)
    mask[:-2] = (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    mask[3:] &= ~mask[:-3]
    return mask


def _build_encoder(model: SubwordModel) -> TextFunction:
    normalizer = SentencePieceProcessor(model_proto=model.serialized)
    viterbi = SharedPrefixViterbi(model.scores, model.by_merges)
    lookup_id = {
        piece: token_id.to_bytes(4, "little") for piece, token_id in model.ids.items()
    }.get

    def encode_unknown(character: str) -> bytes:
        ids = (
            [model.byte_ids[byte] for byte in character.encode()]
            if model.byte_ids
            else [model.unknown_id]
        )
        return np.array(ids, "<i4").tobytes()

    def encode_words(words: pa.Array) -> pa.Array:
        order = pc.sort_indices(words)
        segmented = viterbi.segment(words.take(order).to_numpy(zero_copy_only=False))
        ids = [
            b"".join([lookup_id(piece) or encode_unknown(piece) for piece in pieces])
            for pieces in segmented
        ]
        return pa.array(ids, pa.binary()).take(pc.sort_indices(order))

    word_encoder = CachedWordEncoder(encode_words)

    def encode_texts(texts: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(
            pa.array(map(normalizer.normalize, texts.to_pylist()), pa.large_string())
        )
        ids, offsets = word_encoder.encode(data, offsets, _word_start_mask(data))
        if not model.byte_ids:
            # Collapse consecutive unknown characters within a text into a single token.
            keep_mask = np.append(
                (ids != model.unknown_id) | (np.roll(ids, 1) != model.unknown_id), True
            )
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return pa.ListArray.from_arrays(offsets, ids)

    return encode_texts


def _build_decoder(model: SubwordModel) -> Callable[[pa.Array], pa.Array]:
    vocab_size = len(model.surfaces)
    unknown_id = model.unknown_id
    surfaces = pa.array(model.surfaces + model.first_surfaces, pa.binary())
    is_visible = pc.binary_length(surfaces).to_numpy() > 0

    def decode_lists(lists: pa.Array) -> pa.Array:
        flat_ids = pc.list_flatten(lists).fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(_list_lengths(lists))
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size), flat_ids, unknown_id
        )
        # Strip the leading space added during encoding from the first non-empty token of each text.
        visible_positions = np.flatnonzero(np.append(is_visible[flat_ids], True))
        first_positions = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        flat_ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        data, byte_offsets = get_bytes_and_offsets(surfaces.take(flat_ids))
        return to_binary_array(data, byte_offsets[offsets])

    return decode_lists


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def encode_pieces(text: Column, model: SubwordModel) -> Column:
    """Encode text as token ids without truncation. Null stays null, and empty text returns an empty array.

    Unigram models break ties between segmentations in favour of the longer last piece.
    """
    return when(
        text.isNotNull(), map_texts(text, partial(_build_encoder, model), "array<int>")
    )


def decode_pieces(ids: Column, model: SubwordModel) -> Column:
    """Decode token ids to text. Null stays null.

    Control tokens are skipped, null or out-of-range ids decode as the unknown token, and invalid UTF-8 bytes
    become U+FFFD. The round trip is lossless except for normalisation and literal word boundary markers.
    """
    decode_lists = _build_decoder(model)

    def decode_batch(lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_lists(lists[rows])
                for rows in bounded_slices(8 * _list_lengths(lists))
            ]
        )

    return when(
        ids.isNotNull(),
        make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string")),
    )


def encode_and_verify(text: Column, model: SubwordModel) -> Column:
    """Return a struct of token ``ids`` and ``round_trip``, true if they decode to the input text. Null stays null.

    Both steps run in one worker, which uses half the memory of separate encoding and decoding columns.
    """

    def build_verifier() -> TextFunction:
        encode = _build_encoder(model)
        decode = _build_decoder(model)

        def verify_batch(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            round_trip = pc.equal(decode(ids), texts.cast(pa.binary()))
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        return verify_batch

    return when(
        text.isNotNull(),
        map_texts(text, build_verifier, "struct<ids: array<int>, round_trip: boolean>"),
    )
