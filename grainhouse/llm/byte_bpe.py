"""Byte-level BPE from a token rank file, backed by a SentencePiece model built at runtime.

Rank-based encoding repeatedly merges the adjacent pair whose bytes have the lowest rank, choosing
the leftmost on a tie. SentencePiece BPE does the same with characters and the highest score. Each
byte is therefore mapped to a distinct character and each token to a piece scored by its negated
rank, with normalisation disabled. No training is involved.
"""

import base64
import struct
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from grainhouse.llm.arrays import pack_binary, unpack_binary
from grainhouse.llm.documents import prepare_texts
from grainhouse.llm.tasks import Columns, batched_arrow_udf, map_texts
from grainhouse.llm.tokenizing import (
    BYTE_LEVEL_PATTERN,
    ID,
    PORTION_BYTES,
    SegmentEncoder,
    StableBoundaries,
    broadcast_vocabulary,
)

# Map byte b to U+0100 + b. None of these characters has a special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}
# Scores are 32-bit floats, which represent integers exactly up to this value.
_MAX_RANK = 1 << 24
_IDS_AT_ONCE = 1 << 18

# Field numbers and enum values from SentencePiece's public model schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALISER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALISER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_TYPE_UNKNOWN, _MODEL_TYPE_BPE = 2, 2


def encode_documents(
    documents: DataFrame,
    rank_file: str,
    pattern: str = BYTE_LEVEL_PATTERN,
    *,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each match of ``pattern`` in each text separately. Special tokens are treated as ordinary text.

    Args:
        rank_file: Vocabulary in tiktoken format, with one base64 token and its rank per line.
        round_trip: Also return the output of :func:`decode_documents`, without a second Python worker per task.

    Returns:
        One row per document with ``doc_id``, ``n_tokens`` and binary ``ids``. Null or empty text has no tokens.
    """
    vocabulary = broadcast_vocabulary(documents.sparkSession, rank_file)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = _load_encoder(vocabulary.value, pattern).ids_per_text(
            batch["text"]
        )
        packed_ids = pack_binary(ids, offsets)
        decoded = (
            [_load_model(vocabulary.value).decode(packed_ids)] if round_trip else []
        )
        return [batch["doc_id"], np.diff(offsets), packed_ids, *decoded]

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return map_texts(prepare_texts(documents), encode_batch, schema, PORTION_BYTES)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's binary ``ids`` to bytes, adding or replacing the ``decoded`` column.

    The output is binary because a partial token sequence may end in the middle of a character.
    Null ids decode to null, and an out-of-vocabulary id raises an error.
    """
    vocabulary = broadcast_vocabulary(encoded.sparkSession, rank_file)
    decode_udf = batched_arrow_udf(
        lambda ids: _load_model(vocabulary.value).decode(ids), "binary", PORTION_BYTES
    )
    return encoded.withColumn(
        "decoded", F.when(F.col("ids").isNotNull(), decode_udf("ids"))
    )


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse a rank file into a token-to-rank mapping. All 256 bytes must be tokens so any text can be encoded."""
    entries = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    ranks.pop(b"", None)
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary must have a token for each of the 256 bytes."
        )
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= rank <= _MAX_RANK for rank in ranks.values()
    ):
        raise ValueError(
            f"Ranks must differ from each other and lie between 0 and {_MAX_RANK}."
        )
    return ranks


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model with one piece per token, in order, followed by the required ``<unk>``."""
    scores = {_token_to_piece(token): float(-rank) for token, rank in ranks.items()}
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, piece)
        + _encode_protobuf_field(_PIECE_SCORE, score)
        for piece, score in scores.items()
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, "<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    disabled_options = [
        _encode_protobuf_field(option, 0)
        for option in (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
    ]
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE)
        )
        + _encode_protobuf_field(
            _MODEL_NORMALISER,
            _encode_protobuf_field(_NORMALISER_NAME, "identity")
            + b"".join(disabled_options),
        )
    )


class RankedModel:
    """Wrapper around the :func:`serialise_model` model that uses ranks as token ids instead of piece ids."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._rank_of_piece = list(ranks.values())
        self._processor = SentencePieceProcessor(model_proto=serialise_model(ranks))
        tokens: list[bytes | None] = [None] * (max(self._rank_of_piece) + 2)
        for piece_id, rank in enumerate(self._rank_of_piece):
            tokens[rank] = (
                self._processor.id_to_piece(piece_id)
                .translate(_CHAR_TO_BYTE)
                .encode("latin-1")
            )
        self._tokens = pa.array(tokens, pa.large_binary())

    def encode(self, pre_tokens: set[str]) -> dict[str, list[int]]:
        """Map each pre-token to its ids. An exact vocabulary match is one token, even if no merges produce it."""
        ids = {
            pre_token: [rank]
            for pre_token in pre_tokens
            if (rank := self._ranks.get(pre_token.encode())) is not None
        }
        unmatched = [pre_token for pre_token in pre_tokens if pre_token not in ids]
        encoded = (
            self._processor.encode(
                [_token_to_piece(pre_token.encode()) for pre_token in unmatched],
                num_threads=1,
            )
            if unmatched
            else []
        )
        return ids | {
            pre_token: [self._rank_of_piece[piece_id] for piece_id in piece_ids]
            for pre_token, piece_ids in zip(unmatched, encoded)
        }

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value in a column of packed token ids to bytes."""
        data, offsets = unpack_binary(packed_ids)
        ids = data.view(ID)
        id_offsets = offsets // ID.itemsize
        chunks = [np.empty(0, np.uint8)]
        byte_offsets = np.zeros_like(offsets)
        for start in range(0, len(ids), _IDS_AT_ONCE):
            tokens = self._tokens.take(
                np.minimum(ids[start : start + _IDS_AT_ONCE], len(self._tokens) - 1)
            )
            if tokens.null_count:
                raise ValueError("Some ids are not in the vocabulary.")
            decoded, token_offsets = unpack_binary(tokens)
            chunks.append(decoded)
            byte_offsets += token_offsets.take(id_offsets - start, mode="clip")
        return pack_binary(np.concatenate(chunks), byte_offsets).cast(pa.binary())


@lru_cache(maxsize=1)
def _load_model(content: str) -> RankedModel:
    return RankedModel(parse_ranks(content))


@lru_cache(maxsize=1)
def _load_encoder(content: str, pattern: str) -> SegmentEncoder:
    """Build an encoder that pre-tokenizes with ``tokenizers``, whose Unicode letter and digit tables match tiktoken's."""
    pre_tokenize = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str

    def encode_segments(segments: list[str]) -> list[list[int]]:
        pre_tokens = [
            [pre_token for pre_token, _ in pre_tokenize(segment)]
            for segment in segments
        ]
        ids = _load_model(content).encode(set().union(*pre_tokens))
        return [
            [rank for pre_token in segment_pre_tokens for rank in ids[pre_token]]
            for segment_pre_tokens in pre_tokens
        ]

    return SegmentEncoder(
        encode_segments, StableBoundaries() if pattern == BYTE_LEVEL_PATTERN else None
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(
    field_number: int, value: int | float | str | bytes
) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
