import base64
import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from grainhouse.llm.byte_bpe import (
    RankedModel,
    decode_documents,
    encode_documents,
    parse_ranks,
)
from grainhouse.llm.queries import MULTILINGUAL_RANKS, byte_bpe_round_trip
from grainhouse.llm.tokenizing import BYTE_LEVEL_PATTERN
from grainhouse.sources.literals import literal_frame
from tests.llm.brute_force import collect_multiset, binary
from tests.llm.samples import table, make_tricky_text

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoding(
    name: str = MULTILINGUAL_RANKS, pattern: str = BYTE_LEVEL_PATTERN
) -> tiktoken.Encoding:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_documents_match_tiktoken_and_round_trip(spark, documents):
    encode = build_reference_encoding().encode_ordinary
    decoded_df = decode_documents(
        encode_documents(table(spark, documents), MULTILINGUAL_RANKS),
        MULTILINGUAL_RANKS,
    )
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in documents
    ]
    assert collect_multiset(decoded_df, "*") == Counter(
        (doc_id, len(ids), binary(ids), text) for doc_id, ids, text in expected
    )


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        (MULTILINGUAL_RANKS, BYTE_LEVEL_PATTERN),
        ("byte_bpe_50k.tiktoken", r"\S+\s*|\s+"),
    ],
)
def test_edge_case_texts_and_unicode_scripts_match_tiktoken(spark, name, pattern):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [make_tricky_text(n % 40, n) for n in range(3000)] + [
        "".join(f"{char}'s 1{char}" for char in characters)
    ]
    expected = map(
        binary, map(build_reference_encoding(name, pattern).encode_ordinary, texts)
    )
    encoded_df = encode_documents(table(spark, enumerate(texts)), name, pattern)
    assert collect_multiset(encoded_df, "doc_id", "ids") == Counter(enumerate(expected))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    model = RankedModel(
        SINGLE_BYTE_RANKS | {b"ab": 301, b"bc": 300, b"aa": 302, b"xyz": 400}
    )
    assert model.encode({"abc", "aaa", "xyz", "xyzx"}) == {
        "abc": [97, 300],
        "aaa": [302, 97],
        "xyz": [400],
        "xyzx": list(b"xyzx"),
    }


@pytest.mark.parametrize("unknown", [256, 10**6])
def test_decode_rejects_unknown_token_id(unknown):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        RankedModel(SINGLE_BYTE_RANKS | {b"ab": 300}).decode(
            pa.array([binary([97, unknown])])
        )


def test_rejects_vocabulary_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks("YQ== 0\n")


def test_decodes_null_ids_and_partial_utf8_sequences(spark):
    partial_utf8_ids = binary([build_reference_encoding().encode_single_token(b"\xc3")])
    decoded_df = decode_documents(
        literal_frame(spark, [(None,), (partial_utf8_ids,)], "ids binary"),
        MULTILINGUAL_RANKS,
    )
    assert collect_multiset(decoded_df, "decoded") == Counter([(None,), (b"\xc3",)])


def test_round_trip_query_returns_expected_hashes_for_sample_documents(
    spark, small_extracts
):
    encode = build_reference_encoding().encode_ordinary
    expected = Counter()
    for row in spark.read.parquet(f"{small_extracts}/documents.parquet").collect():
        ids = encode(row.text)
        expected[
            row.doc_id,
            len(ids),
            sha256(binary(ids)).hexdigest(),
            sha256(row.text.encode()).hexdigest(),
        ] += 1
    assert collect_multiset(byte_bpe_round_trip(spark, small_extracts), "*") == expected
