import json
import os
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grainhouse.errors import MissingInputError
from grainhouse.llm.queries import BYTE_BPE, WORD_BPE, token_counts
from grainhouse.llm.token_counts import count_tokens
from grainhouse.llm.tokenizing import (
    SegmentEncoder,
    StableBoundaries,
    id_array,
    json_encoder,
    broadcast_vocabulary,
)
from grainhouse.sources.literals import literal_frame
from tests.llm.brute_force import collect_multiset, binary
from tests.llm.samples import generate_prose, table, make_tricky_text

TRICKY_TEXTS = [make_tricky_text(n % 40, n) for n in range(4000)]


def read_tokenizer_definition(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text()


def encode_by_segments(encoder: SegmentEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string())).per_text()
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def expected_counts(documents, library_ids, name: str = BYTE_BPE) -> Counter:
    return Counter(
        (doc_id, len((text or "").encode()), len(library_ids(name, text)))
        for doc_id, text in documents
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_splitting_at_stable_boundaries_preserves_token_ids(name, library_ids):
    for texts in ([""], TRICKY_TEXTS[:2000], TRICKY_TEXTS[1000:]):
        assert encode_by_segments(
            json_encoder(read_tokenizer_definition(name)), texts
        ) == [library_ids(name, text) for text in texts]


def test_tokenizer_without_stable_boundaries_encodes_unsplit_text():
    config = json.loads(read_tokenizer_definition(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    expected = [Tokenizer.from_str(config_json).encode("one,two\nthree").ids]
    assert encode_by_segments(json_encoder(config_json), ["one,two\nthree"]) == expected


def test_full_cache_evicts_rare_segments_and_keeps_frequent_ones():
    def encode_code_points(segments: list[str]) -> list[list[int]]:
        cache_misses.update(segments)
        return [list(map(ord, segment)) for segment in segments]

    cache_misses = Counter()
    encoder = SegmentEncoder(encode_code_points, StableBoundaries(), max_bytes=2000)
    for text in [generate_prose(300, seed % 3) for seed in range(6)]:
        assert encode_by_segments(encoder, [text]) == [list(map(ord, text))]
    assert cache_misses[" the"] == 1 < max(cache_misses.values())


def test_binary_ids_can_be_read_as_arrays(spark):
    df = literal_frame(
        spark, [(binary([1, 2**32 - 1]),), (b"",), (None,)], "ids binary"
    )
    assert [ids for (ids,) in df.select(id_array(F.col("ids"))).collect()] == [
        [1, 2**32 - 1],
        [],
        None,
    ]


def test_missing_vocabulary_error_includes_file_name(spark):
    with pytest.raises(MissingInputError, match="absent.json"):
        broadcast_vocabulary(spark, "absent.json")


def test_token_counts_match_reference_tokenizer_on_edge_cases(
    spark, documents, library_ids
):
    counts_df = count_tokens(table(spark, documents), BYTE_BPE)
    assert collect_multiset(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == expected_counts(documents, library_ids)
    assert counts_df.filter("n_chunks <> greatest(ceil(n_bytes / 16384), 1)").isEmpty()


@pytest.mark.parametrize(
    ("name", "chunk", "overlap"),
    [(BYTE_BPE, 61, 24), (BYTE_BPE, 7, 30), (WORD_BPE, 97, 20)],
)
def test_chunk_boundaries_inside_characters_runs_and_special_tokens_preserve_counts(
    cramped_spark, library_ids, name, chunk, overlap
):
    documents = [
        (n % 50 or None, make_tricky_text(150, n % 60)) for n in range(120)
    ] + [(7, make_tricky_text(150, 7))]
    counts_df = count_tokens(table(cramped_spark, documents), name, chunk, overlap)
    assert collect_multiset(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == expected_counts(documents, library_ids, name)
    assert counts_df.filter("n_chunks > 2").count() > 60


def test_overlaps_widen_until_they_reach_a_boundary_or_cover_the_text(
    spark, library_ids
):
    documents = [
        (1, "to be " * 500),
        (2, ("ab" * 45 + " " * 10) * 30),
        (3, "中" * 1000),
    ]
    counts_df = count_tokens(
        table(spark, documents), BYTE_BPE, chunk_bytes=150, overlap_bytes=4
    )
    assert collect_multiset(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == expected_counts(documents, library_ids)
    assert collect_multiset(counts_df, "doc_id", "n_chunks") == Counter(
        [(1, 20), (2, 12), (3, 1)]
    )


def test_rechunks_only_spans_around_failed_chunk_boundaries(cramped_spark, library_ids):
    words = "to be " * 250
    long_run = "x" * 294 + " to be"
    documents = [(1, words + long_run + words)] * 2 + [
        (None, long_run + words + "中" * 2000 + words + "7" * 700)
    ]
    counts_df = count_tokens(
        table(cramped_spark, documents), BYTE_BPE, chunk_bytes=150, overlap_bytes=4
    )
    assert collect_multiset(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == expected_counts(documents, library_ids)
    # Of 22 chunks, the two at the failed boundary and their two neighbours merge into one. The other 18 are unchanged.
    assert collect_multiset(counts_df.filter("doc_id = 1"), "n_chunks") == Counter(
        {(19,): 2}
    )


def test_tokenizer_without_stable_boundaries_counts_long_text_as_one_chunk(
    spark, tmp_path
):
    config = json.loads(read_tokenizer_definition(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "altered.json"
    text = "one,two\nthree " * 40
    path.write_text(json.dumps(config))
    counts_df = count_tokens(
        table(spark, [(1, text)]), str(path), chunk_bytes=100, overlap_bytes=20
    )
    assert collect_multiset(counts_df, "n_tokens", "n_chunks") == Counter(
        [(len(Tokenizer.from_file(str(path)).encode(text)), 1)]
    )


def test_query_flags_long_sample_documents(spark, small_extracts, library_ids):
    documents = (
        spark.read.parquet(f"{small_extracts}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (*row, row[-1] > 512) for row in expected_counts(documents, library_ids)
    )
    assert collect_multiset(token_counts(spark, small_extracts), "*") == expected
