"""Tests that processing a text in chunks gives the same results as processing it whole."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from grainhouse.llm import byte_bpe, simple8b, statistics, tokenizing, words
from grainhouse.llm.queries import BYTE_BPE, WORD_BPE
from grainhouse.llm.simhash import compute_fingerprints
from grainhouse.llm.substrings import dedup_substrings
from tests.llm.brute_force import (
    base_counts,
    binary,
    simhash,
    remove_duplicate_spans,
    sliding_windows,
    split_words,
)
from tests.llm.samples import generate_prose, table, make_tricky_text

TEXTS = {
    "null": None,
    "blank": " \n" * 200,
    "one word": "x" * 500,
    "two far words": f"a{' ' * 300}b{' ' * 300}",
    "blank end": generate_prose(12, 1) + " " * 300,
    "prose": f"{generate_prose(400, 2)}\n{generate_prose(100, 2)}",
    "period": "tick tock\n" * 100,
    "tricky": make_tricky_text(3000, 3),
}


@pytest.fixture(params=TEXTS)
def text(request, monkeypatch) -> str | None:
    """Return each sample text, with the size limits lowered to force chunking."""
    monkeypatch.setattr(words, "PORTION_BYTES", 23)
    monkeypatch.setattr(tokenizing, "PORTION_BYTES", 23)
    monkeypatch.setattr(statistics, "_WINDOWS_AT_ONCE", 40)
    return TEXTS[request.param]


@pytest.mark.parametrize("window", [1, 3, 35])
def test_each_window_appears_in_exactly_one_chunk(text, window):
    actual = []
    for word_offset, chunk in words.iter_word_chunks(
        pa.array([text], pa.string()), window - 1
    ):
        actual += enumerate(
            sliding_windows(split_words(chunk.data.tobytes().decode()), window),
            word_offset,
        )
    assert actual == list(enumerate(sliding_windows(split_words(text), window)))


def test_chunk_size_is_bounded_for_long_text():
    sizes = [
        len(chunk.data)
        for _, chunk in words.iter_word_chunks(pa.array(["some words " * 500_000]), 34)
    ]
    assert len(sizes) > 10 and max(sizes) < words.PORTION_BYTES + 10


def test_fingerprints_match_brute_force(text):
    assert compute_fingerprints(pa.array([text], pa.string())).view(
        np.uint64
    ).tolist() == [simhash(text)]


def test_statistics_match_brute_force_and_unchunked_text(text):
    (counts,) = statistics.count_statistics(pa.array([text], pa.string())).to_pylist()
    assert tuple(counts.values())[:5] == base_counts(text)
    assert (
        counts
        == statistics.count_statistics(pa.array([text, "another text"]))[0].as_py()
    )


@pytest.mark.parametrize("vocabulary", [WORD_BPE, BYTE_BPE], scope="module")
def test_token_ids_match_reference_tokenizer(text, vocabulary, library_ids):
    encoder = tokenizing.json_encoder(
        Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(encoding="utf-8")
    )
    ids, offsets = encoder.ids_per_text(pa.array([text], pa.string()), end_id=1)
    assert ids.tolist() == [*library_ids(vocabulary, text), 1]
    assert offsets.tolist() == [0, len(ids)]


def test_batched_bpe_decoding_preserves_row_boundaries(monkeypatch):
    monkeypatch.setattr(byte_bpe, "_IDS_AT_ONCE", 3)
    model = byte_bpe.RankedModel(
        {bytes([byte]): byte for byte in range(256)} | {b"ab": 256}
    )
    column = pa.array(
        [binary(ids) for ids in ([], [256, 99, 256], [], [100] * 7, [256], [])]
    )
    assert model.decode(column).to_pylist() == [
        b"",
        b"abcab",
        b"",
        b"d" * 7,
        b"ab",
        b"",
    ]


def test_batched_simple8b_encoding_matches_unbatched(monkeypatch):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 1 << np.repeat(rng.integers(0, 18, 40), 301)).astype(
        np.uint32
    )
    unbatched = simple8b.encode(ids)
    monkeypatch.setattr(simple8b, "_IDS_AT_ONCE", 2 * simple8b.BLOCK_SIZE)
    assert all(map(np.array_equal, simple8b.encode(ids), unbatched))
    assert np.array_equal(simple8b.decode(unbatched), ids)


def test_finds_duplicate_spans_across_chunk_boundaries(spark):
    long_text = generate_prose(200_000, 4)
    boundary = len(long_text[: words.PORTION_BYTES].split())
    all_words = long_text.split()
    assert len(long_text) > 2 * words.PORTION_BYTES
    texts = [
        long_text,
        " ".join(all_words[boundary - 40 : boundary + 10]),
        " ".join(all_words[-60:-20]),
        generate_prose(80, 5),
    ]
    deduped_rows = (
        dedup_substrings(table(spark, enumerate(texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert [
        split_words(row.text) for row in sorted(deduped_rows)
    ] == remove_duplicate_spans(texts, 35)
