import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from grainhouse.llm.packing import OpenBins, assemble_sequences, pack_documents
from grainhouse.llm.queries import WORD_BPE, packed_pieces
from tests.llm.brute_force import collect_multiset, binary
from tests.llm.samples import table


def reference_best_fit(
    lengths: list[int], capacity: int, limit: int
) -> list[tuple[int, int]]:
    """Return each item's best-fit (bin ID, offset). Open bins are (free space, bin ID), most recently used first."""
    open_bins, next_bin_id, placements = [], 0, []
    for length in lengths:
        if candidates := [open_bin for open_bin in open_bins if open_bin[0] >= length]:
            open_bins.remove(
                target_bin := min(candidates, key=lambda open_bin: open_bin[0])
            )
        else:
            if len(open_bins) == limit and length < capacity:
                open_bins.remove(min(open_bins, key=lambda open_bin: open_bin[0]))
            target_bin = (capacity, next_bin_id)
            next_bin_id = next_bin_id + 1
        placements.append((target_bin[1], capacity - target_bin[0]))
        if target_bin[0] > length:
            open_bins.insert(0, (target_bin[0] - length, target_bin[1]))
    return placements


def expected_pieces(documents, library_ids, size: int) -> list[tuple]:
    encoded = [
        (doc_id, [*library_ids(WORD_BPE, text), 1]) for doc_id, text in documents
    ]
    return [
        (
            doc_id,
            start // size,
            start,
            len(ids[start : start + size]),
            binary(ids[start : start + size]),
        )
        for doc_id, ids in encoded
        for start in range(0, len(ids), size)
    ]


def get_contiguous_lengths(pieces: list) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return sequence_lengths


@pytest.mark.parametrize("limit", [1, 2, 7, 1000])
def test_bitset_best_fit_matches_linear_search(limit):
    lengths = random.Random(limit).choices(range(1, 51), k=2000)
    bins = OpenBins(50, limit)
    assert [bins.place(length) for length in lengths] == reference_best_fit(
        lengths, 50, limit
    )


def test_closes_fullest_bin_first():
    bins = OpenBins(10, 2)
    assert [bins.place(length) for length in (6, 8, 7, 2)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


@pytest.mark.parametrize("size", [2, 4096])
def test_packs_each_token_once_and_preserves_order(spark, documents, library_ids, size):
    packed_df = pack_documents(table(spark, documents), WORD_BPE, 1, size, open_bins=3)
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_pieces(documents, library_ids, size)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(row.ids) // 4 for sequence_id, row in sequences.items()
    } == get_contiguous_lengths(pieces)
    assert all(row.length <= size for row in sequences.values())
    assert all(
        sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_packing_is_near_optimal_on_sample_documents(
    spark, medium_extracts, library_ids
):
    documents = (
        spark.read.parquet(f"{medium_extracts}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(documents, library_ids, 4096)
    ]
    packed_df = packed_pieces(spark, medium_extracts)
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(expected)
    lengths = get_contiguous_lengths(pieces).values()
    assert max(lengths) <= 4096 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 4096
    )
    assert collect_multiset(packed_df, "*") == Counter(map(tuple, pieces))
