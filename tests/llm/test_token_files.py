import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from grainhouse.llm import simple8b
from grainhouse.llm.queries import WORD_BPE, token_file_round_trip
from grainhouse.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.brute_force import collect_multiset, binary
from tests.llm.samples import table

# Runs of a repeated token ID, with values on both sides of the limit for each slot width.
BOUNDARY_VALUES = st.builds(
    lambda bits, delta: max(2**bits - delta, 0), st.integers(0, 32), st.integers(1, 2)
)
RUNS = st.lists(
    st.tuples(
        BOUNDARY_VALUES | st.integers(0, 70_000), st.sampled_from([1, 1, 2, 7, 61, 300])
    ),
    max_size=25,
)


@settings(deadline=None, database=None, derandomize=True)
@given(RUNS, st.integers(0, 1500), st.integers(0, 1500))
def test_simple8b_round_trips_full_arrays_and_ranges(runs, start, length):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    encoded = simple8b.encode(ids)
    assert simple8b.decode(encoded).tolist() == ids.tolist()
    assert (
        simple8b.decode(encoded, start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


@pytest.mark.parametrize("selector", range(16))
def test_max_ids_for_selector_pack_into_one_word(selector):
    max_id = min(max(2 ** int(simple8b.WIDTHS[selector]) - 2, 0), 2**32 - 1)
    encoded = simple8b.encode(np.full(simple8b.COUNTS[selector], max_id, np.uint32))
    assert (encoded.words >> 60).tolist() == [selector] and len(encoded.escapes) == 0


def test_outlier_id_is_escaped_without_increasing_bit_width():
    encoded = simple8b.encode(np.array([0x123, 0x456, 49_000, 0x789, 0xABC], np.uint32))
    assert [part.tolist() for part in encoded] == [
        [0xB_ABC_789_FFF_456_123],
        [49_000],
        [0, 1],
        [0, 1],
    ]


def test_block_decodes_independently_of_preceding_words():
    ids = np.random.default_rng(1).zipf(1.2, 2000).clip(0, 50_000).astype(np.uint32)
    encoded = simple8b.encode(ids)
    encoded.words[: encoded.word_offsets[2]] = 0
    assert (
        simple8b.decode(encoded, 2 * simple8b.BLOCK_SIZE).tolist()
        == ids[2 * simple8b.BLOCK_SIZE :].tolist()
    )


def test_edge_case_documents_round_trip_as_ordered_token_stream(
    any_spark, documents, library_ids, tmp_path
):
    write_token_files(table(any_spark, documents), str(tmp_path), WORD_BPE, 2)
    rows = sorted(
        read_token_files(any_spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, binary([*library_ids(WORD_BPE, text), 2]))
        for doc_id, text in documents
    ]
    assert Counter((row.doc_id, row.ids) for row in rows) == Counter(expected)
    assert rows == sorted(rows, key=lambda row: (row.doc_id is not None, row.doc_id))
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.ids) // 4 for row in rows)
    )
    range_rows = sorted(
        read_token_range(any_spark, str(tmp_path), 700, 20_000).collect()
    )
    assert (
        b"".join(ids for _, ids in range_rows)
        == b"".join(row.ids for row in rows)[4 * 700 : 4 * 20_000]
    )


def test_token_files_are_never_overwritten(spark, tmp_path):
    write_token_files(table(spark, [(1, "kept")]), str(tmp_path), WORD_BPE, 2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(table(spark, [(2, "refused")]), str(tmp_path), WORD_BPE, 2)
    assert collect_multiset(
        read_token_files(spark, str(tmp_path)), "doc_id"
    ) == Counter([(1,)])


def test_query_round_trips_sample_documents(cramped_spark, small_extracts, library_ids):
    documents = sorted(
        cramped_spark.read.parquet(f"{small_extracts}/documents.parquet").collect()
    )
    expected, start = Counter(), 0
    for row in documents:
        ids = [*library_ids(WORD_BPE, row.text), 2]
        expected[row.doc_id, start, len(ids), zlib.crc32(binary(ids))] += 1
        start += len(ids)
    assert (
        collect_multiset(token_file_round_trip(cramped_spark, small_extracts), "*")
        == expected
    )
