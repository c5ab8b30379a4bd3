import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainhouse.llm.components import connected_components
from grainhouse.llm.gray_index import gray_rank, hamming_links, find_near_pairs
from grainhouse.llm.queries import simhash_components
from grainhouse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from grainhouse.sources.literals import literal_frame
from tests.llm.brute_force import (
    collect_multiset,
    components,
    hamming_components,
    simhash,
)
from tests.llm.samples import table


def expected_groups(documents) -> list[tuple]:
    """Return each document's ID, its unsigned fingerprint and the smallest ID in its group."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in documents]
    roots = hamming_components((fingerprint for _, fingerprint in fingerprints), 3)
    min_id_by_root = {}
    for doc_id, fingerprint in sorted(
        pair for pair in fingerprints if pair[0] is not None
    ):
        min_id_by_root.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_id_by_root.get(roots[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by random walks that flip a few bits per step; a third start with the same high bits."""
    rng, fingerprints = random.Random(seed), set()
    while len(fingerprints) < count:
        fingerprint = (
            rng.getrandbits(12)
            if len(fingerprints) < count / 3
            else rng.getrandbits(64)
        )
        for _ in range(rng.randint(1, 12)):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint - 2**64 * (fingerprint >> 63))
    return sorted(fingerprints)


def test_groups_match_brute_force(spark, documents):
    actual = find_near_duplicate_groups(table(spark, documents)).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == Counter(expected_groups(documents))


def test_query_matches_brute_force_on_sample_documents(spark, small_extracts):
    documents = (
        spark.read.parquet(f"{small_extracts}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(documents)
    )
    assert (
        collect_multiset(
            simhash_components(spark, small_extracts),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_keeps_one_original_row_per_group(cramped_spark, documents):
    df = table(cramped_spark, documents)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    deduped_rows = deduped_df.collect()
    roots = hamming_components((simhash(text) for _, text in documents), 3)
    representatives = {
        (roots[fingerprint], min_id)
        for _, fingerprint, min_id in expected_groups(documents)
    }
    assert Counter(
        (roots[simhash(row.text)], row.doc_id) for row in deduped_rows
    ) == Counter(representatives)
    assert set(deduped_rows) <= set(df.collect())


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_hamming_link_components_match_brute_force_across_many_blocks(
    cramped_spark, distance
):
    fingerprints = make_clustered_fingerprints(distance, 1000)
    df = literal_frame(cramped_spark, zip(fingerprints), "fingerprint long")
    with hamming_links(df, distance) as edges_df:
        assert components(fingerprints, edges_df.collect()) == hamming_components(
            fingerprints, distance
        )


def test_dense_fingerprint_cluster_produces_few_edges(spark):
    fingerprints = [1 << a | 1 << b for a in range(40) for b in range(a + 1)]
    with hamming_links(
        literal_frame(spark, zip(fingerprints), "fingerprint long"), 4
    ) as edges_df:
        assert len(fingerprints) - 1 <= edges_df.count() < 5 * len(fingerprints)


def test_pruning_keeps_all_near_pairs_between_two_blocks():
    keys = np.array(make_clustered_fingerprints(7, 700)).view(np.uint64)
    left, right = keys[::2], keys[1:200:2]
    actual = {
        pair
        for indices in find_near_pairs(left, right, 3, 16)
        for pair in zip(*indices)
    }
    diff_bits = left[:, None] ^ right
    assert (
        actual
        == set(
            zip(
                *np.nonzero((np.bitwise_count(diff_bits) <= 3) & (diff_bits >> 48 == 0))
            )
        )
        != set()
    )


def test_gray_rank_inverts_gray_code(spark):
    encoded_df = spark.range(-300, 300).withColumn(
        "code", F.expr("id ^ shiftrightunsigned(id, 1)")
    )
    assert encoded_df.filter(gray_rank(F.col("code")) != F.col("id")).isEmpty()


def test_connected_components_on_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 700)],
        (5000, 5000),
        (-1, 800),
        (800, -1),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    roots_df = connected_components(literal_frame(spark, edges, "a long, b long"))
    assert collect_multiset(roots_df, "node", "root") == Counter(
        (node, root) for node, root in expected.items() if node != root
    )
