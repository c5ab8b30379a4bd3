import math
from collections import Counter

import numpy as np
import pytest

from grainhouse.llm.definitions import NEAREST_EMBEDDINGS_SQL
from grainhouse.llm.queries import nearest_embeddings
from grainhouse.llm.vector_search import (
    ApproximationFile,
    VectorFileScanner,
    quantize_embeddings,
    top_inner_products,
)
from grainhouse.sources.literals import literal_frame
from tests.comparing import assert_same_rows, run_sql
from tests.llm.brute_force import collect_multiset


def search(spark, rows, k=5) -> Counter:
    embeddings_df = literal_frame(spark, rows, "vec_id long, embedding array<double>")
    vectors_df = quantize_embeddings(
        embeddings_df.selectExpr("*", "'x' AS vector", "'x' AS score")
    )
    return collect_multiset(
        top_inner_products(vectors_df.filter("vec_id % 2 = 0"), vectors_df, k),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )


def brute_force_top_k(rows, k=5) -> Counter:
    valid_rows = [
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = Counter()
    for query_id, query in {row for row in valid_rows if row[0] % 2 == 0}:
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), candidate_id)
            for candidate_id, vector in valid_rows
            if candidate_id != query_id
        ]
        results.update(
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(sorted(candidates)[:k], 1)
        )
    return results


def test_search_matches_brute_force_with_ties_duplicates_and_invalid_rows(any_spark):
    rng = np.random.default_rng(1)
    rows = [
        (vec_id, [0.5] * 7 if vec_id % 3 == 0 else rng.normal(size=7).tolist())
        for vec_id in range(-20, 200)
    ]
    rows += [
        (300, None),
        (302, [None] * 7),
        (304, [math.nan] * 7),
        (306, [-math.inf] * 7),
        (None, [9.0] * 7),
    ]
    rows += [(308, []), (310, [0.0] * 7), (312, [900.0, -0.001]), rows[24], rows[25]]
    assert search(any_spark, rows) == brute_force_top_k(rows)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(vec_id, [vec_id - 0.7]) for vec_id in range(count)]
    assert search(spark, rows) == brute_force_top_k(rows)


def test_query_matches_sql_definition(spark, medium_extracts):
    expected = run_sql(medium_extracts, NEAREST_EMBEDDINGS_SQL, ["embeddings"])
    assert_same_rows(nearest_embeddings(spark, medium_extracts), expected)


def test_each_vector_is_within_its_bounding_box():
    vectors = np.random.default_rng(2).zipf(1.5, size=(500, 6)) * [1, -1, 0, 1, 1, 1]
    centres, radii = ApproximationFile.of(vectors).boxes()
    assert (np.abs(vectors - centres) <= radii).all()


def test_pruning_skips_most_exact_vector_reads():
    vectors = np.floor(
        np.random.default_rng(3).normal(scale=32, size=(8000, 64))
    ).astype(np.int64)
    scanner = VectorFileScanner(
        np.arange(len(vectors)), vectors, ApproximationFile.of(vectors)
    )
    _, _, scores = scanner.search(vectors[:20], 5)
    assert (scores.reshape(20, 5) == -np.sort(-vectors[:20] @ vectors.T)[:, :5]).all()
    assert scanner.exact_reads < 0.15 * 20 * len(vectors)


def test_raises_when_scores_overflow_int64():
    vectors = np.full((3, 2), 2**40)
    with pytest.raises(OverflowError):
        VectorFileScanner(np.arange(3), vectors, ApproximationFile.of(vectors)).search(
            vectors, 1
        )
