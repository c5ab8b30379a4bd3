"""Tests that results are unchanged after shuffle output is lost, as happens on executor failure."""

import pytest

from grainhouse.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_components,
        queries.nearest_embeddings,
        queries.deduplicated_substrings,
    ],
)
def test_recomputes_lost_shuffle_output_from_materialized_results(
    cramped_spark, small_extracts, query
):
    result_df = query(cramped_spark, small_extracts)
    expected = sorted(result_df.collect())

    spark_env = cramped_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected != []
