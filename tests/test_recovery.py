"""Test that jobs return the same rows after shuffle files are lost, as happens on executor failure."""

import pytest

from grainhouse.definitions import load_sql_definition
from grainhouse.jobs import JOBS
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize("name", ["inventory_at_historic_cost", "price_score_pr_curve"])
def test_salting_and_partitioning_are_deterministic_after_shuffle_loss(
    cramped_spark, awkward, name
):
    result_df = JOBS[name](cramped_spark, awkward)
    expected = run_sql(awkward, load_sql_definition(name))
    assert_same_rows(result_df, expected)

    spark_env = cramped_spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)
