"""Tests for physical plan properties that jobs need in order to scale but that are not visible in query results."""

import re
from datetime import datetime, timedelta

import pytest

from grainhouse import Warehouse
from grainhouse.models.lineage import FACTS, INVENTORY_FACT, LABOUR_FACT, ORDER_FACT
from grainhouse.monitoring.evaluation import detection_evaluation
from grainhouse.monitoring.features import contextual_features
from grainhouse.monitoring.labels import labelled_transactions
from grainhouse.monitoring.prices import daily_price_alerts
from grainhouse.operators.forest import ForestSettings
from grainhouse.operators.grouping import min_row_per_key
from grainhouse.operators.sizing import MAX_GROUP_ROWS, MIN_BROADCAST_BYTES
from grainhouse.reports.overview import company_month_scorecard, defect_impact_report
from grainhouse.reports.spend import fiscal_spend_rollup, monthly_stock_spend
from tests.builders import write_extracts
from tests.comparing import assert_same_rows
from tests.plans import executed_plans, get_query_plan

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
JIT_LIMIT_BYTES = 8000


def test_report_prunes_columns_and_pushes_down_soft_delete_filter(
    spark, small_extracts
):
    plan = get_query_plan(monthly_stock_spend(spark, small_extracts), "formatted")
    assert "EqualTo(is_deleted,0)" in plan
    assert (
        "struct<company_code:bigint,txn_timestamp:timestamp_ntz,total_amount:double,is_deleted:int>"
        in plan
    )


@pytest.mark.parametrize("fact", [INVENTORY_FACT, LABOUR_FACT, ORDER_FACT])
def test_small_master_tables_are_broadcast(spark, small_extracts, fact):
    assert set(
        re.findall(r"\w+Join", get_query_plan(Warehouse(spark, small_extracts)[fact]))
    ) == {"BroadcastHashJoin"}


@pytest.mark.parametrize("fact", FACTS)
def test_master_tables_over_size_limit_are_not_broadcast(
    cramped_spark, small_extracts, fact
):
    plan = get_query_plan(Warehouse(cramped_spark, small_extracts)[fact])
    assert "SortMergeJoin" in plan
    assert all(
        "_hot_key" in line for line in plan.splitlines() if "BroadcastHashJoin" in line
    )


@pytest.mark.parametrize("report", [defect_impact_report, company_month_scorecard])
def test_reports_without_item_metrics_do_not_read_item_master(
    cramped_spark, small_extracts, report
):
    assert not any(
        "item_master" in path
        for path in report(cramped_spark, small_extracts).inputFiles()
    )


def test_min_row_per_key_partially_deduplicates_before_shuffle(spark):
    plan = get_query_plan(
        min_row_per_key(
            spark.range(9, numPartitions=3).selectExpr("id DIV 4 AS key", "id"), ["key"]
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("fact", FACTS)
def test_fact_codegen_stays_below_jit_limit(spark, small_extracts, fact):
    fact_df = Warehouse(spark, small_extracts)[fact]
    fact_df.collect()
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", get_query_plan(fact_df, "codegen")
                ),
            )
        )
        < JIT_LIMIT_BYTES
    )


def test_labelling_uses_four_inventory_scans_and_two_full_shuffles(
    spark, small_extracts
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_GROUP_ROWS, "100")
    session.conf.set(MIN_BROADCAST_BYTES, "1500")
    with executed_plans(session) as plans:
        labelled_df = labelled_transactions(session, small_extracts)
    labelled_df.collect()
    final_plan = get_query_plan(labelled_df).partition("== Initial Plan ==")[0]
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*is_deleted", "".join([*plans, final_plan])
            )
        )
        == 4
    )
    assert len(re.findall(r"- Exchange hashpartitioning\(_hash", final_plan)) == 1
    assert re.search(
        r"Exchange hashpartitioning.*struct.*\n.*Project.*\n.*BroadcastHashJoin.*_known.*Inner",
        final_plan,
    )
    assert_same_rows(labelled_df, labelled_transactions(spark, small_extracts))


def test_price_alerts_join_statistics_once_and_use_partial_limit_for_large_budget(
    cramped_spark, small_extracts
):
    with executed_plans(cramped_spark) as plans:
        daily_price_alerts(cramped_spark, small_extracts, budget=1500)
    assert (
        len(
            re.findall(
                r"SortMergeJoin \[item_code#\d+, _salt.*(Inner|LeftOuter)",
                "".join(plans),
            )
        )
        == 1
    )
    assert "quantity" not in "".join(plans)
    assert re.search(r"WindowGroupLimit.*1500, Partial", "".join(plans))


def test_fiscal_spend_rollup_aggregates_before_item_join(cramped_spark, small_extracts):
    plan = get_query_plan(fiscal_spend_rollup(cramped_spark, small_extracts))
    assert re.search(
        r"SortMergeJoin \[item_code.*\n.*Sort.*\n.*Exchange.*\n.*HashAggregate", plan
    )


def test_features_use_shuffled_hash_join_when_statistics_exceed_broadcast_limit(
    spark, small_extracts
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(MIN_BROADCAST_BYTES, "-1")
    features_df = contextual_features(session, small_extracts)
    assert re.findall(r"(\w+Join) \[item_code", get_query_plan(features_df)) == [
        "ShuffledHashJoin"
    ]
    assert_same_rows(features_df, contextual_features(spark, small_extracts))


def test_detection_evaluation_aggregates_predictions_before_unpivot(
    spark, small_extracts
):
    with executed_plans(spark) as plans:
        detection_evaluation(
            spark, small_extracts, forest=ForestSettings(trees=4, sample_size=16)
        )
    assert re.search(
        r"Generate stack.*\n.*HashAggregate\(keys=\[defect_type", "".join(plans)
    )


@pytest.mark.parametrize(("copies", "is_shuffled"), [(2, False), (60, True)])
def test_feature_rows_are_shuffled_only_when_heavily_duplicated(
    spark, tmp_path, copies, is_shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(MIN_BROADCAST_BYTES, "-1")
    session.conf.set(MAX_GROUP_ROWS, "200")
    timestamps = [datetime(2024, 6, 3) + timedelta(hours=n) for n in range(40)]
    rows = [
        {"item_code": item, "txn_timestamp": ts, "total_amount": amount}
        for item in ("BOLT", None)
        for ts in timestamps
        for amount in (21.0, 20.0)
    ]
    source_dir = write_extracts(
        tmp_path / "in", inventory_cost_txn=[*rows, *[{"item_code": "NUT"}] * copies]
    )
    labelled_df = labelled_transactions(session, source_dir)
    assert labelled_df.count() == 81
    assert (
        "Exchange hashpartitioning(_hash" in get_query_plan(labelled_df)
    ) == is_shuffled
    assert_same_rows(labelled_df, labelled_transactions(spark, source_dir))
