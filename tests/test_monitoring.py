"""Tests for feature engineering, price rules, approximate statistics and volume monitoring."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from grainhouse import Warehouse
from grainhouse.errors import DataQualityError, LeakageError
from grainhouse.monitoring import baselines, features, labels, prices, volume
from tests.brute_force import trimmed_statistics
from tests.builders import LOCAL_COMPANY, UTC_COMPANY, make_warehouse, write_extracts
from tests.comparing import collect_rows, collect_values


@pytest.mark.parametrize("column", features.LEAKY_COLUMNS)
def test_contextual_features_rejects_leaky_columns(spark, column):
    with pytest.raises(LeakageError, match=column):
        features.contextual_features(
            spark, make_warehouse(spark), features=["quantity", column]
        )


def test_price_features_are_relative_to_item_baseline(spark):
    def make_history(item, base_cost, num_rows):
        return [
            {"item_code": item, "unit_cost": base_cost + n % 3 - 1}
            for n in range(num_rows)
        ]

    test_rows = [
        {"item_code": item, "unit_cost": 45.0, "line_seq": 2}
        for item in ("PUMP", "RARE", "WASHER")
    ]
    rows = (
        make_history("PUMP", 45.0, 21)
        + make_history("RARE", 5.0, 18)
        + make_history("WASHER", 5.0, 21)
        + test_rows
    )
    result_df = features.contextual_features(
        spark, make_warehouse(spark, inventory_cost_txn=rows)
    ).filter("line_seq = 2")
    assert collect_rows(
        result_df, "item_code", "unit_cost_z_by_item", "unit_cost_ratio_to_item"
    ) == [
        ("PUMP", 0.0, 1.0),
        ("RARE", 0.0, 9.0),
        ("WASHER", pytest.approx(40 / 1.4826), 9.0),
    ]


def test_labels_default_to_clean_without_label_table(spark, tmp_path):
    source_dir = write_extracts(
        tmp_path, inventory_cost_txn=[{}, {}, {"line_seq": 2}], defect_labels=None
    )
    assert collect_values(
        labels.labelled_transactions(spark, source_dir), "defect_type"
    ) == ["CLEAN", "CLEAN"]


def test_daily_price_alerts_keeps_ties_at_budget_limit(spark, store):
    costs = [9.0, 10.0, 11.0] * 8 + [50.0, 30.0, 30.0, 30.0, 20.0]
    warehouse = make_warehouse(
        spark, inventory_cost_txn=[{"unit_cost": cost} for cost in costs]
    )
    prices.daily_price_alerts(spark, warehouse, store.root, budget=2)
    alerts = collect_rows(
        store.read("monitoring/daily_price_alerts"), "alert_rank", "unit_cost"
    )
    assert alerts == [(1, 50.0), (2, 30.0), (2, 30.0), (2, 30.0)]


def test_holdout_labels_do_not_affect_learned_threshold(spark, store):
    baseline_rows = [{"unit_cost": 9.0 + n % 3, "line_seq": n} for n in range(30)]
    rows = [
        *baseline_rows,
        {"unit_cost": 40.0},
        {"unit_cost": 15.0, "txn_timestamp": datetime(2024, 9, 1)},
    ]
    warehouse = make_warehouse(
        spark,
        inventory_cost_txn=rows,
        defect_labels=[{"unit_cost": 40.0}, {"unit_cost": 15.0}],
    )
    metrics_df = prices.price_threshold_holdout(spark, warehouse, store.root)
    assert collect_rows(metrics_df, "period", "tp", "fn") == [
        ("TEST", 0, 1),
        ("TRAIN", 1, 0),
    ]
    assert collect_values(store.read("ml/price_threshold"), "threshold") == [
        round(30 / 1.4826, 4)
    ]


@pytest.mark.parametrize("extracts", ["awkward", "medium_extracts"])
def test_approx_price_threshold_is_within_rank_error_bound(spark, request, extracts):
    warehouse = Warehouse(spark, request.getfixturevalue(extracts))
    costs = np.array(
        [
            cost or 0.0
            for cost in collect_values(warehouse.live_inventory(), "unit_cost")
        ]
    )
    actual = collect_rows(prices.approx_price_threshold(spark, warehouse))
    assert [row[:2] for row in actual] == [
        (per_mille, len(costs)) for per_mille in (990, 995, 999)
    ]
    for per_mille, count, threshold, rows_above in actual:
        rank = per_mille / 1000 * count
        tolerance = 0.0001 * count + 1
        assert threshold in costs and rows_above == (costs > threshold).sum()
        assert (costs < threshold).sum() <= rank + tolerance and (
            costs <= threshold
        ).sum() >= rank - tolerance


def test_approx_price_threshold_is_null_for_empty_input(spark, empty):
    assert collect_rows(prices.approx_price_threshold(spark, empty)) == [
        (n, 0, None, 0) for n in (990, 995, 999)
    ]


@pytest.mark.parametrize(
    ("session", "extracts"),
    [("cramped_spark", "awkward"), ("spark", "medium_extracts")],
)
def test_approx_item_baselines_are_within_rank_error_bound(request, session, extracts):
    def is_approx_median(estimate, values):
        larger_side_count = max((values < estimate).sum(), (values > estimate).sum())
        return (
            larger_side_count <= 0.51 * len(values) + 1
            and values.min() <= estimate <= values.max()
        )

    spark = request.getfixturevalue(session)
    warehouse = Warehouse(spark, request.getfixturevalue(extracts))
    history = defaultdict(list)
    for row in (
        warehouse.live("stg_inventory_cost_txn")
        .filter("item_code IS NOT NULL")
        .toArrow()
        .to_pylist()
    ):
        for measure in ("unit_cost", "quantity", "total_amount"):
            history[row["item_code"], measure].append(row[measure])

    actual = collect_rows(baselines.approx_item_baselines(spark, warehouse))
    assert [row[:2] for row in actual] == sorted(history)
    for item, measure, count, median, mad in actual:
        values = np.array(
            [value for value in history[item, measure] if value is not None]
        )
        assert count == len(values)
        if count:
            assert is_approx_median(median, values) and is_approx_median(
                mad, abs(values - median)
            )
        else:
            assert median is None and mad is None


@pytest.mark.parametrize("extracts", ["awkward", "small_extracts", "empty"])
def test_outlier_free_item_prices_match_brute_force(spark, request, extracts):
    source_dir = request.getfixturevalue(extracts)
    costs_by_item = defaultdict(list)
    for row in pq.read_table(f"{source_dir}/inventory_cost_txn.parquet").to_pylist():
        item = (row["item_code"] or "").strip(" ")
        if item and row["is_deleted"] == 0 and row["unit_cost"] is not None:
            costs_by_item[item].append(row["unit_cost"])
    expected = sorted(
        (item, *trimmed_statistics(values)) for item, values in costs_by_item.items()
    )
    assert (
        collect_rows(baselines.outlier_free_item_prices(spark, source_dir)) == expected
    )


@pytest.fixture(scope="module")
def troubled_feed(spark) -> Warehouse:
    """Build June data for two companies at 40 rows a day: one with a three-day outage, one with a one-day 6x spike."""
    rows = []
    for day in range(1, 31):
        counts = {
            LOCAL_COMPANY: 0 if day in (15, 16, 17) else 40,
            UTC_COMPANY: 240 if day == 20 else 40,
        }
        for company, count in counts.items():
            rows += [
                {"company_code": company, "txn_timestamp": datetime(2024, 6, day, 12)}
            ] * count
    return make_warehouse(spark, inventory_cost_txn=rows)


def test_volume_incidents_detects_outage_and_spike(spark, troubled_feed):
    actual = collect_rows(
        volume.volume_incidents(spark, troubled_feed),
        "direction",
        "first_date",
        "days",
        "row_gap",
    )
    assert actual == [
        ("DROP", date(2024, 6, 15), 3, -120.0),
        ("SPIKE", date(2024, 6, 20), 1, 200.0),
    ]


def test_volume_monitor_uses_custom_window_and_threshold(spark, store, troubled_feed):
    volume.volume_monitor(spark, troubled_feed, store.root, window=15, threshold=7)
    assert collect_values(
        store.read(volume.DAILY_VOLUME).filter("is_anomaly"), "direction"
    ) == ["SPIKE"]


def test_strict_source_freshness_raises_on_stale_feeds(spark, troubled_feed):
    as_of = date(2024, 6, 30) + timedelta(days=3)
    with pytest.raises(DataQualityError, match="2 feeds are more than 2 days behind"):
        volume.source_freshness(spark, troubled_feed, as_of=as_of, strict=True)
    freshness_df = volume.source_freshness(
        spark, troubled_feed, as_of=as_of, max_age_days=3, strict=True
    )
    assert collect_values(freshness_df, "status") == ["FRESH"] * 2 + ["NO_DATA"] * 4
