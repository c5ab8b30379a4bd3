"""Test reports and monitors on small datasets against manually calculated results."""

from datetime import date, datetime

import pytest

from grainhouse import Settings
from grainhouse.concurrency import map_concurrently
from grainhouse.definitions import load_sql_definition
from grainhouse.jobs import JOBS
from grainhouse.monitoring.labels import label_match_audit
from grainhouse.monitoring.prices import rule_flags
from grainhouse.monitoring.volume import volume_monitor_trailing
from grainhouse.plans.build import warehouse_build
from grainhouse.quality.grain import prove_the_grain
from grainhouse.reports import labour, orders, spend
from grainhouse.reports.calendar import calendar_module_activity
from tests.builders import LOCAL_COMPANY, UTC_COMPANY, make_warehouse
from tests.comparing import assert_same_rows, collect_rows, run_sql

REPORTS_WITHOUT_RAW_TABLES = (
    "volume_monitor",
    "volume_monitor_trailing",
    "volume_incidents",
    "labour_and_order_volume_monitor",
    "source_freshness",
    "future_dated_transactions",
    "monthly_stock_spend",
    "fiscal_spend_rollup",
    "warehouse_component_spend",
    "spend_against_standard_cost",
    "unit_overstatement_by_company",
    "bookings_by_source_system",
    "calendar_module_activity",
)


def june_datetime(day: int, hour: int = 12) -> datetime:
    return datetime(2024, 6, day, hour)


def make_order(order_day: int, completion_day: int | None, **overrides) -> dict:
    return {
        "order_timestamp": june_datetime(order_day),
        "completion_timestamp": completion_day and june_datetime(completion_day),
        **overrides,
    }


def test_reports_match_reference_sql_using_only_marts(spark, store, small_extracts):
    warehouse_build(spark, small_extracts, store.root, check=False)
    results = map_concurrently(
        spark,
        lambda name: JOBS[name](spark, store.root).toArrow(),
        REPORTS_WITHOUT_RAW_TABLES,
    )
    for name, result in zip(REPORTS_WITHOUT_RAW_TABLES, results):
        assert_same_rows(result, run_sql(small_extracts, load_sql_definition(name)))


def test_item_master_resolves_duplicate_codes_in_stored_dimension(spark):
    source = make_warehouse(
        spark,
        item_master=[
            {"standard_cost": 1.0},
            {"item_code": "BOLT ", "standard_cost": 2.0},
        ],
    )
    built_warehouse = source.with_tables({"dim_item": source["dim_item"]})
    assert (
        collect_rows(built_warehouse.items("standard_cost"))
        == collect_rows(source.items("standard_cost"))
        == [("BOLT", 1.0)]
    )


@pytest.mark.parametrize(
    ("hours", "figures", "verdict"),
    [
        (
            [8, 9, 10],
            (3, 1, 3, 2, 66.67, 0),
            "Timestamp belongs in the grain. Source is unique with it.",
        ),
        (
            [8, 9, 9],
            (3, 1, 2, 2, 66.67, 1),
            "Timestamp belongs in the grain. Residual rows are genuine source",
        ),
        (
            [8, 8],
            (2, 1, 1, 1, 50.0, 1),
            "Neither candidate key is unique. The grain needs another column.",
        ),
    ],
)
def test_grain_check_reports_candidate_key_uniqueness(spark, hours, figures, verdict):
    warehouse = make_warehouse(
        spark,
        inventory_cost_txn=[
            {"txn_timestamp": june_datetime(3, hour)} for hour in hours
        ],
    )
    (result,) = collect_rows(prove_the_grain(spark, warehouse))
    assert result[:-1] == figures and result[-1].startswith(verdict)


def test_backlog_reports_order_count_value_and_age(spark):
    rows = [
        make_order(1, 3),
        make_order(2, None, estimated_value=50.0),
        make_order(4, 4),
        make_order(2, 1),
        make_order(1, None, is_deleted=1),
    ]
    backlog = collect_rows(
        orders.daily_order_backlog(spark, make_warehouse(spark, work_orders=rows)).drop(
            "company_key"
        )
    )
    assert [(day.day, *metrics) for day, *metrics in backlog] == [
        (1, 1, 0, 1, 1000.0, 0.0),
        (2, 1, 0, 2, 1050.0, 0.5),
        (3, 0, 1, 1, 50.0, 1.0),
        (4, 1, 1, 1, 50.0, 2.0),
    ]


def test_lead_times_exclude_open_orders_and_negative_durations(spark):
    rows = [
        make_order(1, 2),
        make_order(1, 3),
        make_order(1, 3),
        make_order(1, 12),
        make_order(5, 4),
        make_order(1, None),
    ]
    report = collect_rows(
        orders.lead_time_by_module(spark, make_warehouse(spark, work_orders=rows))
    )
    assert report == [
        pytest.approx((LOCAL_COMPANY, "FIELD_SERVICE", 6, 1, 5, 1, 4.0, 2.0, 8.3, 11))
    ]


def test_order_labour_cost_includes_both_systems_and_excludes_leave(spark):
    warehouse = make_warehouse(
        spark,
        work_orders=[make_order(1, 10), make_order(1, None, order_no="IDLE")],
        time_entries_legacy=[
            {"work_date": date(2024, 6, 10)},
            {"work_date": date(2024, 6, 11)},
            {"job_type": "LEAVE"},
        ],
        time_entries_modern=[
            {"company_code": code, "order_no": "WO1 ", "service_module_key": 2}
            for code in (1, 2)
        ],
    )
    assert collect_rows(
        orders.work_order_labour_cost(spark, warehouse).drop(
            "company_key", "estimated_value"
        )
    ) == [
        ("IDLE", None, 0, 0, None, None, None),
        ("WO1", june_datetime(10), 3, 1, 8.0, 340.0, 0.34),
    ]


def test_rollup_fiscal_year_starts_in_july_and_is_null_outside_calendar(spark):
    july = datetime(2024, 7, 1)
    rows = [
        {},
        {"txn_timestamp": july},
        {"txn_timestamp": july, "item_code": "ODD"},
        {"txn_timestamp": june_datetime(1)},
    ]
    settings = Settings(calendar_start=date(2024, 6, 2))
    warehouse = make_warehouse(
        spark, settings, inventory_cost_txn=rows, item_master=[{}]
    )
    assert collect_rows(spend.fiscal_spend_rollup(spark, warehouse)) == [
        (0, None, None, None, 4, 80.0),
        (1, None, None, None, 1, 20.0),
        (1, 2024, None, None, 1, 20.0),
        (1, 2025, None, None, 2, 40.0),
        (2, None, None, None, 1, 20.0),
        (2, 2024, 12, None, 1, 20.0),
        (2, 2025, 1, None, 2, 40.0),
        (3, None, None, "FASTENER", 1, 20.0),
        (3, 2024, 12, "FASTENER", 1, 20.0),
        (3, 2025, 1, "FASTENER", 1, 20.0),
        (3, 2025, 1, "UNKNOWN", 1, 20.0),
    ]


def test_unit_cost_sums_distinct_components_and_averages_repeated_ones(spark):
    rows = [
        {},
        {"unit_cost": 12.0},
        {"cost_component_code": "020", "unit_cost": 4.0},
        {"line_seq": 2},
    ]
    report = collect_rows(
        spend.whole_unit_cost(spark, make_warehouse(spark, inventory_cost_txn=rows))
    )
    assert report == [(LOCAL_COMPANY, "BOLT", date(2024, 6, 1), 2, 1, 12.5, 10.0, 15.0)]


def test_timezone_conversion_shifts_month_end_spend_to_next_month(spark):
    rows = [
        {"company_code": code, "txn_timestamp": june_datetime(30, 23)}
        for code in (UTC_COMPANY, LOCAL_COMPANY)
    ]
    report = collect_rows(
        spend.timezone_month_shift(
            spark, make_warehouse(spark, inventory_cost_txn=rows)
        )
    )
    assert [
        (company, month_start.month, *metrics)
        for company, month_start, *metrics in report
    ] == [
        (UTC_COMPANY, 6, 0, 1, 0, 0.0, 20.0, 0.0),
        (UTC_COMPANY, 7, 1, 0, 1, 20.0, 0.0, 20.0),
        (LOCAL_COMPANY, 6, 1, 1, 0, 20.0, 20.0, 0.0),
        (LOCAL_COMPANY, 7, 0, 0, 1, 0.0, 0.0, 20.0),
    ]


def test_month_end_cutoff_is_extract_on_first_of_next_month(spark):
    rows = [
        {"extract_date": date(2024, 7, 1)},
        {"extract_date": date(2024, 7, 2), "total_amount": 5.0},
    ]
    report = collect_rows(
        spend.month_end_restatement(
            spark, make_warehouse(spark, inventory_cost_txn=rows)
        )
    )
    assert report == [(LOCAL_COMPANY, date(2024, 6, 1), 1, 1, 20.0, 5.0, 25.0, 29)]


def test_unplanned_bookings_are_classified_by_reason(spark):
    warehouse = make_warehouse(
        spark,
        production_operations=[{}, {"operation_seq": 20, "operation_status": 9}],
        time_entries_modern=[{"operation_seq": seq} for seq in (10, 20, 30, 30, None)],
    )
    assert collect_rows(
        labour.unplanned_bookings(spark, warehouse).drop("company_key", "order_no")
    ) == [
        (None, "INCOMPLETE_KEY", 1, 2.0, 100.0),
        (20, "OUT_OF_SCOPE", 1, 2.0, 100.0),
        (30, "NOT_PLANNED", 2, 4.0, 200.0),
    ]


def test_quantity_and_price_rules_flag_only_values_strictly_above_threshold(spark):
    rows = [
        {"quantity": 1e6},
        {"quantity": 1e6 + 1},
        {"unit_cost": 1010.0},
        {"unit_cost": 9e9, "is_deleted": 1},
    ]
    flagged_df = rule_flags(spark, make_warehouse(spark, inventory_cost_txn=rows))
    assert collect_rows(
        flagged_df,
        "quantity",
        "unit_cost",
        "price_threshold",
        "by_quantity",
        "by_price",
    ) == [
        (2.0, 1010.0, pytest.approx(1008.0), 0, 1),
        (1e6 + 1, 10.0, pytest.approx(1008.0), 1, 0),
    ]


def test_trailing_monitor_baseline_uses_only_prior_days(spark):
    counts = {1: 3, 2: 36, 3: 30, 4: 36, 5: 40, 6: 50, 7: 0, 8: 66, 9: 46, 10: 1}
    rows = [
        {"txn_timestamp": june_datetime(day)}
        for day, count in counts.items()
        for _ in range(count)
    ]
    daily_df = volume_monitor_trailing(
        spark, make_warehouse(spark, inventory_cost_txn=rows), window=5
    )
    assert collect_rows(
        daily_df, "txn_date", "row_count", "expected", "poisson_residual", "direction"
    ) == [
        (date(2024, 6, 7), 0, 36.0, -6.0, "DROP"),
        (date(2024, 6, 8), 66, 36.0, 5.0, "SPIKE"),
        (date(2024, 6, 9), 46, 40.0, pytest.approx(6 / 40**0.5), "normal"),
    ]


def test_calendar_report_includes_inactive_days_and_out_of_range_activity(spark):
    warehouse = make_warehouse(
        spark,
        Settings(calendar_start=date(2024, 6, 30), calendar_end=date(2024, 7, 1)),
        time_entries_legacy=[{"work_date": date(2024, 7, 1)}, {}, {"work_date": None}],
        work_orders=[make_order(3, 30), make_order(30, None)],
    )
    report_df = calendar_module_activity(spark, warehouse)
    assert report_df.count() == 15
    field_service_df = report_df.filter("service_module_code = 'FIELD_SERVICE'")
    assert collect_rows(
        field_service_df, *report_df.columns[6:9], *report_df.columns[12:]
    ) == [
        (None, None, None, 2, 6.0, 240.0, 1, 0),
        (2024, 12, 0, 0, 0.0, 0.0, 1, 1),
        (2025, 1, 1, 1, 3.0, 120.0, 0, 0),
    ]


def test_label_audit_classifies_labels_by_matching_rows(spark):
    labels = [{"line_seq": line} for line in (1, 1, 2, 3, 4)] + [
        {"defect_type": "EPOCH_DATE", "unit_cost": 10.00004}
    ]
    rows = [
        {"item_code": "BOLT "},
        {"line_seq": 2},
        {"line_seq": 2},
        {"line_seq": 3, "is_deleted": None},
    ]
    audit_df = label_match_audit(
        spark, make_warehouse(spark, defect_labels=labels, inventory_cost_txn=rows)
    )
    assert collect_rows(audit_df, "line_seq", *audit_df.columns[8:]) == [
        (1, 1, 1, 1, 0, "MATCHED"),
        (1, 2, 1, 1, 0, "MATCHED"),
        (2, 1, 0, 2, 0, "AMBIGUOUS"),
        (3, 1, 0, 0, 1, "NOT_LIVE"),
        (4, 1, 0, 0, 0, "UNMATCHED"),
    ]
