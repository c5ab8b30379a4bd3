"""Test the star schema's business rules against hand-calculated results."""

from datetime import date, datetime

from grainhouse import Settings
from grainhouse.definitions import load_sql_definition
from grainhouse.models.lineage import (
    INVENTORY_FACT,
    LABOUR_FACT,
    MODELS,
    ORDER_FACT,
    VARIANCE_FACT,
    with_upstream,
)
from tests.builders import SINGLE_ROW_EXTRACTS, UTC_COMPANY, make_warehouse
from tests.comparing import assert_same_rows, collect_rows, run_sql, collect_values


def test_inventory_fact_preserves_grain_and_resolves_dimension_keys(any_spark):
    warehouse = make_warehouse(
        any_spark,
        item_master=[
            {"item_code": "BOLT"},
            {"item_code": " BOLT "},
            {"item_code": " "},
        ],
        warehouse_master=[{}, {}],
        inventory_cost_txn=[
            {"line_seq": 1, "item_code": "BOLT  "},
            {"line_seq": 2, "item_code": "bolt", "company_code": UTC_COMPANY},
            {"line_seq": 3, "item_code": " ", "company_code": None},
        ],
    )
    item_key = warehouse["dim_item"].filter("item_code = 'BOLT'").first().item_key
    warehouse_key = max(collect_values(warehouse["dim_warehouse"], "warehouse_key"))
    actual = collect_rows(
        warehouse[INVENTORY_FACT],
        "line_seq",
        "item_key",
        "warehouse_key",
        "is_item_unresolved",
    )
    assert actual == [(1, item_key, warehouse_key, 0), (2, -1, -1, 1), (3, -1, -1, 1)]


def test_corrupt_quantity_is_flagged_without_changing_amount(spark):
    warehouse = make_warehouse(
        spark, inventory_cost_txn=[{"quantity": q} for q in (None, 1e6, 2e6)]
    )
    actual = collect_rows(
        warehouse[INVENTORY_FACT],
        "amount_if_recomputed",
        "transaction_amount",
        "is_quantity_reliable",
    )
    assert actual == [(None, 20.0, 1), (1e7, 20.0, 1), (2e7, 20.0, 0)]


def test_modern_and_legacy_time_entries_are_converted_to_hours(spark):
    warehouse = make_warehouse(
        spark,
        time_entries_modern=[
            {"work_hours": 5400.0, "hours_unit": " sec"},
            {"hours_unit": None},
            {"work_hours": 0.0},
        ],
        time_entries_legacy=[
            {"job_type": "leave "},
            {"hours_worked": 4.0, "job_type": "TRAINING"},
        ],
    )
    columns = (
        "work_hours",
        "labour_cost",
        "was_unit_converted",
        "service_module_key",
        "is_productive",
    )
    assert collect_rows(warehouse[LABOUR_FACT], *columns) == [
        (1.5, 75.0, 1, 3, 1),
        (2.0, 100.0, 0, 3, 1),
        (3.0, 120.0, 0, 4, 0),
        (4.0, 160.0, 0, -1, 1),
    ]


def test_clean_lead_time_is_null_for_open_orders_and_negative_durations(spark):
    completion_times = [
        datetime(1970, 1, 1),
        datetime(2024, 6, 1),
        datetime(2024, 6, 4, 0, 1),
    ]
    warehouse = make_warehouse(
        spark, work_orders=[{"completion_timestamp": t} for t in completion_times]
    )
    actual = collect_rows(
        warehouse[ORDER_FACT],
        "lead_time_days",
        "lead_time_days_clean",
        "is_open",
        "completed_date_key",
    )
    assert actual == [
        (None, None, 1, None),
        (-2, None, 0, 20240601),
        (1, 1, 0, 20240604),
    ]


def test_operation_without_time_entries_has_zero_hours_and_null_variance_pct(spark):
    warehouse = make_warehouse(
        spark,
        production_operations=[{"operation_seq": 10}, {"operation_seq": 20}],
        time_entries_modern=[
            {"work_hours": 2.0},
            {"work_hours": 3.0},
            {"is_deleted": 1},
            {"service_module_key": 1},
        ],
    )
    actual = collect_rows(
        warehouse[VARIANCE_FACT],
        "operation_seq",
        "actual_hours",
        "hours_variance",
        "hours_variance_pct",
    )
    assert actual == [(10, 5.0, 1.0, 25.0), (20, 0.0, -4.0, None)]


def test_models_apply_custom_settings(spark):
    settings = Settings(
        "Asia/Tokyo", epoch_cutoff=date(1999, 12, 31), unknown_key=-9, max_quantity=1
    )
    rows = [
        {"company_code": UTC_COMPANY},
        {"txn_timestamp": datetime(1999, 12, 31, 23)},
    ]
    warehouse = make_warehouse(spark, settings, inventory_cost_txn=rows)
    actual = collect_rows(
        warehouse[INVENTORY_FACT], "txn_timestamp", "item_key", "is_quantity_reliable"
    )
    assert actual == [(None, -9, 0), (datetime(2024, 6, 3, 21), -9, 0)]
    assert collect_values(warehouse["dim_item"], "item_key") == [-9]


def test_date_dimension_matches_sql_definition(spark, empty):
    assert_same_rows(
        make_warehouse(spark)["dim_date"],
        run_sql(empty, load_sql_definition("dim_date")),
    )


def test_models_can_be_queried_by_name_in_sql(spark):
    session = spark.newSession()
    make_warehouse(session, **SINGLE_ROW_EXTRACTS).create_views()
    query = f"SELECT item_family, transaction_amount FROM {INVENTORY_FACT} JOIN dim_item USING (item_key)"
    assert collect_rows(session.sql(query)) == [("FASTENER", 20.0)]


def test_models_are_listed_in_dependency_order():
    for name in MODELS:
        assert with_upstream([name])[-1] == name
