import json
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from grainhouse.definitions import load_sql_definition
from grainhouse.errors import DataQualityError, DataQualityWarning
from grainhouse.models.lineage import (
    INVENTORY_FACT,
    LABOUR_FACT,
    ORDER_FACT,
    VARIANCE_FACT,
)
from grainhouse.models.tables import fct_inventory_transaction_cost
from grainhouse.quality import audits, catalogue, grain, suites
from grainhouse.quality.checks import (
    Tolerance,
    compute_findings,
    run_checks,
    with_tolerances,
)
from grainhouse.sources.schemas import INVENTORY_CODES
from tests.brute_force import greedy_key_steps
from tests.builders import SINGLE_ROW_EXTRACTS, make_warehouse
from tests.comparing import collect_rows, run_sql, collect_values

GRAIN_CHECK = f"{INVENTORY_FACT}.grain.unique_combination"


def get_checks_by_name(name):
    return [check for check in catalogue.standard_checks() if check.name == name]


@pytest.mark.parametrize(
    ("repeated_keys", "status"), [(0, "PASS"), (1, "WARN"), (9, "WARN"), (10, "ERROR")]
)
def test_grain_check_applies_duplicate_key_tolerance(spark, repeated_keys, status):
    warehouse = make_warehouse(
        spark, inventory_cost_txn=[{"line_seq": n} for n in range(repeated_keys)] * 3
    )
    assert collect_rows(
        run_checks(warehouse, get_checks_by_name(GRAIN_CHECK)), "failures", "status"
    ) == [(repeated_keys, status)]


def test_tolerances_are_set_by_check_name():
    (check,) = with_tolerances(
        get_checks_by_name(GRAIN_CHECK), {GRAIN_CHECK: Tolerance(5, 50)}
    )
    assert check.tolerance == Tolerance(5, 50)
    with pytest.raises(ValueError, match="Unknown checks: typo"):
        with_tolerances([check], {"typo": Tolerance()})


@pytest.mark.parametrize(
    ("model", "key"),
    [
        (ORDER_FACT, "work_order_key"),
        (VARIANCE_FACT, "labour_variance_key"),
        ("dim_item", "item_key"),
    ],
)
def test_surrogate_key_collisions_are_not_counted_as_duplicates(spark, model, key):
    codes = ["A", "B", "C", "C ", "D", " D"]
    warehouse = make_warehouse(
        spark,
        work_orders=[{"order_no": code} for code in codes],
        production_operations=[{"production_order": code} for code in codes],
        item_master=[{"item_code": code} for code in codes],
    )
    colliding_df = warehouse[model].withColumn(key, F.lit(7).cast("bigint"))
    for df, expected_duplicates in ((colliding_df, 2), (colliding_df.distinct(), 0)):
        result_df = run_checks(
            warehouse.with_tables({model: df}),
            get_checks_by_name(f"{model}.{key}.unique"),
        )
        assert collect_values(result_df, "failures") == [expected_duplicates]


def test_findings_include_failure_counts_and_evidence(spark):
    warehouse = make_warehouse(
        spark, work_orders=[{"company_code": 77, "order_no": f"W{n}"} for n in range(3)]
    )
    checks = [
        catalogue.relationships(
            ORDER_FACT, "company_key", "dim_company", "company_key"
        ),
        catalogue.accepted_values(ORDER_FACT, "order_no", ("W0", "W1", "O'Brien")),
    ]
    actual = [
        (failures, json.loads(evidence))
        for _, failures, evidence in collect_rows(compute_findings(warehouse, checks))
    ]
    assert actual == [
        (3, {"value": 77, "row_count": 3}),
        (1, {"value": "W2", "row_count": 1}),
    ]


def test_plausibility_checks_detect_invalid_facts(spark):
    warehouse = make_warehouse(
        spark,
        **SINGLE_ROW_EXTRACTS
        | {"time_entries_modern": [{"work_hours": 7200.0, "hours_unit": "SEC"}]},
    )
    epoch = F.lit(19700101)
    invalid_warehouse = warehouse.with_tables(
        {
            INVENTORY_FACT: warehouse[INVENTORY_FACT].unionByName(
                warehouse[INVENTORY_FACT]
            ),
            LABOUR_FACT: warehouse[LABOUR_FACT].withColumn(
                "work_hours", F.col("work_hours_as_sourced")
            ),
            ORDER_FACT: warehouse[ORDER_FACT].withColumns(
                {"ordered_date_key": epoch, "completed_date_key": epoch}
            ),
            VARIANCE_FACT: warehouse[VARIANCE_FACT].withColumn(
                "has_actual_booking", F.lit(0)
            ),
        }
    )
    result_df = suites.plausibility_checks(
        spark, invalid_warehouse, as_of=datetime(2024, 6, 2, 11, 59)
    )
    assert dict(collect_rows(result_df, "check_name", "failures")) == {
        "inventory_reconciles": 1,
        "no_epoch_date_keys": 2,
        "no_future_transactions": 1,
        "no_implausible_hours": 1,
        "seconds_converted": 1,
        "pct_null_when_unbooked": 1,
    }


def test_strict_suite_writes_results_before_raising(spark, store):
    warehouse = make_warehouse(
        spark, **SINGLE_ROW_EXTRACTS | {"time_entries_legacy": [{"hours_worked": 40.0}]}
    )
    with pytest.raises(
        DataQualityError, match=f"1 of 70 checks are in error, on {LABOUR_FACT}"
    ):
        suites.quality_suite(spark, warehouse, store.root, strict=True)
    assert store.read(suites.RESULTS).count() == 70
    (evidence,) = collect_values(store.read(suites.FINDINGS), "evidence")
    assert json.loads(evidence)["work_hours"] == 40


def test_fact_with_missing_rows_is_not_published(spark, store):
    warehouse = make_warehouse(spark, **SINGLE_ROW_EXTRACTS)
    truncated_warehouse = warehouse.with_tables(
        {"stg_inventory_cost_txn": warehouse["stg_inventory_cost_txn"].limit(0)}
    )
    with pytest.raises(DataQualityError, match="has 0 rows but its source has 1"):
        fct_inventory_transaction_cost(spark, truncated_warehouse, store.root)
    assert not store.exists(f"marts/{INVENTORY_FACT}")


def test_reconciliation_warns_when_fact_differs_from_staging(spark):
    warehouse = make_warehouse(spark, **SINGLE_ROW_EXTRACTS)
    with pytest.warns(DataQualityWarning, match="for work_orders"):
        report_df = audits.layer_reconciliation(
            spark, warehouse.with_tables({ORDER_FACT: warehouse[ORDER_FACT].limit(0)})
        )
    assert collect_rows(
        report_df.filter("source_table = 'work_orders'"), "staged_rows", "fact_rows"
    ) == [(1, 0)]


def test_quarantine_stores_complete_rows_and_is_overwritten_on_rerun(spark, store):
    warehouse = make_warehouse(
        spark,
        production_operations=[{}, {"operation_status": None, "planned_hours": None}],
    )
    for _ in range(2):
        audits.staging_rejects(spark, warehouse, store.root)
    rejected_row = (
        warehouse["production_operations"].filter("planned_hours IS NULL").first()
    )
    assert collect_rows(store.read("quarantine/production_operations")) == [
        (*rejected_row, "STATUS_OUT_OF_SCOPE")
    ]


@pytest.mark.parametrize("extracts", ["awkward", "medium_extracts", "empty"])
def test_estimated_key_counts_are_within_three_percent(spark, request, extracts):
    source_dir = request.getfixturevalue(extracts)
    key_sql = "trim(item_code, ' '), trim(warehouse_code, ' '), trim(cost_component_code, ' '), line_seq"
    not_null_sql = "item_code || warehouse_code || cost_component_code || line_seq || txn_timestamp IS NOT NULL"
    exact_counts = run_sql(
        source_dir,
        f"""SELECT company_code, count(*) AS n, count(DISTINCT ({key_sql}, txn_timestamp::DATE)) FILTER ({not_null_sql}) AS d,
                   count(DISTINCT ({key_sql}, txn_timestamp)) FILTER ({not_null_sql}) AS t
            FROM inventory_cost_txn GROUP BY 1 ORDER BY 1 NULLS FIRST""",
    )
    for actual, expected in zip(
        collect_rows(grain.approx_grain_proof(spark, source_dir)),
        exact_counts.to_pylist(),
        strict=True,
    ):
        assert actual[:2] == (expected["company_code"], expected["n"])
        assert actual[2:] == pytest.approx(
            (expected["d"], expected["t"]), rel=0.03, abs=3
        )


def test_grain_key_search_prefers_earlier_columns_and_reports_remaining_duplicates(
    spark,
):
    evening = datetime(2024, 6, 3, 20)
    rows = [
        {},
        {},
        {"item_code": "BOLT "},
        {"item_code": None, "line_seq": 2},
        {"txn_timestamp": evening},
    ]
    actual = collect_rows(
        grain.grain_key_search(spark, make_warehouse(spark, inventory_cost_txn=rows))
    )
    assert actual == [(1, "item_code", 2, 3), (2, "txn_timestamp", 3, 2)]


def test_grain_key_search_matches_brute_force(spark, awkward):
    codes_sql = ", ".join(
        f"nullif(regexp_replace({code}, '^ +| +$', '', 'g'), '') AS {code}"
        for code in INVENTORY_CODES
    )
    candidates = run_sql(
        awkward,
        f"""SELECT company_code, {codes_sql}, CAST(txn_timestamp AS DATE) AS txn_date, txn_timestamp, line_seq
            FROM inventory_cost_txn""",
    )
    steps = greedy_key_steps(
        [tuple(row.values()) for row in candidates.to_pylist()], candidates.column_names
    )
    expected = [
        (step, column, key_count, len(candidates) - key_count)
        for step, (column, key_count) in enumerate(steps, start=1)
    ]
    assert collect_rows(grain.grain_key_search(spark, awkward)) == expected


def test_findings_reconcile_with_suite_failure_counts(spark, awkward):
    suite_by_check = {check.name: check.suite for check in catalogue.standard_checks()}
    failures = Counter()
    for finding in suites.check_findings(spark, awkward).collect():
        assert json.loads(finding.evidence)
        failures.update(
            {suite_by_check[finding.check]: finding.failures, "TOTAL": finding.failures}
        )
    summary = run_sql(awkward, load_sql_definition("quality_suite")).to_pylist()
    assert failures == Counter({row["suite"]: row["failures"] for row in summary})
