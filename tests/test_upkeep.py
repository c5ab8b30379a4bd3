"""Test warehouse maintenance: nightly refreshes, company onboarding, rebuilds and deduplication."""

import json
from datetime import date, datetime

import pytest

from grainhouse import TableStore
from grainhouse.errors import DataQualityError, DataQualityWarning
from grainhouse.incremental.inventory import inventory_incremental_load
from grainhouse.incremental.onboarding import (
    CONTROL_TOTALS,
    company_onboarding,
    onboard_companies,
)
from grainhouse.models.lineage import INVENTORY_FACT, LABOUR_FACT, MARTS
from grainhouse.models.loads import STORED_FACT
from grainhouse.plans.build import warehouse_build
from grainhouse.plans.nightly import (
    NIGHTLY_CHECKS,
    NIGHTLY_METRICS,
    RAW_INVENTORY,
    nightly_refresh,
    run_night,
)
from grainhouse.quality.deduplication import (
    REMOVALS,
    QUARANTINED_DUPLICATES,
    inventory_deduplication,
)
from grainhouse.sources.schemas import INVENTORY
from tests.builders import (
    LOCAL_COMPANY,
    SINGLE_ROW_EXTRACTS,
    UTC_COMPANY,
    make_extract,
    make_warehouse,
    write_extracts,
)
from tests.comparing import collect_rows, collect_values


def test_nightly_refresh_appends_resumes_after_failure_and_preserves_prior_metrics(
    spark, store, tmp_path, monkeypatch
):
    def run_nightly_load(day: int):
        row = {
            "extract_date": date(2024, 6, day),
            "txn_timestamp": datetime(2024, 6, day - 1, 9),
        }
        return run_night(
            store, date(2024, 6, day), make_extract(spark, INVENTORY, [row])
        )

    def publish_or_fail(self, staged_write, **options):
        if staged_write.table == failing_table:
            raise ConnectionError
        original_publish(self, staged_write, **options)

    source = write_extracts(tmp_path / "in", **SINGLE_ROW_EXTRACTS)
    original_publish = TableStore.publish
    initial_metrics = collect_rows(
        nightly_refresh(spark, source, store.root, nights=[date(2024, 6, 4)])
    )
    assert [row[1:] for row in initial_metrics] == [
        (UTC_COMPANY, 0, 0, 0, 0.0, "normal", 0.0, "NO_DATA"),
        (LOCAL_COMPANY, 1, 1, 1, 0.0, "normal", 20.0, "FRESH"),
    ]
    for day, failing_table in enumerate(
        [STORED_FACT, RAW_INVENTORY, NIGHTLY_METRICS], start=5
    ):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(TableStore, "publish", publish_or_fail)
            run_nightly_load(day)
        assert collect_rows(
            run_nightly_load(day), "rows_loaded", "fact_rows", "month_spend"
        )[1] == (1, day - 3, 20.0 * (day - 3))
    assert (
        collect_rows(
            nightly_refresh(spark, source, store.root, nights=[date(2024, 6, 4)])
        )
        == initial_metrics
    )
    assert [
        store.read(table).count()
        for table in (RAW_INVENTORY, STORED_FACT, NIGHTLY_CHECKS)
    ] == [4, 4, 4 * 12]

    with pytest.raises(DataQualityError, match="changed since they were loaded"):
        run_night(store, date(2024, 6, 20), make_extract(spark, INVENTORY, [{}, {}]))
    with pytest.warns(DataQualityWarning, match="1 feeds were stale"):
        run_night(store, date(2024, 6, 20), make_extract(spark, INVENTORY, [{}]))
    assert store.read(RAW_INVENTORY).count() == 4


def test_onboarding_matches_full_build_preserves_other_companies_and_allows_incremental_loads(
    spark, store
):
    def make_source(onboarded_row_count: int, *extra_rows: dict):
        rows = [
            {},
            {"company_code": None},
            *[{"company_code": UTC_COMPANY}] * onboarded_row_count,
            *extra_rows,
        ]
        return make_warehouse(spark, **SINGLE_ROW_EXTRACTS | {INVENTORY: rows})

    def list_other_company_paths() -> list[str]:
        return [
            path
            for mart in CONTROL_TOTALS
            for path in store.folders(f"marts/{mart}")
            if "=company-" not in path
        ]

    report_df = company_onboarding(
        spark, make_source(3), store.root, companies=[UTC_COMPANY]
    )
    assert collect_rows(
        report_df.filter(f"model = '{INVENTORY_FACT}'").drop("model")
    ) == [
        (None, 1, 1, 20.0),
        (UTC_COMPANY, 0, 3, 60.0),
        (LOCAL_COMPANY, 1, 1, 20.0),
    ]
    original_paths = list_other_company_paths()
    assert collect_rows(
        company_onboarding(spark, make_source(3), store.root, companies=[UTC_COMPANY])
    ) == collect_rows(report_df)
    onboard_companies(make_source(2), store, [UTC_COMPANY])
    assert list_other_company_paths() == original_paths
    full_build = make_source(2)
    assert all(
        collect_rows(store.read(f"marts/{mart}")) == collect_rows(full_build[mart])
        for mart in MARTS
    )
    assert (
        inventory_incremental_load(
            spark, make_source(2, {"extract_date": date(2024, 7, 1)}), store.root
        ).count()
        == 5
    )


def test_onboarding_replaces_company_rows_in_shared_partitions_after_full_build(
    spark, store
):
    def make_source(hours: float):
        return make_warehouse(
            spark,
            **SINGLE_ROW_EXTRACTS | {"time_entries_modern": [{"work_hours": hours}]},
        )

    warehouse_build(spark, make_source(2.0), store.root, check=False)
    onboard_companies(make_source(7.0), store, [UTC_COMPANY])
    assert collect_values(store.read(f"marts/{LABOUR_FACT}"), "work_hours") == [
        3.0,
        7.0,
    ]
    assert collect_values(store.read("marts/dim_company"), "company_key") == [
        -1,
        UTC_COMPANY,
        LOCAL_COMPANY,
    ]


def test_deduplication_removes_and_quarantines_only_true_duplicates(spark, store):
    late_duplicate = {"extract_date": date(2024, 9, 1), "item_code": "BOLT  "}
    dst_overlap_rows = [
        {"company_code": UTC_COMPANY, "txn_timestamp": datetime(2024, 10, 27, hour, 30)}
        for hour in (0, 1)
    ]
    rows = [
        late_duplicate,
        {},
        {},
        late_duplicate,
        {"total_amount": 21.0},
        {"item_code": "bolt"},
        *dst_overlap_rows,
    ]
    deduplicated_df = inventory_deduplication(
        spark, make_warehouse(spark, inventory_cost_txn=rows), store.root
    )
    assert collect_rows(
        deduplicated_df.filter("removed_copies > 0"), *deduplicated_df.columns[-3:]
    ) == [(date(2024, 6, 4), 3, 60.0)]
    assert collect_rows(store.read(QUARANTINED_DUPLICATES)) == collect_rows(
        make_extract(spark, INVENTORY, [{}, late_duplicate, late_duplicate])
    )
    assert collect_rows(store.read(REMOVALS)) == [
        (UTC_COMPANY, 2, 0, 0.0),
        (LOCAL_COMPANY, 3, 3, 60.0),
    ]
