from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from grainhouse import Settings, TableStore, Warehouse
from grainhouse.errors import PublishBlockedError, MissingInputError, SchemaError
from grainhouse.incremental.inventory import inventory_incremental_load
from grainhouse.models.lineage import (
    INVENTORY_FACT,
    LABOUR_FACT,
    MARTS,
    MODELS,
    ORDER_FACT,
    VARIANCE_FACT,
)
from grainhouse.models.warehouse import PUBLISH_DECISIONS
from grainhouse.plans import refresh
from grainhouse.plans.build import warehouse_build
from grainhouse.plans.catalog import register_views
from grainhouse.plans.dictionary import (
    COLUMN_DICTIONARY,
    LABEL_COUNTS,
    data_dictionary,
    table_dictionary,
)
from grainhouse.plans.gate import publish_gate
from grainhouse.plans.refresh import STAGE_LOG, full_refresh
from grainhouse.quality.plausibility import implausible_labour_days
from grainhouse.quality.suites import RESULTS
from grainhouse.reports.labour import labour_utilisation
from grainhouse.reports.spend import month_end_restatement, monthly_stock_spend
from tests.builders import (
    SINGLE_ROW_EXTRACTS,
    UTC_COMPANY,
    make_warehouse,
    write_extracts,
)
from tests.comparing import assert_same_rows, collect_rows, collect_values

TOKYO_SETTINGS = Settings(reporting_zone="Asia/Tokyo")


def list_mart_folders(store: TableStore) -> dict[str, list[str]]:
    return {
        mart: store.folders(f"marts/{mart}")
        for mart in MARTS
        if store.exists(f"marts/{mart}")
    }


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> TableStore:
    """Land and build a warehouse from valid rows, including a transaction on the evening of 30 June (UTC)."""
    month_end_rows = [
        {"company_code": UTC_COMPANY, "txn_timestamp": datetime(2024, 6, 30, 18)}
    ]
    source_dir = write_extracts(
        tmp_path_factory.mktemp("in"),
        **SINGLE_ROW_EXTRACTS | {"inventory_cost_txn": month_end_rows},
    )
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    full_refresh(spark, source_dir, store.root, stage="landing")
    warehouse_build(spark, store.root, store.root, settings=TOKYO_SETTINGS)
    return store


def test_valid_data_passes_all_build_checks(built):
    assert collect_values(built.read(RESULTS), "status") == ["PASS"] * 70


def test_reports_read_materialised_fact_with_build_settings(spark, built):
    report_df = monthly_stock_spend(spark, built.root)
    assert report_df.first().month_start.month == 7
    assert any(f"marts/{INVENTORY_FACT}" in path for path in report_df.inputFiles())
    assert Warehouse(spark, built.root).settings == TOKYO_SETTINGS


def test_data_dictionary_matches_built_tables(spark, built, store):
    entries = (
        data_dictionary(spark, built.root, store.root).orderBy("ordinal").collect()
    )
    for mart in MARTS:
        mart_df, mart_entries = built.read(f"marts/{mart}"), [
            e for e in entries if e.table_name == mart
        ]
        assert [(e.column_name, e.data_type) for e in mart_entries] == mart_df.dtypes
        assert {(e.table_rows, e.table_columns) for e in mart_entries} == {
            (mart_df.count(), len(mart_df.columns))
        }
    assert all(entry.description for entry in entries)
    assert set(collect_values(store.read(COLUMN_DICTIONARY), "table_name")) == {
        *MODELS,
        "defect_labels",
    }


def test_table_dictionary_reports_metadata_and_lineage(spark, built, store):
    entries = {
        row.table_name: row
        for row in table_dictionary(spark, built.root, store.root).collect()
    }
    assert (
        len(entries)
        == len({row.description for row in entries.values() if row.description})
        == 22
    )
    metadata = {
        name: (row.layer, *row[2:5], row.source_tables) for name, row in entries.items()
    }
    assert metadata["stg_work_orders"] == (
        "staging",
        "view",
        1,
        12,
        "company_master,work_orders",
    )
    sources = (
        "company_master,production_operations,time_entries_legacy,time_entries_modern"
    )
    assert metadata[VARIANCE_FACT] == ("marts", "table", 1, 18, sources)
    assert metadata["dim_date"] == ("marts", "table", 1826, 9, None)
    assert metadata["defect_labels"] == ("ml", "table", 1, 8, None)
    assert collect_rows(store.read(LABEL_COUNTS)) == [("CONTEXTUAL_PRICE", 1)]


def test_table_dictionary_omits_missing_label_table(spark, tmp_path):
    dictionary_df = table_dictionary(
        spark, write_extracts(tmp_path, defect_labels=None)
    )
    assert collect_values(dictionary_df, "table_name") == sorted(MODELS)


def test_build_includes_only_selected_model_and_dependencies(spark, store):
    counts_df = warehouse_build(
        spark,
        make_warehouse(spark, **SINGLE_ROW_EXTRACTS),
        store.root,
        models=[VARIANCE_FACT],
    )
    assert set(list_mart_folders(store)) == {
        "dim_service_module",
        LABOUR_FACT,
        VARIANCE_FACT,
    }
    assert dict(collect_rows(counts_df, "model", "row_count"))[LABOUR_FACT] == 2


def test_build_rejects_raw_table_with_schema_mismatch(spark):
    warehouse = make_warehouse(spark)
    with pytest.raises(
        SchemaError, match="hours_worked should be double but is string"
    ):
        wrong_type_df = warehouse["time_entries_legacy"].withColumn(
            "hours_worked", F.lit("8")
        )
        warehouse_build(
            spark, warehouse.with_tables({"time_entries_legacy": wrong_type_df})
        )


def test_failed_build_publishes_nothing(spark, store):
    warehouse = make_warehouse(spark, **SINGLE_ROW_EXTRACTS)
    failing_df = warehouse["time_entries_legacy"].withColumn(
        "rate", F.expr("double(raise_error('lost disk'))")
    )
    with pytest.raises(SparkRuntimeException, match="lost disk"):
        warehouse_build(
            spark,
            warehouse.with_tables({"time_entries_legacy": failing_df}),
            store.root,
        )
    assert list_mart_folders(store) == {}


def test_publish_gate_keeps_previous_version_of_blocked_marts(spark, store):
    warehouse_build(
        spark, make_warehouse(spark, **SINGLE_ROW_EXTRACTS), store.root, check=False
    )
    folders_before = list_mart_folders(store)
    invalid_extracts = SINGLE_ROW_EXTRACTS | {
        "time_entries_modern": [{"work_hours": 30.0}],
        "inventory_cost_txn": [{}, {}],
    }
    decisions_df = publish_gate(
        spark, make_warehouse(spark, **invalid_extracts), store.root
    )

    status_by_model = {
        row.model: (row.status, row.warnings, row.published_rows)
        for row in decisions_df.collect()
    }
    assert status_by_model[INVENTORY_FACT] == ("PUBLISHED", 1, 2)
    assert status_by_model[ORDER_FACT] == ("PUBLISHED", 0, 1)
    assert {
        mart
        for mart, folders in list_mart_folders(store).items()
        if folders == folders_before[mart]
    } == {
        LABOUR_FACT,
        VARIANCE_FACT,
    }
    assert collect_rows(
        store.read(PUBLISH_DECISIONS).filter("reason IS NOT NULL"), "status", "reason"
    ) == [
        ("BLOCKED", f"Unsound inputs: {LABOUR_FACT}"),
        ("FAILED", "Checks in error: no_implausible_hours"),
    ]
    assert collect_values(labour_utilisation(spark, store.root), "total_hours") == [
        2.0,
        3.0,
    ]
    register_views(store)
    assert collect_values(spark.table(f"main_marts.{LABOUR_FACT}"), "work_hours") == [
        2.0,
        3.0,
    ]


def test_blocked_mart_without_previous_version_is_available_to_audits_but_not_reports(
    spark, store, tmp_path
):
    invalid_extracts = {
        "time_entries_modern": [{"work_hours": 3000.0}],
        "inventory_cost_txn": [{"total_amount": None}],
    }
    full_refresh(
        spark,
        write_extracts(tmp_path / "in", **SINGLE_ROW_EXTRACTS | invalid_extracts),
        store.root,
        stage="landing",
    )
    for _ in range(2):
        publish_gate(spark, store.root, store.root)
    with pytest.raises(
        PublishBlockedError, match="Checks in error: no_implausible_hours"
    ):
        labour_utilisation(spark, store.root)
    for report in (monthly_stock_spend, month_end_restatement):
        with pytest.raises(
            PublishBlockedError, match="Checks in error: transaction_amount.not_null"
        ):
            report(spark, store.root)
    assert collect_values(
        implausible_labour_days(spark, store.root), "total_hours"
    ) == [3000.0]
    assert [
        name for name in register_views(store, with_staging=False) if ".fct" in name
    ] == [f"main_marts.{ORDER_FACT}"]

    warehouse_build(spark, store.root, store.root, check=False)
    assert month_end_restatement(spark, store.root).count() == 1
    publish_gate(spark, store.root, store.root)
    assert monthly_stock_spend(spark, store.root).count() == 1
    with pytest.raises(PublishBlockedError):
        month_end_restatement(spark, store.root)


def test_views_have_no_duplicates_in_new_session_after_rebuild_and_incremental_load(
    spark, store
):
    for _ in range(2):
        warehouse_build(
            spark, make_warehouse(spark, **SINGLE_ROW_EXTRACTS), store.root, check=False
        )
        register_views(store)
    next_batch = make_warehouse(
        spark, inventory_cost_txn=[{"extract_date": date(2024, 6, 5)}]
    )
    inventory_incremental_load(spark, next_batch, store.root, cut_offs=[])
    assert spark.table(f"main_marts.{INVENTORY_FACT}").count() == 1
    assert register_views(store) == [f"main_marts.{mart}" for mart in MARTS]
    session = spark.newSession()
    for mart in MARTS:
        assert_same_rows(
            session.sql(f"SELECT * FROM main_marts.{mart}"),
            store.read(f"marts/{mart}").drop("load_no"),
        )
    assert session.table(f"main_marts.{INVENTORY_FACT}").count() == 2


def test_staging_views_match_models_without_materialising(spark, store, awkward, empty):
    full_refresh(spark, awkward, store.root, stage="landing")
    warehouse = Warehouse(spark, awkward, TOKYO_SETTINGS)
    warehouse.save_settings(store)
    register_views(store)
    full_refresh(spark, empty, store.root, stage="landing")
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    for name in MODELS.keys() - MARTS:
        assert not store.exists(f"{MODELS[name].layer}/{name}")
        assert_same_rows(
            session.table(f"main_{MODELS[name].layer}.{name}"), warehouse[name]
        )


def test_failed_refresh_resumes_without_rerunning_completed_stages(
    spark, store, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("cluster lost")

    source_dir = write_extracts(tmp_path / "in", **SINGLE_ROW_EXTRACTS)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(refresh, "anomaly_detection", raise_connection_error)
        full_refresh(spark, source_dir, store.root)
    mart_folders = list_mart_folders(store)
    assert set(mart_folders) == set(MARTS)

    assert collect_rows(full_refresh(spark, source_dir, store.root)) == [
        (11, 1, 1840, 5, 70, 0, 0, 1, 0, 0, 1.0)
    ]
    assert list_mart_folders(store) == mart_folders
    assert [
        row[1:]
        for row in collect_rows(store.read(STAGE_LOG), "entry_no", "stage", "error")
    ] == [
        ("landing", None),
        ("build", None),
        ("quality", None),
        ("anomalies", "ConnectionError: cluster lost"),
        ("anomalies", None),
        ("volume", None),
    ]


@pytest.mark.parametrize("stage", ["build", "quality", "anomalies", "volume"])
def test_stage_raises_descriptive_error_on_missing_input(spark, store, empty, stage):
    with pytest.raises(
        MissingInputError,
        match="nor landed" if stage == "build" else "needs marts/dim_company",
    ):
        full_refresh(spark, empty, store.root, stage=stage)
