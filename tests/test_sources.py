from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from grainhouse import TableStore, Warehouse
from grainhouse.errors import DataQualityWarning, MissingInputError, SchemaError
from grainhouse.sources.drift import land_drifted_extracts
from grainhouse.sources.landing import MANIFEST, raw_landing
from grainhouse.sources.scratch import materialise, successive_copies
from grainhouse.sources.store import PARTITION_COLUMN
from tests.builders import NOON, make_arrow_extract, make_extract, write_extracts
from tests.comparing import assert_same_rows, collect_rows, collect_values


@pytest.mark.parametrize("is_scratch", [False, True])
def test_partitioned_write_avoids_sort_with_default_session_config(
    spark, tmp_path, is_scratch
):
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    df = session.range(20, numPartitions=2).selectExpr(
        "id", f"concat('p', id % 5) AS {PARTITION_COLUMN}"
    )
    written_df = (
        materialise(df, PARTITION_COLUMN)
        if is_scratch
        else TableStore(session, str(tmp_path)).replace("t/dealt", df)
    )
    assert collect_values(written_df, "id") == list(range(20))

    table = f"dealt_{int(is_scratch)}"
    storage_clause = f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{tmp_path}/planned'"
    session.sql(
        f"CREATE TABLE {table} (id bigint, {PARTITION_COLUMN} string) {storage_clause}"
    )
    plan = session.sql(
        f"EXPLAIN INSERT INTO {table} SELECT id, string(id % 5) FROM range(20)"
    ).first()[0]
    assert "WriteFiles" in plan and "Sort [" not in plan


def test_materialise_preserves_configured_max_concurrent_writers(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", "0")
    materialise(session.range(4).selectExpr("id", "id % 2 AS half"), "half")
    assert session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_failed_write_leaves_previous_version_readable(spark, store):
    store.replace("t/numbers", spark.range(3))
    with pytest.raises(SparkRuntimeException):
        store.replace(
            "t/numbers",
            spark.range(100).selectExpr("if(id = 99, raise_error('stop'), id) AS id"),
        )
    assert collect_values(store.read("t/numbers"), "id") == [0, 1, 2]


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    previous_df = store.replace("t/numbers", spark.range(3))
    store.replace("t/numbers", previous_df.selectExpr("id + 10 AS id"))
    assert collect_values(store.read("t/numbers"), "id") == [10, 11, 12]
    assert collect_values(previous_df, "id") == [0, 1, 2]


def test_staged_write_is_not_visible_until_published(spark, store):
    staged_write = store.draft("t/numbers", spark.range(2))
    with pytest.raises(MissingInputError, match="t/numbers"):
        store.read("t/numbers")
    store.publish(staged_write)
    assert spark.read.parquet(*store.folders("t/numbers")).count() == 2


def test_partitions_are_overwritten_independently(spark, store):
    store.replace(
        "t/numbers",
        spark.range(6).withColumn(PARTITION_COLUMN, F.expr("string(id % 3)")),
    )
    unchanged_path = store.folders("t/numbers")[0]
    store.put_part("t/numbers", "1", spark.range(10, 11))
    store.publish(store.draft("t/numbers", spark.range(20, 21), "new"), replacing=["2"])
    assert collect_rows(store.read("t/numbers", with_part=True)) == [
        (0, "0"),
        (3, "0"),
        (10, "1"),
        (20, "new"),
    ]
    assert unchanged_path in store.folders("t/numbers")


def test_superseded_folders_are_listed_but_not_deleted(spark, store):
    store.put_part("marts/t", "kept", spark.range(1))
    (unchanged_path,) = store.folders("marts/t")
    store.put_part("marts/t", "revised", spark.range(2))
    (superseded_path,) = set(store.folders("marts/t")) - {unchanged_path}
    assert store.superseded_folders("marts/t") == []
    store.put_part("marts/t", "revised", spark.range(3))
    assert store.superseded_folders("marts/t") == [superseded_path]
    assert spark.read.parquet(superseded_path).count() == 2


def test_materialise_writes_to_checkpoint_directory(spark):
    path, *_ = materialise(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_iterative_checkpointing_deletes_previous_checkpoint(spark):
    paths = []
    with successive_copies() as checkpoint:
        df = spark.range(1)
        for _ in range(3):
            df = checkpoint(df.selectExpr("id + 1 AS id"))
            paths.append(Path(df.inputFiles()[0].removeprefix("file:")))
        assert collect_values(df, "id") == [3]
        assert [path.exists() for path in paths] == [False, False, True]
    assert not paths[-1].exists()


def test_existing_and_new_readers_resolve_latest_version(spark, store):
    staged_write = store.draft("t/numbers", spark.range(1))
    for version in range(1, 21):
        store.publish(replace(staged_write, parts={str(version): "write"}))
        assert (
            store.parts("t/numbers")
            == TableStore(spark, store.root).parts("t/numbers")
            == [str(version)]
        )


def test_landing_preserves_data_and_hides_labels_from_models(spark, store, awkward):
    raw_landing(spark, awkward, store.root)
    for table in ("raw/inventory_cost_txn", "raw/item_master", "ml/defect_labels"):
        assert_same_rows(
            store.read(table), pq.read_table(f"{awkward}/{Path(table).name}.parquet")
        )
    assert not store.exists("raw/defect_labels")
    with pytest.raises(KeyError, match="must not read"):
        Warehouse(spark, store.root)["defect_labels"]


def test_extra_source_column_is_landed_but_hidden_from_models(spark, store, tmp_path):
    source = write_extracts(tmp_path / "in")
    extended_table = make_arrow_extract("work_orders", [{}]).append_column(
        "stores_utc", pa.array(["no"])
    )
    pq.write_table(extended_table, f"{source}/work_orders.parquet")
    raw_landing(spark, source, store.root)
    assert collect_values(store.read("raw/work_orders"), "stores_utc") == ["no"]
    assert Warehouse(spark, store.root)["stg_work_orders"].count() == 1


def test_landing_fails_without_extracts(spark, tmp_path):
    with pytest.raises(MissingInputError, match="holds no extracts"):
        raw_landing(spark, str(tmp_path))


@pytest.mark.parametrize("carry_over", [False, True])
def test_initial_load_requires_all_extracts_except_labels(
    spark, store, tmp_path, carry_over
):
    with pytest.raises(MissingInputError, match="nothing was landed: work_orders$"):
        source = write_extracts(tmp_path / "in", work_orders=None, defect_labels=None)
        raw_landing(spark, source, store.root, carry_over=carry_over)
    assert not store.exists("raw/company_master")


def test_carry_over_is_opt_in_and_counted_in_manifest(spark, store, tmp_path):
    raw_landing(
        spark,
        write_extracts(tmp_path / "first", work_orders=[{}], defect_labels=[{}]),
        store.root,
    )
    partial_source = write_extracts(
        tmp_path / "second", work_orders=None, defect_labels=None
    )
    with pytest.raises(MissingInputError, match="work_orders"):
        raw_landing(spark, partial_source, store.root)
    with pytest.warns(DataQualityWarning, match="carried over: work_orders"):
        manifest_df = raw_landing(spark, partial_source, store.root, carry_over=True)
    counts = dict(
        collect_rows(manifest_df.where("rows_loaded > 0"), "table_name", "rows_loaded")
    )
    assert counts == {
        "company_master": 2,
        "work_orders": 1,
        "TOTAL": 3,
        "defect_labels": 1,
    }
    assert collect_values(store.read(MANIFEST).where("carried_over"), "table_name") == [
        "defect_labels",
        "work_orders",
    ]


def test_schema_error_in_one_extract_aborts_entire_landing(spark, store, tmp_path):
    source = write_extracts(tmp_path / "in")
    pq.write_table(
        make_arrow_extract("item_master", [{}]).drop_columns("standard_cost"),
        f"{source}/item_master.parquet",
    )
    with pytest.raises(
        SchemaError, match="standard_cost should be double but is missing"
    ):
        raw_landing(spark, source, store.root)
    assert not store.exists("raw/company_master")


def test_landing_conforms_pandas_extracts_to_schema(spark, store, tmp_path):
    source = write_extracts(tmp_path / "in", company_master=None)
    extracts = {
        "entity": make_arrow_extract("company_master", [{}]),
        "time_entries_modern": make_arrow_extract(
            "time_entries_modern", [{}, {"operation_seq": None}]
        ),
    }
    for name, table in extracts.items():
        pd.DataFrame(table.to_pylist()).to_parquet(f"{source}/{name}.parquet")
    raw_landing(spark, source, store.root, conform=True)
    assert_same_rows(store.read("raw/company_master"), extracts["entity"])
    assert_same_rows(
        store.read("raw/time_entries_modern"), extracts["time_entries_modern"]
    )


def test_schema_drift_is_resolved_by_column_name_and_reported(spark, store):
    valid_df = make_extract(spark, "time_entries_modern", [{"employee_code": " E1 "}])
    drifted_dfs = {
        "wide": valid_df.select(
            *reversed(valid_df.columns), F.lit("T").alias("terminal")
        ).withColumn("operation_seq", F.expr("double(operation_seq)")),
        "narrow": valid_df.selectExpr(
            "work_hours AS WORK_HOURS",
            "company_code AS Company_Code",
            "booking_timestamp",
        ),
    }
    unified_df = land_drifted_extracts(
        spark, "time_entries_modern", drifted_dfs, store.root
    )
    assert unified_df.dtypes == [*valid_df.dtypes, ("layout", "string")]
    assert collect_rows(unified_df) == [
        (1, None, NOON, *[None] * 4, 2.0, *[None] * 3, "narrow"),
        (*valid_df.first(), "wide"),
    ]
    report_df = store.read("meta/schema_drift_time_entries_modern")
    assert collect_rows(report_df.where("layout = 'wide'"), "column_name", "kind") == [
        ("operation_seq", "RETYPED"),
        ("terminal", "EXTRA"),
    ]
    assert (
        collect_values(report_df.where("layout = 'narrow'"), "kind") == ["MISSING"] * 8
    )


@pytest.mark.parametrize("column", ["company_code", "booking_timestamp", "work_hours"])
def test_extract_missing_required_column_is_rejected(spark, column):
    invalid_df = make_extract(spark, "time_entries_modern", [{}]).drop(column)
    with pytest.raises(SchemaError, match=f"lacks {column}"):
        land_drifted_extracts(spark, "time_entries_modern", {"broken": invalid_df})


def test_lossy_cast_is_rejected(spark):
    invalid_df = spark.createDataFrame(
        pa.table({"company_code": [1.5], "stores_utc": [1]})
    )
    with pytest.raises(
        SparkRuntimeException, match="company_code is not a valid bigint: 1.5"
    ):
        land_drifted_extracts(spark, "company_master", {"fractional": invalid_df})
