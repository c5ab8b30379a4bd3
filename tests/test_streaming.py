"""Test file-source streaming jobs, including recovery from a failure between batch write and commit."""

from datetime import date, datetime
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from grainhouse.definitions import load_sql_definition
from grainhouse.errors import DataQualityError, MissingInputError
from grainhouse.jobs import JOBS
from grainhouse.operators.forest import ForestSettings
from grainhouse.sources.landing import raw_landing
from grainhouse.sources.schemas import INVENTORY
from grainhouse.streaming import alerts, inventory, labour
from grainhouse.streaming.feeds import IngestOptions
from tests.builders import (
    LOCAL_COMPANY,
    UTC_COMPANY,
    make_arrow_extract,
    make_warehouse,
    write_extracts,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql, collect_values


def write_extract_file(input_dir: Path, extract: str, table: pa.Table) -> None:
    (input_dir / extract).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, input_dir / extract / f"{uuid4().hex}.parquet")


@pytest.mark.parametrize(
    "name",
    [
        "stream_inventory_fact",
        "stream_monthly_stock_spend",
        "stream_duplicate_watch",
        "stream_labour_hours",
        "stream_labour_variance",
        "stream_volume_alerts",
        "stream_price_alerts",
    ],
)
def test_stream_is_exactly_once_after_failure_between_write_and_commit(
    spark, store, awkward, tmp_path, monkeypatch, name
):
    def write_alternate_rows(offset: int) -> None:
        for extract in (INVENTORY, "time_entries_modern", "time_entries_legacy"):
            table = pq.read_table(f"{awkward}/{extract}.parquet")
            write_extract_file(
                tmp_path, extract, table.take(np.arange(offset, len(table), 2))
            )

    def inject_failure_after_write(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise ConnectionError("cluster lost")

        return original_foreach_batch(writer, write_then_fail)

    original_foreach_batch = DataStreamWriter.foreachBatch
    ingest_options = IngestOptions(inbox=str(tmp_path))
    write_alternate_rows(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cluster lost"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", inject_failure_after_write)
        JOBS[name](spark, awkward, store.root, arrivals=ingest_options)
    write_alternate_rows(1)
    assert_same_rows(
        JOBS[name](spark, awkward, store.root, arrivals=ingest_options),
        run_sql(awkward, load_sql_definition(name)),
    )


def test_replay_logs_multiple_batches_and_is_idempotent(spark, store, small_extracts):
    for _ in range(2):
        fact_df = inventory.stream_inventory_fact(spark, small_extracts, store.root)
    batch_log = collect_rows(
        store.read(inventory.BATCH_LOG), "rows_read", "rows_written"
    )
    assert len(batch_log) == 3 and all(
        read == written > 0 for read, written in batch_log
    )
    assert (
        sum(read for read, _ in batch_log)
        == fact_df.count()
        == len(pq.read_table(f"{small_extracts}/{INVENTORY}.parquet"))
    )


def test_stream_ingests_new_extract_date_partitions(spark, store, tmp_path):
    def ingest_and_collect_totals(*days: int) -> list[tuple]:
        table = make_arrow_extract(
            INVENTORY, [{"extract_date": date(2024, 6, day)} for day in days]
        )
        pq.write_to_dataset(
            table, f"{source}/{INVENTORY}.parquet", partition_cols=["extract_date"]
        )
        totals_df = inventory.stream_monthly_stock_spend(spark, source, store.root)
        return collect_rows(totals_df, "txn_count", "last_extract_date")

    source = write_extracts(tmp_path / "in", inventory_cost_txn=None)
    assert ingest_and_collect_totals(4, 5, 6, 6) == [(4, date(2024, 6, 6))]
    assert ingest_and_collect_totals(7) == [(5, date(2024, 6, 7))]


def make_line_rows(*line_seqs: int) -> list[dict]:
    return [{"line_seq": line_seq} for line_seq in line_seqs]


def get_streamed_line_seqs(store, source) -> list[int]:
    return collect_values(
        inventory.stream_inventory_fact(store.spark, source, store.root), "line_seq"
    )


@pytest.mark.parametrize("file_count", [1, 2, 3])
def test_rerun_ingests_new_extract_files(store, tmp_path, file_count):
    source = write_extracts(tmp_path / "in", inventory_cost_txn=None)
    for line_seqs in (range(file_count), range(file_count, file_count + 2)):
        for line_seq in line_seqs:
            write_extract_file(
                tmp_path / "in",
                f"{INVENTORY}.parquet",
                make_arrow_extract(INVENTORY, make_line_rows(line_seq)),
            )
        assert get_streamed_line_seqs(store, source) == list(range(line_seqs.stop))


def test_ingested_files_can_be_archived_restored_or_compacted(store, tmp_path):
    first_source = write_extracts(
        tmp_path / "first", inventory_cost_txn=make_line_rows(1, 2)
    )
    second_source = write_extracts(
        tmp_path / "second", inventory_cost_txn=make_line_rows(2, 3)
    )
    compacted_source = write_extracts(
        tmp_path / "all", inventory_cost_txn=make_line_rows(1, 2, 2, 3, 4)
    )
    assert get_streamed_line_seqs(store, first_source) == [1, 2]
    assert (
        get_streamed_line_seqs(store, second_source)
        == [1, 2, 2, 3]
        == get_streamed_line_seqs(store, first_source)
    )
    assert get_streamed_line_seqs(store, compacted_source) == [1, 2, 2, 3, 4]


def test_file_modified_after_ingestion_raises_error(store, tmp_path):
    get_streamed_line_seqs(
        store, write_extracts(tmp_path / "in", inventory_cost_txn=make_line_rows(1))
    )
    with pytest.raises(
        DataQualityError,
        match=f"changed since they were streamed: .*{INVENTORY}.parquet",
    ):
        get_streamed_line_seqs(
            store,
            write_extracts(tmp_path / "in", inventory_cost_txn=make_line_rows(1, 2)),
        )


def test_rerun_ingests_new_rows_from_landed_table(spark, store, tmp_path):
    def land_and_stream(*line_seqs: int) -> list[int]:
        raw_landing(
            spark,
            write_extracts(
                tmp_path / "in", inventory_cost_txn=make_line_rows(*line_seqs)
            ),
            store.root,
        )
        return get_streamed_line_seqs(store, store.root)

    assert land_and_stream(1) == [1]
    assert (
        land_and_stream(1, 1, 2)
        == [1, 1, 2]
        == get_streamed_line_seqs(store, store.root)
    )
    with pytest.raises(DataQualityError, match="changed or gone"):
        land_and_stream(1, 2, 3)


def test_booking_rewrites_only_partition_containing_its_operation(
    spark, store, tmp_path
):
    def ingest_and_list_partitions(*bookings: dict) -> set[str]:
        write_extract_file(
            tmp_path,
            "time_entries_modern",
            make_arrow_extract("time_entries_modern", list(bookings)),
        )
        labour.stream_labour_variance(
            spark, source, store.root, arrivals=IngestOptions(str(tmp_path))
        )
        return set(store.folders(labour.VARIANCE))

    operations = [
        {"production_order": f"PO{n}", "order_timestamp": datetime(2024, 1 + n % 3, 5)}
        for n in range(60)
    ]
    source = make_warehouse(spark, production_operations=operations)
    initial_paths = ingest_and_list_partitions()
    assert (
        len(initial_paths) == 6
        and len(ingest_and_list_partitions({}) - initial_paths) == 1
    )
    assert collect_values(store.read(labour.VARIANCE), "actual_hours") == [0.0] * 59 + [
        2.0
    ]


def test_append_stream_resumes_after_output_compaction(spark, store, tmp_path):
    def ingest_and_collect_lines(line_seq: int) -> list[tuple]:
        write_extract_file(
            tmp_path, INVENTORY, make_arrow_extract(INVENTORY, [{"line_seq": line_seq}])
        )
        fact_df = inventory.stream_inventory_fact(
            spark,
            make_warehouse(spark),
            store.root,
            arrivals=IngestOptions(str(tmp_path)),
        )
        return collect_rows(fact_df, "line_seq")

    assert ingest_and_collect_lines(1) == [(1,)]
    store.replace(inventory.FACT, store.read(inventory.FACT))
    assert ingest_and_collect_lines(2) == [(1,), (2,)]


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_late_duplicates_are_detected_by_value_without_state_store(
    request, store, tmp_path, session
):
    def ingest_and_collect_duplicates(extract_date: date, *rows: dict) -> list[tuple]:
        write_extract_file(
            tmp_path,
            INVENTORY,
            make_arrow_extract(
                INVENTORY, [row | {"extract_date": extract_date} for row in rows]
            ),
        )
        ingest_options = IngestOptions(str(tmp_path))
        report_df = inventory.stream_duplicate_watch(
            spark, make_warehouse(spark), store.root, arrivals=ingest_options
        )
        return collect_rows(
            report_df, "line_seq", "copies", "first_extract_date", "last_extract_date"
        )

    spark = request.getfixturevalue(session)
    june = date(2024, 6, 4)
    july = date(2025, 7, 4)
    zero_quantity = {"line_seq": 1, "quantity": 0.0}
    null_timestamp = {"line_seq": 2, "txn_timestamp": None}
    # Spark's hash function skips nulls, so these two distinct rows have the same hash.
    colliding_rows = [
        {"item_code": "A", "warehouse_code": None},
        {"item_code": None, "warehouse_code": "A"},
    ]
    assert (
        ingest_and_collect_duplicates(
            june, zero_quantity, null_timestamp, null_timestamp, *colliding_rows
        )
        == [(2, 2, june, june)]
        == ingest_and_collect_duplicates(june)
    )
    padded_duplicate = zero_quantity | {"quantity": -0.0, "item_code": " BOLT "}
    assert ingest_and_collect_duplicates(july, padded_duplicate, null_timestamp) == [
        (1, 2, june, july),
        (2, 3, june, july),
    ]
    assert not list(
        Path(store.root, inventory.DUPLICATES, "checkpoint").glob("state/*")
    )


def test_stream_error_names_missing_input_directory(spark, tmp_path):
    with pytest.raises(MissingInputError, match=f"no folder .*{INVENTORY}"):
        inventory.stream_inventory_fact(
            spark, make_warehouse(spark), arrivals=IngestOptions(str(tmp_path))
        )


def test_outage_alert_is_raised_updated_and_cleared(spark, store, tmp_path):
    def ingest_and_collect_alerts(
        company: int, days: range, rows_per_day: int
    ) -> list[tuple]:
        rows = [
            {"company_code": company, "txn_timestamp": datetime(2024, 6, day, 12)}
            for day in days
        ]
        write_extract_file(
            tmp_path, INVENTORY, make_arrow_extract(INVENTORY, rows * rows_per_day)
        )
        alerts_df = alerts.stream_volume_alerts(
            spark,
            make_warehouse(spark),
            store.root,
            arrivals=IngestOptions(str(tmp_path)),
        )
        return collect_rows(alerts_df, "company_key", "txn_date", "row_count")

    baseline_rows = [
        {"txn_timestamp": datetime(2024, 6, day, 12)} for day in range(1, 13)
    ] * 50
    write_extract_file(
        tmp_path, INVENTORY, make_arrow_extract(INVENTORY, baseline_rows)
    )
    assert ingest_and_collect_alerts(UTC_COMPANY, range(1, 15), 50) == [
        (LOCAL_COMPANY, date(2024, 6, 13), 0)
    ]
    assert ingest_and_collect_alerts(LOCAL_COMPANY, range(13, 14), 5) == [
        (LOCAL_COMPANY, date(2024, 6, 13), 5)
    ]
    assert ingest_and_collect_alerts(LOCAL_COMPANY, range(13, 14), 45) == []


def test_saved_model_gives_high_scores_to_price_outliers_after_training_period(
    spark, medium_extracts
):
    scored_pdf = (
        alerts.stream_anomaly_scoring(spark, medium_extracts).toArrow().to_pandas()
    )
    assert (
        len(scored_pdf)
        == run_sql(medium_extracts, f"FROM {INVENTORY} WHERE is_deleted = 0").num_rows
    )
    is_training = scored_pdf.extract_date <= date(2024, 9, 30)
    assert (
        scored_pdf.is_flagged
        == (
            scored_pdf.anomaly_score
            >= np.quantile(scored_pdf.anomaly_score[is_training], 0.998)
        )
    ).all()
    overpriced_scores = scored_pdf.anomaly_score[
        ~is_training & (scored_pdf.unit_cost_ratio_to_item > 3)
    ]
    assert (
        overpriced_scores >= np.quantile(scored_pdf.anomaly_score, 0.98)
    ).mean() > 0.5


def test_restarted_stream_reuses_saved_model_and_statistics(spark, store, tmp_path):
    def ingest_and_score(training_costs: list[float]):
        write_extract_file(
            tmp_path,
            INVENTORY,
            make_arrow_extract(
                INVENTORY, [{"unit_cost": 30.0}, {"item_code": "UNSEEN"}]
            ),
        )
        warehouse = make_warehouse(
            spark, inventory_cost_txn=[{"unit_cost": cost} for cost in training_costs]
        )
        scored_df = alerts.stream_anomaly_scoring(
            spark,
            warehouse,
            store.root,
            arrivals=IngestOptions(str(tmp_path)),
            forest=ForestSettings(10, 16),
        )
        return collect_rows(scored_df, "unit_cost_ratio_to_item", "anomaly_score")

    unseen, overpriced = ingest_and_score([9.0, 10.0, 11.0] * 10)
    assert (unseen[0], overpriced[0]) == (1.0, 3.0)
    assert ingest_and_score([500.0, 700.0]) == [unseen, unseen, overpriced, overpriced]


def test_rows_have_null_scores_without_training_data(spark):
    warehouse = make_warehouse(
        spark, inventory_cost_txn=[{"extract_date": date(2025, 1, 1)}]
    )
    assert collect_rows(
        alerts.stream_anomaly_scoring(spark, warehouse), "anomaly_score", "is_flagged"
    ) == [(None, None)]
