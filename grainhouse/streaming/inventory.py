"""Streaming jobs that build the inventory fact, monthly spend and duplicate report from inventory extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.functions import month_start, trimmed
from grainhouse.incremental.merge import merge_by_month
from grainhouse.models import facts, staging
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.joins import lookup_join
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import INVENTORY, INVENTORY_CODES, SCHEMAS
from grainhouse.sources.scratch import materialised
from grainhouse.sources.store import PARTITION_COLUMN, TableStore
from grainhouse.streaming.feeds import (
    IngestOptions,
    write_complete_aggregate,
    read_feed,
    run_stream,
)

FACT = "streams/inventory_fact"
BATCH_LOG = "streams/inventory_fact_batches"
MONTHLY_SPEND = "streams/monthly_stock_spend"
DUPLICATES = "streams/inventory_duplicates"
SEEN_ROWS = "streams/inventory_rows_seen"


def empty_inventory_extract(spark: SparkSession) -> DataFrame:
    """Return an empty inventory extract, used to derive a job's output schema."""
    return literal_frame(spark, [], SCHEMAS[INVENTORY])


def stage_inventory_rows(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Apply the staging transformations to a stream or micro-batch of raw inventory rows."""
    return staging.inventory_transactions(
        raw_df, warehouse["stg_companies"], warehouse.settings
    )


def stream_inventory_fact(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Transform inventory extracts into fact rows as their files arrive.

    Each micro-batch is written as one partition of ``streams/inventory_fact``, and its input and
    output row counts are logged in ``streams/inventory_fact_batches``.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    dimensions = [
        warehouse[name] for name in ("dim_item", "dim_warehouse", "dim_cost_component")
    ]

    def build_fact(raw_df: DataFrame) -> DataFrame:
        return facts.inventory_cost(
            stage_inventory_rows(warehouse, raw_df),
            *dimensions,
            warehouse.settings,
            ("extract_date",),
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch-{batch_id}"
        written_df = store.read(store.put_part(FACT, partition, build_fact(batch_df)))
        tagged_df = batch_df.selectExpr("true AS was_read").unionByName(
            written_df.selectExpr("false AS was_read")
        )
        log_entry_df = tagged_df.selectExpr(
            f"{batch_id}L AS batch_id",
            "count_if(was_read) AS rows_read",
            "count_if(NOT was_read) AS rows_written",
        )
        store.put_part(BATCH_LOG, partition, log_entry_df)

    store.create_if_missing(FACT, build_fact(empty_inventory_extract(spark)).schema)
    return run_stream(
        read_feed(warehouse, store, INVENTORY, arrivals),
        store,
        FACT,
        append_batch,
        arrivals,
    )


def stream_monthly_stock_spend(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Maintain monthly stock spend per company, restating past months for late-arriving rows."""
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    totals_df = (
        stage_inventory_rows(
            warehouse,
            read_feed(warehouse, store, INVENTORY, arrivals).filter("is_deleted = 0"),
        )
        .groupBy("company_key", month_start("txn_timestamp").alias("month_start"))
        .agg(
            F.expr("count(*) AS txn_count"),
            F.expr("count_if(is_quantity_reliable = 0) AS corrupt_quantity_rows"),
            F.expr("sum(total_amount) AS spend"),
            F.expr("max(extract_date) AS last_extract_date"),
        )
    )
    return write_complete_aggregate(totals_df, store, MONTHLY_SPEND, arrivals)


def stream_duplicate_watch(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Report duplicate inventory rows, however late they arrive. The fact table is not deduplicated.

    Each micro-batch is stored with row hashes as a partition of ``streams/inventory_rows_seen``. Only
    hashes from the batch's months are shuffled. Rows that share a hash are then compared column
    by column, and the confirmed duplicate groups are upserted into the report.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    empty_df = _normalise_for_comparison(empty_inventory_extract(spark))
    key_columns = [name for name in empty_df.columns if name != "extract_date"]
    helper_columns = {
        "_hash": F.xxhash64(*key_columns),
        "_month": F.expr(
            "coalesce(year(txn_timestamp) * 100 + month(txn_timestamp), 0)"
        ),
    }

    def upsert_duplicates(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch-{batch_id}"
        written_df = store.read(
            store.put_part(
                SEEN_ROWS,
                partition,
                _normalise_for_comparison(batch_df).withColumns(helper_columns),
            )
        )
        months = [
            month for (month,) in written_df.select("_month").distinct().collect()
        ]
        seen_df = store.read(SEEN_ROWS, with_part=True).filter(
            F.col("_month").isin(months)
        )
        with (
            materialised(_find_duplicate_hashes(seen_df, partition)) as hashes_df,
            materialised(
                _group_duplicates(
                    lookup_join(seen_df, hashes_df, ["_hash"], "left_semi"), key_columns
                )
            ) as updates_df,
        ):
            merge_by_month(
                store, DUPLICATES, updates_df, key_columns, ["copies"], "txn_timestamp"
            )

    store.create_if_missing(DUPLICATES, _group_duplicates(empty_df, key_columns).schema)
    return run_stream(
        read_feed(warehouse, store, INVENTORY, arrivals),
        store,
        DUPLICATES,
        upsert_duplicates,
        arrivals,
    )


def _normalise_for_comparison(raw_df: DataFrame) -> DataFrame:
    renamed_df = raw_df.withColumnRenamed("company_code", "company_key")
    return renamed_df.withColumns({code: trimmed(code) for code in INVENTORY_CODES})


def _find_duplicate_hashes(seen_df: DataFrame, partition: str) -> DataFrame:
    """Return the hashes in ``partition`` that occur more than once across all of ``seen_df``."""
    counts_df = seen_df.groupBy("_hash").agg(
        F.expr("count(*) AS copies"),
        F.expr(f"bool_or({PARTITION_COLUMN} = '{partition}') AS in_part"),
    )
    return counts_df.filter("copies > 1 AND in_part").select("_hash").hint("rebalance")


def _group_duplicates(df: DataFrame, key_columns: list[str]) -> DataFrame:
    return (
        df.groupBy(*key_columns)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(extract_date) AS first_extract_date"),
            F.expr("max(extract_date) AS last_extract_date"),
        )
        .filter("copies > 1")
    )
