"""Single-model jobs. Staging models are views; marts are materialised, replacing the previous version."""

from pyspark.sql import DataFrame, SparkSession

from grainhouse.concurrency import run_concurrently
from grainhouse.errors import DataQualityError
from grainhouse.models.lineage import (
    INVENTORY_FACT,
    LABOUR_FACT,
    ORDER_FACT,
    VARIANCE_FACT,
)
from grainhouse.models.loads import (
    LOAD_LOG,
    STORED_FACT,
    partition_by_resolution,
    initial_load_log_entries,
)
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.grouping import row_counts
from grainhouse.sources.store import TableStore


def stg_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the item master with string columns trimmed."""
    return Warehouse.open(spark, source)["stg_items"]


def stg_work_centres(spark: SparkSession, source: Source) -> DataFrame:
    """Return work centres with their weekly capacity, labour rate and trimmed string columns."""
    return Warehouse.open(spark, source)["stg_work_centres"]


def stg_inventory_cost_txn(spark: SparkSession, source: Source) -> DataFrame:
    """Return all inventory rows in the reporting time zone, with codes trimmed and implausible quantities flagged."""
    return Warehouse.open(spark, source)["stg_inventory_cost_txn"]


def stg_time_entries_modern(spark: SparkSession, source: Source) -> DataFrame:
    """Return modern ERP time entries in hours and the reporting time zone, preserving the source duration."""
    return Warehouse.open(spark, source)["stg_time_entries_modern"]


def stg_time_entries_legacy(spark: SparkSession, source: Source) -> DataFrame:
    """Return legacy time entries conformed to the modern schema, with nulls for missing columns."""
    return Warehouse.open(spark, source)["stg_time_entries_legacy"]


def stg_work_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return all work orders in the reporting time zone, with their lead time and a plausibility flag."""
    return Warehouse.open(spark, source)["stg_work_orders"]


def stg_production_operations(spark: SparkSession, source: Source) -> DataFrame:
    """Return released and completed operations that have planned hours."""
    return Warehouse.open(spark, source)["stg_production_operations"]


def int_time_entries_unioned(spark: SparkSession, source: Source) -> DataFrame:
    """Return the union of modern and legacy time entries, in hours and with labour cost."""
    return Warehouse.open(spark, source)["int_time_entries_unioned"]


def _rebuild_mart(
    spark: SparkSession, source: Source, output_dir: str | None, mart: str
) -> DataFrame:
    df = Warehouse.open(spark, source).derive(mart)
    return TableStore(spark, output_dir).replace(f"marts/{mart}", df)


def dim_company(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the company dimension that all facts share, with an unknown member."""
    return _rebuild_mart(spark, source, output_dir, "dim_company")


def dim_item(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the item dimension, with stable surrogate keys and an unknown member."""
    return _rebuild_mart(spark, source, output_dir, "dim_item")


def dim_warehouse(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse dimension, keyed on company and warehouse code, with an unknown member."""
    return _rebuild_mart(spark, source, output_dir, "dim_warehouse")


def dim_cost_component(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the cost component dimension, with stable surrogate keys and an unknown member."""
    return _rebuild_mart(spark, source, output_dir, "dim_cost_component")


def fct_inventory_transaction_cost(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the inventory cost fact and publish it only if its row count matches the source."""
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    fact_draft, log_draft = run_concurrently(
        spark,
        lambda: store.draft(
            STORED_FACT, partition_by_resolution(warehouse.derive(INVENTORY_FACT))
        ),
        lambda: store.draft(
            LOAD_LOG, initial_load_log_entries(warehouse["inventory_cost_txn"])
        ),
    )
    fact = store.read(fact_draft)
    fact_count, source_count = row_counts(
        {"fact": fact, "source": warehouse["inventory_cost_txn"]}
    ).values()
    if fact_count != source_count:
        raise DataQualityError(
            f"{INVENTORY_FACT} has {fact_count} rows but its source has {source_count}."
        )
    store.publish(fact_draft)
    store.publish(log_draft)
    return fact


def fct_labour_hours(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the labour fact from modern and legacy time entries, with seconds converted to hours."""
    return _rebuild_mart(spark, source, output_dir, LABOUR_FACT)


def fct_work_order_lead_time(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the work order fact, keeping open orders and flagging implausible lead times."""
    return _rebuild_mart(spark, source, output_dir, ORDER_FACT)


def fct_labour_hours_variance(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the variance fact, comparing planned and actual hours and cost per production operation."""
    return _rebuild_mart(spark, source, output_dir, VARIANCE_FACT)
