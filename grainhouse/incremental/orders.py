"""Maintain the current state of each work order with incremental upserts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from grainhouse.concurrency import run_concurrently
from grainhouse.incremental.merge import split_into_loads, merge_by_month, quarantine
from grainhouse.models.lineage import ORDER_FACT
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.sources.store import TableStore

CURRENT_ORDERS = "marts/current_work_orders"
QUARANTINE = "quarantine/work_orders"

_MERGE_KEY = ("company_key", "order_no")
# Nulls sort lowest, so a completed version replaces an open one.
_PRECEDENCE = (
    "completed_at",
    "is_deleted",
    "order_status",
    "ordered_at",
    "estimated_value",
)
_STATE_COLUMNS = (
    "ordered_at",
    "completed_at",
    "order_status",
    "estimated_value",
    "lead_time_days",
    "is_open",
    "is_deleted",
)
_DEFAULT_SPLIT_DATES = (date(2024, 12, 1),)


def merge_work_orders(store: TableStore, updates: DataFrame) -> None:
    """Upsert work order fact rows into the current orders table, quarantining rows with a null merge key.

    The table is partitioned by order month, so loading recent orders does not rewrite older partitions.
    """
    has_key = " AND ".join(f"{column} IS NOT NULL" for column in _MERGE_KEY)
    valid_updates = updates.filter(has_key).select(*_MERGE_KEY, *_STATE_COLUMNS)
    run_concurrently(
        store.spark,
        lambda: quarantine(store, QUARANTINE, updates.filter(f"NOT ({has_key})")),
        lambda: merge_by_month(
            store, CURRENT_ORDERS, valid_updates, _MERGE_KEY, _PRECEDENCE, "ordered_at"
        ),
    )


def work_order_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    split_at: Sequence[date] = _DEFAULT_SPLIT_DATES,
) -> DataFrame:
    """Maintain one current row per work order as orders are resent and completed.

    Orders are merged in batches by completion time, with a new batch starting on each ``split_at`` date.
    Open orders are included in the first batch.
    """
    orders = Warehouse.open(spark, source)[ORDER_FACT]
    store = TableStore(spark, output_dir)
    for batch in split_into_loads(orders, "completed_at", split_at):
        merge_work_orders(store, batch)
    return store.read(CURRENT_ORDERS)
