"""Partitioning and load log for the stored inventory fact.

The fact has no extract date column, so every writer also logs the row count it wrote per extract.
Incremental loads use this log to append only the missing extracts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainhouse.models.lineage import INVENTORY_FACT
from grainhouse.sources.store import PARTITION_COLUMN

STORED_FACT = f"marts/{INVENTORY_FACT}"
LOAD_LOG = "meta/inventory_loads"
LOAD_LOG_SCHEMA = "load_no int, extract_date date, row_count bigint"
# Load number for rows written by a full build.
INITIAL_LOAD_NO = 0
RESOLVED_PARTITION = "resolved"


def initial_load_log_entries(
    extracts: DataFrame, *extra_group_columns: Column
) -> DataFrame:
    """Build the initial load's log entries by counting raw rows per extract date and any extra columns."""
    counts = extracts.groupBy("extract_date", *extra_group_columns).agg(
        F.expr("count(*) AS row_count")
    )
    return counts.select(F.lit(INITIAL_LOAD_NO).alias("load_no"), "*")


def partition_by_resolution(fact: DataFrame) -> DataFrame:
    """Assign rows with unresolved items to a separate partition, so repairs rewrite only that partition."""
    return fact.withColumn(
        PARTITION_COLUMN,
        F.expr(f"if(is_item_unresolved = 1, 'unresolved', '{RESOLVED_PARTITION}')"),
    )
