"""Explicit, audited deduplication of inventory rows into a separate table, leaving the original fact unchanged."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainhouse.concurrency import run_concurrently
from grainhouse.errors import DataQualityError
from grainhouse.functions import trimmed
from grainhouse.models import facts, staging
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.grouping import row_counts
from grainhouse.operators.sizing import max_group_rows
from grainhouse.sources.schemas import INVENTORY, INVENTORY_CODES
from grainhouse.sources.scratch import materialised
from grainhouse.sources.store import TableStore

DEDUPLICATED_FACT = "marts/fct_inventory_deduplicated"
QUARANTINED_DUPLICATES = "quarantine/inventory_copies"
REMOVALS = "quality/inventory_removals"


def inventory_deduplication(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated inventory fact, with the count and amount of duplicates removed for each row.

    Duplicates are raw rows that are identical apart from extract date or code padding. Rows that only
    share a key, or match only in reporting time, are distinct transactions and are retained. The earliest
    row in each duplicate group is kept. The rest are written unchanged to ``quarantine/inventory_copies``,
    and per-company totals to ``quality/inventory_removals``. Nothing is published unless the kept and
    removed row counts reconcile with the source.
    """
    warehouse = Warehouse.for_audit(spark, source)
    store = TableStore(spark, output_dir)
    raw_df = warehouse[INVENTORY]
    with materialised(_count_row_variants(raw_df)) as variants_df:
        fact_draft, duplicates_draft = run_concurrently(
            spark,
            lambda: store.draft(
                DEDUPLICATED_FACT,
                _build_fact_rows(warehouse, variants_df.filter("is_first")),
            ),
            lambda: store.draft(
                QUARANTINED_DUPLICATES,
                _explode_removed_duplicates(variants_df).select(raw_df.columns),
            ),
        )
    counts = row_counts(
        {
            "kept": store.read(fact_draft),
            "removed": store.read(duplicates_draft),
            "source": raw_df,
        }
    )
    if counts["kept"] + counts["removed"] != counts["source"]:
        raise DataQualityError(
            f"Kept and removed rows don't add up to the source: {counts}"
        )
    store.publish(duplicates_draft)
    store.publish(fact_draft)
    agg_exprs = [
        "count(*) AS kept_rows",
        "sum(removed_copies) AS removed_rows",
        "sum(removed_amount) AS removed_amount",
    ]
    store.replace(
        REMOVALS,
        store.read(fact_draft).groupBy("company_key").agg(*map(F.expr, agg_exprs)),
    )
    return store.read(fact_draft)


def _count_row_variants(raw_df: DataFrame) -> DataFrame:
    """Count each distinct raw row and flag the first variant in each duplicate group.

    Identical rows are aggregated first, so a window partition holds one row per extract date and
    padding variant rather than every duplicate.
    """
    dedup_keys = [
        trimmed(name) if name in INVENTORY_CODES else name
        for name in raw_df.columns
        if name != "extract_date"
    ]
    window = Window.partitionBy(F.xxhash64(*dedup_keys), *dedup_keys).orderBy(
        "extract_date", *INVENTORY_CODES
    )
    group_size = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    counts_df = raw_df.groupBy(raw_df.columns).count()
    return counts_df.withColumns(
        {"is_first": F.row_number().over(window) == 1, "removed_copies": group_size - 1}
    )


def _build_fact_rows(warehouse: Warehouse, deduped_df: DataFrame) -> DataFrame:
    staged_df = staging.inventory_transactions(
        deduped_df, warehouse["stg_companies"], warehouse.settings, "removed_copies"
    )
    dimensions = [
        warehouse[name] for name in ("dim_item", "dim_warehouse", "dim_cost_component")
    ]
    fact_df = facts.inventory_cost(
        staged_df, *dimensions, warehouse.settings, ("extract_date", "removed_copies")
    )
    return fact_df.withColumn(
        "removed_amount",
        F.expr("coalesce(nullif(removed_copies, 0) * transaction_amount, 0)"),
    )


def _explode_removed_duplicates(variants_df: DataFrame) -> DataFrame:
    """Return one row per removed duplicate, exploding in rebalanced blocks to avoid task skew on huge groups."""
    block_size = max_group_rows(variants_df.sparkSession)
    return (
        variants_df.withColumn("surplus", F.expr("count - int(is_first)"))
        .filter("surplus > 0")
        .withColumn(
            "block_start", F.expr(f"explode(sequence(0L, surplus - 1, {block_size}L))")
        )
        .hint("rebalance")
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(1L, least(surplus - block_start, {block_size})))"
            ),
        )
    )
