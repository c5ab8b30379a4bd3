"""Incremental loads for the item dimension (SCD Type 1) and its cost history (SCD Type 2)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import run_concurrently
from grainhouse.functions import flag, safe_divide
from grainhouse.incremental.merge import (
    split_into_loads,
    merge,
    quarantine,
    replace_by_key,
    read_rows_matching_key,
    winning_rows,
)
from grainhouse.models import dimensions, staging
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.asof import value_as_of
from grainhouse.operators.grouping import max_row_per_key, split_large_groups
from grainhouse.operators.ordered import cut_into_slices, scan_slices
from grainhouse.sources.schemas import ITEM_CHANGES
from grainhouse.sources.scratch import materialise, materialised
from grainhouse.sources.store import TableStore

ITEM_DIMENSION = "marts/dim_item"
COST_HISTORY = "marts/dim_item_cost_history"
COST_STATES = "history/item_cost_states"
QUARANTINE_TABLE = f"quarantine/{ITEM_CHANGES}"

# The change id breaks ties between changes with the same timestamp; the higher id is later.
VERSION_ORDER_COLUMNS = ("last_changed_at", "last_change_id")
_ATTRIBUTES = ("item_description", "item_family", "unit_of_measure", "standard_cost")
_STATE_KEY = ("item_code", "valid_from")
_DEFAULT_SPLIT_DATES = (date(2024, 10, 1),)


def build_item_versions(changes: DataFrame) -> DataFrame:
    """Conform change records to the item dimension schema, dropping those without an item code."""
    staged = staging.items(changes, "change_id", "changed_at").filter(
        "item_code IS NOT NULL"
    )
    renamed = staged.withColumnsRenamed(
        {"change_id": "last_change_id", "changed_at": "last_changed_at"}
    )
    return dimensions.add_item_key(renamed)


def merge_item_changes(
    store: TableStore, changes: DataFrame, master: DataFrame | None = None
) -> None:
    """Upsert changes into the item dimension and quarantine those without an item code.

    Args:
        master: Dimension rows from the item master, used only for items with no change records.
    """
    versions = build_item_versions(changes)
    if master is not None:
        versions = versions.unionByName(master, allowMissingColumns=True)
    run_concurrently(
        store.spark,
        lambda: quarantine(
            store,
            QUARANTINE_TABLE,
            changes.filter("coalesce(trim(item_code), '') = ''"),
        ),
        lambda: merge(
            store,
            ITEM_DIMENSION,
            versions,
            ["item_key", "item_code"],
            VERSION_ORDER_COLUMNS,
        ),
    )


def dim_item_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    split_at: Sequence[date] = _DEFAULT_SPLIT_DATES,
) -> DataFrame:
    """Upsert changes into the item dimension and return it without the unknown member.

    Changes are merged in batches split at the ``split_at`` dates; the first includes the item master.
    Surrogate keys are derived from item codes, so facts never need to be rekeyed.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    if (
        store.exists(ITEM_DIMENSION)
        and "last_change_id" not in store.read(ITEM_DIMENSION).columns
    ):
        deduplicated = max_row_per_key(
            store.read(ITEM_DIMENSION), ["item_key", "item_code"], []
        )
        null_change_cols = [
            "bigint(NULL) AS last_change_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS last_changed_at",
        ]
        store.replace(ITEM_DIMENSION, deduplicated.selectExpr("*", *null_change_cols))
    master = dimensions.item(
        staging.deduplicate_items(warehouse["item_master"], *_ATTRIBUTES),
        warehouse.settings,
    )
    first_batch, *later_batches = split_into_loads(
        warehouse[ITEM_CHANGES], "changed_at", split_at
    )
    merge_item_changes(store, first_batch, master)
    for changes in later_batches:
        merge_item_changes(store, changes)
    return store.read(ITEM_DIMENSION).filter("item_key >= 0")


def build_cost_states(
    changes: DataFrame, item_master: DataFrame | None = None
) -> DataFrame:
    """Return each recorded standard cost with its effective timestamp, which is null for item master rows."""
    states = build_item_versions(changes).selectExpr(
        "item_code",
        "last_changed_at AS valid_from",
        "last_change_id AS change_id",
        "standard_cost",
    )
    if item_master is None:
        return states
    return states.unionByName(
        staging.deduplicate_items(item_master, "standard_cost"),
        allowMissingColumns=True,
    )


def build_cost_versions(states: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping SCD Type 2 versions from the output of :func:`build_cost_states`.

    Expects one state per item and timestamp. A state with an unchanged cost does not start a new
    version. Skewed items with many changes are split across tasks to avoid stragglers.
    """
    regular_states, skewed_states = split_large_groups(
        states.drop("change_id"), "item_code"
    )
    if skewed_states is None:
        return _build_scd2_versions(regular_states)
    return _build_scd2_versions(regular_states).unionByName(
        _build_scd2_versions(
            cut_into_slices(skewed_states, ["item_code"], "valid_from")
        )
    )


def _build_scd2_versions(states: DataFrame) -> DataFrame:
    version_starts = (
        scan_slices(states, ["item_code"], "valid_from", previous=["standard_cost"])
        .filter(
            "standard_cost_previous IS NULL OR NOT (standard_cost <=> standard_cost_previous.value)"
        )
        .withColumn("versions", F.lit(1))
    )
    return scan_slices(
        version_starts,
        ["item_code"],
        "valid_from",
        sums=["versions"],
        following=["valid_from"],
    ).select(
        "item_code",
        F.expr("int(versions_running) AS version_no"),
        "standard_cost",
        "valid_from",
        F.expr("valid_from_next.value AS valid_to"),
        flag("valid_from_next IS NULL").alias("is_current"),
    )


def merge_cost_states(store: TableStore, states: DataFrame) -> None:
    """Upsert cost states and recompute the cost history of the affected items.

    States with an unchanged cost are retained too, since a late-arriving earlier change can make one
    the start of a version. States are written last, so an interrupted load is fully reprocessed on retry.
    """
    with winning_rows(
        store, COST_STATES, states, _STATE_KEY, ["change_id"]
    ) as new_states:
        affected_states = read_rows_matching_key(
            store, COST_STATES, new_states, "item_code"
        ).unionByName(new_states)
        with materialised(
            build_cost_versions(
                max_row_per_key(affected_states, _STATE_KEY, ["change_id"])
            )
        ) as history:
            replace_by_key(store, COST_HISTORY, history, ["item_code"])
        replace_by_key(store, COST_STATES, new_states, _STATE_KEY)


def dim_item_cost_history(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    split_at: Sequence[date] = _DEFAULT_SPLIT_DATES,
) -> DataFrame:
    """Maintain each item's standard cost as a Type 2 slowly changing dimension.

    Changes are merged in batches split at the ``split_at`` dates; the first includes the item master.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    first_batch, *later_batches = split_into_loads(
        warehouse[ITEM_CHANGES], "changed_at", split_at
    )
    merge_cost_states(store, build_cost_states(first_batch, warehouse["item_master"]))
    for changes in later_batches:
        merge_cost_states(store, build_cost_states(changes))
    return store.read(COST_HISTORY)


def inventory_at_historic_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich live inventory rows with the standard cost as of the transaction time and the current cost."""
    warehouse = Warehouse.open(spark, source)
    states = build_cost_states(warehouse[ITEM_CHANGES], warehouse["item_master"])
    versions = materialise(
        build_cost_versions(max_row_per_key(states, _STATE_KEY, ["change_id"]))
    )
    inventory = (
        warehouse.live_inventory()
        .drop("quantity", "is_wip")
        .withColumnRenamed("transaction_amount", "total_amount")
    )
    enriched = value_as_of(
        inventory, versions, "item_code", "txn_timestamp", "standard_cost"
    )
    return enriched.select(
        *inventory.columns,
        "standard_cost_then",
        "standard_cost_now",
        safe_divide("unit_cost", "standard_cost_then").alias("cost_ratio"),
    )
