"""Incremental loading of the inventory fact table, and key backfills for late-arriving items."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import run_concurrently
from grainhouse.errors import DataQualityError
from grainhouse.functions import flag
from grainhouse.incremental.items import (
    ITEM_DIMENSION,
    VERSION_ORDER_COLUMNS,
    build_item_versions,
)
from grainhouse.incremental.merge import get_partition_names
from grainhouse.models.building import MartBuild
from grainhouse.models.facts import with_dimension_key
from grainhouse.models.lineage import INVENTORY_FACT
from grainhouse.models.loads import (
    INITIAL_LOAD_NO,
    LOAD_LOG,
    LOAD_LOG_SCHEMA,
    RESOLVED_PARTITION,
    STORED_FACT,
)
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.grouping import max_row_per_key
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import INVENTORY, ITEM_CHANGES
from grainhouse.sources.store import Snapshot, TableStore

# Sources only correct recent extracts, so just this many of the latest loaded ones are recounted.
_RECOUNTED_EXTRACTS = 7


class InventoryLoader:
    """Append-only loader that adds each inventory extract to the fact table exactly once.

    Each load writes its own partition, so data from a full build or earlier load is never rewritten and
    its extracts can be archived. A load is logged first, and is committed once its partition is published.

    Args:
        audit: Recount all source extracts to detect changes, not just the most recent ones.
    """

    def __init__(
        self, warehouse: Warehouse, store: TableStore, audit: bool = False
    ) -> None:
        self._warehouse, self._store = warehouse, store
        finalised_dates = (
            []
            if audit
            else sorted(_row_counts_by_extract(self._log()).keys() - {None})[
                :-_RECOUNTED_EXTRACTS
            ]
        )
        extracts_to_count = warehouse[INVENTORY].filter(
            _exclude_dates_sql(finalised_dates)
        )
        self._delivered: dict[date, int] = dict(
            extracts_to_count.groupBy("extract_date").count().collect()
        )
        if None in self._delivered:
            raise DataQualityError(
                "Rows without an extract_date cannot be loaded incrementally."
            )

    def load(self, through: date = date.max, at_least: int = 1) -> int | None:
        """Load new extracts through a date. Return the load number (>= ``at_least``), or None if nothing is new."""
        log = self._log()
        loaded_counts = _row_counts_by_extract(log)
        if changed_dates := sorted(
            str(day)
            for day, count in loaded_counts.items()
            if self._delivered.get(day, count) != count
        ):
            raise DataQualityError(
                f"Extracts have changed since they were loaded: {', '.join(changed_dates)}"
            )
        pending_counts = {
            day: count
            for day, count in self._delivered.items()
            if day not in loaded_counts and day <= through
        }
        if not pending_counts:
            return None
        if (stored_count := self._stored_rows()) != sum(loaded_counts.values()):
            raise DataQualityError(
                f"{INVENTORY_FACT} has {stored_count} rows but {LOAD_LOG} accounts for {sum(loaded_counts.values())}, "
                "so a load could double rows. Build the fact again first."
            )
        load_no = max(
            at_least, 1 + max((entry.load_no for entry in log), default=INITIAL_LOAD_NO)
        )
        for draft in self._write(load_no, pending_counts):
            self._store.publish(draft, replacing=())
        return load_no

    def reconcile(self) -> None:
        """Raise if the fact table's row count differs from that of the extracts, including archived ones."""
        stored_count = self._stored_rows()
        expected_count = sum(
            (_row_counts_by_extract(self._log()) | self._delivered).values()
        )
        if stored_count != expected_count:
            raise DataQualityError(
                f"{INVENTORY_FACT} has {stored_count} rows but its extracts have {expected_count}."
            )

    def _stored_rows(self) -> int:
        return (
            self._store.read(STORED_FACT).count()
            if self._store.exists(STORED_FACT)
            else 0
        )

    def _log(self) -> list[Row]:
        """Return the load log entries for full builds and committed loads."""
        entries = (
            self._store.read(LOAD_LOG).collect() if self._store.exists(LOAD_LOG) else []
        )
        partitions = set(self._store.parts(STORED_FACT))
        return [
            entry
            for entry in entries
            if entry.load_no == INITIAL_LOAD_NO
            or _load_partition_name(entry.load_no) in partitions
        ]

    def _write(
        self, load_no: int, pending_counts: dict[date, int]
    ) -> tuple[Snapshot, Snapshot]:
        """Write draft snapshots of a load's log entries and fact rows, and reconcile their row counts."""
        store = self._store
        min_date = min(pending_counts)
        max_date = max(pending_counts)
        skipped_dates = [
            day
            for day in self._delivered
            if min_date < day < max_date and day not in pending_counts
        ]
        extract_date = F.col("extract_date")
        new_rows = self._warehouse[INVENTORY].filter(
            extract_date.between(min_date, max_date) & ~extract_date.isin(skipped_dates)
        )
        fact_rows = self._warehouse.with_tables({INVENTORY: new_rows}).derive(
            INVENTORY_FACT
        )
        log_entries = literal_frame(
            store.spark,
            [(load_no, *entry) for entry in pending_counts.items()],
            LOAD_LOG_SCHEMA,
        )
        fact_draft, log_draft = run_concurrently(
            store.spark,
            lambda: store.draft(
                STORED_FACT,
                fact_rows.withColumn("load_no", F.lit(load_no)),
                _load_partition_name(load_no),
            ),
            lambda: store.draft(LOAD_LOG, log_entries, _load_partition_name(load_no)),
        )
        written_count = store.read(fact_draft).count()
        expected_count = sum(pending_counts.values())
        if written_count != expected_count:
            raise DataQualityError(
                f"Load {load_no} has {written_count} rows but its extracts have {expected_count}."
            )
        return log_draft, fact_draft


def _load_partition_name(load_no: int) -> str:
    return f"load-{load_no}"


def _row_counts_by_extract(log: Iterable[Row]) -> dict[date, int]:
    row_counts = Counter()
    for entry in log:
        row_counts[entry.extract_date] += entry.row_count
    return dict(row_counts)


def _exclude_dates_sql(dates: Sequence[date]) -> str:
    """Build a predicate excluding ``dates`` (sorted ascending). It uses ranges so that scans can skip files."""
    date_ranges = [
        [day for _, day in group]
        for _, group in groupby(
            enumerate(dates), lambda pair: pair[1].toordinal() - pair[0]
        )
    ]
    predicates = [
        f"(extract_date < DATE '{date_range[0]}' OR extract_date > DATE '{date_range[-1]}')"
        for date_range in date_ranges
    ]
    return f"extract_date IS NULL OR {' AND '.join(predicates) or 'true'}"


def inventory_incremental_load(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    cut_offs: Sequence[date] = (date(2024, 11, 30), date(2024, 12, 31)),
    audit: bool = False,
) -> DataFrame:
    """Load the inventory fact table incrementally, producing the same result as a full rebuild.

    Runs one load through each date in ``cut_offs`` and a final load for the remainder. The final load is
    rerun as a no-op, then row counts are reconciled with the source. Rows are selected by extract date,
    so late-arriving rows are never missed. ``meta/inventory_loads`` records each load's dates and row counts.
    Rows from a full build are retained as load 0. With ``audit``, every loaded extract is recounted.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    loader = InventoryLoader(warehouse, store, audit)
    for load_no, through in enumerate([*cut_offs, date.max], start=1):
        loader.load(through, at_least=load_no)
    loader.load()
    if not store.exists(STORED_FACT):
        return store.replace(
            STORED_FACT,
            warehouse.derive(INVENTORY_FACT)
            .withColumn("load_no", F.lit(INITIAL_LOAD_NO))
            .limit(0),
        )
    loader.reconcile()
    fact = store.read(STORED_FACT)
    return (
        fact.fillna({"load_no": INITIAL_LOAD_NO})
        if "load_no" in fact.columns
        else fact.withColumn("load_no", F.lit(INITIAL_LOAD_NO))
    )


def add_new_items(store: TableStore, changes: DataFrame) -> None:
    """Append the latest version of each changed item that is missing from the item dimension."""
    dimension = store.read(ITEM_DIMENSION)
    latest = max_row_per_key(
        build_item_versions(changes), ["item_code"], VERSION_ORDER_COLUMNS
    )
    new_items = latest.join(dimension.filter("item_key >= 0"), "item_code", "left_anti")
    store.append(ITEM_DIMENSION, new_items.select(*dimension.columns))


def _read_unresolved_candidates(store: TableStore) -> DataFrame:
    return store.read_parts(
        STORED_FACT, set(store.parts(STORED_FACT)) - {RESOLVED_PARTITION}
    )


def backfill_unresolved_item_keys(store: TableStore) -> None:
    """Backfill ``item_key`` on unresolved fact rows whose item now exists in the dimension.

    Only partitions containing such rows are rewritten. This is a no-op if there is nothing to backfill.
    """
    dimension = store.read(ITEM_DIMENSION).selectExpr(
        "item_code AS source_item_code", "item_key AS found_key"
    )

    def lookup_item_key(df: DataFrame) -> DataFrame:
        return with_dimension_key(df, dimension, "found_key", ["source_item_code"])

    unresolved = _read_unresolved_candidates(store).filter("is_item_unresolved = 1")
    affected_partitions = get_partition_names(
        lookup_item_key(unresolved).filter("found_key IS NOT NULL")
    )
    if not affected_partitions:
        return
    fact_rows = store.read_parts(STORED_FACT, affected_partitions)
    backfilled = (
        lookup_item_key(fact_rows.filter("is_item_unresolved = 1"))
        .withColumn("item_key", F.expr("coalesce(found_key, item_key)"))
        .withColumn("is_item_unresolved", flag("item_key < 0"))
    )
    rewritten = fact_rows.filter("is_item_unresolved = 0").unionByName(
        backfilled.drop("found_key")
    )
    store.publish(store.draft(STORED_FACT, rewritten), replacing=affected_partitions)


def late_item_repair(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Rekey fact rows from the unknown member to their late-arriving items.

    The fact table and item dimension are built first if they don't exist, with unresolved rows in a
    separate partition so that the backfill rewrites nothing else. Returns one row per item code
    missing from the item master, with when it was listed and how many rows are still unresolved.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    changes = warehouse[ITEM_CHANGES]

    def prepare_dimension() -> None:
        if not store.exists(ITEM_DIMENSION):
            store.replace(ITEM_DIMENSION, warehouse["dim_item"])
        add_new_items(store, changes)

    def prepare_fact() -> None:
        if not store.exists(STORED_FACT):
            MartBuild(warehouse, store, [INVENTORY_FACT]).publish()

    run_concurrently(spark, prepare_dimension, prepare_fact)
    backfill_unresolved_item_keys(store)

    master_codes = warehouse["stg_items"].selectExpr("item_code AS source_item_code")
    listings = (
        build_item_versions(changes)
        .groupBy(F.expr("item_code AS source_item_code"))
        .agg(F.expr("min(last_changed_at) AS listed_at"))
    )
    return (
        _read_unresolved_candidates(store)
        .groupBy("source_item_code")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(transaction_amount) AS amount"),
            F.expr("sum(is_item_unresolved) AS unresolved_rows"),
        )
        .join(master_codes, "source_item_code", "left_anti")
        .join(listings, "source_item_code", "left")
        .select(
            "source_item_code", "row_count", "amount", "listed_at", "unresolved_rows"
        )
    )
