"""Backfill the full history of acquired companies into existing marts."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import map_concurrently
from grainhouse.errors import DataQualityError
from grainhouse.incremental.merge import get_partition_names
from grainhouse.models.dimensions import exclude_unknown_company
from grainhouse.models.lineage import (
    INVENTORY_FACT,
    LABOUR_FACT,
    MODELS,
    ORDER_FACT,
    VARIANCE_FACT,
)
from grainhouse.models.loads import LOAD_LOG, initial_load_log_entries
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.joins import union_all
from grainhouse.plans.build import warehouse_build
from grainhouse.sources.schemas import INVENTORY, SOURCE_TABLES
from grainhouse.sources.store import PARTITION_COLUMN, Snapshot, TableStore

# Marts with a company key, mapped to the expression summed as their control total.
CONTROL_TOTALS = {
    "dim_company": "NULL",
    "dim_warehouse": "NULL",
    INVENTORY_FACT: "transaction_amount",
    LABOUR_FACT: "work_hours",
    ORDER_FACT: "lead_time_days_clean",
    VARIANCE_FACT: "actual_hours",
}


def company_onboarding(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    companies: Sequence[int] = (),
) -> DataFrame:
    """Add acquired companies to a stored warehouse and compare row counts per company before and after.

    If the output directory has no marts yet, they are first built without those companies, which are
    then onboarded twice to demonstrate idempotency. Rows onboarded by an earlier run are excluded
    from the *before* counts.

    Args:
        companies: Company codes to onboard. Defaults to companies outside the reporting time zone.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    other_timezone_companies = warehouse["stg_companies"].filter(
        F.col("local_timezone") != warehouse.settings.reporting_zone
    )
    companies = companies or [
        row.company_key for row in other_timezone_companies.collect()
    ]
    if is_initial_build := not Warehouse(spark, store.root).is_complete():
        warehouse_build(
            spark,
            _filter_extracts_by_company(warehouse, companies, others=True),
            store.root,
            check=False,
        )
    rows_before = _stored_rows(store).filter(
        ~F.col(PARTITION_COLUMN).isin(_company_partition_names(companies))
    )
    for _ in range(2 if is_initial_build else 1):
        onboard_companies(warehouse, store, companies)
    return (
        rows_before.selectExpr("*", "false AS is_after")
        .union(_stored_rows(store).selectExpr("*", "true"))
        .groupBy("model", "company_key")
        .agg(
            F.expr("count_if(NOT is_after) AS rows_before"),
            F.expr("count_if(is_after) AS rows_after"),
            F.expr("sum(total) FILTER (WHERE is_after) AS control_total"),
        )
    )


def onboard_companies(
    source: Warehouse, store: TableStore, companies: Collection[int]
) -> None:
    """Write each company to its own partition in every company-keyed mart, replacing its existing rows.

    Uses the settings the marts were built with. Nothing is published until every mart is written
    and reconciled with staging. Other partitions are rewritten only if a build wrote rows for these
    companies to them.
    """
    store.require([f"marts/{mart}" for mart in CONTROL_TOTALS], needed_by="Onboarding")
    acquired = _filter_extracts_by_company(
        Warehouse.open(
            store.spark, source, Warehouse(store.spark, store.root).settings
        ),
        companies,
    )
    company_partitions = _company_partition_names(companies)
    dimension_rows = {
        "dim_company": exclude_unknown_company(
            acquired["dim_company"], acquired.settings
        ),
        "dim_warehouse": acquired["dim_warehouse"].filter("warehouse_key >= 0"),
    }

    def write_draft(mart: str) -> tuple[Snapshot, set[str]]:
        table = f"marts/{mart}"
        is_acquired = _null_safe_isin("company_key", companies)
        df = dimension_rows.get(mart, acquired[mart]).withColumn(
            PARTITION_COLUMN, F.expr("concat('company-', company_key)")
        )
        if shared_partitions := get_partition_names(
            store.read_parts(
                table, set(store.parts(table)) - company_partitions
            ).filter(is_acquired)
        ):
            df = union_all(
                [store.read_parts(table, shared_partitions).filter(~is_acquired), df],
                fill_missing=True,
            )
        draft = store.draft(
            table, union_all([store.read(table).limit(0), df], fill_missing=True)
        )
        _reconcile(
            mart,
            store.read(draft).filter(is_acquired),
            acquired[MODELS[mart].inputs[0]],
        )
        return draft, company_partitions.union(shared_partitions)

    drafts = map_concurrently(store.spark, write_draft, CONTROL_TOTALS)
    log_entries = initial_load_log_entries(
        acquired[INVENTORY],
        F.expr(f"concat('company-', company_code) AS {PARTITION_COLUMN}"),
    )
    for draft, replaced_partitions in [
        *drafts,
        (store.draft(LOAD_LOG, log_entries), company_partitions),
    ]:
        store.publish(draft, replacing=replaced_partitions)


def _company_partition_names(companies: Collection[int]) -> set[str]:
    return {f"company-{company}" for company in companies}


def _stored_rows(store: TableStore) -> DataFrame:
    marts = {
        mart: store.read(f"marts/{mart}", with_part=True) for mart in CONTROL_TOTALS
    }
    return union_all(
        df.selectExpr(
            f"'{mart}' AS model",
            "company_key",
            f"double({CONTROL_TOTALS[mart]}) AS total",
            PARTITION_COLUMN,
        )
        for mart, df in marts.items()
    )


def _null_safe_isin(column: str, companies: Collection[int]) -> Column:
    return F.col(column).isNotNull() & F.col(column).isin(list(companies))


def _filter_extracts_by_company(
    warehouse: Warehouse, companies: Collection[int], others: bool = False
) -> Warehouse:
    """Return a warehouse with shared master data and the raw rows of ``companies`` (or the rest, if ``others``)."""
    tables = {name: warehouse[name] for name in SOURCE_TABLES}
    for name, df in tables.items():
        for column in {"company_code", "co"}.intersection(df.columns):
            tables[name] = df.filter(
                ~_null_safe_isin(column, companies)
                if others
                else _null_safe_isin(column, companies)
            )
    return Warehouse(warehouse.spark, settings=warehouse.settings, tables=tables)


def _reconcile(mart: str, written: DataFrame, staged: DataFrame) -> None:
    signed_rows = written.selectExpr("company_key", "1 AS sign").union(
        staged.selectExpr("company_key", "-1")
    )
    if (
        mismatches := signed_rows.groupBy("company_key")
        .agg(F.expr("sum(sign) AS gap"))
        .filter("gap <> 0")
        .collect()
    ):
        details = ", ".join(
            f"{row.gap:+} for company {row.company_key}" for row in mismatches
        )
        raise DataQualityError(
            f"The rows of {mart} differ from those staged: {details}."
        )
