"""Nightly incremental loads into a built warehouse, with a metrics snapshot for each run."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import run_concurrently
from grainhouse.errors import DataQualityError, report_quality_issue
from grainhouse.functions import key_date
from grainhouse.incremental.inventory import InventoryLoader
from grainhouse.models.lineage import INVENTORY_FACT
from grainhouse.models.loads import STORED_FACT
from grainhouse.models.warehouse import Warehouse
from grainhouse.monitoring.volume import (
    WINDOW_DAYS,
    freshness_status_sql,
    flag_anomalous_days,
)
from grainhouse.operators.joins import union_all
from grainhouse.plans.build import warehouse_build
from grainhouse.quality.catalogue import standard_checks
from grainhouse.quality.checks import run_checks
from grainhouse.quality.suites import report_errors
from grainhouse.sources.extracts import read_extract, validate_schema
from grainhouse.sources.landing import land_extracts
from grainhouse.sources.schemas import INVENTORY
from grainhouse.sources.store import PARTITION_COLUMN, TableStore

RAW_INVENTORY = f"raw/{INVENTORY}"
NIGHTLY_CHECKS = "quality/nightly_check_results"
NIGHTLY_METRICS = "monitoring/nightly_figures"

_DEFAULT_NIGHTS = (date(2025, 1, 30), date(2025, 1, 31), date(2025, 2, 1))


def nightly_refresh(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    nights: Sequence[date] = _DEFAULT_NIGHTS,
) -> DataFrame:
    """Land, load, check and monitor the inventory extracts for the given nights, and return their metrics.

    Each night processes its own extract; the last night also includes any later extracts. If the
    output directory has no complete warehouse, one is first built from the data before those nights.
    """
    if not nights:
        raise ValueError("Name at least one night.")
    store, nights = TableStore(spark, output_dir), sorted(set(nights))
    if not Warehouse(spark, store.root).is_complete():
        land_extracts(str(source), store, through=nights[0] - timedelta(days=1))
        warehouse_build(spark, store.root, store.root, check=False)
    inventory_df = read_extract(spark, str(source), INVENTORY)
    extract_date = F.col("extract_date")
    return union_all(
        run_night(
            store,
            night,
            inventory_df.filter(
                extract_date >= night if night == nights[-1] else extract_date == night
            ),
        )
        for night in nights
    )


def run_night(store: TableStore, night: date, extract_df: DataFrame) -> DataFrame:
    """Load one night's inventory extract into a stored warehouse and return that night's metrics.

    Each step overwrites only its own partition, so an interrupted run is safe to retry. Metrics are
    published last, and a night that already has them is not reprocessed. Checks with ERROR status,
    stale feeds and volume alerts emit a ``DataQualityWarning`` without failing the run.
    """
    partition = f"night-{night}"
    if partition not in store.parts(NIGHTLY_METRICS):
        store.require([RAW_INVENTORY, STORED_FACT], needed_by=f"The night of {night}")
        _land_and_load(store, partition, extract_df)
        warehouse = Warehouse(store.spark, store.root)
        results_df = run_checks(
            warehouse, standard_checks("inventory_fact_checks")
        ).withColumn("night", F.lit(night))
        _, stored_results, metrics_draft = run_concurrently(
            store.spark,
            lambda: _reconcile_row_counts(warehouse),
            lambda: store.put_part(NIGHTLY_CHECKS, partition, results_df),
            lambda: store.draft(
                NIGHTLY_METRICS,
                _compute_nightly_metrics(warehouse, night, extract_df),
                partition,
            ),
        )
        report_errors(store.read(stored_results).collect(), strict=False)
        _report_alerts(night, store.read(metrics_draft))
        store.publish(metrics_draft, replacing=())
    return store.read_parts(NIGHTLY_METRICS, [partition]).drop(PARTITION_COLUMN)


def _land_and_load(store: TableStore, partition: str, extract_df: DataFrame) -> None:
    """Land and load an extract. Only new extract dates are landed, and only if the load succeeds."""
    validate_schema(INVENTORY, extract_df.schema)
    existing_df = store.read_parts(
        RAW_INVENTORY, set(store.parts(RAW_INVENTORY)) - {partition}
    ).drop(PARTITION_COLUMN)
    extract_date = F.col("extract_date")
    is_landed = extract_date.isin(
        _extract_dates(
            existing_df.filter(extract_date.isin(_extract_dates(extract_df)))
        )
    ).eqNullSafe(True)
    new_rows_df = union_all(
        [existing_df.limit(0), extract_df.filter(~is_landed)], fill_missing=True
    )
    raw_draft = store.draft(RAW_INVENTORY, new_rows_df, partition)
    batch_df = union_all(
        [store.read(raw_draft), extract_df.filter(is_landed)], fill_missing=True
    )
    warehouse = Warehouse(store.spark, store.root)
    batch_warehouse = warehouse.with_tables(
        {INVENTORY: batch_df.select(warehouse[INVENTORY].columns)}
    )
    InventoryLoader(batch_warehouse, store, audit=True).load()
    store.publish(raw_draft, replacing=())


def _extract_dates(df: DataFrame) -> list[date]:
    return [row.extract_date for row in df.select("extract_date").distinct().collect()]


def _reconcile_row_counts(warehouse: Warehouse) -> None:
    fact_count, raw_count = warehouse.row_counts([INVENTORY_FACT, INVENTORY]).values()
    if fact_count != raw_count:
        raise DataQualityError(
            f"{INVENTORY_FACT} has {fact_count} rows but {raw_count} have landed."
        )


def _compute_nightly_metrics(
    warehouse: Warehouse, night: date, extract_df: DataFrame
) -> DataFrame:
    """Compute each company's row counts, volume, spend and freshness at the end of the day before ``night``."""
    day = night - timedelta(days=1)
    live_date = F.when(F.col("is_deleted") == 0, key_date("txn_date_key")).alias(
        "live_date"
    )
    daily_groups = warehouse[INVENTORY_FACT].groupBy("company_key", live_date)
    combined_df = union_all(
        [
            daily_groups.agg(
                F.expr("count(*) AS stored"), F.expr("sum(transaction_amount) AS spend")
            ),
            extract_df.selectExpr("company_code AS company_key", "true AS is_new"),
            warehouse.companies().select("company_key"),
        ],
        fill_missing=True,
    )
    in_window = f"datediff(DATE '{day}', live_date) BETWEEN 1 AND {WINDOW_DAYS}"
    totals_df = combined_df.groupBy("company_key").agg(
        F.expr("count(is_new) AS rows_loaded"),
        F.expr("sum(stored) AS fact_rows"),
        F.expr(f"sum(stored) FILTER (WHERE live_date = DATE '{day}') AS row_count"),
        F.expr(
            f"sort_array(collect_list(stored) FILTER (WHERE {in_window}), false) AS busiest_first"
        ),
        F.expr(
            f"sum(spend) FILTER (WHERE trunc(live_date, 'month') = DATE '{day.replace(day=1)}') AS month_spend"
        ),
        F.expr(
            f"max(live_date) FILTER (WHERE live_date <= DATE '{night}') AS last_date"
        ),
    )
    # Days with no rows are missing from the end of the descending list, so count them as zero in the median.
    median_terms = [
        F.coalesce(F.get("busiest_first", i), F.lit(0))
        for i in ((WINDOW_DAYS - 1) // 2, WINDOW_DAYS // 2)
    ]
    baseline_df = totals_df.fillna(
        0, ["fact_rows", "row_count", "month_spend"]
    ).withColumn("expected", sum(median_terms) / 2)
    return flag_anomalous_days(baseline_df).selectExpr(
        f"DATE '{night}' AS night",
        "company_key",
        "rows_loaded",
        "fact_rows",
        "row_count AS day_rows",
        "expected",
        "direction",
        "month_spend",
        f"{freshness_status_sql(night)} AS freshness",
    )


def _report_alerts(night: date, metrics_df: DataFrame) -> None:
    stale_count, alert_count = metrics_df.selectExpr(
        "count_if(freshness = 'STALE')", "count_if(direction <> 'normal')"
    ).first()
    if stale_count or alert_count:
        report_quality_issue(
            f"In the night of {night}, {stale_count} feeds were stale and {alert_count} had a volume alert.",
            False,
        )
