"""Volume and freshness monitoring for each company's feeds.

A partial or duplicated extract passes every row-level check and only shows up in row counts. The
facts are reduced to one row per company and day in a single pre-aggregated scan. All later steps
run on that aggregate, whose size is bounded by the company master and the calendar.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from grainhouse.concurrency import map_concurrently
from grainhouse.errors import report_quality_issue
from grainhouse.functions import key_date, safe_divide
from grainhouse.models.lineage import LABOUR_FACT, ORDER_FACT
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.calendar import get_date_range, fill_missing_days
from grainhouse.operators.joins import union_all
from grainhouse.operators.medians import MAD_TO_SIGMA
from grainhouse.settings import DEFAULT_AS_OF
from grainhouse.sources.scratch import materialise
from grainhouse.sources.store import TableStore

DAILY_VOLUME = "monitoring/daily_volume"
FEEDS = ("inventory", "labour", "work_orders")

# Four full weeks, so every weekday has equal weight in the baseline.
WINDOW_DAYS = 28
# In Poisson standard deviations. Thousands of days are scored, so 3 would give too many false positives.
THRESHOLD = 5.0
# A feed may have no data over a weekend.
MAX_AGE_DAYS = 2


def _get_feed_activity(warehouse: Warehouse, feed: str) -> DataFrame:
    """Return the company key and date of each live row in a feed."""
    if feed == "inventory":
        return warehouse.live_inventory().selectExpr(
            "company_key", "date(txn_timestamp) AS txn_date"
        )
    fact, date_key_col = (
        (LABOUR_FACT, "booked_date_key")
        if feed == "labour"
        else (ORDER_FACT, "ordered_date_key")
    )
    return warehouse.live(fact).select(
        "company_key", key_date(date_key_col).alias("txn_date")
    )


def count_per_day(activity_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``company_key`` and ``txn_date``."""
    return activity_df.groupBy("company_key", "txn_date").agg(
        F.expr("count(*) AS row_count")
    )


def daily_series(counts_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Build a daily series for each known company from materialised counts, filling missing days with zero.

    The overall first and last days are excluded because they are only partially observed and would
    always look like a drop.
    """
    valid_df = counts_df.filter("txn_date IS NOT NULL").join(
        companies_df, "company_key", "left_semi"
    )
    date_range = get_date_range(valid_df, "txn_date")
    series_df = fill_missing_days(valid_df, ["company_key"], "txn_date", date_range)
    return (
        series_df
        if date_range is None
        else series_df.filter(~F.col("txn_date").isin(*date_range))
    )


def _build_feed_series(warehouse: Warehouse, feed: str) -> DataFrame:
    return daily_series(
        materialise(count_per_day(_get_feed_activity(warehouse, feed))),
        warehouse.companies(),
    )


def _rolling_window(window: int, trailing: bool) -> WindowSpec:
    if window < 1:
        raise ValueError("The window needs at least one day")
    bounds = (-window, -1) if trailing else (-(window // 2), (window - 1) // 2)
    return Window.partitionBy("company_key").orderBy("txn_date").rowsBetween(*bounds)


def score_days(
    series_df: DataFrame,
    window: int = WINDOW_DAYS,
    threshold: float = THRESHOLD,
    *,
    trailing: bool = False,
) -> DataFrame:
    """Score each day against a centred rolling median, or the median of the preceding days if ``trailing``.

    A count's standard deviation scales with the square root of its mean, so one Poisson residual threshold
    works for companies of any size. Days whose baseline covers under a third of the window are dropped.
    """
    window_spec = _rolling_window(window, trailing)
    baseline_df = series_df.withColumns(
        {
            "expected": F.percentile("row_count", 0.5).over(window_spec),
            "days_seen": F.count("*").over(window_spec),
        }
    )
    return flag_anomalous_days(
        baseline_df.filter(f"days_seen >= {min(window, max(5, window // 3))}").drop(
            "days_seen"
        ),
        threshold,
    )


def flag_anomalous_days(daily_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``poisson_residual``, ``is_anomaly`` and ``direction``, derived from ``row_count`` and ``expected``."""
    is_anomaly = f"abs(poisson_residual) >= {threshold}"
    residual = F.expr("(row_count - expected) / sqrt(greatest(expected, 1))")
    return daily_df.withColumn("poisson_residual", residual).selectExpr(
        "*",
        f"{is_anomaly} AS is_anomaly",
        f"if({is_anomaly}, if(poisson_residual < 0, 'DROP', 'SPIKE'), 'normal') AS direction",
    )


def freshness_status_sql(as_of: date, max_age_days: int = MAX_AGE_DAYS) -> str:
    """Return a SQL expression that derives a feed's freshness status from its ``last_date``."""
    freshness_cutoff = as_of - timedelta(days=max_age_days)
    return f"if(last_date IS NULL, 'NO_DATA', if(last_date < DATE '{freshness_cutoff}', 'STALE', 'FRESH'))"


def _score_inventory_days(
    warehouse: Warehouse, window: int, threshold: float
) -> DataFrame:
    """Score daily inventory volume, adding a robust z-score for comparison with the Poisson residual."""
    scored_df = score_days(
        _build_feed_series(warehouse, "inventory"), window, threshold
    )
    mad = F.expr("percentile(abs(row_count - expected), 0.5)").over(
        _rolling_window(window, trailing=False)
    )
    company_names_df = warehouse.companies().select("company_key", "company_name")
    return (
        scored_df.withColumn("mad", mad)
        .join(company_names_df, "company_key")
        .selectExpr(
            "company_key",
            "company_name",
            "txn_date",
            "row_count",
            "expected",
            "poisson_residual",
            f"(row_count - expected) / if(mad = 0, 1, {MAD_TO_SIGMA}D * mad) AS robust_z",
            "is_anomaly",
            "direction",
        )
    )


def volume_monitor(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    window: int = WINDOW_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Detect drops and spikes in each company's daily inventory row count.

    The window is centred, which suits historical audits. All scored company-days are written to
    ``monitoring/daily_volume``.
    """
    scored_df = _score_inventory_days(Warehouse.open(spark, source), window, threshold)
    return TableStore(spark, output_dir).replace(DAILY_VOLUME, scored_df)


def volume_monitor_trailing(
    spark: SparkSession,
    source: Source,
    *,
    window: int = WINDOW_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score each company-day against preceding days only, as required for live monitoring."""
    series_df = _build_feed_series(Warehouse.open(spark, source), "inventory")
    return score_days(series_df, window, threshold, trailing=True)


def labour_and_order_volume_monitor(
    spark: SparkSession,
    source: Source,
    *,
    window: int = WINDOW_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Monitor the labour and work order feeds for days with missing or duplicated data."""
    warehouse = Warehouse.open(spark, source)

    def monitor_feed(feed: str) -> DataFrame:
        scored_df = score_days(
            _build_feed_series(warehouse, feed), window, threshold
        ).drop("is_anomaly")
        return scored_df.select(F.lit(feed).alias("feed"), "*").withColumnRenamed(
            "txn_date", "activity_date"
        )

    return union_all(map_concurrently(spark, monitor_feed, ["labour", "work_orders"]))


def volume_alerts(
    spark: SparkSession,
    source: Source,
    *,
    window: int = WINDOW_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """List anomalous company-days in date order, distinguishing missing, partial and duplicated extracts."""
    scored_df = _score_inventory_days(Warehouse.open(spark, source), window, threshold)
    return scored_df.filter("is_anomaly").select(
        F.expr(
            "bigint(row_number() OVER (ORDER BY txn_date, company_key)) AS alert_no"
        ),
        *[name for name in scored_df.columns if name != "is_anomaly"],
        F.expr("row_count = 0 AS is_zero_day"),
        safe_divide("row_count", "expected").alias("volume_ratio"),
    )


def volume_incidents(
    spark: SparkSession,
    source: Source,
    *,
    window: int = WINDOW_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Group consecutive anomalous days into incidents, with the number of missing or excess rows in each."""
    scored_df = score_days(
        _build_feed_series(Warehouse.open(spark, source), "inventory"),
        window,
        threshold,
    )
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("company_key", "direction").orderBy("txn_date")
    )
    return (
        scored_df.filter("is_anomaly")
        .withColumn("run", F.date_sub("txn_date", row_number))
        .groupBy("company_key", "direction", "run")
        .agg(
            F.expr("min(txn_date) AS first_date"),
            F.expr("max(txn_date) AS last_date"),
            F.expr("count(*) AS days"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("sum(expected) AS expected_rows"),
            F.expr("count_if(row_count = 0) AS zero_days"),
            F.expr("max(abs(poisson_residual)) AS peak_residual"),
        )
        .selectExpr(
            "company_key",
            "first_date",
            "last_date",
            "direction",
            "days",
            "row_count",
            "expected_rows",
            "row_count - expected_rows AS row_gap",
            "zero_days",
            "peak_residual",
        )
    )


def volume_summary(
    spark: SparkSession,
    source: Source,
    *,
    window: int = WINDOW_DAYS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Summarise the volume monitor's coverage and anomaly counts."""
    scored_df = score_days(
        _build_feed_series(Warehouse.open(spark, source), "inventory"),
        window,
        threshold,
    )
    return scored_df.selectExpr(
        "count(DISTINCT company_key) AS companies",
        "count(DISTINCT txn_date) AS days",
        "count(*) AS company_days",
        "count_if(row_count = 0) AS zero_days",
        "count_if(is_anomaly) AS flagged",
        "count_if(direction = 'DROP') AS drops",
        "count_if(direction = 'SPIKE') AS spikes",
        "count_if(is_anomaly AND row_count = 0) AS flagged_zero_days",
    )


def volume_threshold_sensitivity(
    spark: SparkSession, source: Source, *, window: int = WINDOW_DAYS
) -> DataFrame:
    """Count the company-days flagged by the Poisson residual and the robust z-score at thresholds 3, 4, 5 and 6."""

    def build_counts_sql(threshold: int) -> str:
        poisson, robust = (
            f"abs({name}) >= {threshold}" for name in ("poisson_residual", "robust_z")
        )
        return f"""struct(
            {threshold} AS threshold, count(*) AS company_days, count_if({poisson}) AS poisson_flags,
            count_if({robust}) AS robust_z_flags, count_if({poisson} AND {robust}) AS both_flags)"""

    scored_df = _score_inventory_days(Warehouse.open(spark, source), window, THRESHOLD)
    counts_sql = ", ".join(map(build_counts_sql, (3, 4, 5, 6)))
    return scored_df.selectExpr(f"array({counts_sql}) AS outcomes").select(
        F.inline("outcomes")
    )


def source_freshness(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF.date(),
    max_age_days: int = MAX_AGE_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Report the age of the latest live row for each company and feed.

    A feed more than ``max_age_days`` behind emits a ``DataQualityWarning``. With ``strict``, it raises
    a ``DataQualityError`` instead so that a scheduler can block the build. The result is written to
    ``monitoring/source_freshness``.
    """
    warehouse = Warehouse.open(spark, source)
    latest_dates_df = (
        union_all(
            _get_feed_activity(warehouse, feed).withColumn("feed", F.lit(feed))
            for feed in FEEDS
        )
        .groupBy("company_key", "feed")
        .agg(
            F.expr(
                f"max(txn_date) FILTER (WHERE txn_date <= DATE '{as_of}') AS last_date"
            )
        )
    )
    expected_feeds_df = warehouse.companies().selectExpr(
        "company_key", f"explode(array{FEEDS}) AS feed"
    )
    report_df = expected_feeds_df.join(
        latest_dates_df, ["company_key", "feed"], "left"
    ).selectExpr(
        "*",
        f"datediff(DATE '{as_of}', last_date) AS days_behind",
        f"{freshness_status_sql(as_of, max_age_days)} AS status",
    )
    stored_df = TableStore(spark, output_dir).replace(
        "monitoring/source_freshness", report_df
    )
    if stale_count := stored_df.filter("status = 'STALE'").count():
        report_quality_issue(
            f"{stale_count} feeds are more than {max_age_days} days behind {as_of}.",
            strict,
        )
    return stored_df
