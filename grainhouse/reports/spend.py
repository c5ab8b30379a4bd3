"""Stock spend reports across the group's companies.

Spend is the source-reported amount summed over live rows. In reports that must reconcile with the
overall total, rows with a missing company or date are kept as separate groups.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainhouse.functions import month_start, safe_divide
from grainhouse.functions.dates import reporting_time, utc_to_reporting_zone
from grainhouse.models.codes import UNKNOWN_CODE
from grainhouse.models.facts import with_dimension_key
from grainhouse.models.lineage import INVENTORY_FACT
from grainhouse.models.staging import with_company_utc_flag
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.sources.literals import literal_frame


def monthly_stock_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each company's monthly stock spend, with the group total and its previous month's spend."""
    warehouse = Warehouse.open(spark, source)
    monthly_df = (
        warehouse.live_inventory()
        .groupBy("company_key", month_start("txn_timestamp").alias("month_start"))
        .agg(
            F.expr("count(*) AS txn_count"), F.expr("sum(transaction_amount) AS spend")
        )
    )
    companies_df = warehouse.companies().selectExpr(
        "company_key", "company_name", "true AS is_listed"
    )
    company_window = Window.partitionBy("company_key").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(company_window) == F.add_months(
        "month_start", -1
    )
    return monthly_df.join(companies_df, "company_key", "left").select(
        "company_key",
        F.expr("if(is_listed, company_name, 'Unknown') AS company_name"),
        "month_start",
        "txn_count",
        "spend",
        F.sum("spend").over(Window.partitionBy("month_start")).alias("group_spend"),
        F.when(is_consecutive_month, F.lag("spend").over(company_window)).alias(
            "previous_spend"
        ),
    )


def fiscal_spend_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up stock spend by fiscal year, fiscal period and item family.

    ``rollup_level`` is the number of active grouping columns, from 3 down to 0 for the grand total.
    It distinguishes subtotal nulls from nulls caused by a missing date or item family. Transactions
    are pre-aggregated by month and item before the item join to avoid shuffling individual rows.
    """
    warehouse = Warehouse.open(spark, source)
    item_families_df = warehouse.items("item_family").withColumn(
        "is_listed", F.lit(True)
    )
    calendar_df = warehouse["dim_date"].select(
        "calendar_date", "fiscal_year", "fiscal_period"
    )
    agg_exprs = [F.expr("sum(txn_count) AS txn_count"), F.expr("sum(spend) AS spend")]
    start = warehouse.settings.calendar_start
    end = warehouse.settings.calendar_end
    day = F.to_date("txn_timestamp")
    clamped_month_start = F.when(
        day.between(start, end), F.greatest(month_start(day), F.lit(start))
    )
    monthly_df = (
        warehouse.live_inventory()
        .groupBy(clamped_month_start.alias("calendar_date"), "item_code")
        .agg(
            F.expr("count(*) AS txn_count"), F.expr("sum(transaction_amount) AS spend")
        )
        .join(item_families_df, "item_code", "left")
        .groupBy(
            "calendar_date",
            F.expr(f"if(is_listed, item_family, '{UNKNOWN_CODE}') AS item_family"),
        )
        .agg(*agg_exprs)
    )
    # A rollup of empty input has no grand total, so always add a zero-count placeholder row.
    placeholder_df = literal_frame(spark, [(None, None, 0, None)], monthly_df.schema)
    return (
        monthly_df.unionByName(placeholder_df)
        .join(calendar_df, "calendar_date", "left")
        .rollup("fiscal_year", "fiscal_period", "item_family")
        .agg(F.expr("3 - bit_count(grouping_id()) AS rollup_level"), *agg_exprs)
        .filter("txn_count > 0 OR rollup_level = 0")
        .select(
            "rollup_level",
            "fiscal_year",
            "fiscal_period",
            "item_family",
            "txn_count",
            "spend",
        )
    )


def warehouse_component_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each company's stock spend by warehouse and cost component.

    Work-in-progress spend is also reported in its own column. Codes missing from the master data
    are grouped under UNKNOWN.
    """
    warehouse = Warehouse.open(spark, source)
    spend_by_code_df = (
        warehouse.live_inventory()
        .groupBy("company_key", "warehouse_code", "cost_component_code")
        .agg(
            F.expr("count(*) AS txn_count"),
            F.expr("sum(transaction_amount) AS spend"),
            F.expr("sum(transaction_amount) FILTER (WHERE is_wip = 1) AS wip_spend"),
        )
    )
    keyed_df = with_dimension_key(
        spend_by_code_df,
        warehouse["dim_warehouse"],
        "warehouse_key",
        ["company_key", "warehouse_code"],
    )
    keyed_df = with_dimension_key(
        keyed_df,
        warehouse["dim_cost_component"],
        "cost_component_key",
        ["cost_component_code"],
    )
    resolved_code_exprs = [
        F.expr(
            f"if({dimension}_key IS NULL, '{UNKNOWN_CODE}', {dimension}_code) AS {dimension}_code"
        )
        for dimension in ("warehouse", "cost_component")
    ]
    return (
        keyed_df.groupBy("company_key", *resolved_code_exprs)
        .agg(
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in ("txn_count", "spend", "wip_spend")
            ]
        )
        .withColumn(
            "company_share",
            safe_divide("spend", "sum(spend) OVER (PARTITION BY company_key)"),
        )
    )


def whole_unit_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total unit cost statistics per company, item and month.

    A stock movement has one row per cost component, and its total unit cost is their sum. Duplicate
    rows for a component are averaged rather than summed.
    """
    movement_keys = [
        "company_key",
        "item_code",
        "warehouse_code",
        "txn_timestamp",
        "line_seq",
    ]
    return (
        Warehouse.open(spark, source)
        .live_inventory()
        .dropna(subset=["item_code", "unit_cost", "txn_timestamp"])
        .groupBy(*movement_keys, "cost_component_code")
        .agg(F.expr("avg(unit_cost) AS component_cost"))
        .groupBy(*movement_keys)
        .agg(
            F.expr("sum(component_cost) AS whole_cost"),
            F.expr("count(*) AS components"),
        )
        .groupBy(
            "company_key",
            "item_code",
            month_start("txn_timestamp").alias("month_start"),
        )
        .agg(
            F.expr("count(*) AS movements"),
            F.expr("count_if(components > 1) AS split_movements"),
            F.expr("avg(whole_cost) AS avg_whole_cost"),
            F.expr("min(whole_cost) AS min_whole_cost"),
            F.expr("max(whole_cost) AS max_whole_cost"),
        )
    )


def spend_against_standard_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual spend with spend at standard cost per company and item.

    Stock returns, corrupt quantities and items without a standard cost are excluded.
    """
    warehouse = Warehouse.open(spark, source)
    standard_costs_df = warehouse.items("standard_cost").filter("standard_cost > 0")
    return (
        warehouse.live_inventory()
        .filter(
            f"transaction_amount IS NOT NULL AND quantity > 0 AND quantity <= {warehouse.settings.max_quantity}"
        )
        .groupBy("company_key", "item_code")
        .agg(
            F.expr("count(*) AS txn_count"),
            F.expr("sum(quantity) AS total_quantity"),
            F.expr("sum(transaction_amount) AS actual_amount"),
        )
        .join(standard_costs_df, "item_code")
        .select(
            "company_key",
            "item_code",
            "standard_cost",
            "txn_count",
            "total_quantity",
            "actual_amount",
        )
        .withColumn("standard_amount", F.expr("total_quantity * standard_cost"))
        .withColumn("cost_ratio", safe_divide("actual_amount", "standard_amount"))
    )


def month_end_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Report late-arriving stock spend, received after month-end close, per company and month.

    The cutoff is the extract dated the first day of the next month, inclusive. This report needs
    the raw data, as the extract date is only available there.
    """
    warehouse = Warehouse.open(spark, source)
    warehouse.require_released(INVENTORY_FACT, from_raw=True)
    return (
        warehouse.live("stg_inventory_cost_txn")
        .filter("txn_timestamp IS NOT NULL")
        .withColumn("month_start", month_start("txn_timestamp"))
        .withColumn("is_late", F.expr("extract_date > add_months(month_start, 1)"))
        .fillna({"total_amount": 0.0})
        .groupBy("company_key", "month_start")
        .agg(
            F.expr("count_if(NOT is_late) AS rows_at_close"),
            F.expr("count_if(is_late) AS late_rows"),
            F.expr("sum(if(is_late, 0, total_amount)) AS spend_at_close"),
            F.expr("sum(if(is_late, total_amount, 0)) AS late_spend"),
            F.expr("sum(total_amount) AS final_spend"),
            F.expr(
                "max(datediff(extract_date, date(txn_timestamp))) AS max_delay_days"
            ),
        )
    )


def timezone_month_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare correct monthly stock spend with the totals from always or never converting from UTC.

    This explains month-end discrepancies with systems that apply either rule. The report needs the
    raw data, which has the unconverted timestamps.
    """
    warehouse = Warehouse.open(spark, source)
    warehouse.require_released(INVENTORY_FACT, from_raw=True)
    settings = warehouse.settings
    month_by_rule = {
        "correct": month_start(reporting_time("txn_timestamp", "stores_utc", settings)),
        "never": month_start("txn_timestamp"),
        "always": month_start(utc_to_reporting_zone("txn_timestamp", settings)),
    }
    return (
        with_company_utc_flag(
            warehouse.live("inventory_cost_txn"), warehouse["stg_companies"]
        )
        .groupBy(
            "company_key", *[month.alias(rule) for rule, month in month_by_rule.items()]
        )
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("coalesce(sum(total_amount), 0) AS amount"),
        )
        .filter("correct IS NOT NULL")
        .unpivot(
            ["company_key", "rows", "amount"],
            list(month_by_rule),
            "rule",
            "month_start",
        )
        .groupBy("company_key", "month_start")
        .agg(
            *[
                F.expr(f"sum(if(rule = '{rule}', {measure}, 0)) AS {measure}_{rule}")
                for measure in ("rows", "amount")
                for rule in month_by_rule
            ]
        )
    )
