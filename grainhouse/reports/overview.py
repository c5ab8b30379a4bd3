"""Reports across all four fact tables.

Facts are unioned rather than joined to each other, so join fan-out cannot inflate their measures.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.functions import date_key, key_date, safe_divide
from grainhouse.models.lineage import LABOUR_FACT, ORDER_FACT, VARIANCE_FACT
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.joins import union_all


def company_month_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise stock spend, labour, orders and production per company and month."""
    warehouse = Warehouse.open(spark, source)

    def agg_monthly(df: DataFrame, date_key_col: str, *agg_exprs: str) -> DataFrame:
        # Drop null dates after aggregating; filtering first would evaluate the date expression twice.
        grouped = df.groupBy(
            "company_key", F.expr(f"int({date_key_col} DIV 100) AS month")
        )
        return grouped.agg(
            F.expr(f"count({date_key_col}) AS dated"), *map(F.expr, agg_exprs)
        ).filter("dated > 0")

    stock_df = warehouse.live_inventory().withColumn(
        "txn_date_key", date_key("txn_timestamp", warehouse.settings)
    )
    labour_df = warehouse.live(LABOUR_FACT)
    orders_df = warehouse.live(ORDER_FACT)
    variance_df = warehouse[VARIANCE_FACT].filter("is_variance_reliable = 1")
    monthly_dfs = [
        agg_monthly(stock_df, "txn_date_key", "sum(transaction_amount) AS stock_spend"),
        agg_monthly(
            labour_df,
            "booked_date_key",
            "sum(work_hours) AS labour_hours",
            "sum(labour_cost) AS labour_cost",
        ),
        agg_monthly(orders_df, "ordered_date_key", "count(*) AS orders_raised"),
        agg_monthly(
            orders_df,
            "completed_date_key",
            "count(*) AS orders_completed",
            "avg(lead_time_days_clean) AS avg_lead_days",
        ),
        agg_monthly(
            variance_df,
            "ordered_date_key",
            "sum(planned_hours) AS planned_hours",
            "sum(actual_hours) AS actual_hours",
        ),
    ]
    unioned_df = union_all(monthly_dfs, fill_missing=True)
    measures = unioned_df.drop("company_key", "month", "dated").columns
    return (
        unioned_df.groupBy(
            "company_key", key_date("(month * 100 + 1)").alias("month_start")
        )
        .agg(*[F.expr(f"max({name}) AS {name}") for name in measures])
        .fillna(0, ["orders_raised", "orders_completed"])
    )


def defect_impact_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compare naive and corrected metrics to quantify the impact of four source data defects.

    The defects are seconds summed as hours, amounts recomputed from corrupt quantities, unbooked
    operations averaged in as -100%, and negative lead times. Soft-deleted rows are included.
    """
    warehouse = Warehouse.open(spark, source)
    unioned_df = union_all(
        [
            warehouse[LABOUR_FACT]
            .filter("source_hours_unit = 'SEC'")
            .select("work_hours_as_sourced", "work_hours"),
            warehouse.inventory("is_quantity_reliable", "amount_if_recomputed"),
            warehouse[VARIANCE_FACT].select("has_actual_booking", "hours_variance_pct"),
            warehouse[ORDER_FACT]
            .filter("is_closed = 1")
            .select("lead_time_days", "lead_time_days_clean"),
        ],
        fill_missing=True,
    )
    naive_avg_expr = "avg(if(has_actual_booking = 0, -100, hours_variance_pct))"
    return unioned_df.agg(
        F.expr("count(work_hours) AS sec_bookings"),
        F.expr("sum(work_hours_as_sourced) AS sec_hours_as_sourced"),
        F.expr("sum(work_hours) AS sec_hours_converted"),
        safe_divide("sum(work_hours_as_sourced)", "sum(work_hours)").alias(
            "sec_overstatement"
        ),
        F.expr("count_if(is_quantity_reliable = 0) AS corrupt_quantity_rows"),
        F.expr("sum(transaction_amount) AS source_amount"),
        F.expr("sum(amount_if_recomputed) AS recomputed_amount"),
        safe_divide("sum(amount_if_recomputed)", "sum(transaction_amount)").alias(
            "recompute_inflation"
        ),
        F.expr("count(has_actual_booking) AS planned_operations"),
        F.expr("count_if(has_actual_booking = 0) AS unbooked_operations"),
        F.expr("avg(hours_variance_pct) AS avg_variance_pct"),
        F.expr(f"{naive_avg_expr} AS naive_avg_variance_pct"),
        F.expr(
            f"abs(avg(hours_variance_pct) - {naive_avg_expr}) AS variance_distortion"
        ),
        F.expr("count(lead_time_days) AS closed_orders"),
        F.expr("count_if(lead_time_days < 0) AS negative_lead_orders"),
        F.expr("min(lead_time_days) AS worst_lead_days"),
        F.expr("avg(lead_time_days) AS avg_lead_days"),
        F.expr("avg(lead_time_days_clean) AS avg_clean_lead_days"),
    )
