"""Work order reports on lead time, backlog and labour cost."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainhouse.functions import safe_divide
from grainhouse.models.codes import GENERAL_LEAVE, MANUFACTURING
from grainhouse.models.lineage import LABOUR_FACT, ORDER_FACT
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.calendar import get_date_range, fill_missing_days
from grainhouse.operators.joins import lookup_join, union_all
from grainhouse.sources.scratch import materialise


def lead_time_by_module(spark: SparkSession, source: Source) -> DataFrame:
    """Compute work order lead time statistics per company and service module.

    Orders with a negative lead time are counted but excluded from the statistics. Percentiles are
    exact: lead times are whole days, so they only require an order count per distinct lead time.
    """
    warehouse = Warehouse.open(spark, source)
    modules_df = warehouse["dim_service_module"].select(
        "service_module_key", "service_module_code"
    )
    return (
        warehouse.live(ORDER_FACT)
        .groupBy(
            "company_key", "service_module_key", F.expr("lead_time_days_clean AS days")
        )
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(is_open) AS open"),
            F.expr("sum(is_closed) AS closed"),
            F.expr("count_if(lead_time_days < 0) AS negative"),
        )
        .join(modules_df, "service_module_key")
        .groupBy("company_key", "service_module_code")
        .agg(
            F.expr("sum(orders) AS order_count"),
            F.expr("sum(open) AS open_orders"),
            F.expr("sum(closed) AS closed_orders"),
            F.expr("sum(negative) AS negative_lead_orders"),
            F.expr(
                "sum(days * orders) / sum(orders) FILTER (WHERE days IS NOT NULL) AS avg_lead_days"
            ),
            F.expr("percentile(days, 0.5, orders) AS median_lead_days"),
            F.expr("percentile(days, 0.9, orders) AS p90_lead_days"),
            F.expr("max(days) AS max_lead_days"),
        )
    )


def daily_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count, value and average age of open work orders per company and day.

    Each order emits a +1 event when raised and a -1 event when completed. The backlog is the running
    total of these deltas, which avoids exploding orders into one row per open day. Values are summed
    as decimals so that the two events cancel exactly.
    """
    events = "struct(order_date AS backlog_date, 1 AS change), struct(date(completed_at) AS backlog_date, -1 AS change)"
    daily_deltas_df = materialise(
        Warehouse.open(spark, source)
        .live(ORDER_FACT)
        .filter(
            "ordered_at IS NOT NULL AND (is_open = 1 OR is_lead_time_plausible = 1)"
        )
        .withColumn("order_date", F.expr("date(ordered_at)"))
        .selectExpr(
            "company_key", "order_date", "estimated_value", f"inline(array({events}))"
        )
        .filter("backlog_date IS NOT NULL")
        .groupBy("company_key", "backlog_date")
        .agg(
            F.expr("count_if(change = 1) AS orders_raised"),
            F.expr("count_if(change = -1) AS orders_completed"),
            F.expr(
                "sum(CAST(change * coalesce(estimated_value, 0) AS DECIMAL(38, 12))) AS value_change"
            ),
            F.expr("sum(change * unix_date(order_date)) AS order_day_change"),
        )
    )
    date_range = get_date_range(
        daily_deltas_df.filter("orders_raised > 0"), "backlog_date"
    )
    cumulative_window = Window.partitionBy("company_key").orderBy("backlog_date")
    return (
        fill_missing_days(daily_deltas_df, ["company_key"], "backlog_date", date_range)
        .withColumns(
            {
                "open_orders": F.expr("sum(orders_raised - orders_completed)").over(
                    cumulative_window
                ),
                "value": F.sum("value_change").over(cumulative_window),
                "order_days": F.sum("order_day_change").over(cumulative_window),
            }
        )
        .select(
            "company_key",
            "backlog_date",
            "orders_raised",
            "orders_completed",
            "open_orders",
            F.expr("double(round(round(value, 8), 2)) AS open_value"),
            safe_divide(
                "open_orders * unix_date(backlog_date) - order_days", "open_orders"
            ).alias("avg_age_days"),
        )
    )


def work_order_labour_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the service labour cost of each live work order with its estimated value.

    Bookings and completions are aggregated to one row per order and day, then a window counts the
    bookings after each completion. Window partition size is bounded by the number of calendar days,
    even for heavily duplicated orders.
    """
    warehouse = Warehouse.open(spark, source)
    order_keys = ["company_key", "order_no"]
    # Undated bookings and open orders use sentinel day 0, which counts as neither before nor after any day.
    orders_df = warehouse.live(ORDER_FACT).withColumn(
        "day", F.expr("coalesce(completed_date_key, 0)")
    )
    bookings_df = (
        warehouse.live(LABOUR_FACT)
        .filter(f"service_module_key NOT IN ({MANUFACTURING}, {GENERAL_LEAVE})")
        .selectExpr(
            *order_keys,
            "coalesce(booked_date_key, 0) AS day",
            "work_hours",
            "labour_cost",
        )
    )
    order_window = Window.partitionBy(*order_keys).orderBy(F.desc("day"))
    all_days_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_days_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    total_exprs = {
        name: F.sum(name).over(all_days_window)
        for name in ("bookings", "work_hours", "labour_cost")
    }
    completion_totals_df = (
        union_all(
            [
                bookings_df,
                orders_df.selectExpr(*order_keys, "day", "1 AS is_completion"),
            ],
            fill_missing=True,
        )
        .dropna(subset=order_keys)
        .groupBy(*order_keys, "day")
        .agg(
            F.expr("count(work_hours) AS bookings"),
            F.expr("sum(work_hours) AS work_hours"),
            F.expr("sum(labour_cost) AS labour_cost"),
            F.expr("max(is_completion) AS is_completion"),
        )
        .withColumns(
            {"later_bookings": F.sum("bookings").over(later_days_window), **total_exprs}
        )
        .filter("is_completion = 1")
    )
    return lookup_join(orders_df, completion_totals_df, [*order_keys, "day"]).select(
        *order_keys,
        "completed_at",
        "estimated_value",
        F.expr("coalesce(bookings, 0) AS bookings"),
        F.expr(
            "if(day = 0, 0, coalesce(later_bookings, 0)) AS bookings_after_completion"
        ),
        "work_hours",
        "labour_cost",
        safe_divide("labour_cost", "estimated_value").alias("cost_to_estimate"),
    )
