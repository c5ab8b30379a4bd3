"""Labour reports on booked hours, utilisation, variance against plan and capacity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.functions import key_date, month_start, rounded, safe_divide, trimmed
from grainhouse.models import codes
from grainhouse.models.facts import OPERATION_GRAIN, aggregate_operation_actuals
from grainhouse.models.lineage import LABOUR_FACT, VARIANCE_FACT
from grainhouse.models.staging import ROW_FILTERS
from grainhouse.models.warehouse import Source, Warehouse


def hours_by_company(bookings: DataFrame) -> DataFrame:
    """Sum hours per company with and without unit conversion, excluding soft-deleted bookings."""
    return (
        bookings.filter("is_deleted = 0")
        .groupBy("company_key")
        .agg(
            F.expr("sum(work_hours) AS correct_hours"),
            F.expr("sum(work_hours_as_sourced) AS naive_hours"),
            F.expr("sum(was_unit_converted) AS rows_in_seconds"),
        )
        .withColumn("overstatement", safe_divide("naive_hours", "correct_hours"))
    )


def unit_overstatement_by_company(spark: SparkSession, source: Source) -> DataFrame:
    """Return the factor by which each company's labour hours are overstated if seconds are treated as hours."""
    warehouse = Warehouse.open(spark, source)
    companies_df = warehouse.companies().select("company_key", "company_name")
    return companies_df.join(hours_by_company(warehouse[LABOUR_FACT]), "company_key")


def bookings_by_source_system(spark: SparkSession, source: Source) -> DataFrame:
    """Rank companies by booking count in the labour fact, including each company's source system."""
    warehouse = Warehouse.open(spark, source)
    booking_counts_df = (
        warehouse[LABOUR_FACT]
        .groupBy("company_key")
        .agg(F.expr("count(*) AS bookings"))
    )
    # The unpartitioned window is safe: it has only one row per company in the master data.
    return (
        warehouse.companies()
        .select("company_key", "company_name", "source_system", "stores_utc")
        .join(booking_counts_df, "company_key")
        .withColumn("booking_rank", F.expr("rank() OVER (ORDER BY bookings DESC)"))
    )


def labour_utilisation(spark: SparkSession, source: Source) -> DataFrame:
    """Report hours by service module, labour cost and utilisation per company and month."""
    warehouse = Warehouse.open(spark, source)
    module_keys_by_column = {
        "field_service_hours": codes.FIELD_SERVICE,
        "depot_repair_hours": codes.DEPOT_REPAIR,
        "manufacturing_hours": codes.MANUFACTURING,
        "leave_hours": codes.GENERAL_LEAVE,
        "unknown_hours": warehouse.settings.unknown_key,
    }
    return (
        warehouse.live(LABOUR_FACT)
        .groupBy(
            "company_key", month_start(key_date("booked_date_key")).alias("month_start")
        )
        .agg(
            F.expr("count(DISTINCT employee_code) AS employees"),
            *[
                F.expr(
                    f"sum(if(service_module_key = {module_key}, work_hours, 0)) AS {column}"
                )
                for column, module_key in module_keys_by_column.items()
            ],
            F.expr("sum(work_hours) AS total_hours"),
            safe_divide(
                "100 * sum(is_productive * work_hours)", "sum(work_hours)"
            ).alias("utilisation_pct"),
            F.expr("sum(labour_cost) AS labour_cost"),
        )
    )


def work_centre_weekly_load(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each work centre's weekly manufacturing hours with its capacity and cost them at its rate."""
    warehouse = Warehouse.open(spark, source)
    centre_keys = ["company_key", "work_centre_code"]
    centres_df = (
        warehouse["stg_work_centres"]
        .groupBy(*centre_keys)
        .agg(
            F.expr("max(capacity_hours_per_week) AS capacity_hours"),
            F.expr("max(labour_rate) AS rate"),
        )
    )
    return (
        warehouse.live(LABOUR_FACT)
        .filter(f"service_module_key = {codes.MANUFACTURING}")
        .dropna(subset=["work_centre_code", "booked_at"])
        .groupBy(
            *centre_keys,
            F.expr("date_sub(date(booked_at), weekday(booked_at)) AS week_start"),
        )
        .agg(F.expr("count(*) AS bookings"), F.expr("sum(work_hours) AS booked_hours"))
        .join(centres_df, centre_keys, "left")
        .withColumn("load_pct", safe_divide("100 * booked_hours", "capacity_hours"))
        .withColumn("cost_at_centre_rate", F.expr("booked_hours * rate"))
        .drop("rate")
    )


def production_order_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate planned and actual hours by production order.

    The variance percentage only covers operations with bookings, so a half-finished order
    doesn't appear to be 50% under plan.
    """
    variance_pct_expr = (
        "try_divide(100 * (actual_hours - booked_planned_hours), booked_planned_hours)"
    )
    return (
        Warehouse.open(spark, source)[VARIANCE_FACT]
        .groupBy("company_key", "production_order")
        .agg(
            F.expr("count(*) AS operations"),
            F.expr("sum(has_actual_booking) AS booked_operations"),
            F.expr("sum(planned_hours) AS planned_hours"),
            F.expr(
                "sum(planned_hours) FILTER (WHERE has_actual_booking = 1) AS booked_planned_hours"
            ),
            F.expr("sum(actual_hours) AS actual_hours"),
            F.expr("sum(planned_amount) AS planned_amount"),
            F.expr("sum(actual_amount) AS actual_amount"),
        )
        .withColumn("hours_variance_pct", rounded(variance_pct_expr, 4))
    )


def unplanned_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the manufacturing hours excluded from the variance fact, with a reason code.

    Hours are excluded if the join key is incomplete or the operation is out of scope or unplanned.
    """
    warehouse = Warehouse.open(spark, source)
    planned_operations_df = (
        warehouse["production_operations"]
        .groupBy(
            F.expr("company_code AS company_key"),
            trimmed("production_order").alias("production_order"),
            "operation_seq",
        )
        .agg(
            F.expr(
                f"bool_or(({ROW_FILTERS['production_operations']}) IS TRUE) AS in_scope"
            )
        )
    )
    has_null_key = " OR ".join(f"{column} IS NULL" for column in OPERATION_GRAIN)
    return (
        aggregate_operation_actuals(warehouse[LABOUR_FACT])
        .join(planned_operations_df, list(OPERATION_GRAIN), "left")
        .filter("in_scope IS NOT TRUE")
        .selectExpr(
            "company_key",
            "production_order AS order_no",
            "operation_seq",
            f"""CASE WHEN {has_null_key} THEN 'INCOMPLETE_KEY' WHEN NOT in_scope THEN 'OUT_OF_SCOPE'
                     ELSE 'NOT_PLANNED' END AS reason""",
            "booking_count AS bookings",
            "actual_hours AS work_hours",
            "actual_amount AS labour_cost",
        )
    )
