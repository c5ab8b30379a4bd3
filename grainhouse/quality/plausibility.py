"""Detect rows that are structurally valid but have implausible values."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.functions import rounded
from grainhouse.models.lineage import LABOUR_FACT
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.settings import DEFAULT_AS_OF

HOURS_PER_DAY = 24


def future_dated_by_company(
    warehouse: Warehouse, as_of: datetime, *, with_unknown: bool = True
) -> DataFrame:
    """Count inventory rows dated more than a day after ``as_of``, per member of the company dimension."""
    companies_df = warehouse["dim_company"] if with_unknown else warehouse.companies()
    cutoff = as_of + timedelta(days=1)
    future_dated_df = (
        warehouse.inventory()
        .filter(f"txn_timestamp > TIMESTAMP_NTZ '{cutoff}'")
        .groupBy("company_key")
        .agg(
            F.expr("count(*) AS future_dated_rows"),
            F.expr("max(txn_timestamp) AS latest_timestamp"),
        )
    )
    return companies_df.select("company_key", "company_name", "stores_utc").join(
        future_dated_df, "company_key"
    )


def future_dated_transactions(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List the companies with inventory rows dated more than a day after ``as_of``.

    These rows often indicate a time zone conversion that was applied incorrectly or twice.
    """
    return future_dated_by_company(
        Warehouse.for_audit(spark, source), as_of, with_unknown=False
    )


def implausible_labour_days(spark: SparkSession, source: Source) -> DataFrame:
    """Find employees with more than 24 booked hours in a day, across one or more bookings."""
    return (
        Warehouse.for_audit(spark, source)
        .live(LABOUR_FACT)
        .filter("employee_code IS NOT NULL")
        .groupBy(
            "company_key", "employee_code", F.expr("date(booked_at) AS booked_date")
        )
        .agg(
            F.expr("sum(work_hours) AS total_hours"),
            F.expr("count(booked_date_key) AS bookings"),
            F.expr("max(work_hours) AS longest_booking"),
            F.expr(f"count_if(work_hours > {HOURS_PER_DAY}) AS bookings_over_24"),
            F.expr("sum(was_unit_converted) AS converted_bookings"),
        )
        .withColumn("total_hours", rounded("total_hours", 4))
        .filter(f"bookings > 0 AND total_hours > {HOURS_PER_DAY}")
    )
