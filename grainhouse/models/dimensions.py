"""Conformed dimensions shared by all fact tables.

Each has an unknown member that facts reference when their code is missing from the master data.
Master rows with duplicate codes are kept so that the data quality checks can report them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.functions import date_key, flag, surrogate_key
from grainhouse.models.codes import SERVICE_MODULES, UNKNOWN_CODE
from grainhouse.settings import Settings
from grainhouse.sources.literals import literal_frame

FIRST_FISCAL_MONTH = 7


def _with_unknown_member(dim_df: DataFrame, *values) -> DataFrame:
    return dim_df.unionByName(
        literal_frame(dim_df.sparkSession, [values], dim_df.schema)
    )


def _with_surrogate_key(
    staged: DataFrame, key_col: str, *natural_key: str
) -> DataFrame:
    return staged.select(surrogate_key(*natural_key).alias(key_col), "*")


def _unknown_company(settings: Settings) -> tuple:
    return settings.unknown_key, "Unknown", "UNK", UNKNOWN_CODE, 0, "UTC", 0


def company(staged: DataFrame, settings: Settings) -> DataFrame:
    """Build the company dimension, keyed on the source company number."""
    return _with_unknown_member(staged, *_unknown_company(settings))


def exclude_unknown_company(dim_df: DataFrame, settings: Settings) -> DataFrame:
    """Filter out the unknown member, matching on all columns because a real company may share its key."""
    column_matches = [
        F.col(name).eqNullSafe(value)
        for name, value in zip(dim_df.columns, _unknown_company(settings))
    ]
    return dim_df.filter(~F.least(*column_matches))


def add_item_key(staged: DataFrame) -> DataFrame:
    """Add a stable surrogate key derived only from the item code."""
    return _with_surrogate_key(staged, "item_key", "item_code")


def item(staged: DataFrame, settings: Settings) -> DataFrame:
    """Build the catalogue item dimension."""
    unknown_member = (
        settings.unknown_key,
        UNKNOWN_CODE,
        "Unknown item",
        UNKNOWN_CODE,
        "EA",
        0.0,
    )
    return _with_unknown_member(add_item_key(staged), *unknown_member)


def warehouse(staged: DataFrame, settings: Settings) -> DataFrame:
    """Build the warehouse dimension, keyed on company and code because every company uses the same codes."""
    dim_df = _with_surrogate_key(
        staged, "warehouse_key", "company_key", "warehouse_code"
    )
    unknown_member = (
        settings.unknown_key,
        settings.unknown_key,
        UNKNOWN_CODE,
        "Unknown warehouse",
        0,
    )
    return _with_unknown_member(dim_df, *unknown_member)


def cost_component(staged: DataFrame, settings: Settings) -> DataFrame:
    """Build the cost component dimension."""
    dim_df = _with_surrogate_key(staged, "cost_component_key", "cost_component_code")
    return _with_unknown_member(
        dim_df, settings.unknown_key, UNKNOWN_CODE, "Unknown component"
    )


def service_module(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the dimension of activity types, which must not be mixed when comparing hours or lead times."""
    modules = {
        **SERVICE_MODULES,
        settings.unknown_key: (UNKNOWN_CODE, "Missing or not recognised"),
    }
    return literal_frame(
        spark,
        [(key, code, description) for key, (code, description) in modules.items()],
        "service_module_key int, service_module_code string, description string",
    )


def calendar(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the date dimension. The fiscal year starts in July and is named for the year it ends in.

    There is no unknown member: rows without a date have a null date key.
    """
    day_count = (settings.calendar_end - settings.calendar_start).days + 1
    fiscal_date = f"add_months(calendar_date, {13 - FIRST_FISCAL_MONTH})"
    return (
        spark.range(day_count, numPartitions=1)
        .selectExpr(
            f"date_add(DATE '{settings.calendar_start}', int(id)) AS calendar_date"
        )
        .select(
            date_key("calendar_date", settings).alias("date_key"),
            "calendar_date",
            F.expr("bigint(year(calendar_date)) AS calendar_year"),
            F.expr("bigint(quarter(calendar_date)) AS calendar_quarter"),
            F.expr("bigint(month(calendar_date)) AS calendar_month"),
            F.expr("bigint(day(calendar_date)) AS day_of_month"),
            F.expr(f"bigint(year({fiscal_date})) AS fiscal_year"),
            F.expr(f"bigint(month({fiscal_date})) AS fiscal_period"),
            flag("weekday(calendar_date) < 5").alias("is_working_day"),
        )
    )
