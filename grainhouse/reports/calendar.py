"""Daily activity reporting over the full date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.models.lineage import LABOUR_FACT, ORDER_FACT
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.joins import union_all
from grainhouse.sources.literals import literal_frame

_MEASURES = (
    "bookings",
    "work_hours",
    "labour_cost",
    "orders_raised",
    "orders_completed",
)


def calendar_module_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate labour and work orders by service module and calendar day, zero-filling inactive days.

    Activity with a null or out-of-range date is grouped into an extra row per module with null
    calendar columns, so the totals reconcile with the live rows in the fact tables.
    """
    warehouse = Warehouse.open(spark, source)
    calendar_df = warehouse["dim_date"]
    orders_df = warehouse.live(ORDER_FACT)

    def aggregate_daily(df: DataFrame, date_key_col: str, *agg_exprs: str) -> DataFrame:
        return df.groupBy(F.col(date_key_col).alias("day"), "service_module_key").agg(
            *map(F.expr, agg_exprs)
        )

    labour_aggs = [
        "count(*) AS bookings",
        "sum(work_hours) AS work_hours",
        "sum(labour_cost) AS labour_cost",
    ]
    daily_dfs = [
        aggregate_daily(warehouse.live(LABOUR_FACT), "booked_date_key", *labour_aggs),
        aggregate_daily(orders_df, "ordered_date_key", "count(*) AS orders_raised"),
        aggregate_daily(
            orders_df.filter("is_open = 0"),
            "completed_date_key",
            "count(*) AS orders_completed",
        ),
    ]
    activity_df = (
        union_all(daily_dfs, fill_missing=True)
        .join(calendar_df.selectExpr("date_key AS day", "date_key"), "day", "left")
        .groupBy(F.struct("date_key", "service_module_key").alias("cell"))
        .agg(*[F.sum(name).alias(name) for name in _MEASURES])
    )
    modules_df = warehouse["dim_service_module"].withColumnRenamed(
        "description", "module_description"
    )
    null_date_df = literal_frame(
        spark, [[None] * len(calendar_df.columns)], calendar_df.schema.toNullable()
    )
    spine_df = (
        calendar_df.unionByName(null_date_df)
        .withColumn(
            "modules",
            modules_df.agg(F.collect_list(F.struct(*modules_df.columns))).scalar(),
        )
        .select(*calendar_df.columns, F.inline("modules"))
    )
    joined_df = spine_df.join(
        activity_df, F.struct("date_key", "service_module_key") == F.col("cell"), "left"
    )
    return joined_df.drop("cell").fillna(0, _MEASURES)
