"""Streaming jobs that build daily labour totals and the variance fact from time entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import map_concurrently, run_concurrently
from grainhouse.incremental.merge import (
    key_bucket,
    get_partition_names,
    overwrite_partitions,
)
from grainhouse.models import facts, staging
from grainhouse.models.facts import ACTUALS, OPERATION_GRAIN
from grainhouse.models.lineage import LABOUR_FACT
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.joins import lookup_join
from grainhouse.sources.store import PARTITION_COLUMN, TableStore
from grainhouse.streaming.feeds import (
    IngestOptions,
    apply_aggregate_updates,
    write_complete_aggregate,
    read_feed,
)

DAILY_LABOUR = "streams/daily_labour"
VARIANCE = "streams/labour_variance"

_BUCKETS_PER_MONTH = 2


def stream_labour_hours(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Combine both time entry streams and maintain daily hours and cost per company and module."""
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    extracts = ("time_entries_modern", "time_entries_legacy")
    feeds = map_concurrently(
        spark, lambda name: read_feed(warehouse, store, name, arrivals), extracts
    )
    totals_df = (
        warehouse.with_tables(dict(zip(extracts, feeds, strict=True)))
        .derive(LABOUR_FACT)
        .filter("is_deleted = 0")
        .groupBy(
            "company_key", "booked_date_key", "service_module_key", "source_system"
        )
        .agg(
            F.expr("count(*) AS bookings"),
            F.expr("sum(was_unit_converted) AS converted_bookings"),
            F.expr("sum(work_hours) AS work_hours"),
            F.expr("sum(labour_cost) AS labour_cost"),
        )
    )
    return write_complete_aggregate(totals_df, store, DAILY_LABOUR, arrivals)


def stream_labour_variance(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Update planned versus actual hours per operation as shop-floor bookings arrive.

    The table is initialised with every operation unbooked, partitioned by order month and order hash bucket.
    Each micro-batch carries cumulative totals, not deltas, for the affected operations. The lookup is
    pruned to their buckets, and only the partitions that contain them are overwritten.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    settings = warehouse.settings
    bucket = key_bucket(store, VARIANCE, "production_order", _BUCKETS_PER_MONTH)

    def aggregate_actuals(raw_df: DataFrame) -> DataFrame:
        entries_df = staging.modern_time_entries(
            raw_df, warehouse["stg_companies"], settings
        )
        bookings_df = facts.labour_hours(
            staging.with_labour_cost(entries_df, has_time_of_day=True), settings
        )
        return facts.aggregate_operation_actuals(bookings_df)

    def initialise_table() -> None:
        if not store.exists(VARIANCE):
            planned_df = facts.planned_operations(
                warehouse["stg_production_operations"], settings
            )
            partition_expr = F.concat_ws(
                "_",
                F.expr("coalesce(string(ordered_date_key DIV 100), 'undated')"),
                bucket,
            )
            overwrite_partitions(
                store,
                VARIANCE,
                (),
                facts.build_unbooked_variances(planned_df).withColumn(
                    PARTITION_COLUMN, partition_expr
                ),
            )

    def update_variances(totals_df: DataFrame) -> None:
        # An unbucketed month has no bucket suffix in its partition name and may contain any order.
        buckets = {
            "",
            *get_partition_names(totals_df.withColumn(PARTITION_COLUMN, bucket)),
        }
        candidate_partitions = [
            name for name in store.parts(VARIANCE) if name.partition("_")[2] in buckets
        ]
        affected_partitions = get_partition_names(
            lookup_join(
                store.read_parts(VARIANCE, candidate_partitions),
                totals_df,
                OPERATION_GRAIN,
                "left_semi",
            )
        )
        if not affected_partitions:
            return
        new_totals_df = totals_df.withColumnsRenamed(
            {name: f"new_{name}" for name in ACTUALS}
        )
        operations_df = lookup_join(
            store.read_parts(VARIANCE, affected_partitions),
            new_totals_df,
            OPERATION_GRAIN,
        )
        updated_df = operations_df.withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in ACTUALS}
        )
        overwrite_partitions(
            store,
            VARIANCE,
            affected_partitions,
            facts.with_variances(updated_df, PARTITION_COLUMN),
        )

    feed_df, _ = run_concurrently(
        spark,
        lambda: read_feed(warehouse, store, "time_entries_modern", arrivals),
        initialise_table,
    )
    return apply_aggregate_updates(
        aggregate_actuals(feed_df), store, VARIANCE, update_variances, arrivals
    )
