"""Size checks for choosing between a cheap plan and a scalable one. They never affect results."""

import math

from pyspark.sql import DataFrame, SparkSession

MAX_GROUP_ROWS = "spark.grainhouse.maxGroupRows"
MIN_BROADCAST_BYTES = "spark.grainhouse.minBroadcastBytes"

# 4 MB per numeric column, and a tenth of the rows that a scan task reads.
_DEFAULT_MAX_GROUP_ROWS = 500_000
_DEFAULT_MIN_BROADCAST_BYTES = 16 * 1024
_BYTES_PER_SCAN_TASK = 128 * 1024 * 1024


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key allowed in a single task. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for at most about :func:`max_group_rows` rows each, as a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / (cores * max_group_rows(spark))))


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for a DataFrame, capped at the total size of its inputs.

    Catalyst multiplies the sizes of joined tables, which overestimates lookup joins as they never fan out.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    nodes = [plan, *[leaves.apply(index) for index in range(leaves.size())]]
    plan_size, *input_sizes = (int(str(node.stats().sizeInBytes())) for node in nodes)
    return min(plan_size, sum(input_sizes))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is within the session's broadcast threshold.

    Lookup tables of a few kilobytes qualify even when automatic broadcast joins are disabled.
    """
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    min_threshold = int(
        spark.conf.get(MIN_BROADCAST_BYTES, str(_DEFAULT_MIN_BROADCAST_BYTES))
    )
    return estimated_bytes(df) <= max(threshold, min_threshold)


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition is within the broadcast threshold, assuming unique join keys."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return (
        estimated_bytes(df)
        <= conf.autoBroadcastJoinThreshold() * conf.numShufflePartitions()
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores so that expensive per-row work runs in parallel."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimated_bytes(df) < cores * _BYTES_PER_SCAN_TASK
    return df.repartition(cores) if is_small and len(df.inputFiles()) < cores else df
