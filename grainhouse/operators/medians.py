"""Exact medians and median absolute deviations (MAD) for groups of any size.

Groups are split by row count. Small groups are sorted within a single task. Large groups are
compressed across the cluster into a few weighted values with exactly the same median and MAD.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainhouse.operators.grouping import aggregate_sorted, split_large_groups
from grainhouse.operators.joins import lookup_join
from grainhouse.operators.quantiles import log_bucket_sql
from grainhouse.operators.sizing import fits_broadcast, max_group_rows
from grainhouse.sources.scratch import materialise, successive_copies

# Scales the MAD of normally distributed data to its standard deviation.
MAD_TO_SIGMA = 1.4826

# Bucket resolution for each pass. Buckets in the last pass hold only a few thousand distinct doubles.
_BUCKET_RESOLUTIONS = (2**9, 2**20, 2**31, 2**42)


def median_and_mad(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and each measure's exact ``_median`` and ``_mad`` per non-null key.

    Null values are ignored; a measure with no values has a null median and MAD.
    """
    small_df, large_df = split_large_groups(
        df.select(key, *measures).filter(f"{key} IS NOT NULL"), key
    )
    stats_df = _median_and_mad_by_sorting(small_df, key, measures)
    return (
        stats_df
        if large_df is None
        else stats_df.unionByName(median_and_mad_by_histogram(large_df, key, measures))
    )


def _median_and_mad_by_sorting(
    df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute the median and MAD of all measures in one shuffle. Only suitable for small groups."""

    def sorted_array_median(array_col: str) -> Column:
        lower = f"int((size({array_col}) - 1) DIV 2)"
        upper = f"int(size({array_col}) DIV 2)"
        return F.expr(f"(get({array_col}, {lower}) + get({array_col}, {upper})) / 2")

    def sorted_deviations(name: str) -> Column:
        return F.expr(
            f"sort_array(transform({name}, value -> abs(value - {name}_median)))"
        )

    sorted_arrays = [
        F.expr(f"sort_array(collect_list(double({name}))) AS {name}")
        for name in measures
    ]
    return (
        aggregate_sorted(df, [key], F.expr("count(*) AS row_count"), *sorted_arrays)
        .withColumns({f"{name}_median": sorted_array_median(name) for name in measures})
        .withColumns({name: sorted_deviations(name) for name in measures})
        .withColumns({f"{name}_mad": sorted_array_median(name) for name in measures})
        .drop(*measures)
    )


def median_and_mad_by_histogram(
    df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute :func:`median_and_mad` over finite values without collecting any group. Scans ``df`` three times."""
    group_cols = [key, "measure_no"]
    limit = max_group_rows(df.sparkSession)
    as_doubles = ", ".join(f"double({name})" for name in measures)
    values_df = df.selectExpr(
        key, f"posexplode(array({as_doubles})) AS (measure_no, value)", "1L AS weight"
    )
    values_df = values_df.filter("abs(value) < double('inf')")
    with successive_copies() as checkpoint:
        for resolution in _BUCKET_RESOLUTIONS:
            values_df = checkpoint(_compress_buckets(values_df, group_cols, resolution))
            if (
                values_df.groupBy(*group_cols)
                .count()
                .filter(f"count > {limit}")
                .isEmpty()
            ):
                break
        stats_df = materialise(_weighted_statistics(values_df, key, measures))
    return (
        df.groupBy(key).agg(F.expr("count(*) AS row_count")).join(stats_df, key, "left")
    )


def _weighted_statistics(
    values_df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    aggregates = {
        "median": "max(median)",
        "mad": "percentile(abs(value - median), 0.5, weight)",
    }
    median = F.expr("percentile(value, 0.5, weight)").over(
        Window.partitionBy(key, "measure_no")
    )
    return (
        values_df.withColumn("median", median)
        .groupBy(key)
        .agg(
            *[
                F.expr(
                    f"{aggregate} FILTER (WHERE measure_no = {measure_no}) AS {name}_{statistic}"
                )
                for statistic, aggregate in aggregates.items()
                for measure_no, name in enumerate(measures)
            ]
        )
    )


def _compress_buckets(
    values_df: DataFrame, group_cols: list[str], resolution: int
) -> DataFrame:
    """Collapse each bucket into one weighted value, unless its exact values may affect the median or MAD."""
    bucket_keys = [*group_cols, "bucket"]
    bucketed_df = values_df.withColumn(
        "bucket", F.expr(log_bucket_sql("value", resolution))
    )
    histogram_df = bucketed_df.groupBy(*bucket_keys).agg(
        F.expr("sum(weight) AS weight"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    marked_df = materialise(_mark_candidate_buckets(histogram_df, group_cols))
    candidates_df = marked_df.filter("is_decisive").select(*bucket_keys)
    if not fits_broadcast(candidates_df):
        # The size estimate doesn't reflect the filter's selectivity until the result is materialised.
        candidates_df = materialise(candidates_df.hint("rebalance"))
    exact_df = lookup_join(bucketed_df, candidates_df, bucket_keys, "left_semi").drop(
        "bucket"
    )
    collapsed_df = marked_df.filter("NOT is_decisive").selectExpr(
        *group_cols, "low AS value", "weight"
    )
    return (
        exact_df.unionByName(collapsed_df)
        .groupBy(*group_cols, "value")
        .agg(F.expr("sum(weight) AS weight"))
    )


def _mark_candidate_buckets(
    histogram_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Flag buckets that have multiple distinct values and may determine the median or MAD.

    Cumulative counts bound the median. That gives each bucket a minimum (``near``) and maximum
    (``far``) absolute deviation from the median, which in turn bound the MAD.
    """
    window = Window.partitionBy(*group_cols)

    def with_median_bound(
        df: DataFrame, name: str, value_col: str, op: str
    ) -> DataFrame:
        """Add the lower (``>=``) or upper (``>``) weighted median of ``value_col`` as column ``name``."""
        cumulative_df = df.withColumn(
            "through", F.sum("weight").over(window.orderBy(value_col))
        )
        return cumulative_df.withColumn(
            name,
            F.expr(f"min(if(2 * through {op} total, {value_col}, NULL))").over(window),
        )

    buckets_df = histogram_df.withColumn("total", F.sum("weight").over(window))
    buckets_df = with_median_bound(
        with_median_bound(buckets_df, "median_low", "low", ">="),
        "median_high",
        "high",
        ">",
    )
    buckets_df = buckets_df.withColumns(
        {
            "near": F.expr("greatest(low - median_high, median_low - high, 0)"),
            "far": F.expr("greatest(high - median_low, median_high - low)"),
        }
    )
    buckets_df = with_median_bound(
        with_median_bound(buckets_df, "mad_low", "near", ">="), "mad_high", "far", ">"
    )
    is_candidate = "low < high AND (near = 0 OR (far >= mad_low AND near <= mad_high))"
    return buckets_df.selectExpr(
        *histogram_df.columns, f"{is_candidate} AS is_decisive"
    )
