"""Iterative outlier removal by robust z-score, for groups of any size."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainhouse.operators.grouping import aggregate_sorted, split_large_groups
from grainhouse.operators.joins import lookup_join, union_all
from grainhouse.operators.medians import MAD_TO_SIGMA, median_and_mad_by_histogram
from grainhouse.sources.scratch import materialise, successive_copies

_RESULT_COLUMN_TYPES = {
    "value_count": "bigint",
    "kept_count": "bigint",
    "passes": "int",
    "median": "double",
    "mad": "double",
    "min_kept": "double",
    "max_kept": "double",
}


def compute_trimmed_statistics(
    df: DataFrame, key: str, value_col: str, max_z: float, min_count: int
) -> DataFrame:
    """Return per-key statistics after iteratively removing values with a robust z-score beyond ``max_z``.

    Each pass recomputes the exact median and MAD of the remaining values. A group converges once it has
    fewer than ``min_count`` values, zero MAD or no outliers; ``passes`` counts the passes that removed values.
    """
    small_df, large_df = split_large_groups(
        df.selectExpr(key, f"double({value_col}) AS value").dropna(), key
    )
    mad_multiplier = max_z * MAD_TO_SIGMA
    in_memory_df = small_df.withColumn("count", F.expr("1L"))
    distributed_results = []
    if large_df is not None:
        # Prices repeat, so even a huge group usually has few enough distinct values for one task.
        low_cardinality_df, high_cardinality_df = split_large_groups(
            materialise(large_df.groupBy(key, "value").count()), key
        )
        in_memory_df = in_memory_df.unionByName(low_cardinality_df)
        if high_cardinality_df is not None:
            oversized_df = materialise(
                lookup_join(
                    large_df,
                    high_cardinality_df.select(key).distinct(),
                    [key],
                    "left_semi",
                )
            )
            distributed_results = _trim_distributed(
                oversized_df, key, mad_multiplier, min_count
            )
    return union_all(
        [
            _trim_in_memory(in_memory_df, key, mad_multiplier, min_count),
            *distributed_results,
        ]
    )


def _trim_in_memory(
    value_counts_df: DataFrame, key: str, mad_multiplier: float, min_count: int
) -> DataFrame:
    """Trim groups of bounded size with a single shuffle, running all passes in memory."""

    def weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
        order = np.argsort(values)
        cum_counts = np.cumsum(counts[order])
        lower, upper = order[
            cum_counts.searchsorted(
                [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2], side="right"
            )
        ]
        return (values[lower] + values[upper]) / 2

    def trim_group(values: np.ndarray, counts: np.ndarray) -> tuple:
        value_count, passes = counts.sum(), 0
        while True:
            median = weighted_median(values, counts)
            deviations = np.abs(values - median)
            mad = weighted_median(deviations, counts)
            is_inlier = deviations <= mad_multiplier * mad
            if counts.sum() < min_count or mad == 0 or is_inlier.all():
                return (
                    value_count,
                    counts.sum(),
                    passes,
                    median,
                    mad,
                    values.min(),
                    values.max(),
                )
            values = values[is_inlier]
            counts = counts[is_inlier]
            passes = passes + 1

    @F.pandas_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
        )
    )
    def trim_groups(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(trim_group, values, counts), columns=list(_RESULT_COLUMN_TYPES)
        )

    grouped_df = aggregate_sorted(
        value_counts_df, [key], F.expr("collect_list(struct(value, count)) AS counted")
    )
    results_df = grouped_df.select(
        key, trim_groups("counted.value", "counted.count").alias("outcome")
    )
    return results_df.select(key, "outcome.*")


def _trim_distributed(
    values_df: DataFrame, key: str, mad_multiplier: float, min_count: int
) -> Iterator[DataFrame]:
    """Trim large groups together across the cluster, yielding the groups that converge in each pass."""
    initial_counts_df = materialise(
        values_df.groupBy(key).agg(F.expr("count(*) AS value_count"))
    )
    outlier_template = f"row_count >= {min_count} AND mad > 0 AND abs({{}} - median) > {mad_multiplier!r}D * mad"
    has_outliers = F.expr(
        f"{outlier_template.format('min_kept')} OR {outlier_template.format('max_kept')}"
    )
    with successive_copies() as checkpoint:
        for passes in count():
            stats_df = median_and_mad_by_histogram(values_df, key, ["value"])
            stats_df = stats_df.withColumnsRenamed(
                {"value_median": "median", "value_mad": "mad"}
            )
            min_max_df = values_df.groupBy(key).agg(
                F.expr("min(value) AS min_kept"), F.expr("max(value) AS max_kept")
            )
            groups_df = materialise(
                stats_df.join(min_max_df, key).withColumn("goes_on", has_outliers)
            )
            converged_df = (
                groups_df.where("NOT goes_on")
                .join(initial_counts_df, key)
                .withColumn("passes", F.lit(passes))
            )
            yield converged_df.withColumnRenamed("row_count", "kept_count").select(
                key, *_RESULT_COLUMN_TYPES
            )
            pending_df = groups_df.where("goes_on")
            if pending_df.isEmpty():
                return
            inliers_df = lookup_join(values_df, pending_df, [key], "inner").where(
                f"NOT ({outlier_template.format('value')})"
            )
            values_df = checkpoint(inliers_df.select(key, "value"))
