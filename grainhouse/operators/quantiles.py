"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. These operators use
histograms to narrow the candidates, and collect them only once their count is small enough.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainhouse.operators.joins import lookup_join, union_all
from grainhouse.operators.sizing import max_group_rows
from grainhouse.sources.scratch import materialise

_BUCKETS_PER_PASS = 4096


def log_bucket_sql(value_col: str, resolution: int = 512) -> str:
    """Return SQL for a monotonic log-scale bucket ID, with a relative bucket width of about ``1 / resolution``.

    The logarithm of a double lies between -746 and 710, which bounds the number of buckets.
    """
    return f"if({value_col} = 0, 0, bigint(signum({value_col}) * (ln(abs({value_col})) + 746) * {resolution}))"


def global_quantile(df: DataFrame, value_col: str, q: float) -> float | None:
    """Return the exact, linearly interpolated ``q`` quantile of a column's finite values, or None if it has none.

    Each pass counts values per bucket and keeps the bucket containing the target rank, so only
    counts are shuffled. Once that bucket is small enough, it is counted by distinct value, which
    ends the search. Two passes are typical; a trillion values take three or four.
    """
    _validate_quantile(q)
    limit = max_group_rows(df.sparkSession)
    values_df = _finite_values(df, value_col)
    candidates_df = values_df
    bucket_sql = log_bucket_sql("_value")
    rank = None
    while True:
        histogram = _histogram(candidates_df, bucket_sql).toArrow().sort_by("_bucket")
        if histogram.num_rows == 0:
            return None
        counts, lows, highs = (
            histogram[name].to_pylist() for name in ("_count", "_low", "_high")
        )
        cum_counts = list(accumulate(counts))
        rank = (cum_counts[-1] - 1) * q if rank is None else rank
        index = bisect_right(cum_counts, rank)
        low = lows[index]
        high = highs[index]
        fraction_past_bucket = rank - (cum_counts[index] - 1)
        if fraction_past_bucket > 0:
            return high + (lows[index + 1] - high) * fraction_past_bucket
        if low == high:
            return low
        rank -= cum_counts[index] - counts[index]
        candidates_df = values_df.filter(f"_value BETWEEN {low!r}D AND {high!r}D")
        bucket_sql = _refined_bucket_sql(
            f"{counts[index]}L", f"({low!r}D)", f"({high!r}D)", limit
        )


def grouped_quantile(
    df: DataFrame, keys: Sequence[str], value_col: str, q: float
) -> DataFrame:
    """Compute :func:`global_quantile` as ``quantile`` for each group with finite values. All groups share each pass."""
    _validate_quantile(q)
    limit = max_group_rows(df.sparkSession)
    values_df = _finite_values(df, value_col, F.struct(*keys).alias("_group"))
    histogram_df = _histogram(values_df, log_bucket_sql("_value"), "_group").withColumn(
        "_position", F.expr(f"(sum(_count) OVER (PARTITION BY _group) - 1) * {q!r}D")
    )
    results = []
    while True:
        target_buckets_df = materialise(_find_quantile_bucket(histogram_df))
        results.append(target_buckets_df)
        pending_df = target_buckets_df.filter("quantile IS NULL")
        max_bucket_rows = pending_df.agg(F.max("_count")).first()[0]
        if max_bucket_rows is None:
            break
        candidates_df = lookup_join(values_df, pending_df, ["_group"], "inner").filter(
            "_value BETWEEN _low AND _high"
        )
        if max_bucket_rows > limit:
            candidates_df = materialise(candidates_df)
            values_df = candidates_df.select("_group", "_value")
        histogram_df = _histogram(
            candidates_df,
            _refined_bucket_sql("_count", "_low", "_high", limit),
            "_group",
            "_position",
        )
        if max_bucket_rows <= limit:
            results.append(_find_quantile_bucket(histogram_df))
            break
    resolved_df = union_all(results).filter("quantile IS NOT NULL")
    return resolved_df.select(*[f"_group.{key}" for key in keys], "quantile")


def _validate_quantile(q: float) -> None:
    if not 0 <= q <= 1:
        raise ValueError("A quantile lies between 0 and 1")


def _finite_values(df: DataFrame, value_col: str, *extra_cols: Column) -> DataFrame:
    return df.select(*extra_cols, F.expr(f"double({value_col}) AS _value")).filter(
        "abs(_value) < double('inf')"
    )


def _refined_bucket_sql(count: str, low: str, high: str, limit: int) -> str:
    return f"if({count} <= {limit}, _value, floor((_value - {low}) / ({high} - {low}) * {_BUCKETS_PER_PASS}))"


def _histogram(values_df: DataFrame, bucket_sql: str, *group_cols: str) -> DataFrame:
    return values_df.groupBy(*group_cols, F.expr(f"{bucket_sql} AS _bucket")).agg(
        F.expr("count(*) AS _count"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    )


def _find_quantile_bucket(histogram_df: DataFrame) -> DataFrame:
    """Return each group's bucket containing the target rank. ``quantile`` is null if another pass is needed."""
    window = Window.partitionBy("_group").orderBy("_bucket")
    cum_count = F.sum("_count").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        histogram_df.withColumns(
            {"_through": cum_count, "_next_low": F.lead("_low").over(window)}
        )
        .withColumn("_position", F.expr("_position - (_through - _count)"))
        .filter("_position >= 0 AND _position < _count")
        .selectExpr(
            "_group",
            "_position",
            "_count",
            "_low",
            "_high",
            """CASE WHEN _position > _count - 1
                    THEN _high + (_next_low - _high) * (_position - (_count - 1))
                    WHEN _low = _high THEN _low
               END AS quantile""",
        )
    )
