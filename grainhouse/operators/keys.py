"""Greedy discovery of a table's natural key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainhouse.operators.grouping import repartition_by_key
from grainhouse.operators.joins import union_all
from grainhouse.operators.sizing import max_group_rows
from grainhouse.sources.scratch import successive_copies


def find_greedy_key(df: DataFrame) -> list[tuple[str, int]]:
    """Greedily select the columns that add the most cardinality, returning each with the cumulative distinct count.

    Null counts as a value, and ties go to the earlier column. The search stops when no column increases
    the count. Rows that the selected columns already identify uniquely can't affect later choices, so they
    are counted and pruned to reduce the input to later steps.
    """
    parts = repartition_by_key(df, df.columns, df.count())
    distinct_df = union_all(part.distinct() for part in parts if part is not None).drop(
        "_hash"
    )
    with successive_copies() as checkpoint:
        return _search_key_columns(checkpoint(distinct_df), checkpoint)


def _search_key_columns(
    remaining_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> list[tuple[str, int]]:
    total_count = remaining_df.count()
    candidates, steps = list(remaining_df.columns), []
    cardinality, pruned_count = 1, 0
    while cardinality < total_count:
        key_cols = [column for column, _ in steps]
        counts = _count_distinct_combinations(
            remaining_df, total_count - pruned_count, key_cols, candidates
        )
        cardinality_by_col = {
            c: n + pruned_count for c, n in zip(candidates, counts, strict=True)
        }
        best_col = max(candidates, key=cardinality_by_col.get)
        # A column that adds no cardinality is functionally dependent on the selected columns and can't help later.
        candidates = [
            c
            for c in candidates
            if c != best_col and cardinality_by_col[c] > cardinality
        ]
        cardinality = cardinality_by_col[best_col]
        steps.append((best_col, cardinality))

        # Each duplicate accounts for at most two non-unique rows; prune once that is sure to halve the input.
        if 0 < 4 * (total_count - cardinality) <= total_count - pruned_count:
            remaining_df = checkpoint(
                _filter_non_unique_rows(
                    remaining_df, total_count - pruned_count, [*key_cols, best_col]
                )
            )
            pruned_count = total_count - remaining_df.count()
    return steps


def _count_distinct_combinations(
    df: DataFrame, row_count: int, key_cols: Sequence[str], candidates: Sequence[str]
) -> list[int]:
    """Return the exact distinct count of ``key_cols`` combined with each candidate column.

    Each row is expanded once per candidate, so the data is repartitioned by ``key_cols`` into enough
    partitions for the expanded size. Rows that those columns can't distribute use a separate shuffle per candidate.
    """
    expanded_count = row_count * len(candidates)
    if expanded_count <= max_group_rows(df.sparkSession):
        return list(
            df.agg(
                *[
                    F.count_distinct(F.struct(*key_cols, column))
                    for column in candidates
                ]
            ).first()
        )
    partitioned_df, hot_df = (
        repartition_by_key(df, key_cols, expanded_count) if key_cols else (None, df)
    )
    distinct_dfs = []
    if partitioned_df is not None:
        exploded_df = partitioned_df.withColumn(
            "_candidate", F.explode(F.lit(list(candidates)))
        )
        values = [
            F.when(F.col("_candidate") == column, F.col(column)).alias(column)
            for column in candidates
        ]
        distinct_dfs.append(
            exploded_df.select("_hash", "_candidate", *key_cols, *values)
            .distinct()
            .select("_candidate")
        )
    if hot_df is not None:
        distinct_dfs += [
            hot_df.select(*key_cols, c).distinct().select(F.lit(c).alias("_candidate"))
            for c in candidates
        ]
    counts = dict(union_all(distinct_dfs).groupBy("_candidate").count().collect())
    return [counts[column] for column in candidates]


def _filter_non_unique_rows(
    df: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Keep rows with a duplicate key. Hash collisions may retain extra rows, which doesn't affect the counts."""
    partitioned_df, hot_df = repartition_by_key(df, key_cols, row_count)
    duplicates_df = partitioned_df.withColumn(
        "_rows", F.expr("count(*) OVER (PARTITION BY _hash)")
    ).filter("_rows > 1")
    return union_all(
        part.select(df.columns) for part in (duplicates_df, hot_df) if part is not None
    )
