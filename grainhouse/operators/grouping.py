"""Helpers for counting rows, isolating oversized groups and deduplicating by key."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainhouse.operators.joins import (
    MAX_HOT_KEYS,
    lookup_join,
    split_hot_keys,
    union_all,
)
from grainhouse.operators.sizing import max_group_rows, task_count
from grainhouse.sources.scratch import materialise


def row_counts(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single query."""
    tagged_df = union_all(
        df.selectExpr(f"'{name}' AS name") for name, df in dfs.items()
    )
    return dict.fromkeys(dfs, 0) | dict(tagged_df.groupBy("name").count().collect())


def split_large_groups(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and oversized groups (None if there are none).

    The key must not be null.
    """
    spark = df.sparkSession
    large_keys_df = (
        df.groupBy(key).count().filter(f"count > {max_group_rows(spark)}").select(key)
    )
    collected_keys = large_keys_df.limit(MAX_HOT_KEYS).toArrow()
    if collected_keys.num_rows == 0:
        return df, None
    is_complete = collected_keys.num_rows < MAX_HOT_KEYS
    large_keys_df = (
        spark.createDataFrame(collected_keys, large_keys_df.schema)
        if is_complete
        else materialise(large_keys_df)
    )
    return lookup_join(df, large_keys_df, [key], "left_anti"), materialise(
        lookup_join(df, large_keys_df, [key], "left_semi")
    )


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Add a ``_hash`` of the keys and repartition by it into enough partitions for ``row_count`` rows.

    Aggregations and windows whose keys include ``_hash`` then need no further shuffle, and per-task memory
    doesn't grow with the input. The second result holds the unshuffled hot key rows, or None if there are none.
    """
    spark = df.sparkSession
    hashed_df = _with_key_hash(df, keys)
    regular_df, hot_df = (
        split_hot_keys(hashed_df, ["_hash"])
        if row_count > max_group_rows(spark)
        else (hashed_df, None)
    )
    return regular_df.repartition(task_count(spark, row_count), "_hash"), hot_df


def aggregate_sorted(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)`` for list or sketch aggregates, where Spark uses sort-based aggregation."""
    return (
        _with_key_hash(df, keys).groupBy("_hash", *keys).agg(*aggregates).drop("_hash")
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, breaking ties on the other columns. Nulls rank lowest."""
    return _first_per_key(df, keys, order_by, F.desc)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, breaking ties on the other columns."""
    return _first_per_key(df, keys, order_by, F.asc)


def _first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    direction: Callable[[str], Column],
) -> DataFrame:
    """Keep the first row per key. Spark also applies the limit before the shuffle, so a task sends one row per key."""
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    window_spec = Window.partitionBy("_hash", *keys).orderBy(
        *map(direction, [*order_by, *tiebreak_cols])
    )
    ranked_df = _with_key_hash(df, keys).withColumn(
        "_rank", F.row_number().over(window_spec)
    )
    return ranked_df.filter("_rank = 1").drop("_hash", "_rank")


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_hash`` of the keys to speed up sorting.

    Spark first compares an 8-byte prefix of the leading sort column. Many codes share a prefix, but their hashes don't.
    """
    return df.withColumn("_hash", F.xxhash64(*keys))
