"""Join and union helpers shared by the models."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainhouse.operators.sizing import fits_broadcast, fits_hash_join, max_group_rows
from grainhouse.sources.scratch import materialise

# Caps the hot key list. Any key beyond the cap accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# Salting is cheap, so a key at the group size limit is already spread across this many tasks.
_SALTS_AT_GROUP_LIMIT = 5
# Hot keys are detected from a sample with about this many rows per salt bucket.
_SAMPLED_ROWS_PER_SALT = 100
_MAX_SALTS = 4096
SALT = "_salt"


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if ``fill_missing``."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Spark reanalyses every branch at each union, so a balanced tree is cheaper than a linear chain.
    midpoint = len(dfs) // 2
    left_df, right_df = (
        union_all(half, fill_missing=fill_missing)
        for half in (dfs[:midpoint], dfs[midpoint:])
    )
    return left_df.unionByName(right_df, fill_missing)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
    rows_per_key: str | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Join to a lookup table with one row per key, handling data skew. Null keys never match.

    The lookup table is broadcast if it passes the size check. If ``df`` is the small side, as in a streaming
    micro-batch, its keys filter the lookup table during the scan. Otherwise both sides are shuffled, with
    each hot key (including null) salted across several tasks and its lookup row replicated to each.
    Adaptive query execution alone is not enough: it doesn't split a join whose other side was just aggregated.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        sample_from: Upstream scan to sample for hot keys when ``df`` is expensive to compute.
        rows_per_key: Lookup column with precomputed row counts per key, used instead of sampling.
            Also enables a shuffle hash join when the lookup partitions are small, which avoids sorting ``df``.
        together: Columns to derive the salt from in that hash join, if they distribute the hot keys well.
            The result then keeps ``SALT``, and grouping by it, the join keys and these columns needs no shuffle.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if not df.isStreaming and fits_broadcast(df):
        return df.join(
            lookup_df.join(F.broadcast(df.select(keys).distinct()), keys, "left_semi"),
            keys,
            how,
        )
    if rows_per_key:
        hot_keys_df = _hot_keys_from_counts(lookup_df, keys, rows_per_key)
    else:
        hot_keys_df = (
            None if df.isStreaming else _hot_keys_from_sample(sample_from or df, keys)
        )
    if hot_keys_df is None:
        return df.join(lookup_df, keys, how)
    use_hash_join = rows_per_key and fits_hash_join(lookup_df)
    salt_by_columns = (
        use_hash_join
        and together
        and _hot_keys_from_sample(df, [*keys, *together]) is None
    )
    # Salting by partition ID splits even identical rows and is stable across task retries.
    salt_source = (
        f"xxhash64({', '.join(together)})"
        if salt_by_columns
        else "spark_partition_id()"
    )
    salted_df = _with_salt(
        df, hot_keys_df, keys, f"int(pmod({salt_source}, coalesce(_salts, 1)))"
    )
    replicated_df = _with_salt(
        lookup_df, hot_keys_df, keys, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    joined_df = salted_df.join(
        replicated_df.hint("shuffle_hash") if use_hash_join else replicated_df,
        [*keys, SALT],
        how,
    )
    return joined_df if salt_by_columns else joined_df.drop(SALT)


def null_safe_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` with null-safe equality on each join key."""
    keyed_df, keyed_lookup_df, keyed_sample_df = (
        input_df.withColumn("_key", F.struct(*keys)).drop(*keys)
        for input_df in (df, lookup_df, sample_from or df)
    )
    joined_df = lookup_join(keyed_df, keyed_lookup_df, ["_key"], how, keyed_sample_df)
    added_cols = [name for name in joined_df.columns if name not in keyed_df.columns]
    return joined_df.selectExpr(
        *[f"_key.{name}" if name in keys else name for name in df.columns], *added_cols
    )


def sparse_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run a left :func:`null_safe_lookup_join` optimised for a low match rate.

    If the lookup table is too large to broadcast but its key hashes are not, only rows with
    a matching hash are shuffled.
    """
    if fits_broadcast(lookup_df):
        return null_safe_lookup_join(df, lookup_df, keys)
    lookup_df = materialise(lookup_df)
    join_key = F.struct(*keys)
    hashes_df = materialise(
        lookup_df.select(F.xxhash64(*keys).alias("_known")).distinct().hint("rebalance")
    )
    if not fits_broadcast(hashes_df):
        return null_safe_lookup_join(df, lookup_df, keys, sample_from=sample_from)
    flagged_df = df.join(
        F.broadcast(hashes_df), F.xxhash64(*keys) == F.col("_known"), "left"
    )
    # Both sides of this join are plain shuffles, so adaptive query execution can split hot keys.
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    candidates_df = flagged_df.filter("_known IS NOT NULL").join(
        keyed_lookup_df, join_key == F.col("_key"), "left"
    )
    return union_all(
        [candidates_df, flagged_df.filter("_known IS NULL")], fill_missing=True
    ).drop("_known", "_key")


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular keys and hot keys (None if there are none). No key appears in both results."""
    hot_keys_df = _hot_keys_from_sample(df, list(keys))
    if hot_keys_df is None:
        return df, None
    is_hot = F.struct(*keys) == F.col("_hot_key")
    return df.join(F.broadcast(hot_keys_df), is_hot, "left_anti"), df.join(
        F.broadcast(hot_keys_df), is_hot, "left_semi"
    )


def _rows_per_salt(df: DataFrame) -> int:
    return math.ceil(max_group_rows(df.sparkSession) / _SALTS_AT_GROUP_LIMIT)


def _hot_keys_from_sample(df: DataFrame, keys: list[str]) -> DataFrame | None:
    limit = _rows_per_salt(df)
    sampled_limit = min(limit, _SAMPLED_ROWS_PER_SALT)
    sample_df = df.select(F.struct(*keys).alias("_hot_key")).sample(
        sampled_limit / limit, seed=0
    )
    return _select_hot_keys(sample_df.groupBy("_hot_key").count(), sampled_limit)


def _hot_keys_from_counts(
    lookup_df: DataFrame, keys: list[str], count_col: str
) -> DataFrame | None:
    """Find hot keys from precomputed counts. The null key has no count, so it is salted as a precaution."""
    limit = _rows_per_salt(lookup_df)
    null_cols = [
        F.lit(None).cast(lookup_df.schema[key].dataType).alias(key) for key in keys
    ]
    null_key_df = lookup_df.sparkSession.range(1, numPartitions=1).select(
        F.struct(*null_cols), F.lit(limit * _MAX_SALTS)
    )
    return _select_hot_keys(
        lookup_df.select(F.struct(*keys), count_col)
        .union(null_key_df)
        .toDF("_hot_key", "count"),
        limit,
    )


def _select_hot_keys(counts_df: DataFrame, limit: int) -> DataFrame | None:
    """Return the keys whose count exceeds ``limit`` with their number of salt buckets, or None if there are none."""
    hot_keys_df = (
        counts_df.filter(f"count > {limit}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_hot_key", f"int(least(ceil(count / {limit}), {_MAX_SALTS})) AS _salts"
        )
    )
    # Collect to the driver so that both sides of the join see exactly the same hot keys.
    collected_keys = hot_keys_df.toArrow()
    return (
        counts_df.sparkSession.createDataFrame(collected_keys, hot_keys_df.schema)
        if collected_keys.num_rows
        else None
    )


def _with_salt(
    df: DataFrame, hot_keys_df: DataFrame, keys: list[str], salt_sql: str
) -> DataFrame:
    flagged_df = df.join(
        F.broadcast(hot_keys_df), F.struct(*keys) == F.col("_hot_key"), "left"
    )
    return flagged_df.withColumn(SALT, F.expr(salt_sql)).drop("_hot_key", "_salts")
