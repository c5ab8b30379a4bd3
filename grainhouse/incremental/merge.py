"""Upserts whose cost scales with the size of the change rather than the size of the table.

Tables are partitioned by key hash or by month, and only affected partitions are rewritten.
Readers see the previous snapshot until a merge completes.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainhouse.operators.grouping import max_row_per_key
from grainhouse.operators.joins import null_safe_lookup_join
from grainhouse.sources.scratch import materialised
from grainhouse.sources.store import PARTITION_COLUMN, TableStore

KEY_BUCKETS_CONF = "spark.grainhouse.keyBuckets"

_DEFAULT_KEY_BUCKETS = 16
_BUCKET_NAME_PATTERN = re.compile(r"\d+-of-(\d+)$")


def split_into_loads(
    df: DataFrame, timestamp_col: str, split_at: Sequence[date]
) -> list[DataFrame]:
    """Split rows into batches, starting a new one at each ``split_at`` date. Null timestamps go in the first."""
    lower_bounds = [
        "true",
        *[
            f"({timestamp_col} >= TIMESTAMP_NTZ '{day}') IS TRUE"
            for day in sorted(split_at)
        ],
        "false",
    ]
    return [
        df.filter(f"({bound}) AND NOT ({next_bound})")
        for bound, next_bound in pairwise(lower_bounds)
    ]


def key_bucket(
    store: TableStore, table: str, key: str, default_count: int = _DEFAULT_KEY_BUCKETS
) -> Column:
    """Return the name of a key's hash bucket. An already bucketed table keeps its original bucket count."""
    existing_counts = (
        int(match[1])
        for partition in store.parts(table)
        if (match := _BUCKET_NAME_PATTERN.search(partition))
    )
    num_buckets = next(existing_counts, None) or int(
        store.spark.conf.get(KEY_BUCKETS_CONF, str(default_count))
    )
    return F.expr(f"concat(pmod(xxhash64({key}), {num_buckets}), '-of-{num_buckets}')")


def get_partition_names(df: DataFrame) -> list[str]:
    """Return the distinct partition names in ``df``."""
    return [
        row[PARTITION_COLUMN]
        for row in df.select(PARTITION_COLUMN).distinct().collect()
    ]


def overwrite_partitions(
    store: TableStore, table: str, partitions: Collection[str], df: DataFrame
) -> None:
    """Atomically replace the given partitions with ``df``, which must include ``PARTITION_COLUMN``."""
    store.publish(
        store.draft(table, df.hint("rebalance", PARTITION_COLUMN)), replacing=partitions
    )


def quarantine(store: TableStore, table: str, rejected: DataFrame) -> None:
    """Append rejected rows to a permanent quarantine table. Reruns and redeliveries don't add duplicates."""
    store.create_if_missing(table, rejected.schema)
    store.append(
        table, rejected.exceptAll(store.read(table)) if store.parts(table) else rejected
    )


def merge(
    store: TableStore,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> None:
    """Upsert ``incoming``, keeping the existing or incoming row with the highest ``precedence`` per key.

    Loads are therefore idempotent and can arrive in any order. Ties go to the incoming row.
    The table is bucketed by the first key.
    """
    with winning_rows(store, table, incoming, keys, precedence) as upserts:
        replace_by_key(store, table, upserts, keys)


@contextmanager
def winning_rows(
    store: TableStore,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> Iterator[DataFrame]:
    """Yield the incoming rows that :func:`merge` would insert or update, materialised until the context exits."""
    store.create_if_missing(table, incoming.schema)
    upserts = max_row_per_key(incoming, keys, precedence)
    if store.parts(table):
        stored = store.read_parts(
            table, _get_candidate_partitions(store, table, incoming, keys[0])
        )
        stored_lookup = stored.select(
            *keys, F.struct(*incoming.columns).alias("_stored")
        )
        has_precedence = F.struct(*precedence) >= F.struct(
            *[F.col(f"_stored.{name}") for name in precedence]
        )
        should_upsert = F.col("_stored").isNull() | has_precedence & (
            F.struct(*incoming.columns) != F.col("_stored")
        )
        joined = null_safe_lookup_join(
            upserts, stored_lookup, keys, sample_from=incoming
        )
        upserts = joined.filter(should_upsert).drop("_stored").distinct()
    with materialised(upserts) as materialised_upserts:
        yield materialised_upserts


def replace_by_key(
    store: TableStore, table: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Delete stored rows whose keys appear in ``df`` and insert ``df``. Unaffected buckets are not rewritten."""
    store.create_if_missing(table, df.schema)
    affected_partitions = (
        _get_candidate_partitions(store, table, df, keys[0])
        if store.parts(table)
        else []
    )
    if affected_partitions:
        stored = store.read_parts(table, affected_partitions).drop(PARTITION_COLUMN)
        df = null_safe_lookup_join(
            stored, df.select(*keys).distinct(), keys, "left_anti"
        ).unionByName(df)
    if affected_partitions or not store.parts(table):
        overwrite_partitions(
            store,
            table,
            affected_partitions,
            df.withColumn(PARTITION_COLUMN, key_bucket(store, table, keys[0])),
        )


def read_rows_matching_key(
    store: TableStore, table: str, df: DataFrame, key: str
) -> DataFrame:
    """Return stored rows whose bucketing key appears in ``df``, pruning all other buckets."""
    stored = store.read_parts(
        table, _get_candidate_partitions(store, table, df, key)
    ).drop(PARTITION_COLUMN)
    return null_safe_lookup_join(stored, df.select(key).distinct(), [key], "left_semi")


def _get_candidate_partitions(
    store: TableStore, table: str, df: DataFrame, key: str
) -> list[str]:
    """Return partitions that may contain the keys in ``df``: their buckets, plus any that other jobs wrote unbucketed."""
    unbucketed = [
        partition
        for partition in store.parts(table)
        if not _BUCKET_NAME_PATTERN.search(partition)
    ]
    return unbucketed + get_partition_names(
        df.withColumn(PARTITION_COLUMN, key_bucket(store, table, key))
    )


def merge_by_month(
    store: TableStore,
    table: str,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    timestamp_col: str,
) -> None:
    """Like :func:`merge`, but partitioned by month for changes that cluster in time. Ties go to the greater row.

    Only partitions that receive a row or contain an incoming key are rewritten. If ``timestamp_col``
    is one of the keys, no other partitions are read.
    """
    store.create_if_missing(table, incoming.schema)
    month = F.expr(
        f"coalesce(string(year({timestamp_col}) * 100 + month({timestamp_col})), 'undated')"
    )
    candidates = incoming.withColumn(PARTITION_COLUMN, month)
    affected_partitions = []
    if store.parts(table):
        months = candidates.select(PARTITION_COLUMN)
        join_key = F.struct(*keys).alias("_key")
        if timestamp_col not in keys:
            stored = store.read(table, with_part=True).select(
                join_key, PARTITION_COLUMN
            )
            months = months.union(
                stored.join(
                    incoming.select(join_key).distinct(), "_key", "left_semi"
                ).select(PARTITION_COLUMN)
            )
        if not (affected_partitions := get_partition_names(months)):
            return
        candidates = candidates.unionByName(
            store.read_parts(table, affected_partitions)
        )
    overwrite_partitions(
        store, table, affected_partitions, max_row_per_key(candidates, keys, precedence)
    )
