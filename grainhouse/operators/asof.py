"""Point-in-time lookup in a slowly changing dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainhouse.operators.grouping import aggregate_sorted
from grainhouse.operators.joins import lookup_join
from grainhouse.operators.ordered import with_rank_in_array

VERSIONS_PER_PAGE = 1000


def value_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    timestamp_col: str,
    value_col: str,
    page_size: int = VERSIONS_PER_PAGE,
) -> DataFrame:
    """Add the value as of each row's timestamp (``<value_col>_then``) and the current value (``<value_col>_now``).

    A range join would pair each row with every version of its key. Instead, a key's versions are
    collected into a sorted array (a page), attached with a lookup join and binary searched. Histories
    longer than one page use a multi-level index with a fan-out of ``page_size`` and one join per level.

    Args:
        versions_df: Dimension history with ``key``, ``value_col``, ``version_no`` (consecutive from 1),
            ``valid_from`` (null for no lower bound) and ``is_current``.
    """
    max_versions = versions_df.agg(F.max("version_no")).first()[0] or 1
    strides = [1]
    while strides[0] * page_size < max_versions:
        strides.insert(0, strides[0] * page_size)

    df = df.withColumn("_page", F.expr("0L"))
    for stride in strides:
        pages_df = _build_index_pages(versions_df, key, value_col, stride, page_size)
        joined_df = lookup_join(
            df,
            pages_df if stride == strides[0] else pages_df.drop(f"{value_col}_now"),
            [key, "_page"],
        )
        df = _with_entry_as_of(
            joined_df, timestamp_col, min(max_versions, page_size)
        ).withColumn("_page", F.expr("_entry.page"))
    return df.withColumn(f"{value_col}_then", F.expr("_entry.value")).drop(
        "_page", "_entry"
    )


def _build_index_pages(
    versions_df: DataFrame, key: str, value_col: str, stride: int, page_size: int
) -> DataFrame:
    """Collect every ``stride``-th version of each key into pages. Each entry points to its child page."""
    entry_sql = f"""struct(
        (version_no - 1) DIV {stride} AS page, coalesce(valid_from, TIMESTAMP_NTZ '0001-01-01') AS since,
        {value_col} AS value)"""
    return aggregate_sorted(
        versions_df.withColumn(
            "_page", F.expr(f"(version_no - 1) DIV {stride * page_size}")
        ),
        [key, "_page"],
        F.expr(
            f"sort_array(collect_list({entry_sql}) FILTER (WHERE (version_no - 1) % {stride} = 0)) AS _entries"
        ),
        F.expr(f"max({value_col}) FILTER (WHERE is_current = 1) AS {value_col}_now"),
    )


def _with_entry_as_of(df: DataFrame, timestamp_col: str, max_entries: int) -> DataFrame:
    """Replace ``_entries`` with the latest ``_entry`` starting at or before the row's timestamp, if any."""
    df = with_rank_in_array(
        df, "_started", "get(_entries, {}).since", timestamp_col, max_entries
    )
    return df.withColumn("_entry", F.expr("get(_entries, _started - 1)")).drop(
        "_entries", "_started"
    )
