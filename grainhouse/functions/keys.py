"""Business key normalisation and surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainhouse.settings import Settings

_NON_NEGATIVE_MASK = 2**63 - 1


def trimmed(text: str) -> Column:
    """Trim fixed-width padding (spaces only), returning null if the result is empty."""
    return F.expr(trimmed_sql(text))


def trimmed_sql(text: str) -> str:
    """Return the SQL expression for :func:`trimmed`."""
    return f"CASE WHEN trim({text}) <> '' THEN trim({text}) END"


def surrogate_key(*key_cols: str) -> Column:
    """Return a deterministic, non-negative 63-bit hash of already trimmed key columns.

    Spark's hash skips nulls, so each column is preceded by a null indicator. Otherwise
    ``(null, 'A')`` and ``('A', null)`` would collide.
    """
    hash_args = ", ".join(f"{column} IS NULL, {column}" for column in key_cols)
    return F.expr(f"xxhash64({hash_args}) & {_NON_NEGATIVE_MASK}")


def resolve_key(key: str, settings: Settings) -> Column:
    """Default a null key to the unknown member's key so that downstream inner joins don't drop the row."""
    return F.expr(f"coalesce({key}, {settings.unknown_key})")
