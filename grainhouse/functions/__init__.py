"""Scalar column functions shared by all models.

Each takes column names or Spark SQL expressions and returns a native ``Column`` expression, so all
of them support whole-stage code generation.
"""

from grainhouse.functions.dates import (
    date_key,
    key_date,
    month_start,
    null_if_epoch,
    reporting_time,
)
from grainhouse.functions.keys import resolve_key, surrogate_key, trimmed
from grainhouse.functions.numbers import flag, ratio_or_zero, rounded, safe_divide

__all__ = [
    "date_key",
    "flag",
    "key_date",
    "month_start",
    "null_if_epoch",
    "ratio_or_zero",
    "reporting_time",
    "resolve_key",
    "rounded",
    "safe_divide",
    "surrogate_key",
    "trimmed",
]
