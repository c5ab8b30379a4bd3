"""Rounding, division and 0/1 flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PRE_ROUND_DECIMALS = 8
# Below this limit, a value scaled by 1e8 fits safely in a double's mantissa.
_DOUBLE_PRECISION_LIMIT = "1e6"


def rounded(value: str, decimals: int) -> Column:
    """Round half away from zero (commercial rounding).

    The value is first rounded to 8 decimals to remove floating-point error: 1.005 is stored as
    1.00499999999999989 and must still become 1.01. Typical magnitudes use primitive arithmetic,
    which is ten times faster than the decimal type needed for large values.
    """
    return F.expr(rounded_sql(value, decimals))


def rounded_sql(value: str, decimals: int) -> str:
    """Return the SQL expression for :func:`rounded`."""
    if not 0 <= decimals < _PRE_ROUND_DECIMALS:
        raise ValueError(f"decimals must lie between 0 and {_PRE_ROUND_DECIMALS - 1}")
    divisor = 10 ** (_PRE_ROUND_DECIMALS - decimals)
    scaled_sql = f"((floor(abs({value}) * 1e{_PRE_ROUND_DECIMALS} + 0.5D) + {divisor // 2}) DIV {divisor})"
    decimal_sql = f"try_cast({value} AS DECIMAL(38, {_PRE_ROUND_DECIMALS}))"
    return f"""
        CASE WHEN abs({value}) < {_DOUBLE_PRECISION_LIMIT}
             THEN if(({value}) < 0, -1, 1) * {scaled_sql} / 1e{decimals}
             ELSE coalesce(double(round({decimal_sql}, {decimals})), {value})
        END"""


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient, or null if the denominator is 0 or null."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Return the quotient, or 0 if the denominator is 0, as is conventional for precision and recall."""
    return F.expr(
        f"coalesce(try_divide(double({numerator}), double({denominator})), 0D)"
    )


def flag(condition: str) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null. Unlike a boolean, it can be summed."""
    return F.expr(flag_sql(condition))


def flag_sql(condition: str) -> str:
    """Return the SQL expression for :func:`flag`."""
    return f"if({condition}, 1, 0)"
