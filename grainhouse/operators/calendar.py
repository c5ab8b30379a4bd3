"""Gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_date_range(df: DataFrame, date_col: str) -> tuple[date, date] | None:
    """Return the minimum and maximum date in a column, or None if it has no dates."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return None if min_date is None else (min_date, max_date)


def fill_missing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    date_range: tuple[date, date] | None,
) -> DataFrame:
    """Return one row per series and day in ``date_range``, filling missing days with zeros.

    Aggregation produces no row for a day without activity, which is often the day of interest.
    Each row is exploded into the dates up to the next row, avoiding a join to a calendar table.

    Args:
        daily_df: One row per series and day; all other columns are measures. Null keys form their own series.
    """
    if date_range is None:
        return daily_df.limit(0)
    min_date = F.lit(date_range[0])
    max_date = F.lit(date_range[1])
    measure_cols = [name for name in daily_df.columns if name not in (*keys, date_col)]
    window_spec = Window.partitionBy(*keys).orderBy(date_col)
    fill_start = F.when(F.lag(date_col).over(window_spec).isNull(), min_date).otherwise(
        F.col(date_col)
    )
    fill_end = F.coalesce(F.date_sub(F.lead(date_col).over(window_spec), 1), max_date)
    return (
        daily_df.filter(F.col(date_col).between(min_date, max_date))
        .withColumns({"_start": fill_start, "_end": fill_end})
        .withColumn(
            "_day_no", F.expr("explode(sequence(unix_date(_start), unix_date(_end)))")
        )
        .selectExpr(
            *keys,
            f"date_from_unix_date(_day_no) AS {date_col}",
            *[
                f"if(_day_no = unix_date({date_col}), {name}, 0) AS {name}"
                for name in measure_cols
            ],
        )
    )
