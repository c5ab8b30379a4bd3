"""Time zone conversion, sentinel date handling and date keys."""

from bisect import bisect_left
from datetime import UTC, date, datetime, time, timedelta
from functools import cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from grainhouse.settings import Settings

_SECONDS_PER_DAY = 86_400
# Covers twenty years of DST transitions. Checking more would be slower than Spark's built-in conversion.
_MAX_OFFSET_PERIODS = 41


def _min_valid_timestamp_sql(settings: Settings) -> str:
    return f"TIMESTAMP_NTZ '{settings.epoch_cutoff + timedelta(days=1)} 00:00:00'"


@cache
def _offset_periods(
    zone: str, first: date, last: date
) -> tuple[tuple[datetime, int], ...]:
    """Return the UTC end time and offset in seconds of each period between a zone's offset transitions."""
    origin = datetime.combine(first, time())
    tz = ZoneInfo(zone)

    def offset_at(second: int) -> int:
        instant = origin.replace(tzinfo=UTC) + timedelta(seconds=second)
        return int(instant.astimezone(tz).utcoffset().total_seconds())

    end = ((last - first).days + 1) * _SECONDS_PER_DAY
    transitions = []
    for day_start in range(0, end, _SECONDS_PER_DAY):
        if (start_offset := offset_at(day_start)) != offset_at(
            day_start + _SECONDS_PER_DAY
        ):
            day_seconds = range(day_start, day_start + _SECONDS_PER_DAY)
            transitions.append(
                day_start
                + bisect_left(
                    day_seconds,
                    True,
                    key=lambda second, old=start_offset: offset_at(second) != old,
                )
            )
    return tuple(
        (origin + timedelta(seconds=second), offset_at(second - 1))
        for second in (*transitions, end)
    )


def _utc_to_local_sql(timestamp: str, settings: Settings) -> str:
    """Build SQL equivalent to ``convert_timezone`` that avoids parsing both zone names for every row.

    Within the calendar range, which covers nearly all rows, a few comparisons look up the offset instead.
    """
    fallback_sql = f"convert_timezone('UTC', '{settings.reporting_zone}', {timestamp})"
    periods = _offset_periods(
        settings.reporting_zone, settings.calendar_start, settings.calendar_end
    )
    if len(periods) > _MAX_OFFSET_PERIODS:
        return fallback_sql
    offset_cases = " ".join(
        f"WHEN {timestamp} < TIMESTAMP_NTZ '{end}' THEN {seconds}"
        for end, seconds in periods
    )
    start = f"TIMESTAMP_NTZ '{settings.calendar_start}'"
    end = f"TIMESTAMP_NTZ '{periods[-1][0]}'"
    shifted_sql = f"{timestamp} + CAST(CASE {offset_cases} END AS INTERVAL SECOND)"
    return f"if({timestamp} >= {start} AND {timestamp} < {end}, {shifted_sql}, {fallback_sql})"


def utc_to_reporting_zone(timestamp: str, settings: Settings) -> Column:
    """Convert a UTC timestamp to local time in the reporting time zone."""
    return F.expr(_utc_to_local_sql(timestamp, settings))


def reporting_time(timestamp: str, stores_utc: str, settings: Settings) -> Column:
    """Return local time in the reporting time zone, or null for a "no date" sentinel.

    Only sources that store UTC are converted. All others, including those with a null ``stores_utc``,
    already hold local time, and converting them would shift rows across day and month boundaries.
    """
    return F.expr(reporting_time_sql(timestamp, stores_utc, settings))


def reporting_time_sql(timestamp: str, stores_utc: str, settings: Settings) -> str:
    """Return the SQL expression for :func:`reporting_time`."""
    min_valid = _min_valid_timestamp_sql(settings)
    return f"""
        CASE WHEN {stores_utc} = 1 THEN
                 CASE WHEN {timestamp} >= convert_timezone('{settings.reporting_zone}', 'UTC', {min_valid})
                      THEN {_utc_to_local_sql(timestamp, settings)} END
             WHEN {timestamp} >= {min_valid} THEN {timestamp}
        END"""


def null_if_epoch(timestamp: str, settings: Settings) -> Column:
    """Return the timestamp unchanged, or null if it is a "no date" sentinel."""
    return F.expr(null_if_epoch_sql(timestamp, settings))


def null_if_epoch_sql(timestamp: str, settings: Settings) -> str:
    """Return the SQL expression for :func:`null_if_epoch`."""
    return f"CASE WHEN {timestamp} >= {_min_valid_timestamp_sql(settings)} THEN {timestamp} END"


def date_key(timestamp: str, settings: Settings) -> Column:
    """Convert a date or timestamp to a YYYYMMDD key. Nulls and "no date" sentinels yield null."""
    date_sql = f"date(if({timestamp} >= {_min_valid_timestamp_sql(settings)}, {timestamp}, NULL))"
    return F.expr(
        f"year({date_sql}) * 10000 + month({date_sql}) * 100 + day({date_sql})"
    )


def key_date(key: str) -> Column:
    """Convert a YYYYMMDD key to a date."""
    return F.expr(
        f"make_date(int({key} DIV 10000), int({key} DIV 100 % 100), {key} % 100)"
    )


def month_start(timestamp: str | Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")
