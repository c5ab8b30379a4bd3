import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest

from grainhouse import Settings
from grainhouse import functions as fn
from grainhouse.sources.literals import literal_frame


def evaluate_column(spark, column, schema, rows) -> list:
    return [
        row[0] for row in literal_frame(spark, rows, schema).select(column).collect()
    ]


def test_trimming_removes_only_spaces(spark):
    texts = [" A  ", "A\t", " A", "a b ", "   ", "", None]
    assert evaluate_column(spark, fn.trimmed("t"), "t string", zip(texts)) == [
        "A",
        "A\t",
        " A",
        "a b",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "zone", ["Europe/Oslo", "America/St_Johns", "Australia/Lord_Howe", "UTC"]
)
def test_reporting_time_handles_dst_transitions(spark, zone):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=53 * n, microseconds=n)
        for n in range(10_000)
    ]
    expected = [
        t.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        for t in timestamps
    ]
    converted = fn.reporting_time("t", "1", Settings(reporting_zone=zone))
    assert (
        evaluate_column(spark, converted, "t timestamp_ntz", zip(timestamps))
        == expected
    )


@pytest.mark.parametrize("calendar_start", [date(2024, 3, 31), date(1990, 1, 1)])
def test_reporting_time_is_exact_at_dst_boundaries_and_outside_calendar_range(
    spark, calendar_start
):
    boundaries = [
        datetime(2024, 3, 31),
        datetime(2024, 3, 31, 1),
        datetime(2024, 10, 27, 1),
        datetime(2024, 10, 28),
    ]
    timestamps = [
        boundary + timedelta(microseconds=n)
        for boundary in boundaries
        for n in (-1, 0, 1)
    ]
    timestamps += [datetime(1985, 7, 1), datetime(2031, 7, 1)]
    expected = [
        t.replace(tzinfo=UTC).astimezone(ZoneInfo("Europe/Oslo")).replace(tzinfo=None)
        for t in timestamps
    ]
    converted = fn.reporting_time(
        "t",
        "1",
        Settings(calendar_start=calendar_start, calendar_end=date(2024, 10, 27)),
    )
    assert (
        evaluate_column(spark, converted, "t timestamp_ntz", zip(timestamps))
        == expected
    )


def test_reporting_time_converts_only_utc_sources_then_applies_cutoff(spark):
    cutoff_day_ts = datetime(1970, 1, 2, 23)
    summer_ts = datetime(2024, 7, 1, 23)
    rows = [
        (summer_ts, 1),
        (summer_ts, 0),
        (summer_ts, None),
        (cutoff_day_ts, 1),
        (cutoff_day_ts, 0),
        (None, 1),
    ]
    actual = evaluate_column(
        spark,
        fn.reporting_time("t", "utc", Settings()),
        "t timestamp_ntz, utc int",
        rows,
    )
    assert actual == [
        datetime(2024, 7, 2, 1),
        summer_ts,
        summer_ts,
        datetime(1970, 1, 3),
        None,
        None,
    ]


def test_date_keys_round_trip_and_are_null_for_sentinel_dates(spark):
    dates = [
        date(2024, 2, 29),
        date(1970, 1, 3),
        date(1970, 1, 2),
        date(1900, 1, 1),
        None,
    ]
    keys = evaluate_column(spark, fn.date_key("d", Settings()), "d date", zip(dates))
    assert keys == [20240229, 19700103, None, None, None]
    assert evaluate_column(spark, fn.key_date("k"), "k int", zip(keys)) == [
        *dates[:2],
        None,
        None,
        None,
    ]


def test_surrogate_keys_distinguish_field_boundaries_and_nulls(spark):
    rows = [
        ("AB", "C"),
        ("A", "BC"),
        ("A|B", "C"),
        ("A", "B|C"),
        (None, "A"),
        ("A", None),
        ("~", "A"),
        (None, None),
    ]
    keys = evaluate_column(
        spark, fn.surrogate_key("a", "b"), "a string, b string", rows + rows
    )
    assert keys[: len(rows)] == keys[len(rows) :]
    assert len(set(keys)) == len(rows)
    assert min(keys) >= 0


@pytest.mark.parametrize("decimals", [0, 2, 3, 4])
def test_rounding_matches_decimal_arithmetic(spark, decimals):
    rng = random.Random(decimals)
    values = [1.005, -1.005, 2.675, 0.5, -0.00004, 999_999.995, 123_456_789.125, 7.5e14]
    values += [
        round(rng.uniform(-50, 50), 2) * round(rng.random() * 10 ** rng.randrange(9), 1)
        for _ in range(5000)
    ]

    def round_with_decimal(value: float) -> float:
        denoised = Decimal(repr(value)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        return float(denoised.quantize(Decimal(10) ** -decimals, ROUND_HALF_UP))

    assert evaluate_column(
        spark, fn.rounded("v", decimals), "v double", zip(values)
    ) == [round_with_decimal(v) for v in values]


def test_rounding_preserves_null_and_very_large_values(spark):
    assert evaluate_column(
        spark, fn.rounded("v", 2), "v double", zip([None, -1e300])
    ) == [None, -1e300]


def test_safe_divide_returns_null_for_zero_divisor_or_null_input(spark):
    rows = [(1, 4), (1, 0), (1, None), (None, 2)]
    assert evaluate_column(spark, fn.safe_divide("a", "b"), "a int, b int", rows) == [
        0.25,
        None,
        None,
        None,
    ]


def test_unknown_key_must_be_negative():
    with pytest.raises(ValueError, match="negative"):
        Settings(unknown_key=0)
