"""Test the skew-resistant operators against brute-force references, on both their fast and scalable paths."""

import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from grainhouse.operators import grouping
from grainhouse.operators.asof import value_as_of
from grainhouse.operators.calendar import fill_missing_days
from grainhouse.operators.grouping import max_row_per_key
from grainhouse.operators.joins import lookup_join, null_safe_lookup_join
from grainhouse.operators.keys import find_greedy_key
from grainhouse.operators.medians import median_and_mad, median_and_mad_by_histogram
from grainhouse.operators.outliers import compute_trimmed_statistics
from grainhouse.operators.quantiles import grouped_quantile, global_quantile
from grainhouse.operators.sizing import MAX_GROUP_ROWS, fits_broadcast
from grainhouse.sources.literals import literal_frame
from tests.brute_force import greedy_key_steps, mad, trimmed_statistics
from tests.comparing import collect_rows, collect_values
from tests.plans import executed_plans


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(1)
    return {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 8) for _ in range(901)],
        "narrow": [100 + rng.random() * 1e-9 for _ in range(700)] + [100.5, 100.9],
        "heavy tail": [round(10 * rng.paretovariate(1.2), 2) for _ in range(600)],
        "constant": [7.0] * 300,
        "two values": [0.0, 5.0] * 100,
        "short": [round(rng.gauss(20, 1), 1) for _ in range(19)] + [90.0, 95.0],
        "single": [-3.0],
    }


def make_key_value_df(session, groups, *extra_rows):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return literal_frame(session, [*rows, *extra_rows], "key string, value double")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_spark, how):
    df = literal_frame(
        any_spark, zip([1] * 400 + [None] * 300 + [9] * 200 + [2, 3, 3]), "k int"
    )
    lookup_df = literal_frame(
        any_spark, [(1, "a"), (2, "b"), (None, "null"), (4, "d")], "k int, v string"
    )
    assert collect_rows(lookup_join(df, lookup_df, ["k"], how)) == collect_rows(
        df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_handles_small_input_with_large_lookup_table(spark, how):
    df = literal_frame(spark, zip([7, 7, 8, None, -1]), "k bigint")
    lookup_df = spark.range(2_000_000).selectExpr("id AS k", "2 * id AS v")
    assert not fits_broadcast(lookup_df)
    assert collect_rows(lookup_join(df, lookup_df, ["k"], how)) == collect_rows(
        df.join(lookup_df.filter("k < 10"), "k", how)
    )


def test_null_safe_lookup_join_matches_null_keys(any_spark):
    df = literal_frame(
        any_spark, [(1, None)] * 200 + [(None, None), (2, "x")], "a int, b string"
    )
    lookup_df = literal_frame(
        any_spark, [(1, None, 10), (None, None, 20)], "a int, b string, v int"
    )
    assert Counter(
        collect_values(null_safe_lookup_join(df, lookup_df, ["a", "b"]), "v")
    ) == {10: 200, 20: 1, None: 1}


def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(cramped_spark):
    df = cramped_spark.range(6000, numPartitions=12).selectExpr("id DIV 5000 AS k")
    joined_df = lookup_join(
        df, cramped_spark.range(10).selectExpr("id AS k", "id AS v"), ["k"]
    )
    partition_sizes = collect_values(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("v").alias("rows")),
        "rows",
    )
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) < 4000


@pytest.mark.parametrize("q", [0.0, 0.5, 0.999, 1.0])
def test_grouped_quantile_matches_numpy(any_spark, groups, q):
    df = make_key_value_df(
        any_spark, groups | {None: [1.0, 2.0]}, ("wide", None), ("no values", None)
    )
    expected = {key: np.quantile(values, q) for key, values in groups.items()} | {
        None: 1 + q
    }
    assert dict(
        collect_rows(grouped_quantile(df, ["key"], "value", q))
    ) == pytest.approx(expected, rel=1e-15, abs=0)


@pytest.mark.parametrize("name", ["wide", "narrow", "two values"])
def test_global_quantile_matches_numpy(cramped_spark, groups, name):
    df = make_key_value_df(cramped_spark, {name: groups[name]}, (name, None))
    actual = [global_quantile(df, "value", q) for q in (0.5, 0.998)]
    assert actual == pytest.approx(
        np.quantile(groups[name], [0.5, 0.998]), rel=1e-15, abs=0
    )


def test_global_quantile_returns_none_for_empty_input(spark):
    assert global_quantile(make_key_value_df(spark, {}), "value", 0.5) is None


def test_median_and_mad_are_exact(any_spark, groups):
    result_df = median_and_mad(
        make_key_value_df(any_spark, groups, (None, 1.0), *[("nulls", None)] * 60),
        "key",
        ["value"],
    )
    expected = {
        key: (len(values), statistics.median(values), mad(values))
        for key, values in groups.items()
    }
    actual = {
        key: stats
        for key, *stats in collect_rows(
            result_df, "key", "row_count", "value_median", "value_mad"
        )
    }
    assert actual.pop("nulls") == [60, None, None]
    assert actual == {
        key: pytest.approx(values, rel=1e-14, abs=0) for key, values in expected.items()
    }


def test_histogram_median_and_mad_are_exact_across_distributions_and_sizes(any_spark):
    rng = random.Random(2)
    samplers = [
        lambda: rng.gauss(0, 1),
        lambda: rng.gauss(1000, 3),
        lambda: round(rng.gauss(-500, 1), 1),
        lambda: rng.choice([0, 100, 200]) + rng.gauss(0, 0.01),
        lambda: rng.choice([5.0, 5 + rng.random() / 100]),
        lambda: 1 + rng.randrange(3000) * 2**-52,
    ]
    samples = {
        f"{index} {size}": [sampler() for _ in range(size)]
        for index, sampler in enumerate(samplers)
        for size in (*range(1, 25), 400, 401)
    }
    result_df = median_and_mad_by_histogram(
        make_key_value_df(any_spark, samples), "key", ["value"]
    )
    assert collect_rows(result_df) == sorted(
        (key, len(xs), statistics.median(xs), mad(xs)) for key, xs in samples.items()
    )


def test_trimmed_statistics_match_brute_force(any_spark, groups):
    samples = {key: values for key, values in groups.items() if key != "wide"}
    samples["repeating"] = [
        float(min(round(value), 45)) for value in groups["heavy tail"]
    ] + [500.0] * 3
    actual = collect_rows(
        compute_trimmed_statistics(
            make_key_value_df(any_spark, samples, ("short", None)),
            "key",
            "value",
            3.5,
            20,
        )
    )
    assert [row[0] for row in actual] == sorted(samples)
    assert max(row[3] for row in actual) >= 3
    for key, *stats in actual:
        assert stats == pytest.approx(
            trimmed_statistics(samples[key]), rel=1e-14, abs=0
        )


def test_max_row_per_key_returns_one_complete_row(spark):
    rows = [
        ("a", None, "x"),
        ("a", 1, None),
        ("a", 1, "y"),
        ("a", 0, "z"),
        (None, 5, "n"),
        (None, 5, "n"),
    ]
    df = literal_frame(spark, rows, "key string, version int, payload string")
    assert collect_rows(max_row_per_key(df, ["key"], ["version"])) == [
        (None, 5, "n"),
        ("a", 1, "y"),
    ]


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_split_large_groups_is_independent_of_hot_key_limit(
    cramped_spark, monkeypatch, listed_keys
):
    monkeypatch.setattr(grouping, "MAX_HOT_KEYS", listed_keys)
    df = literal_frame(
        cramped_spark, zip("a" * 51 + "b" * 200 + "c" * 50 + "d"), "key string"
    )
    small, large = (
        Counter(collect_values(split_df, "key"))
        for split_df in grouping.split_large_groups(df, "key")
    )
    assert (small, large) == ({"c": 50, "d": 1}, {"a": 51, "b": 200})


def test_missing_days_are_filled_with_zeros(spark):
    days = [date(2024, 2, 27) + timedelta(days=n) for n in range(6)]
    df = literal_frame(
        spark,
        [("a", days[1], 4), ("a", days[5], 9), (None, days[3], 2)],
        "key string, day date, n int",
    )
    actual = collect_rows(fill_missing_days(df, ["key"], "day", (days[0], days[3])))
    assert actual == [
        *zip([None] * 4, days, [0, 0, 0, 2]),
        *zip("aaaa", days, [0, 4, 0, 0]),
    ]


@pytest.mark.parametrize("page_size", [4, 128])
def test_value_as_of_matches_linear_search(any_spark, page_size):
    hours = [datetime(2024, 1, 1) + timedelta(hours=n) for n in range(140)]
    history = defaultdict(list)
    history["long"] = [(None, -1.0)] + [
        (hours[2 * n + 2], float(n) if n % 9 else None) for n in range(64)
    ]
    history["new"] = [(hours[50], 5.0)]
    versions = [
        (key, version_no, valid_from, cost, int(version_no == len(key_versions)))
        for key, key_versions in history.items()
        for version_no, (valid_from, cost) in enumerate(key_versions, start=1)
    ]
    probes = [
        (key, ts) for key in ("long", "new", "absent", None) for ts in (None, *hours)
    ]

    def scan_history(key, ts):
        costs_to_date = [
            cost
            for valid_from, cost in history[key]
            if ts and (valid_from is None or valid_from <= ts)
        ]
        return (
            key,
            ts,
            costs_to_date[-1] if costs_to_date else None,
            history[key][-1][1] if history[key] else None,
        )

    result_df = value_as_of(
        literal_frame(any_spark, probes, "key string, at timestamp_ntz"),
        literal_frame(
            any_spark,
            versions,
            "key string, version_no int, valid_from timestamp_ntz, cost double, is_current int",
        ),
        "key",
        "at",
        "cost",
        page_size,
    )
    assert Counter(
        collect_rows(result_df, "key", "at", "cost_then", "cost_now")
    ) == Counter(scan_history(*p) for p in probes)


def test_find_greedy_key_matches_brute_force(any_spark):
    rng = random.Random(3)
    columns = ["constant", "coarse", "fine", "twin", "sparse"]
    rows = [
        (1, n // 40, n, n, rng.choice([None, None, 1, 2]))
        for n in (rng.randrange(2000) for _ in range(600))
    ]
    rows += [(1, None, None, None, None), (1, 7, None, None, None), *rows[:50]]

    expected = greedy_key_steps(rows, columns)
    assert (
        find_greedy_key(
            literal_frame(any_spark, rows, ", ".join(f"{name} int" for name in columns))
        )
        == expected
    )


def test_find_greedy_key_scales_partition_count_and_is_exact_under_skew(spark):
    session = spark.newSession()
    columns = ["moment", "line", "site"]
    session.conf.set(MAX_GROUP_ROWS, "100")
    rows = [(None if n % 3 == 0 else n // 4, n % 41, n % 5 or None) for n in range(900)]
    df = literal_frame(session, rows, "moment int, line int, site int")
    with executed_plans(session) as plans:
        assert find_greedy_key(df) == greedy_key_steps(rows, columns)
    assert not any("Expand" in plan for plan in plans)
    second_step_plan = next(plan for plan in plans if "Generate explode" in plan)
    assert int(
        re.search(r"hashpartitioning\(_hash#\w+, (\d+)\)", second_step_plan)[1]
    ) * 100 >= 2 * len(set(rows))


@pytest.mark.parametrize("rows", [[], [(1, 2)] * 3])
def test_find_greedy_key_returns_empty_for_at_most_one_distinct_row(spark, rows):
    assert find_greedy_key(literal_frame(spark, rows, "a int, b int")) == []
