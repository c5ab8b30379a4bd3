import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grainhouse.llm.definitions import DEDUPLICATED_LINES_SQL
from grainhouse.llm.lines import dedup_lines, build_line_dedup_report
from grainhouse.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows, run_sql
from tests.llm.brute_force import collect_multiset, remove_duplicate_lines
from tests.llm.samples import table
from tests.plans import executed_plans


def test_removes_only_later_occurrences_of_line_runs(spark):
    documents = [
        (2, "x\na\n\nb\nc\nd\n \ny\na\nb"),
        (1, "a\nb\nc\nd"),
        (3, "b\nc\nd"),
        (4, None),
        (5, "a\nb\nc\r"),
    ]
    report = (
        build_line_dedup_report(table(spark, documents)).orderBy("doc_id").collect()
    )
    assert [
        (row.n_lines, row.n_removed, list(map(tuple, row.removed)), row.text)
        for row in report
    ] == [
        (4, 0, [], "a\nb\nc\nd"),
        (10, 7, [(1, 6), (8, 10)], "x\n \ny"),
        (3, 3, [(0, 3)], ""),
        (0, 0, [], ""),
        (3, 2, [(0, 2)], "c\r"),
    ]


def test_removes_one_and_two_line_duplicates_from_short_texts(any_spark):
    cases = [
        ("a\nb", "a\nb"),
        ("a", ""),
        ("a\n\nb", ""),
        ("c\nb\nd", "c\nd"),
        ("e\ne", "e"),
        ("f\nb\n\na\ng", "f\n\ng"),
    ]
    texts, expected = zip(*cases)
    assert collect_multiset(
        dedup_lines(table(any_spark, enumerate(texts))), "doc_id", "text"
    ) == Counter(enumerate(expected))


def test_keeps_each_non_blank_line_exactly_once(cramped_spark):
    rng = random.Random(0)
    lines = ["", "\t", "a", "b"] * 60 + [str(n) for n in range(400)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 20))) for _ in range(150)]
    deduped_texts = dict(
        dedup_lines(table(cramped_spark, enumerate(texts)))
        .select("doc_id", "text")
        .collect()
    )
    assert deduped_texts == dict(enumerate(remove_duplicate_lines(texts, 1, 2, 3)))
    assert sorted(" ".join(deduped_texts.values()).split()) == sorted(
        set(" ".join(texts).split())
    )


@pytest.mark.parametrize("min_run", [1, 2, 3, 5])
def test_winnowing_finds_all_duplicate_runs_with_few_distinct_lines(
    cramped_spark, min_run
):
    rng = random.Random(min_run)
    lines = ["", "\t", *"aaaabcdé"] + [str(n) for n in range(40 // min_run**2)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 40))) for _ in range(120)]
    deduped_df = dedup_lines(table(cramped_spark, enumerate(texts)), min_run)
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        enumerate(remove_duplicate_lines(texts, min_run))
    )


def test_dedup_preserves_columns_and_updates_n_chars_on_edge_cases(spark, documents):
    df = table(spark, documents)
    distinct_df = df.select("doc_id", "text").dropna(subset="text").distinct()
    ordered_rows = distinct_df.orderBy("doc_id", F.xxhash64("text")).collect()
    expected_texts = dict(
        zip(
            ordered_rows,
            remove_duplicate_lines([text for _, text in ordered_rows], 1, 2, 3),
        )
    )
    deduped_df = dedup_lines(df)
    assert deduped_df.dtypes == df.dtypes
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        (row[0], expected_texts.get(row)) for row in documents
    )
    assert deduped_df.where("NOT n_chars <=> length(text) OR runs <> 'runs'").isEmpty()


def test_scales_linearly_to_document_with_many_lines_and_runs(spark):
    text = "\n".join(f"line {number}\nsee\nyou\nsoon" for number in range(50_000))
    (row,) = build_line_dedup_report(table(spark, [(1, text)])).collect()
    assert (row.n_lines, row.n_removed, len(row.removed)) == (
        200_000,
        3 * 49_999,
        49_999,
    )


def test_query_matches_sql_definition_without_python_udfs(spark, medium_extracts):
    with executed_plans(spark) as plans:
        actual = deduplicated_lines(spark, medium_extracts).toArrow()
    assert_same_rows(
        actual, run_sql(medium_extracts, DEDUPLICATED_LINES_SQL, ["documents"])
    )
    assert plans and not re.search(
        "Python|Pandas|InArrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
