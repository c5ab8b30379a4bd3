"""Jobs that run data quality checks. If the warehouse is already built, they read its marts without rebuilding."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from grainhouse.concurrency import map_concurrently
from grainhouse.errors import report_quality_issue
from grainhouse.models.building import ensure_built
from grainhouse.models.lineage import FACTS, MARTS
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.quality import checks
from grainhouse.quality.catalogue import standard_checks
from grainhouse.quality.checks import ERROR, PASS, WARN, Check, Tolerance
from grainhouse.settings import DEFAULT_AS_OF
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.store import Snapshot, TableStore

RESULTS = "quality/check_results"
FINDINGS = "quality/findings"


def record_checks(
    warehouse: Warehouse, selected_checks: Sequence[Check], store: TableStore
) -> list[Row]:
    """Run the checks concurrently by suite, write their findings and results, and return the results."""

    def write_findings(suite: str) -> Snapshot:
        suite_checks = [check for check in selected_checks if check.suite == suite]
        return store.draft(
            FINDINGS,
            checks.compute_findings(warehouse, suite_checks).hint("rebalance"),
            suite,
        )

    drafts = map_concurrently(
        warehouse.spark,
        write_findings,
        dict.fromkeys(check.suite for check in selected_checks),
    )
    store.publish(*drafts)
    return store.replace(
        RESULTS, checks.evaluate_findings(selected_checks, store.read(FINDINGS))
    ).collect()


def report_errors(results: Sequence[Row], strict: bool) -> None:
    """Warn if any check has error status, or raise in ``strict`` mode."""
    errors = [result for result in results if result.status == ERROR]
    if errors:
        models = ", ".join(sorted({result.model for result in errors}))
        report_quality_issue(
            f"{len(errors)} of {len(results)} checks are in error, on {models}.", strict
        )


def quality_suite(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    tolerances: Mapping[str, Tolerance] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all 70 checks and return pass, warning and error counts per suite and in total.

    Results are written to ``quality/check_results`` and failing rows and values to
    ``quality/findings``. Once both are written, errors emit a ``DataQualityWarning``, or raise
    ``DataQualityError`` if ``strict`` is set. ``tolerances`` are keyed by check name.
    """
    selected_checks = checks.with_tolerances(standard_checks(as_of=as_of), tolerances)
    warehouse = ensure_built(Warehouse.for_audit(spark, source), MARTS)
    results = record_checks(warehouse, selected_checks, TableStore(spark, output_dir))
    report_errors(results, strict)
    suites = dict.fromkeys(check.suite for check in selected_checks)
    summary_rows = [
        _summarise_suite(suite, [r for r in results if r.suite == suite])
        for suite in suites
    ]
    schema = """
        suite string, checks bigint, passed bigint, warned bigint, errored bigint, failures bigint,
        status string"""
    return literal_frame(
        spark, [*summary_rows, _summarise_suite("TOTAL", results)], schema
    )


def _summarise_suite(suite: str, results: Sequence[Row]) -> tuple:
    status_counts = Counter(result.status for result in results)
    worst_status = next(
        status for status in (ERROR, WARN, PASS) if status_counts[status]
    )
    failures = sum(result.failures for result in results)
    return (
        suite,
        len(results),
        status_counts[PASS],
        status_counts[WARN],
        status_counts[ERROR],
        failures,
        worst_status,
    )


def _run_suite(
    warehouse: Warehouse, suite: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    return checks.run_checks(warehouse, standard_checks(suite, as_of)).drop("suite")


def source_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check the keys, time zone flag and hour units of the raw extracts before a build."""
    return _run_suite(Warehouse.for_audit(spark, source), "source_checks")


def dimension_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the six dimensions have non-null, unique keys and valid codes."""
    return _run_suite(Warehouse.for_audit(spark, source), "dimension_checks")


def inventory_fact_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check the inventory fact's grain, keys and amounts. Up to nine duplicate keys only trigger a warning."""
    return _run_suite(Warehouse.for_audit(spark, source), "inventory_fact_checks")


def labour_fact_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check the keys, grain and ranges of the labour hours and labour variance facts."""
    return _run_suite(Warehouse.for_audit(spark, source), "labour_fact_checks")


def work_order_fact_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each work order is unique and references a known company and service module."""
    return _run_suite(Warehouse.for_audit(spark, source), "work_order_fact_checks")


def plausibility_checks(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check the built fact tables for missing rows and implausible dates, hours and percentages."""
    warehouse = ensure_built(Warehouse.for_audit(spark, source), FACTS)
    return _run_suite(warehouse, "plausibility_checks", as_of).drop(
        "model", "column_name"
    )


def check_findings(
    spark: SparkSession, source: Source, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return every failing row, key or value as JSON for remediation."""
    return checks.compute_findings(
        ensure_built(Warehouse.for_audit(spark, source), FACTS),
        standard_checks(as_of=as_of),
    )
