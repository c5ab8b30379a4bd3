"""Write-audit-publish: a mart is published only after it passes its data quality checks."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from grainhouse.concurrency import run_concurrently
from grainhouse.models.building import MartBuild
from grainhouse.models.lineage import MARTS, stored_inputs
from grainhouse.models.warehouse import PUBLISH_DECISIONS, Source, Warehouse
from grainhouse.quality.catalogue import standard_checks
from grainhouse.quality.checks import ERROR, WARN, Tolerance, with_tolerances
from grainhouse.quality.suites import record_checks
from grainhouse.settings import DEFAULT_AS_OF
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.store import TableStore

PUBLISHED = "PUBLISHED"
FAILED = "FAILED"
BLOCKED = "BLOCKED"


class PublishDecision(NamedTuple):
    """A mart's publish status, with the reason if it was rejected."""

    model: str
    errors: int
    warnings: int
    status: str
    published_rows: int | None = None
    reason: str | None = None


def publish_gate(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    tolerances: Mapping[str, Tolerance] | None = None,
) -> DataFrame:
    """Build and audit unpublished versions of all marts, then publish only those that pass.

    A mart is BLOCKED if an upstream dependency has check errors or was rejected, and FAILED if one
    of its own checks reports an error. In both cases readers still see the previous version, and
    ``quality/publish_decisions`` records the reason. If there is no previous version, jobs that need
    the mart fail with that reason. Warnings never prevent publishing.
    """
    checks = with_tolerances(standard_checks(as_of=as_of), tolerances)
    store = TableStore(spark, output_dir)
    build = MartBuild(Warehouse.open(spark, source), store, MARTS)
    check_results, row_counts = run_concurrently(
        spark,
        lambda: record_checks(build.warehouse, checks, store),
        lambda: build.warehouse.row_counts(MARTS),
    )
    decisions = evaluate_publish_gate(check_results, row_counts)
    schema = """
        model string, errors bigint, warnings bigint, status string, published_rows bigint, reason string,
        version_before int"""
    rows = [
        (*decision, store.version(f"marts/{decision.model}")) for decision in decisions
    ]
    decisions_df = store.replace(PUBLISH_DECISIONS, literal_frame(spark, rows, schema))
    build.publish(
        decision.model for decision in decisions if decision.status == PUBLISHED
    )
    return decisions_df.drop("reason", "version_before")


def evaluate_publish_gate(
    check_results: Sequence[Row], row_counts: Mapping[str, int]
) -> list[PublishDecision]:
    """Return a publish decision for each mart based on the check results."""
    check_names = defaultdict(list)
    for result in check_results:
        check_names[result.model, result.status].append(
            ".".join(filter(None, (result.column_name, result.check_name)))
        )

    rejected_marts, decisions = set(), []
    for mart in MARTS:
        errors = sorted(check_names[mart, ERROR])
        failed_inputs = [
            name
            for name in stored_inputs(mart)
            if name in rejected_marts or check_names[name, ERROR]
        ]
        summary = (mart, len(errors), len(check_names[mart, WARN]))
        if failed_inputs:
            decisions.append(
                PublishDecision(
                    *summary,
                    BLOCKED,
                    reason=f"Unsound inputs: {', '.join(failed_inputs)}",
                )
            )
        elif errors:
            decisions.append(
                PublishDecision(
                    *summary, FAILED, reason=f"Checks in error: {', '.join(errors)}"
                )
            )
        else:
            decisions.append(
                PublishDecision(*summary, PUBLISHED, published_rows=row_counts[mart])
            )
        if failed_inputs or errors:
            rejected_marts.add(mart)
    return decisions
