"""Define and evaluate data quality checks: named groups of probes with a failure tolerance."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainhouse.models.warehouse import Warehouse
from grainhouse.quality.probes import Probe, find_failures
from grainhouse.sources.literals import literal_frame

PASS, WARN, ERROR = "PASS", "WARN", "ERROR"


@dataclass(frozen=True)
class Tolerance:
    """Failure count thresholds above which a check reports WARN or ERROR.

    Checks that always fail tend to get disabled, so tolerating a known baseline keeps them useful.
    """

    warn_above: int = 0
    error_above: int = 0


@dataclass(frozen=True)
class Check:
    """An assertion about a model. Its failure count is the sum across its probes."""

    model: str
    column_name: str | None
    check_name: str
    probes: tuple[Probe, ...]
    tolerance: Tolerance = Tolerance()
    suite: str = "custom"

    @property
    def name(self) -> str:
        """The fully qualified check name, such as ``dim_item.item_code.unique``."""
        return ".".join(
            part for part in (self.model, self.column_name, self.check_name) if part
        )


def with_tolerances(
    checks: Sequence[Check], tolerances: Mapping[str, Tolerance] | None
) -> list[Check]:
    """Return the checks with tolerance overrides applied by check name."""
    tolerances = tolerances or {}
    if unknown := tolerances.keys() - {check.name for check in checks}:
        raise ValueError(f"Unknown checks: {', '.join(sorted(unknown))}")
    return [
        replace(check, tolerance=tolerances.get(check.name, check.tolerance))
        for check in checks
    ]


def compute_findings(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Return check violations with the ``check`` name, ``failures`` count and JSON ``evidence``."""
    names = [check.name for check in checks]
    if len(set(names)) < len(names):
        raise ValueError("Every check needs a name of its own")
    probes = [
        (check_id, probe)
        for check_id, check in enumerate(checks)
        for probe in check.probes
    ]
    name_expr = f"array({', '.join(map(repr, names))})[check_id] AS `check`"
    return find_failures(warehouse, probes).selectExpr(
        name_expr, "failures", "evidence"
    )


def evaluate_findings(checks: Sequence[Check], findings_df: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_findings` output into one row per check with its ``failures`` and ``status``."""
    checks_df = literal_frame(
        findings_df.sparkSession,
        [
            (
                c.name,
                c.suite,
                c.model,
                c.column_name,
                c.check_name,
                *astuple(c.tolerance),
            )
            for c in checks
        ],
        """`check` string, suite string, model string, column_name string, check_name string,
           warn_above bigint, error_above bigint""",
    )
    totals_df = findings_df.groupBy("check").agg(F.expr("sum(failures) AS found"))
    return checks_df.join(totals_df, "check", "left").selectExpr(
        "suite",
        "model",
        "column_name",
        "check_name",
        "coalesce(found, 0) AS failures",
        f"""CASE WHEN found > error_above THEN '{ERROR}' WHEN found > warn_above THEN '{WARN}'
                 ELSE '{PASS}' END AS status""",
    )


def run_checks(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Evaluate the checks in one Spark query. A failing check never prevents another from running."""
    return evaluate_findings(checks, compute_findings(warehouse, checks))
