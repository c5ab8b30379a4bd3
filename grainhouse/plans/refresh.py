"""Full refresh pipeline, from landing to monitoring."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.models.lineage import DIMENSIONS, FACTS, LABOUR_FACT
from grainhouse.monitoring.anomalies import SCORED_TRANSACTIONS, anomaly_detection
from grainhouse.monitoring.volume import DAILY_VOLUME, volume_monitor
from grainhouse.operators.joins import union_all
from grainhouse.plans.build import warehouse_build
from grainhouse.quality.checks import ERROR, PASS, WARN
from grainhouse.quality.suites import RESULTS, quality_suite
from grainhouse.reports.labour import hours_by_company
from grainhouse.settings import DEFAULT_AS_OF, Settings
from grainhouse.sources.landing import MANIFEST, raw_landing
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.store import TableStore

STAGES = ("landing", "build", "quality", "anomalies", "volume")
STAGE_LOG = "meta/stage_log"

_LOG_SCHEMA = """
    entry_no int, source string, stage string, in_full_run boolean, succeeded boolean, error string,
    started_at timestamp, ended_at timestamp"""
_SUMMARY_SCHEMA = """
    source_rows bigint, label_rows bigint, dimension_rows bigint, fact_rows bigint,
    checks_passed bigint, checks_warned bigint, checks_errored bigint, rows_scored bigint,
    company_days bigint, volume_flags bigint, worst_unit_overstatement double"""


def full_refresh(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    stage: str | None = None,
    resume: bool = True,
    conform: bool = False,
    carry_over: bool = False,
    settings: Settings | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run the landing, build, quality and monitoring stages, and return summary metrics.

    Each stage reads the output of earlier stages and appends its outcome to ``meta/stage_log``.
    Checks with ERROR status are reported but don't fail the run. Metrics are null for stages that
    have never run.

    Args:
        stage: Run only this stage, which must be one of ``STAGES``.
        resume: Whether to resume an interrupted run on the same source after its last successful
            stage. If false, or if the previous run completed, all stages are rerun.
        conform: Whether landing casts extracts that don't match their declared schema.
        carry_over: Whether to reuse the table from an earlier delivery when an extract is missing.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"Unknown stage {stage}; the stages are {', '.join(STAGES)}")
    store = TableStore(spark, output_dir)
    source, root = str(source), store.root
    actions = {
        "landing": lambda: raw_landing(
            spark, source, root, conform=conform, carry_over=carry_over
        ),
        "build": lambda: warehouse_build(
            spark, root, root, settings=settings, check=False
        ),
        "quality": lambda: quality_suite(spark, root, root, as_of=as_of),
        "anomalies": lambda: anomaly_detection(spark, root, root),
        "volume": lambda: volume_monitor(spark, root, root),
    }
    if stage is not None:
        pending_stages = (stage,)
    else:
        pending_stages = _unfinished_stages(store, source) if resume else STAGES
    for name in pending_stages:
        _run_stage(store, source, name, actions[name], in_full_run=stage is None)
    return _build_summary(store)


def _unfinished_stages(store: TableStore, source: str) -> tuple[str, ...]:
    if not store.exists(STAGE_LOG):
        return STAGES
    last_entry = store.read(STAGE_LOG).orderBy(F.desc("entry_no")).first()
    # A standalone stage run may have changed the inputs of downstream stages.
    if last_entry.source != source or not last_entry.in_full_run:
        return STAGES
    return STAGES[STAGES.index(last_entry.stage) + last_entry.succeeded :] or STAGES


def _run_stage(
    store: TableStore, source: str, name: str, action: Callable, in_full_run: bool
) -> None:
    started_at = datetime.now(UTC)

    def log_outcome(error: str | None) -> None:
        entry_no = len(store.parts(STAGE_LOG)) + 1
        entry = (
            entry_no,
            source,
            name,
            in_full_run,
            error is None,
            error,
            started_at,
            datetime.now(UTC),
        )
        store.put_part(
            STAGE_LOG,
            f"entry-{entry_no}",
            literal_frame(store.spark, [entry], _LOG_SCHEMA),
        )

    try:
        if STAGES.index(name) > STAGES.index("build"):
            store.require(
                [f"marts/{mart}" for mart in (*DIMENSIONS, *FACTS)],
                needed_by=f"Stage {name}",
            )
        action()
    except Exception as error:
        log_outcome(f"{type(error).__name__}: {error}")
        raise
    log_outcome(None)


def _build_summary(store: TableStore) -> DataFrame:
    def aggregate_tables(
        tables: list[str], *aggregates: str, transform: Callable = lambda df: df
    ) -> list[DataFrame]:
        if not all(store.exists(table) for table in tables):
            return []
        return [
            union_all(transform(store.read(table)) for table in tables).selectExpr(
                *aggregates
            )
        ]

    def count_rows(marts: tuple[str, ...], alias: str) -> list[DataFrame]:
        tables = [f"marts/{mart}" for mart in marts]
        return aggregate_tables(
            tables, f"count(*) AS {alias}", transform=lambda df: df.select()
        )

    empty_summary_df = literal_frame(store.spark, [], _SUMMARY_SCHEMA)
    metric_dfs = [
        *aggregate_tables(
            [MANIFEST],
            "sum(if(table_name = 'TOTAL', rows_loaded, 0)) AS source_rows",
            "sum(if(layer = 'ml', rows_loaded, 0)) AS label_rows",
        ),
        *count_rows(DIMENSIONS, "dimension_rows"),
        *count_rows(FACTS, "fact_rows"),
        *aggregate_tables(
            [RESULTS],
            f"count_if(status = '{PASS}') AS checks_passed",
            f"count_if(status = '{WARN}') AS checks_warned",
            f"count_if(status = '{ERROR}') AS checks_errored",
        ),
        *aggregate_tables([SCORED_TRANSACTIONS], "count(*) AS rows_scored"),
        *aggregate_tables(
            [DAILY_VOLUME],
            "count(*) AS company_days",
            "count_if(is_anomaly) AS volume_flags",
        ),
        *aggregate_tables(
            [f"marts/{LABOUR_FACT}"],
            "max(overstatement) AS worst_unit_overstatement",
            transform=hours_by_company,
        ),
    ]
    summary_exprs = [f"max({name}) AS {name}" for name in empty_summary_df.columns]
    return union_all([empty_summary_df, *metric_dfs], fill_missing=True).selectExpr(
        *summary_exprs
    )
