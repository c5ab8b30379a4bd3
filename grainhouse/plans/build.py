"""The warehouse build job."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from grainhouse.concurrency import map_concurrently, run_concurrently
from grainhouse.models.building import MartBuild
from grainhouse.models.lineage import MODELS, raw_sources, with_upstream
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.quality.catalogue import standard_checks
from grainhouse.quality.suites import record_checks, report_errors
from grainhouse.settings import DEFAULT_AS_OF, Settings
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.store import TableStore


def warehouse_build(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    models: Sequence[str] = (),
    settings: Settings | None = None,
    check: bool = True,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the star schema from the raw tables and return each model's row count.

    The raw tables are validated and all marts are written before any is published, so an
    interrupted build leaves the previous versions intact and is safe to rerun. Staging and
    intermediate models remain views, available by name from a ``Warehouse``.

    Args:
        models: The models to build, along with their upstream dependencies. Defaults to all 21.
        settings: Reporting time zone, epoch cutoff, unknown key and calendar.
        check: Whether to run and record data quality checks on the built models.
        as_of: The cutoff after which the checks treat a transaction as future-dated.
    """
    warehouse = Warehouse.open(spark, source, settings)
    store = TableStore(spark, output_dir)
    selected_models = with_upstream(models or MODELS)
    raw_tables = set().union(*map(raw_sources, selected_models))
    map_concurrently(spark, warehouse.validate, raw_tables)

    build = MartBuild(warehouse, store, selected_models)
    checks = [
        c
        for c in standard_checks(as_of=as_of)
        if check and c.model in (*selected_models, *raw_tables)
    ]
    counts, check_results = run_concurrently(
        spark,
        lambda: build.warehouse.row_counts(selected_models),
        lambda: record_checks(build.warehouse, checks, store) if checks else [],
    )
    build.publish()
    report_errors(check_results, strict=False)
    rows = [(MODELS[name].layer, name, counts[name]) for name in selected_models]
    return literal_frame(spark, rows, "layer string, model string, row_count bigint")
