"""Land extracts unchanged in raw tables, as an audit record of what was delivered."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grainhouse.concurrency import map_concurrently
from grainhouse.errors import MissingInputError, report_quality_issue
from grainhouse.operators.grouping import row_counts
from grainhouse.session import default_conf
from grainhouse.sources import drift, extracts
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import (
    INVENTORY,
    LABELS,
    SCHEMAS,
    SOURCE_TABLES,
    landing_layer,
)
from grainhouse.sources.store import Snapshot, TableStore

MANIFEST = "meta/load_manifest"

# Alternative extract names used by some source systems.
_EXTRACT_ALIASES = {"company_master": ("entity",)}


def raw_landing(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    conform: bool = False,
    carry_over: bool = False,
) -> DataFrame:
    """Land every extract in a directory unchanged and return the load manifest.

    Nothing is trimmed, cast or filtered. The defect labels, if present, go to the ``ml`` layer,
    separate from the models' inputs. Existing tables are replaced only after all extracts have been
    validated and written, so one bad file doesn't leave a mix of two deliveries.

    Args:
        conform: Conform mismatched extracts to their declared schema instead of rejecting them.
            Needed for files written by pandas, which have 64-bit flags and nanosecond timestamps.
        carry_over: Reuse the previously landed table for a missing extract instead of failing.
            Labels are optional and always carried over. The manifest includes these tables in its
            counts, and the stored manifest marks them as ``carried_over``.
    """
    return land_extracts(
        str(source),
        TableStore(spark, output_dir),
        conform=conform,
        carry_over=carry_over,
    )


def land_extracts(
    source_dir: str,
    store: TableStore,
    *,
    conform: bool = False,
    carry_over: bool = False,
    through: date | None = None,
) -> DataFrame:
    """Land extracts as in :func:`raw_landing`, excluding inventory rows extracted after ``through``, if set."""
    spark = store.spark
    extract_files = _discover_extracts(spark, source_dir)
    carried_over = _get_carried_over_tables(
        store,
        [name for name in (*SOURCE_TABLES, LABELS) if name not in extract_files],
        carry_over,
    )

    def write_draft(name: str) -> Snapshot:
        path = extracts.extract_path(source_dir, extract_files[name])
        source_df = spark.read.parquet(path)
        if conform:
            df = drift.conform(source_df, name)
        else:
            extracts.validate_schema(name, source_df.schema)
            df = spark.read.schema(_merge_schema(name, source_df.schema)).parquet(path)
        if through and name == INVENTORY:
            df = extracts.extracted_through(df, through)
        return store.draft(f"{landing_layer(name)}/{name}", df)

    with default_conf(spark, drift.NANOS_AS_LONG_CONF if conform else {}):
        drafts = dict(
            zip(
                extract_files,
                map_concurrently(spark, write_draft, extract_files),
                strict=True,
            )
        )
    tables = {name: store.read(draft) for name, draft in drafts.items()} | carried_over
    counts = row_counts(tables)
    for draft in drafts.values():
        store.publish(draft)

    manifest = [
        (landing_layer(name), name, counts[name], len(df.columns), name in carried_over)
        for name, df in tables.items()
    ]
    manifest.append(
        ("raw", "TOTAL", sum(counts[name] for name in SOURCE_TABLES), None, None)
    )
    schema = "layer string, table_name string, rows_loaded bigint, column_count int, carried_over boolean"
    return store.replace(MANIFEST, literal_frame(spark, manifest, schema)).drop(
        "carried_over"
    )


def _get_carried_over_tables(
    store: TableStore, missing_extracts: list[str], carry_over: bool
) -> dict[str, DataFrame]:
    """Return the previously landed tables to reuse for missing extracts."""
    existing_tables = {
        name: store.read(table)
        for name in missing_extracts
        if store.exists(table := f"{landing_layer(name)}/{name}")
    }
    missing_required = [name for name in missing_extracts if name != LABELS]
    if unavailable := [
        name
        for name in missing_required
        if not (carry_over and name in existing_tables)
    ]:
        raise MissingInputError(
            f"Not delivered and not carried over, so nothing was landed: {', '.join(unavailable)}"
        )
    if missing_required:
        report_quality_issue(
            f"Not delivered, so carried over: {', '.join(missing_required)}",
            strict=False,
        )
    return existing_tables


def _merge_schema(name: str, source_schema: StructType) -> StructType:
    """Append extra source columns to the declared schema so they remain available to future models."""
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    return StructType(
        [
            *declared_schema,
            *[
                field
                for field in source_schema
                if field.name.lower() not in declared_schema.names
            ],
        ]
    )


def _discover_extracts(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Map each extract found in ``source_dir`` to its file stem, which may be an alias."""
    extract_files = {
        name: file_stem
        for name in (*SOURCE_TABLES, LABELS)
        for file_stem in (*_EXTRACT_ALIASES.get(name, ()), name)
        if extracts.has_extract(spark, source_dir, file_stem)
    }
    if extract_files.keys().isdisjoint(SOURCE_TABLES):
        raise MissingInputError(
            f"{source_dir} holds no extracts; expected files such as {SOURCE_TABLES[0]}.parquet."
        )
    return extract_files
