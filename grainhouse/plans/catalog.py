"""Catalog views that expose the current build to SQL under stable names.

Each is a permanent view over the directories of one complete table version. Repointing a view is a
single catalog operation, and the directories of previous versions are retained, so readers never
see partial tables or duplicate rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grainhouse.concurrency import map_concurrently
from grainhouse.models.lineage import MARTS, MODELS
from grainhouse.models.staging import view_queries
from grainhouse.models.warehouse import Warehouse
from grainhouse.operators.grouping import row_counts
from grainhouse.operators.sizing import fits_broadcast
from grainhouse.plans.build import warehouse_build
from grainhouse.sources import files
from grainhouse.sources.landing import land_extracts
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import LABELS, SCHEMAS, SOURCE_TABLES
from grainhouse.sources.store import TableStore

SCHEMA_BY_LAYER = {
    "raw": "raw",
    "ml": "ml",
    "staging": "main_staging",
    "intermediate": "main_intermediate",
    "marts": "main_marts",
}


def sql_catalog_publish(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    *,
    first_through: date = date(2024, 12, 31),
) -> DataFrame:
    """Land, build and register views twice, and return each view's row count after each run.

    The first run loads the inventory extracts through ``first_through``; the second loads them all.
    To register views for an existing warehouse, call :func:`register_views`.
    """
    store, counts = TableStore(spark, output_dir), []
    for cutoff_date in (first_through, None):
        land_extracts(str(source), store, through=cutoff_date)
        warehouse_build(spark, store.root, store.root, check=False)
        counts.append(
            row_counts({name: spark.table(name) for name in register_views(store)})
        )
    rows = [
        (*name.split("."), counts[0][name], current_count)
        for name, current_count in counts[1].items()
    ]
    return literal_frame(
        spark,
        rows,
        "schema_name string, table_name string, first_rows bigint, current_rows bigint",
    )


def register_views(store: TableStore, with_staging: bool = True) -> list[str]:
    """Create or update a view over the current version of each warehouse table, and return the view names.

    Call this after every build or load. Versions rejected by the publish gate never become
    current, so they are not exposed.

    Args:
        with_staging: Whether to also register staging and intermediate models, provided the raw tables
            exist. These are views over the current raw table versions, so no data is rewritten.
    """
    spark = store.spark
    raw_tables = [f"raw/{name}" for name in SOURCE_TABLES]
    views = (
        _staging_views(store)
        if with_staging and all(map(store.exists, raw_tables))
        else {}
    )
    tables = [*raw_tables, f"ml/{LABELS}", *views, *[f"marts/{mart}" for mart in MARTS]]
    for schema in SCHEMA_BY_LAYER.values():
        location = f"{store.root}/catalog/{schema}".replace("'", "\\'")
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{location}'")

    def register_view(table: str) -> str:
        return _create_view(
            spark, table, views.get(table) or _current_version_query(store, table)
        )

    return map_concurrently(
        spark,
        register_view,
        [table for table in tables if table in views or store.exists(table)],
    )


def _staging_views(store: TableStore) -> dict[str, str]:
    warehouse = Warehouse(store.spark, store.root)
    raw_queries = {
        name: _current_version_query(
            store, f"raw/{name}", StructType.fromDDL(SCHEMAS[name]).names
        )
        for name in SOURCE_TABLES
    }
    queries = view_queries(
        raw_queries,
        warehouse.settings,
        few_companies=fits_broadcast(warehouse["company_master"]),
    )
    return {f"{MODELS[name].layer}/{name}": query for name, query in queries.items()}


def _current_version_query(
    store: TableStore, table: str, columns: Sequence[str] = ()
) -> str:
    """Return SQL that selects ``columns`` (all by default) from a stored table's current version."""
    if folders := store.folders(table):
        # Newer parts may have added columns. Only the oldest part's columns are sure to be in every file.
        columns = columns or store.spark.read.parquet(folders[0]).columns
        return f"SELECT {', '.join(map(_quote_identifier, columns))} FROM parquet.{_quote_identifier(files.build_glob(folders))}"
    df = store.read(table).select(*(columns or ["*"]))
    return f"SELECT {', '.join(f'NULL::{data_type} AS {_quote_identifier(column)}' for column, data_type in df.dtypes)} LIMIT 0"


def _create_view(spark: SparkSession, table: str, query: str) -> str:
    layer, name = table.split("/")
    qualified_name = f"{SCHEMA_BY_LAYER[layer]}.{name}"
    is_new = not spark.catalog.tableExists(qualified_name)
    spark.sql(f"{'CREATE' if is_new else 'ALTER'} VIEW {qualified_name} AS {query}")
    return qualified_name


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
