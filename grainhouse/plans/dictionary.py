"""Data dictionary of tables and columns, generated from the built warehouse to prevent drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import map_concurrently
from grainhouse.models.building import ensure_built
from grainhouse.models.glossary import TABLE_DESCRIPTIONS, describe_column
from grainhouse.models.lineage import MARTS, MODELS, raw_sources
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.grouping import row_counts
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import LABELS, landing_layer
from grainhouse.sources.store import TableStore

COLUMN_DICTIONARY = "meta/data_dictionary"
TABLE_DICTIONARY = "meta/table_dictionary"
LABEL_COUNTS = "meta/label_counts"

_COLUMN_SCHEMA = """
    layer string, table_name string, column_name string, ordinal int, data_type string,
    table_rows bigint, table_columns int, description string, table_description string"""
_TABLE_SCHEMA = """
    layer string, table_name string, stored_as string, row_count bigint, column_count int,
    description string, source_tables string"""


def data_dictionary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Describe every mart column, with data types and table sizes read from the built tables.

    The stored table, ``meta/data_dictionary``, also covers the other models and the labels.
    """
    columns_df = write_dictionary(
        Warehouse.for_audit(spark, source), TableStore(spark, output_dir)
    )[COLUMN_DICTIONARY]
    return columns_df.filter("layer = 'marts'").drop("layer", "table_description")


def table_dictionary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Describe the grain, materialisation, size and source tables of every model and the label table."""
    return write_dictionary(
        Warehouse.for_audit(spark, source), TableStore(spark, output_dir)
    )[TABLE_DICTIONARY]


def write_dictionary(source: Warehouse, store: TableStore) -> dict[str, DataFrame]:
    """Write the data dictionary tables and return them by name. Labels are omitted if none have landed."""
    warehouse = ensure_built(source, MARTS)
    tables = {name: warehouse[name] for name in MODELS}
    if (labels_df := warehouse.landed_labels()) is not None:
        tables[LABELS] = labels_df
    counts = row_counts(tables)
    outputs = {
        COLUMN_DICTIONARY: literal_frame(
            store.spark, _column_entries(tables, counts), _COLUMN_SCHEMA
        ),
        TABLE_DICTIONARY: literal_frame(
            store.spark, _table_entries(tables, counts), _TABLE_SCHEMA
        ),
        LABEL_COUNTS: warehouse.labels()
        .groupBy("defect_type")
        .agg(F.expr("count(*) AS row_count")),
    }
    stored_dfs = map_concurrently(
        store.spark, lambda name: store.replace(name, outputs[name]), outputs
    )
    return dict(zip(outputs, stored_dfs, strict=True))


def _get_layer(name: str) -> str:
    return MODELS[name].layer if name in MODELS else landing_layer(name)


def _column_entries(
    tables: Mapping[str, DataFrame], counts: Mapping[str, int]
) -> list[tuple]:
    entries = []
    for name, df in tables.items():
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1):
            shape = (counts[name], len(df.columns))
            descriptions = (describe_column(name, column), TABLE_DESCRIPTIONS[name])
            entries.append(
                (
                    _get_layer(name),
                    name,
                    column,
                    ordinal,
                    data_type,
                    *shape,
                    *descriptions,
                )
            )
    return entries


def _table_entries(
    tables: Mapping[str, DataFrame], counts: Mapping[str, int]
) -> list[tuple]:
    entries = []
    for name, df in tables.items():
        stored_as = "table" if name in (*MARTS, LABELS) else "view"
        sources = ",".join(sorted(raw_sources(name))) if name in MODELS else None
        entries.append(
            (
                _get_layer(name),
                name,
                stored_as,
                counts[name],
                len(df.columns),
                TABLE_DESCRIPTIONS[name],
                sources or None,
            )
        )
    return entries
