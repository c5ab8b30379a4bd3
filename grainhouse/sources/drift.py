"""Ingest one table from companies whose files have schema drift in column order, count and type."""

from collections.abc import Mapping
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from grainhouse.errors import MissingInputError, SchemaError
from grainhouse.operators.joins import union_all
from grainhouse.sources.extracts import schema_differences
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import SCHEMAS, landing_layer
from grainhouse.sources.store import TableStore

# The keys, timestamps and measures that each extract must have to be usable.
REQUIRED_COLUMNS = {
    "company_master": ("company_code", "stores_utc"),
    "item_master": ("item_code",),
    "item_master_changes": ("change_id", "item_code", "changed_at"),
    "warehouse_master": ("company_code", "warehouse_code"),
    "cost_component_master": ("cost_component_code",),
    "work_centre_master": ("company_code", "work_centre_code"),
    "inventory_cost_txn": ("company_code", "txn_timestamp", "total_amount"),
    "time_entries_modern": ("company_code", "booking_timestamp", "work_hours"),
    "time_entries_legacy": ("co", "work_date", "hours_worked"),
    "work_orders": ("company_code", "order_no", "order_timestamp"),
    "production_operations": ("company_code", "production_order", "planned_hours"),
    "defect_labels": ("defect_type",),
}

# Spark needs this setting to read nanosecond timestamps, and reads them as longs.
NANOS_AS_LONG_CONF = {"spark.sql.legacy.parquet.nanosAsLong": "true"}

_REPORT_SCHEMA = "layout string, column_name string, kind string, declared_type string, found_type string"


def land_drifted_extracts(
    spark: SparkSession,
    extract_name: str,
    layouts: Mapping[str, DataFrame],
    output_dir: str | None = None,
) -> DataFrame:
    """Union an extract's file sets with differing schemas into one raw table with a ``layout`` column.

    Columns are matched case-insensitively by name, never by position. Missing columns are filled
    with null rather than a default, and extra columns are dropped. All differences are written to
    ``meta/schema_drift_<extract_name>``, even if the load fails on a missing required column.

    Args:
        layouts: Mapping of layout name to its file set, read with its own schema.
    """
    if not layouts:
        raise MissingInputError(f"No file sets were given for {extract_name}.")
    store = TableStore(spark, output_dir)
    drift_report = [
        (layout, *astuple(difference))
        for layout, df in layouts.items()
        for difference in schema_differences(extract_name, df.schema)
    ]
    store.replace(
        f"meta/schema_drift_{extract_name}",
        literal_frame(spark, drift_report, _REPORT_SCHEMA),
    )
    unioned_df = union_all(
        conform(df, extract_name).withColumn("layout", F.lit(layout))
        for layout, df in layouts.items()
    )
    return store.replace(f"{landing_layer(extract_name)}/{extract_name}", unioned_df)


def conform(df: DataFrame, extract_name: str) -> DataFrame:
    """Select and cast columns to match the extract's declared schema."""
    source_fields = {field.name.lower(): field for field in df.schema}
    if missing_columns := [
        column
        for column in REQUIRED_COLUMNS[extract_name]
        if column not in source_fields
    ]:
        raise SchemaError(
            f"A file set of {extract_name} with {df.columns} lacks {', '.join(missing_columns)}."
        )
    schema = StructType.fromDDL(SCHEMAS[extract_name])
    return df.select(
        *[
            _cast_to_declared_type(field, source_fields.get(field.name)).alias(
                field.name
            )
            for field in schema
        ]
    )


def _cast_to_declared_type(
    declared_field: StructField, source_field: StructField | None
) -> Column:
    """Cast a source column to its declared type, failing the job on an invalid or truncated value."""
    if source_field is None:
        return F.lit(None).cast(declared_field.dataType)
    source_col = F.col(f"`{source_field.name}`")
    if source_field.dataType == declared_field.dataType:
        return source_col
    if (source_field.dataType, declared_field.dataType) == (
        LongType(),
        TimestampNTZType(),
    ):
        return F.expr(
            f"timestampadd(MICROSECOND, `{source_field.name}` DIV 1000, TIMESTAMP_NTZ '1970-01-01')"
        )
    cast_col = source_col.try_cast(declared_field.dataType)
    is_invalid = source_col.isNotNull() & cast_col.isNull()
    if isinstance(source_field.dataType, FractionalType) and isinstance(
        declared_field.dataType, IntegralType
    ):
        is_invalid |= cast_col != source_col
    error_prefix = F.lit(
        f"{source_field.name} is not a valid {declared_field.dataType.simpleString()}: "
    )
    return F.when(
        is_invalid, F.raise_error(F.concat(error_prefix, source_col.cast("string")))
    ).otherwise(cast_col)
