"""Read and validate source extracts, each a file or directory at ``<folder>/<name>.parquet``."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grainhouse.errors import SchemaError
from grainhouse.sources import files
from grainhouse.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class SchemaDifference:
    """A column-level mismatch between an extract's actual and declared schemas."""

    column_name: str
    kind: str
    declared_type: str | None
    found_type: str | None


def extract_path(folder: str, name: str) -> str:
    """Return the path of the named extract in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def has_extract(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the named extract exists in ``folder``."""
    return files.exists(spark, extract_path(folder, name))


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(extract_path(folder, name))


def extracted_through(inventory_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the inventory rows extracted on or before ``cutoff_date``."""
    return inventory_df.filter(f"extract_date <= DATE '{cutoff_date}'")


def schema_differences(name: str, source_schema: StructType) -> list[SchemaDifference]:
    """Return an extract's MISSING, RETYPED and EXTRA columns, ignoring name case and column order."""
    unmatched_fields = {field.name.lower(): field for field in source_schema}
    if len(unmatched_fields) < len(source_schema):
        raise SchemaError(
            f"{name} has columns that differ only in case: {source_schema.names}"
        )
    differences = []
    for declared_field in StructType.fromDDL(SCHEMAS[name]):
        declared_type = declared_field.dataType.simpleString()
        field = unmatched_fields.pop(declared_field.name, None)
        if field is None:
            differences.append(
                SchemaDifference(declared_field.name, "MISSING", declared_type, None)
            )
        elif field.dataType != declared_field.dataType:
            found_type = field.dataType.simpleString()
            differences.append(
                SchemaDifference(
                    declared_field.name, "RETYPED", declared_type, found_type
                )
            )
    return differences + [
        SchemaDifference(field.name, "EXTRA", None, field.dataType.simpleString())
        for field in unmatched_fields.values()
    ]


def validate_schema(name: str, source_schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type.

    Without this check, a missing column would be read as null.
    """
    errors = [
        f"{diff.column_name} should be {diff.declared_type} but is {diff.found_type or 'missing'}"
        for diff in schema_differences(name, source_schema)
        if diff.kind != "EXTRA"
    ]
    if errors:
        raise SchemaError(
            f"{name} does not match its declared schema: {'; '.join(errors)}"
        )
