"""Builders for small test extracts defined row by row. All companies, codes and figures are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from grainhouse import Settings, Warehouse
from grainhouse.sources.schemas import SCHEMAS

UTC_COMPANY, LOCAL_COMPANY = 1, 2
NOON = datetime(2024, 6, 3, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# One valid default row per extract, in column order. Tests override only the values they need.
_DEFAULT_ROWS = {
    "company_master": (UTC_COMPANY, "North Works", "NW", "CLOUD", 1, "Europe/Oslo", 1),
    "item_master": ("BOLT", "Bolt", "FASTENER", "EA", 10.0),
    "item_master_changes": (1, "BOLT", "Bolt", "FASTENER", "EA", 11.0, NOON),
    "warehouse_master": (LOCAL_COMPANY, "MAIN", "Main store", 0),
    "cost_component_master": ("010", "Parts"),
    "work_centre_master": (UTC_COMPANY, "CELL", "Cell", 40.0, 50.0),
    "inventory_cost_txn": (
        LOCAL_COMPANY,
        "BOLT",
        "MAIN",
        "010",
        NOON,
        1,
        2.0,
        10.0,
        20.0,
        0,
        0,
        date(2024, 6, 4),
    ),
    "time_entries_modern": (
        UTC_COMPANY,
        "E1",
        NOON,
        3,
        "PO1",
        10,
        "CELL",
        2.0,
        "HR",
        50.0,
        0,
    ),
    "time_entries_legacy": (
        LOCAL_COMPANY,
        "E2",
        NOON.date(),
        "WO1",
        3.0,
        40.0,
        "SERVICE",
    ),
    "work_orders": (
        LOCAL_COMPANY,
        "WO1",
        NOON,
        datetime(2024, 6, 10, 9),
        30,
        1,
        "C1",
        1000.0,
        0,
    ),
    "production_operations": (
        UTC_COMPANY,
        "PO1",
        10,
        "CELL",
        8,
        4.0,
        50.0,
        200.0,
        NOON,
    ),
    "defect_labels": (
        LOCAL_COMPANY,
        "BOLT",
        "MAIN",
        "010",
        1,
        2.0,
        10.0,
        "CONTEXTUAL_PRICE",
    ),
}
COMPANIES = [
    {},
    {"company_code": LOCAL_COMPANY, "company_name": "South Service", "stores_utc": 0},
]
SINGLE_ROW_EXTRACTS = {name: [{}] for name in SCHEMAS if name != "company_master"}


def make_arrow_extract(name: str, rows: list[dict]) -> pa.Table:
    """Build an extract as an Arrow table, filling unspecified columns with valid defaults."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    defaults = dict(zip(schema.names, _DEFAULT_ROWS[name], strict=True))
    assert all(row.keys() <= defaults.keys() for row in rows)
    return pa.Table.from_pylist([defaults | row for row in rows], schema)


def make_extract(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_extract(name, rows), SCHEMAS[name])


def _with_default_extracts(extracts: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {name: [] for name in SCHEMAS} | {"company_master": COMPANIES} | extracts


def make_warehouse(
    spark: SparkSession, settings: Settings | None = None, **extracts: list[dict]
) -> Warehouse:
    """Build a warehouse with two default companies and the given extracts; all other extracts are empty."""
    tables = {
        name: make_extract(spark, name, rows)
        for name, rows in _with_default_extracts(extracts).items()
    }
    return Warehouse(spark, settings=settings, tables=tables)


def write_extracts(output_dir: Path, **extracts: list[dict] | None) -> str:
    """Write extracts as Parquet with the same defaults as :func:`make_warehouse`, skipping any set to None."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in _with_default_extracts(extracts).items():
        if rows is not None:
            pq.write_table(
                make_arrow_extract(name, rows), output_dir / f"{name}.parquet"
            )
    return str(output_dir)
