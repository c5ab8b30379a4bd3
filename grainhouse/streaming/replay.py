"""Incrementally replay a source's new rows to a stream.

A file can't be split across micro-batches, so each run copies the new rows into a *delivery* of smaller files,
preserving row order. A delivery is committed when it is published, and streams read only committed files.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from grainhouse.errors import DataQualityError
from grainhouse.models.warehouse import Warehouse
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import SCHEMAS
from grainhouse.sources.store import TableStore

# Maps each file path to its size and modification time.
FileListing = dict[str, str]


def deliver_new_rows(
    warehouse: Warehouse, store: TableStore, extract: str, file_count: int
) -> list[str]:
    """Publish a source's new rows in about ``file_count`` files or more, and return all delivery directories.

    Files may be added to an extract, and archived once they have been delivered. A source that was
    rewritten with all its earlier rows, or is passed as a DataFrame, is diffed against the deliveries.

    Raises:
        DataQualityError: If a file or row has changed since it was delivered.
    """
    table = f"replay/{extract}"
    listings_table = f"replay/{extract}_files"
    delivery_count = len(store.parts(table))
    previous_files = (
        dict(
            store.read_parts(listings_table, [_partition_name(delivery_count)])
            .select("path", "state")
            .collect()
        )
        if delivery_count
        else {}
    )
    locations = warehouse.raw_locations(extract)
    base_path = warehouse.extract_path(extract)
    current_files = _list_files(store.spark, locations) if locations else {}
    if changed_paths := sorted(
        path
        for path in current_files.keys() & previous_files.keys()
        if current_files[path] != previous_files[path]
    ):
        raise DataQualityError(
            f"Files have changed since they were streamed: {', '.join(changed_paths)}"
        )

    is_append_only = locations and (
        previous_files.keys() <= current_files.keys()
        or current_files.keys() <= previous_files.keys()
    )
    source_df = (
        _read(store.spark, extract, sorted(current_files), base_path)
        if locations
        else warehouse[extract]
    )
    if not delivery_count:
        new_df = source_df
    elif not is_append_only and _contains_all_rows(source_df, store.read(table)):
        new_df = source_df.exceptAll(store.read(table).select(source_df.columns))
    elif is_append_only or base_path:
        new_df, current_files = (
            _read(
                store.spark,
                extract,
                sorted(current_files.keys() - previous_files.keys()),
                base_path,
            ),
            current_files | previous_files,
        )
    else:
        raise DataQualityError(
            f"Rows of {extract} have changed or gone since they were streamed."
        )
    row_count = new_df.count()
    if row_count or current_files != previous_files or not delivery_count:
        partition = _partition_name(delivery_count + 1)
        store.put_part(
            listings_table,
            partition,
            literal_frame(
                store.spark, current_files.items(), "path string, state string"
            ),
        )
        draft = store.draft(
            table, new_df, partition, rows_per_file=math.ceil(row_count / file_count)
        )
        store.publish(draft, replacing=())
    return store.folders(table)


def _partition_name(delivery_number: int) -> str:
    return f"delivery-{delivery_number}"


def _list_files(spark: SparkSession, locations: list[str]) -> FileListing:
    files_df = spark.read.load(locations, "binaryFile", recursiveFileLookup=True)
    return dict(
        files_df.selectExpr(
            "path", "concat(length, ' bytes at ', unix_millis(modificationTime))"
        ).collect()
    )


def _read(
    spark: SparkSession, extract: str, paths: list[str], base_path: str | None
) -> DataFrame:
    """Read the given Parquet files, discovering partition values from subdirectories of ``base_path``."""
    if not paths:
        return literal_frame(spark, [], SCHEMAS[extract])
    is_directory = base_path and not paths[0].endswith(f"/{extract}.parquet")
    return spark.read.load(
        paths,
        "parquet",
        SCHEMAS[extract],
        **({"basePath": base_path} if is_directory else {}),
    )


def _contains_all_rows(source_df: DataFrame, delivered_df: DataFrame) -> bool:
    return (
        source_df.count() >= delivered_df.count()
        and delivered_df.select(source_df.columns).exceptAll(source_df).isEmpty()
    )
