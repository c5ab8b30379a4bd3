"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, so a job that fails midway
leaves nothing to read, and a merge cannot read the table it replaces. Here every write goes to a
new directory, and a small version file, created last, lists the directories that make up the table::

    <root>/<layer>/<table>/data/_write=<id>/_part=<name>/*.parquet
    <root>/<layer>/<table>/versions/0000000007.json

A table has one or more named partitions ("parts" in the API), such as one per load or month, so an
update rewrites only the affected partitions. Nothing is deleted. Each table supports one writer at a time.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from grainhouse.errors import MissingInputError
from grainhouse.session import enable_concurrent_writers
from grainhouse.sources import files
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.scratch import scratch_path

PARTITION_COLUMN = "_part"
_WRITE_ID_COLUMN = "_write"
_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class Snapshot:
    """A set of a table's data files. ``parts`` maps each partition name to its write ID."""

    table: str
    schema: StructType
    parts: dict[str, str]
    file_format: str = "parquet"


class TableStore:
    """Read and write versioned tables, named ``<layer>/<table>``, under a root directory.

    The root defaults to a scratch directory that is deleted when the Spark application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark)
        self._last_seen: dict[str, int] = {}

    def version(self, table: str) -> int:
        """Return the table's current version number, or 0 if none has been published.

        Version numbers are consecutive, so an exponential search finds the latest without a directory listing.
        """
        version, step = self._last_seen.get(table, 0), 1
        while step:
            if files.exists(self.spark, self._version_file(table, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen[table] = version
        return version

    def exists(self, table: str) -> bool:
        """Return whether the table has a published version."""
        return self.version(table) > 0

    def require(self, tables: Collection[str], needed_by: str) -> None:
        """Check that all the tables exist, raising ``MissingInputError`` that lists any missing ones."""
        if missing := [table for table in tables if not self.exists(table)]:
            raise MissingInputError(
                f"{needed_by} needs {', '.join(missing)}, which {self.root} lacks."
            )

    def parts(self, table: str) -> list[str]:
        """Return the table's partition names, or an empty list if it does not exist."""
        return list(self._snapshot(table).parts) if self.exists(table) else []

    def folders(self, table: str) -> list[str]:
        """Return the current version's data directories, for external readers."""
        return self._folders(self._snapshot(table))

    def superseded_folders(self, table: str) -> list[str]:
        """Return the data directories that the current version doesn't reference, for a retention job to remove.

        These include earlier versions, unpublished marts, and the draft of any write still in progress.
        """
        data_dir = self._data(table)
        all_dirs = [
            f"{data_dir}/{write_dir}/{partition_dir}"
            for write_dir in files.list_matching_names(
                self.spark, f"{data_dir}/{_WRITE_ID_COLUMN}=*"
            )
            for partition_dir in files.list_matching_names(
                self.spark, f"{data_dir}/{write_dir}/{PARTITION_COLUMN}=*"
            )
        ]
        return sorted(
            set(all_dirs).difference(self.folders(table) if self.exists(table) else ())
        )

    def read(self, table: str | Snapshot, *, with_part: bool = False) -> DataFrame:
        """Read a table's current version or a draft. Set ``with_part`` to include ``PARTITION_COLUMN``."""
        snapshot = table if isinstance(table, Snapshot) else self._snapshot(table)
        partition_fields = [
            StructField(_WRITE_ID_COLUMN, StringType()),
            StructField(PARTITION_COLUMN, StringType()),
        ]
        schema = StructType([*snapshot.schema, *partition_fields])
        if snapshot.parts:
            reader = self.spark.read.schema(schema).option(
                "basePath", self._data(snapshot.table)
            )
            df = reader.load(self._folders(snapshot), snapshot.file_format)
        else:
            df = literal_frame(self.spark, [], schema)
        return (
            df.drop(_WRITE_ID_COLUMN)
            if with_part
            else df.drop(_WRITE_ID_COLUMN, PARTITION_COLUMN)
        )

    def draft(
        self,
        table: str,
        df: DataFrame,
        partition: str = _DEFAULT_PARTITION,
        file_format: str = "parquet",
        rows_per_file: int = 0,
        compression: str | None = None,
    ) -> Snapshot:
        """Write a snapshot that is not visible to the table's readers until it is published.

        Rows are partitioned by ``PARTITION_COLUMN`` if present, and otherwise all written to ``partition``.
        """
        df = df.coalesce(1) if df.isLocal() else df
        write_id = uuid4().hex
        write_dir = f"{self._data(table)}/{_WRITE_ID_COLUMN}={write_id}"
        writer = (
            df.write.option("maxRecordsPerFile", rows_per_file)
            if rows_per_file
            else df.write
        )
        writer = writer.option("compression", compression) if compression else writer
        if PARTITION_COLUMN not in df.columns:
            writer.save(f"{write_dir}/{PARTITION_COLUMN}={partition}", file_format)
            return Snapshot(table, df.schema, {partition: write_id}, file_format)
        enable_concurrent_writers(df.sparkSession)
        writer.partitionBy(PARTITION_COLUMN).save(write_dir, file_format)
        partition_dirs = files.list_matching_names(
            self.spark, f"{write_dir}/{PARTITION_COLUMN}=*"
        )
        partitions = {
            name.removeprefix(f"{PARTITION_COLUMN}="): write_id
            for name in partition_dirs
        }
        return Snapshot(
            table, df.drop(PARTITION_COLUMN).schema, partitions, file_format
        )

    def publish(
        self,
        draft: Snapshot,
        *other_drafts: Snapshot,
        replacing: Collection[str] | None = None,
    ) -> None:
        """Atomically commit one or more drafts of a table as a new version.

        By default the drafts replace the whole table. If ``replacing`` is given, they replace only
        the listed partitions and the partitions they contain.
        """
        version = self.version(draft.table)
        partitions = {}
        if replacing is not None and version:
            current_partitions = self._snapshot(draft.table, version).parts
            partitions = {
                name: write_id
                for name, write_id in current_partitions.items()
                if name not in replacing
            }
        for snapshot in (draft, *other_drafts):
            partitions.update(snapshot.parts)
        metadata = {
            "schema": draft.schema.jsonValue(),
            "parts": partitions,
            "format": draft.file_format,
        }
        files.create_text_file(
            self.spark,
            self._version_file(draft.table, version + 1),
            json.dumps(metadata),
        )

    def replace(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result."""
        draft = self.draft(table, df, file_format=file_format)
        self.publish(draft)
        return self.read(draft)

    def put_part(self, table: str, partition: str, df: DataFrame) -> Snapshot:
        """Add or overwrite a partition. The write is idempotent, so retries never duplicate rows."""
        draft = self.draft(table, df, partition)
        self.publish(draft, replacing=())
        return draft

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` as a new partition unless it is empty."""
        draft = self.draft(table, df, f"added-{uuid4().hex}")
        if not self.read(draft).isEmpty():
            self.publish(draft, replacing=())

    def create_if_missing(self, table: str, schema: StructType) -> None:
        """Publish an empty table if the table does not exist."""
        if not self.exists(table):
            self.publish(Snapshot(table, schema, {}))

    def read_parts(self, table: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, including ``PARTITION_COLUMN``. Other partitions are pruned."""
        return self.read(table, with_part=True).filter(
            F.col(PARTITION_COLUMN).isin(list(partitions))
        )

    def _data(self, table: str) -> str:
        return f"{self.root}/{table}/data"

    def _folders(self, snapshot: Snapshot) -> list[str]:
        data_dir = self._data(snapshot.table)
        return [
            f"{data_dir}/{_WRITE_ID_COLUMN}={write_id}/{PARTITION_COLUMN}={name}"
            for name, write_id in snapshot.parts.items()
        ]

    def _version_file(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/versions/{version:010d}.json"

    def _snapshot(self, table: str, version: int | None = None) -> Snapshot:
        version = version or self.version(table)
        if not version:
            raise MissingInputError(f"There is no table {table} in {self.root}.")
        metadata = json.loads(
            files.read_text(self.spark, self._version_file(table, version))
        )
        schema = StructType.fromJson(metadata["schema"])
        return Snapshot(table, schema, metadata["parts"], metadata["format"])
