"""Helpers for running this package's Arrow and NumPy code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grainhouse.llm.arrays import slice_by_bytes
from grainhouse.sources import files
from grainhouse.sources.scratch import scratch_path

Columns = Sequence[Sequence]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors via a zip archive in the shared scratch directory.

    Skipped if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts and _PACKAGE_DIR.is_dir():
            path = f"{scratch_path(spark)}/{_PACKAGE_DIR.name}-modules.zip"
            files.create_file(spark, path, _build_package_archive())
            spark.sparkContext.addPyFile(path)
            _shipped_contexts.add(spark.sparkContext)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns, as Arrow or NumPy arrays, in ``schema`` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, to bound a task's working memory."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int,
) -> DataFrame:
    """Apply ``function`` to each batch from :func:`split_text_batches`. It may return any number of rows."""
    return map_partitions(
        df,
        lambda batches: map(function, split_text_batches(batches, max_bytes)),
        schema,
    )


def batched_arrow_udf(
    function: Callable[..., pa.Array], return_type: str, max_bytes: int
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on batches with at most ``max_bytes`` in the first column."""
    ship_package(SparkSession.active())

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        row_slices = slice_by_bytes(columns[0], max_bytes)
        return pa.concat_arrays(
            [
                function(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    return F.arrow_udf(apply_in_batches, return_type)
