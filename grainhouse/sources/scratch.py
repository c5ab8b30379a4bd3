"""Materialise intermediate results on the cluster's shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from grainhouse.errors import GrainhouseError
from grainhouse.session import default_conf, enable_concurrent_writers
from grainhouse.sources import files

_PREFIX = "grainhouse"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise GrainhouseError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_PREFIX}-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``. What is written there ends with the application."""
    return f"{files.create_temporary_folder(spark, _get_scratch_root(spark), _PREFIX)}/scratch"


def materialise(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    Unlike a cached or checkpointed DataFrame, the result has accurate size statistics for join
    planning, and supports column pruning and partition pruning on ``partition_by``.
    """
    return _write_and_reload(frame, scratch_path(frame.sparkSession), partition_by)


@contextmanager
def materialised(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the files on context exit so long-running streams don't leak storage."""
    spark = frame.sparkSession
    with files.short_lived_folder(spark, _get_scratch_root(spark), _PREFIX) as temp_dir:
        yield _write_and_reload(frame, f"{temp_dir}/scratch")


@contextmanager
def successive_copies() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialise` for use in loops.

    Each call deletes the previous result after writing the new one. The last is deleted on context exit.
    """
    with ExitStack() as stack:

        def materialise_next(frame: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(materialised(frame))

        yield materialise_next


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends, rather than on garbage collection."""
    return default_conf(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _write_and_reload(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    if partition_by:
        enable_concurrent_writers(frame.sparkSession)
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
