"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from os.path import commonprefix
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def build_glob(paths: Sequence[str]) -> str:
    """Build a glob matching exactly these paths, for readers that don't accept a list of paths."""
    common_dir = commonprefix(paths).rpartition("/")[0]
    return f"{common_dir}/{{{','.join(path.removeprefix(f'{common_dir}/') for path in paths)}}}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
    file_system, target_path = _resolve_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{path} was created by another writer")


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a UTF-8 text file. See :func:`create_file`."""
    create_file(spark, path, text.encode())


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def short_lived_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a directory from :func:`create_temporary_folder` and delete it when the context exits."""
    path = create_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
