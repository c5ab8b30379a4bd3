"""Select operator inputs from a documents table and join operator results back to it."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainhouse.operators.sizing import estimated_bytes

# Composite document key. The text hash distinguishes documents with null or duplicate ids.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Minimum stored text size that justifies a separate task.
_MIN_TASK_BYTES = 2 * 1024 * 1024


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key_columns() -> list[Column]:
    """Return the column expressions that compute ``DOCUMENT_KEY``."""
    return [doc_id(), F.xxhash64(text()).alias("text_hash")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text`` of every document."""
    return documents.select(*document_key_columns(), text())


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, partitioned for expensive processing.

    A small table with fewer files than cores is repartitioned first. Each partition is also sorted,
    so a retried task sees the same rows in the same order, as it would when scanning a file.
    """
    texts = documents.select(doc_id(), text())
    spark = documents.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(documents)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if (
        size_bytes >= num_cores * max_partition_bytes
        or not 0 < len(documents.inputFiles()) < num_partitions
    ):
        return texts
    return texts.repartition(
        num_partitions, *document_key_columns()
    ).sortWithinPartitions("doc_id", "text")


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join documents to a narrow table with one row per ``DOCUMENT_KEY``.

    Findings grow with the corpus, so they are never broadcast. A shuffle hash join with the findings
    as the build side shuffles the texts once and avoids sorting them.

    Returns:
        The documents with the findings added as a struct column, and that column's unique name.
    """
    findings_column = f"findings_{uuid4().hex}"
    nested_findings = findings.select(
        F.struct(*findings.columns).alias(findings_column)
    ).hint("shuffle_hash")
    join_condition = F.struct(*document_key_columns()) == F.struct(
        *[F.col(findings_column)[field].alias(field) for field in DOCUMENT_KEY]
    )
    return documents.join(nested_findings, join_condition, how), findings_column


def rewrite_texts(
    documents: DataFrame, findings: DataFrame, rewrite: Callable[[Column], Column]
) -> DataFrame:
    """Set ``text`` to ``rewrite(findings)`` for documents with findings, updating ``n_chars`` if present."""
    joined, findings_column = join_findings(documents, findings)
    has_no_findings = F.col(findings_column).isNull()
    rewritten = joined.withColumn(
        "text",
        F.when(has_no_findings, F.col("text")).otherwise(
            rewrite(F.col(findings_column))
        ),
    )
    if length_type := dict(documents.dtypes).get("n_chars"):
        length = F.length("text").cast(length_type)
        rewritten = rewritten.withColumn(
            "n_chars", F.when(has_no_findings, F.col("n_chars")).otherwise(length)
        )
    return rewritten.drop(findings_column)
