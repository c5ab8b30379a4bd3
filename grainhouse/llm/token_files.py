"""Read and write token ids as a single Simple-8b-encoded stream, ordered by ``doc_id``.

A token directory holds two Parquet tables, so Spark's writers can commit them on any file system
and retried tasks leave no partial output:

``frames``
    One row per frame of about a million ids from consecutive documents: their ``doc_ids`` and ``lengths``, and the
    binary ``words``, ``escapes``, ``word_offsets`` and ``escape_offsets`` of :mod:`grainhouse.llm.simple8b`.
    A frame holds ``n_tokens`` ids and starts at ``shard_offset`` within its ``shard``, the output of one task.
``shards``
    One row per ``shard`` with its ``shard_start``, the total number of ids in all preceding shards.
    This table is written last, so a directory without it is incomplete.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainhouse.llm import simple8b
from grainhouse.llm.arrays import lengths_to_offsets, pack_binary
from grainhouse.llm.documents import DOCUMENT_KEY, select_keyed_texts
from grainhouse.llm.tasks import Columns, map_partitions, split_text_batches
from grainhouse.llm.tokenizing import PORTION_BYTES, json_encoder, broadcast_vocabulary
from grainhouse.operators.joins import lookup_join

_ENCODED_SCHEMA = ", ".join(f"{name} binary" for name in simple8b.EncodedBlocks._fields)
_FRAME_SCHEMA = f"shard_offset long, n_tokens long, doc_ids array<long>, lengths array<long>, {_ENCODED_SCHEMA}"
# Frames are large and already compressed. Small row groups limit writer and reader memory usage.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_token_files(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null document ids sort first, ties are broken by text
    hash, and duplicate rows are preserved. Fails if ``path`` already contains token files.

    Args:
        tokenizer_path: Path to a tokenizer file in the ``tokenizers`` library's format.
    """
    spark = documents.sparkSession
    # Sort before tokenizing, because a sort evaluates its input twice (once for sampling).
    sorted_texts = select_keyed_texts(documents).orderBy(*DOCUMENT_KEY)
    frames = map_partitions(
        sorted_texts,
        partial(_encode_frames, broadcast_vocabulary(spark, tokenizer_path), end_id),
        _FRAME_SCHEMA,
    )
    frames.withColumn("shard", F.spark_partition_id()).write.options(
        **_WRITER_OPTIONS
    ).parquet(f"{path}/frames")
    # An unpartitioned window is safe here: there is only one row per write task.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_totals = (
        _frames(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_starts = shard_totals.select(
        "shard",
        F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0)).alias(
            "shard_start"
        ),
    )
    shard_starts.write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its offset in the stream), ``n_tokens`` and binary ``ids``."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        _read_frames_with_offsets(spark, path), _read_documents, schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read stream positions ``[start, stop)`` as one row per frame, with a ``start`` offset and binary ``ids``.

    Only the shards that overlap the range are read, and only the blocks that overlap it are decoded.
    """
    shard_bound_exprs = [
        f"max(shard) FILTER (WHERE shard_start <= {offset})"
        for offset in (max(start, 0), stop - 1)
    ]
    shard_filter = F.col("shard").between(
        *_read_shards(spark, path).selectExpr(*shard_bound_exprs).first()
    )
    overlaps_range = F.expr(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    frames = _read_frames_with_offsets(spark, path).filter(
        shard_filter & overlaps_range
    )
    encoded = frames.select("start", *simple8b.EncodedBlocks._fields)
    return map_partitions(
        encoded, partial(_read_range, start, stop), "start long, ids binary"
    )


def _frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_FRAME_SCHEMA}, shard int").parquet(f"{path}/frames")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("shard int, shard_start long").parquet(f"{path}/shards")


def _read_frames_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    frames = lookup_join(_frames(spark, path), _read_shards(spark, path), ["shard"])
    return frames.withColumn("start", F.expr("shard_start + shard_offset"))


def _encode_frames(
    vocabulary: Broadcast[str], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard_offset = 0
    for batch in split_text_batches(batches, PORTION_BYTES):
        ids, offsets = json_encoder(vocabulary.value).ids_per_text(
            batch["text"], end_id
        )
        list_columns = [
            pa.ListArray.from_arrays([0, len(batch)], values)
            for values in (batch["doc_id"], np.diff(offsets))
        ]
        yield [
            [shard_offset],
            [len(ids)],
            *list_columns,
            *([field.tobytes()] for field in simple8b.encode(ids)),
        ]
        shard_offset += len(ids)


def _iter_encoded_frames(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, simple8b.EncodedBlocks]]:
    for frame in (row for batch in batches for row in batch.to_struct_array()):
        fields = {
            name: np.frombuffer(frame[name].as_py(), dtype)
            for name, dtype in simple8b.DTYPES._asdict().items()
        }
        yield frame, simple8b.EncodedBlocks(**fields)


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for frame, encoded in _iter_encoded_frames(batches):
        lengths = frame["lengths"].values.to_numpy()
        offsets = lengths_to_offsets(lengths)
        ids = pack_binary(simple8b.decode(encoded), offsets)
        yield [
            frame["doc_ids"].values,
            frame["start"].as_py() + offsets[:-1],
            lengths,
            ids,
        ]


def _read_range(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for frame, encoded in _iter_encoded_frames(batches):
        frame_start = frame["start"].as_py()
        yield [
            [max(start, frame_start)],
            [
                simple8b.decode(
                    encoded, max(start - frame_start, 0), stop - frame_start
                ).tobytes()
            ],
        ]
