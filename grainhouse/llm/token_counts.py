"""Exact token counts using overlap resynchronisation, so no single task has to encode a huge document.

A long text is split into chunks that overlap around each *split point*. The chunks are distributed
across tasks and encoded with offsets. Tokens near a chunk's edges may be wrong because they lack
context, so adjacent chunks are spliced at a token boundary that both have in their overlap and that
is proven stable, meaning it also occurs in the encoding of the full text. Each chunk contributes the
tokens between its two splice points.

Where split points have no such boundary, the *span* between the nearest splice points on either side
is treated as a separate text. Only that span is split again, with wider overlaps, until in the worst
case it is a single chunk.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainhouse.llm.arrays import lengths_to_offsets, expand_ranges, unpack_binary
from grainhouse.llm.documents import (
    DOCUMENT_KEY,
    doc_id,
    document_key_columns,
    text,
    prepare_texts,
    join_findings,
)
from grainhouse.llm.tasks import Columns, map_texts
from grainhouse.llm.tokenizing import (
    PORTION_BYTES,
    SegmentEncoder,
    json_encoder,
    broadcast_vocabulary,
)
from grainhouse.operators.joins import union_all
from grainhouse.sources.scratch import materialise

CHUNK_BYTES = 16 * 1024
OVERLAP_BYTES = 128

_CHUNK_GROWTH_FACTOR = 16
_DOCUMENT_COLUMNS = (*DOCUMENT_KEY, "n_bytes", "copies")
_POSITION_COLUMNS = ("origin", "length", "core")
_CHUNK_SCHEMA = ", ".join(
    f"{name} long" for name in (*_DOCUMENT_COLUMNS, *_POSITION_COLUMNS, "n_tokens")
)
_BOUNDARIES_SCHEMA = "head map<long, long>, tail map<long, long>"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    overlap_bytes: int = OVERLAP_BYTES,
) -> DataFrame:
    """Count each text's tokens as the tokenizer would, without added tokens, truncation or padding.

    A special token's string within a text counts as that token. Null and empty texts have no tokens.
    Token counts are independent of the chunk and overlap sizes.

    Args:
        tokenizer_path: Path to a tokenizer file in the ``tokenizers`` library's format.
        chunk_bytes: Distance between split points. Shorter texts are encoded directly, without chunking.
        overlap_bytes: Initial number of bytes a chunk extends past each of its split points.

    Returns:
        One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of chunks spliced).
    """
    if min(chunk_bytes, overlap_bytes) < 1:
        raise ValueError("chunk_bytes and overlap_bytes must be at least 1.")
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer_path)
    texts = documents.select(doc_id(), text())
    is_long = F.octet_length("text") > chunk_bytes
    schema = "doc_id long, n_bytes long, n_tokens long"
    unchunked_counts = map_texts(
        prepare_texts(texts.filter(~is_long)),
        partial(_count_unchunked, vocabulary),
        schema,
        PORTION_BYTES,
    )
    chunked_counts = _count_in_chunks(
        texts.filter(is_long), vocabulary, chunk_bytes, overlap_bytes
    )
    return unchunked_counts.withColumn("n_chunks", F.lit(1).cast("long")).unionByName(
        chunked_counts
    )


def _count_unchunked(vocabulary: Broadcast[str], rows: pa.RecordBatch) -> Columns:
    encoded = json_encoder(vocabulary.value).encode(rows["text"])
    sizes = (
        np.diff(offsets[encoded.text_places])
        for offsets in (encoded.byte_offsets, encoded.id_offsets)
    )
    return [rows["doc_id"], *sizes]


def _count_in_chunks(
    documents: DataFrame, vocabulary: Broadcast[str], size: int, overlap: int
) -> DataFrame:
    """Count tokens in passes, retrying unspliced spans with a wider overlap. Each text starts as a single span."""
    pending = documents
    spans = F.expr("array(struct(0L AS origin, bigint(octet_length(text)) AS length))")
    pass_results = []
    while True:
        encode = partial(_encode_chunks, vocabulary, size, overlap)
        chunks = map_texts(
            _split_into_chunks(pending, spans, size, overlap),
            encode,
            f"{_CHUNK_SCHEMA}, {_BOUNDARIES_SCHEMA}",
            PORTION_BYTES,
        )
        pass_results.append(materialise(_splice_chunks(chunks)))
        unaligned = (
            pass_results[-1].filter("size(spans) > 0").select(*DOCUMENT_KEY, "spans")
        )
        if unaligned.isEmpty():
            break
        pending, findings_col = join_findings(documents, unaligned, "inner")
        spans = F.col(findings_col)["spans"]
        overlap = overlap * _CHUNK_GROWTH_FACTOR
        size = max(size, 4 * overlap)
    totals = (
        union_all(pass_results)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in ("n_tokens", "n_chunks")])
    )
    exploded_totals = totals.withColumn("copy", F.expr("explode(sequence(1L, copies))"))
    return exploded_totals.select("doc_id", "n_bytes", "n_tokens", "n_chunks")


def _split_into_chunks(
    documents: DataFrame, spans: Column, size: int, overlap: int
) -> DataFrame:
    """Split each span into chunks that run from one split point (``core``) to the next, plus the overlaps.

    Duplicate rows are collapsed and counted in ``copies``. The text is wrapped in a single-element
    array because a direct column reference would copy the full text for every chunk.
    """
    start_expr = f"greatest(core - {overlap}, 0)"
    end_expr = f"least(core + {size + overlap}, span.length)"
    chunks_expr = f"""
        transform(array(bytes), whole -> flatten(transform(spans, span ->
            transform(sequence(0L, span.length - 1, {size}L), core -> struct(
                span.origin AS origin, span.length AS length, core,
                substring(whole, int(span.origin + {start_expr}) + 1, int({end_expr} - {start_expr})) AS text
            ))
        )))[0]
    """
    return (
        documents.select(
            *document_key_columns(),
            F.col("text").cast("binary").alias("bytes"),
            spans.alias("spans"),
        )
        .withColumn("n_bytes", F.length("bytes").cast("long"))
        .selectExpr(*DOCUMENT_KEY, "n_bytes", f"inline({chunks_expr})")
        .groupBy(*DOCUMENT_KEY, "n_bytes", *_POSITION_COLUMNS, "text")
        .agg(F.count("*").alias("copies"))
    )


def _encode_chunks(
    vocabulary: Broadcast[str], size: int, overlap: int, rows: pa.RecordBatch
) -> Columns:
    """Count each chunk's tokens, in total and before each stable boundary in its ``head`` and ``tail`` overlaps."""
    encoder = json_encoder(vocabulary.value)
    core_starts = rows["core"].to_numpy()
    chunk_starts = np.maximum(core_starts - overlap, 0)
    encoded = encoder.encode(_blank_unspliceable_chunks(encoder, rows, size, overlap))
    start_indices = encoded.text_places[:-1]
    end_indices = encoded.text_places[1:]
    batch_to_span_shifts = chunk_starts - encoded.byte_offsets[start_indices]

    def build_boundary_map(split_points: np.ndarray) -> pa.MapArray:
        first_indices, counts = _find_boundaries_in_overlap(
            split_points - chunk_starts,
            overlap,
            encoded.byte_offsets,
            encoded.text_places,
        )
        boundary_indices = expand_ranges(first_indices, counts)
        row_indices = np.repeat(np.arange(len(split_points)), counts)
        offsets = (
            encoded.byte_offsets[boundary_indices] + batch_to_span_shifts[row_indices]
        )
        tokens_before = (
            encoded.id_offsets[boundary_indices]
            - encoded.id_offsets[start_indices[row_indices]]
        )
        return pa.MapArray.from_arrays(
            lengths_to_offsets(counts), offsets, tokens_before
        )

    passthrough_columns = [
        rows[name] for name in (*_DOCUMENT_COLUMNS, *_POSITION_COLUMNS)
    ]
    token_counts = encoded.id_offsets[end_indices] - encoded.id_offsets[start_indices]
    return [
        *passthrough_columns,
        token_counts,
        build_boundary_map(core_starts),
        build_boundary_map(core_starts + size),
    ]


def _blank_unspliceable_chunks(
    encoder: SegmentEncoder, rows: pa.RecordBatch, size: int, overlap: int
) -> pa.Array:
    """Blank out chunks that have no stable boundary at a split point, since they will be split again anyway.

    An empty chunk can't be spliced at its other end either, so its neighbour there joins the retried span.
    """
    (data, offsets), core_starts = unpack_binary(rows["text"]), rows["core"].to_numpy()
    boundaries = encoder.cuts(data, offsets)
    head_splits = np.minimum(core_starts, overlap)
    chunk_bounds = np.searchsorted(boundaries, offsets)
    (_, head_counts), (_, tail_counts) = (
        _find_boundaries_in_overlap(split_points, overlap, boundaries, chunk_bounds)
        for split_points in (head_splits, head_splits + size)
    )
    is_first = core_starts == 0
    is_last = core_starts + size >= rows["length"].to_numpy()
    return pc.if_else(
        (is_first | (head_counts > 0)) & (is_last | (tail_counts > 0)),
        rows["text"],
        b"",
    )


def _find_boundaries_in_overlap(
    split_points: np.ndarray,
    overlap: int,
    boundaries: np.ndarray,
    chunk_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and count of the interior boundaries in the overlap around each split point.

    ``split_points`` holds one byte offset per chunk, relative to the start of that chunk.
    """
    start_indices = chunk_bounds[:-1]
    end_indices = chunk_bounds[1:]
    overlap_bounds = (
        np.searchsorted(boundaries, boundaries[start_indices] + split_points + delta)
        for delta in (-overlap, overlap)
    )
    lower, upper = (
        np.clip(indices, start_indices + 1, end_indices) for indices in overlap_bounds
    )
    return lower, upper - lower


def _splice_chunks(chunks: DataFrame) -> DataFrame:
    """For each document, sum the tokens of chunks spliced at both ends and collect the remaining ``spans``."""
    chunk_window = Window.partitionBy(*DOCUMENT_KEY, "origin").orderBy("core")
    prev_tail = F.lag(F.map_keys("tail")).over(chunk_window)
    next_head = F.lead(F.map_keys("head")).over(chunk_window)
    start_expr = (
        "if(before IS NULL, 0, array_min(array_intersect(before, map_keys(head))))"
    )
    stop_expr = (
        "if(after IS NULL, length, array_min(array_intersect(after, map_keys(tail))))"
    )
    token_count_expr = "if(after IS NULL, n_tokens, try_element_at(tail, stop)) - if(before IS NULL, 0, try_element_at(head, start))"
    spans_expr = """
        filter(
            zip_with(
                sort_array(collect_list(origin + start) FILTER (WHERE stop IS NULL)),
                sort_array(collect_list(origin + stop) FILTER (WHERE start IS NULL)),
                (opening, closing) -> struct(opening AS origin, closing - opening AS length)
            ),
            span -> span.length > 0
        ) AS spans
    """
    return (
        chunks.withColumns({"before": prev_tail, "after": next_head})
        .withColumns({"start": F.expr(start_expr), "stop": F.expr(stop_expr)})
        .withColumn("own", F.expr(token_count_expr))
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            *map(F.expr, ["sum(own) AS n_tokens", "count(own) AS n_chunks", spans_expr])
        )
    )
