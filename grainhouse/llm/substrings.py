"""Substring deduplication: remove every window of words that occurs more than once.

1. Recompression assigns each window an anchor, a high-level symbol that depends only on that window.
   Consecutive windows with the same anchor form one *span*, so far fewer rows than words are shuffled.
2. Spans whose anchor occurs more than once are duplicate candidates. All other windows are unique.
3. If all spans of an anchor contain the same words, all their windows are verified at once. This
   resolves the interior of long duplicates, regardless of the number of copies.
4. The remaining candidates, at the edges of duplicates, are verified window by window.

Words are compared by 128-bit digests. Groups are only counted, so no step compares copies pairwise.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from grainhouse.llm.arrays import (
    lengths_to_offsets,
    in_ranges_mask,
    outside_ranges_mask,
    pack_binary,
    expand_ranges,
    find_true_runs,
)
from grainhouse.llm.documents import (
    DOCUMENT_KEY,
    doc_id,
    select_keyed_texts,
    rewrite_texts,
    text,
    prepare_texts,
    join_findings,
)
from grainhouse.llm.recompression import find_window_anchors, hash_words
from grainhouse.llm.tasks import (
    Columns,
    batched_arrow_udf,
    map_partitions,
    map_texts,
    split_text_batches,
)
from grainhouse.llm.words import PORTION_BYTES, Words, iter_word_chunks
from grainhouse.operators.joins import lookup_join
from grainhouse.sources.scratch import eager_shuffle_cleanup, materialise, materialised

WINDOW = 35

_POSITION_DIGEST_SCHEMA = "doc_id long, text_hash long, start int, high long, low long"
_REPORT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, stop: int>>, kept string"


def dedup_substrings(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the words in the windows found by :func:`find_duplicate_windows`. No documents are dropped.

    Each span is removed with its trailing whitespace, or its leading whitespace if it ends the text.
    All other bytes are preserved.
    """
    remove_spans_udf = batched_arrow_udf(
        partial(_remove_spans, window=window), "string", PORTION_BYTES
    )
    return rewrite_texts(
        documents,
        find_duplicate_windows(documents, window),
        lambda findings: remove_spans_udf(_text_if_flagged(findings), findings),
    )


def build_substring_dedup_report(
    documents: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Report which words :func:`dedup_substrings` removes from each document.

    Returns:
        ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` ranges ``[start, stop)`` of zero-based
        word indices, and the ``kept`` words joined by single spaces.
    """
    joined, findings_col = join_findings(
        documents.select(doc_id(), text()), find_duplicate_windows(documents, window)
    )
    report_input = joined.withColumnRenamed(findings_col, "findings")
    return map_texts(
        report_input,
        partial(_build_report_batch, window=window),
        _REPORT_SCHEMA,
        PORTION_BYTES,
    )


def find_duplicate_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find every sequence of ``window`` words that occurs more than once, within or across documents.

    All occurrences count, including the first, so no tie-breaking is needed. Occurrences may overlap,
    and every window of a duplicate row is a duplicate. Texts shorter than ``window`` words have no
    windows. Words are compared without normalisation, ignoring the whitespace between them.

    Returns:
        One row per document with candidates: its ``DOCUMENT_KEY``, ``suspects`` (candidate spans of
        ``length`` windows, beginning at word ``start``) and ``cleared`` (the start positions of the
        candidate windows that proved unique).
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    span = F.struct("start", "length")
    with eager_shuffle_cleanup(documents.sparkSession), _find_candidate_spans(
        documents, window
    ) as candidates:
        unverified = (
            candidates.filter("NOT verified")
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set(span).alias("suspects"))
        )
        with materialised(unverified) as unverified:
            unique_windows = _find_unique_windows(documents, unverified, window)
            findings = candidates.select(
                *DOCUMENT_KEY, span.alias("suspects")
            ).unionByName(unique_windows, allowMissingColumns=True)
            aggregations = [
                F.collect_set(name).alias(name) for name in ("suspects", "cleared")
            ]
            return materialise(findings.groupBy(*DOCUMENT_KEY).agg(*aggregations))


@contextmanager
def _find_candidate_spans(documents: DataFrame, window: int) -> Iterator[DataFrame]:
    """Yield the spans whose anchor occurs more than once, marked ``verified`` if it has multiple spans, all identical."""
    schema = f"{_POSITION_DIGEST_SCHEMA}, length int, anchor long, recurs boolean"
    anchor_spans = map_partitions(
        select_keyed_texts(prepare_texts(documents)),
        partial(_iter_anchor_spans, window=window),
        schema,
    )
    with materialised(anchor_spans) as spans:
        shared_anchors = (
            spans.groupBy("anchor")
            .agg(
                F.expr("count(*) > 1 OR bool_or(recurs) AS is_shared"),
                F.expr(
                    "count(*) > 1 AND min(high) = max(high) AND min(low) = max(low) AS verified"
                ),
            )
            .filter("is_shared")
        )
        with materialised(
            shared_anchors.select("anchor", "verified")
        ) as shared_anchors:
            matched_spans = lookup_join(
                spans.select("anchor", *DOCUMENT_KEY, "start", "length"),
                shared_anchors,
                ["anchor"],
                "inner",
            )
            with materialised(matched_spans.drop("anchor")) as candidates:
                yield candidates


def _find_unique_windows(
    documents: DataFrame, unverified: DataFrame, window: int
) -> DataFrame:
    """Return the windows in unverified spans that occur only once.

    Aggregating a single-row group preserves its position, so no join is needed to recover it.
    """
    joined, findings_col = join_findings(
        documents.select(doc_id(), text()), unverified, "inner"
    )
    candidate_texts = joined.select("text", f"{findings_col}.*")
    windows = map_texts(
        candidate_texts,
        partial(_hash_candidate_windows, window=window),
        _POSITION_DIGEST_SCHEMA,
        PORTION_BYTES,
    )
    position_aggs = [F.min(name).alias(name) for name in (*DOCUMENT_KEY, "start")]
    digest_counts = windows.groupBy("high", "low").agg(
        F.count("*").alias("n"), *position_aggs
    )
    return digest_counts.filter("n = 1").select(
        *DOCUMENT_KEY, F.col("start").alias("cleared")
    )


def _text_if_flagged(findings: Column) -> Column:
    """Null out texts without findings, since UDF arguments are serialised to Python for every row."""
    return F.when(findings.isNotNull(), F.col("text"))


def _iter_anchor_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Yield the anchor spans of each chunk of text.

    A span that crosses a chunk boundary is split in two, which only makes it a candidate for verification.
    """
    for batch in split_text_batches(batches, PORTION_BYTES):
        for word_offset, words in iter_word_chunks(batch["text"], window - 1):
            yield _compute_anchor_spans(batch, words, word_offset, window)


def _compute_anchor_spans(
    rows: pa.RecordBatch, words: Words, word_offset: int, window: int
) -> Columns:
    """Group consecutive windows with the same anchor into spans.

    Texts are concatenated for recompression, which is safe because an anchor depends only on its window.
    """
    window_starts = expand_ranges(
        words.first[:-1], np.maximum(words.counts - window + 1, 0)
    )
    anchors, positions = (
        values.take(window_starts)
        for values in find_window_anchors(hash_words(words), window)
    )
    is_span_start = np.diff(words.text_of.take(window_starts), prepend=-1) != 0
    is_span_start[1:] |= anchors[1:] != anchors[:-1]
    span_starts = np.flatnonzero(is_span_start)
    lengths = np.diff(span_starts, append=len(window_starts))
    anchor_recurs = np.minimum.reduceat(positions, span_starts) < np.maximum.reduceat(
        positions, span_starts
    )
    span_columns = _position_and_digest(
        rows, words, window_starts[span_starts], lengths + window - 1, word_offset
    )
    return [*span_columns, lengths, anchors[span_starts].view(np.int64), anchor_recurs]


def _hash_candidate_windows(rows: pa.RecordBatch, window: int) -> Columns:
    words = Words(rows["text"])
    return _position_and_digest(
        rows, words, _candidate_starts(words, rows["suspects"]), window
    )


def _position_and_digest(
    rows: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    length: np.ndarray | int,
    word_offset: int = 0,
) -> Columns:
    row_indices = words.text_of[starts]
    digests = np.frombuffer(
        b"".join(map(xxh3_128_digest, words.phrases(starts, starts + length))), "<i8"
    )
    starts_in_document = word_offset + starts - words.first[row_indices]
    return [
        *(rows[name].take(row_indices) for name in DOCUMENT_KEY),
        starts_in_document,
        digests[::2],
        digests[1::2],
    ]


def _candidate_starts(words: Words, candidates: pa.ListArray) -> np.ndarray:
    starts, lengths = (field.to_numpy() for field in candidates.flatten().flatten())
    return expand_ranges(_document_word_offsets(words, candidates) + starts, lengths)


def _document_word_offsets(words: Words, lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        words.first[:-1], pc.fill_null(lists.value_lengths(), 0).to_numpy()
    )


def _removed_word_mask(
    words: Words, findings: pa.StructArray, window: int
) -> np.ndarray:
    candidates, unique_starts = (
        pc.struct_field(findings, name) for name in ("suspects", "cleared")
    )
    is_duplicate_start = np.zeros(len(words), bool)
    is_duplicate_start[_candidate_starts(words, candidates)] = True
    is_duplicate_start[
        _document_word_offsets(words, unique_starts)
        + unique_starts.flatten().to_numpy()
    ] = False
    starts, ends = find_true_runs(is_duplicate_start)
    return in_ranges_mask(len(words), starts, ends + window - 1)


def _find_removed_spans(
    words: Words, is_removed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of removed words, split at document boundaries."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_removed[:-1] & is_removed[1:]
    continues_span[words.first] = False
    return (
        np.flatnonzero(is_removed & ~continues_span[:-1]),
        np.flatnonzero(is_removed & ~continues_span[1:]) + 1,
    )


def _build_report_batch(rows: pa.RecordBatch, window: int) -> Columns:
    words = Words(rows["text"])
    is_removed = _removed_word_mask(words, rows["findings"], window)
    span_starts, span_ends = _find_removed_spans(words, is_removed)
    doc_offsets = words.first[words.text_of[span_starts]]
    spans = pa.StructArray.from_arrays(
        [
            pa.array(indices - doc_offsets, pa.int32())
            for indices in (span_starts, span_ends)
        ],
        ["start", "stop"],
    )
    word_sizes = np.diff(words.spaced_bounds)
    retained_texts = pack_binary(
        words.spaced[np.repeat(~is_removed, word_sizes)],
        lengths_to_offsets(word_sizes * ~is_removed)[words.first],
    )
    return [
        rows["doc_id"],
        words.counts,
        words.count_per_text(is_removed),
        pa.ListArray.from_arrays(np.searchsorted(span_starts, words.first), spans),
        _drop_last_byte(retained_texts),
    ]


def _remove_spans(column: pa.Array, findings: pa.StructArray, window: int) -> pa.Array:
    words = Words(column)
    span_starts, span_ends = _find_removed_spans(
        words, _removed_word_mask(words, findings, window)
    )
    row_indices = words.text_of[span_starts]
    is_prefix = span_starts == words.first[row_indices]
    is_suffix = span_ends == words.first[row_indices + 1]
    byte_starts = np.where(
        is_suffix & ~is_prefix,
        words.ends.take(span_starts - 1, mode="clip"),
        words.starts[span_starts],
    )
    byte_ends = np.where(
        is_suffix, words.ends[span_ends - 1], words.starts.take(span_ends, mode="clip")
    )
    bytes_removed_before = lengths_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(byte_starts, words.text_bounds)
    ]
    retained_bytes = words.data[
        outside_ranges_mask(len(words.data), byte_starts, byte_ends)
    ]
    return _drop_last_byte(
        pack_binary(retained_bytes, words.text_bounds - bytes_removed_before)
    )


def _drop_last_byte(values: pa.Array) -> pa.Array:
    return (
        pc.binary_replace_slice(values, -1, np.iinfo(np.int32).max, b"")
        .cast(pa.binary())
        .view(pa.string())
    )
