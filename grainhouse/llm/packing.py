"""Packing documents into training sequences by bounded-space online best fit (Csirik and Johnson, 2001).

Only documents longer than a sequence are split. Each piece goes into the open sequence with the
tightest fit. If none has room, a new one is opened, first closing the fullest if the limit is reached.

Pieces are placed as they arrive, so each task packs its own tokenized output without a shuffle or
buffering token ids. Packing is deterministic when a task is retried on the same rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainhouse.llm.arrays import lengths_to_offsets, pack_binary, expand_ranges
from grainhouse.llm.documents import prepare_texts
from grainhouse.llm.tasks import Columns, map_partitions, split_text_batches
from grainhouse.llm.tokenizing import PORTION_BYTES, json_encoder, broadcast_vocabulary

SEQUENCE_LENGTH = 4096
MAX_OPEN_BINS = 1024

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, bin long, offset long"
)


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``n`` of a bitset is set if any bin has exactly ``n`` free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._by_free_space: defaultdict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin with room for it, and return the bin id and the item's offset."""
        if candidate_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._bitset))
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            self._by_free_space[free_space - length].append(bin_id)
            self._bitset |= 1 << free_space - length
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        if len(self._by_free_space[free_space]) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return self._by_free_space[free_space].pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and assign every piece a position in a sequence.

    A null or empty text yields one piece containing only ``end_id``. Ties between equally full sequences
    go to the most recently updated one. If the input comes directly from a shuffle, its row order may
    change on task retry, so materialise the result before shuffling it again.

    Args:
        tokenizer: A tokenizer file in the ``tokenizers`` library format.

    Returns:
        One row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
        ``length``, binary ``ids``, ``sequence_id`` (not consecutive) and ``offset`` in that sequence.
    """
    if min(sequence_length, open_bins) < 1:
        raise ValueError("sequence_length and open_bins must be at least 1.")
    vocabulary = broadcast_vocabulary(documents.sparkSession, tokenizer)
    pack_fn = partial(
        _pack_partition,
        vocabulary=vocabulary,
        end_id=end_id,
        capacity=sequence_length,
        limit=open_bins,
    )
    sequence_id = F.expr(
        "shiftleft(bigint(spark_partition_id()), 32) + bin AS sequence_id"
    )
    pieces = map_partitions(prepare_texts(documents), pack_fn, _PIECE_SCHEMA)
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids", sequence_id, "offset"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces by ``sequence_id``, returning ``length``, binary ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    ids_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids"
    return grouped.selectExpr(
        "sequence_id",
        "length",
        ids_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast[str],
    end_id: int,
    capacity: int,
    limit: int,
) -> Iterator[Columns]:
    """Tokenize and pack one partition. Within each batch, pieces are placed longest first for tighter packing."""
    bins = OpenBins(capacity, limit)
    for batch in split_text_batches(batches, PORTION_BYTES):
        ids, doc_offsets = json_encoder(vocabulary.value).ids_per_text(
            batch["text"], end_id
        )
        doc_lengths = np.diff(doc_offsets)
        n_pieces = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        piece_idx = expand_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
        order, placements = np.argsort(-lengths, kind="stable"), np.empty(
            (len(lengths), 2), np.int64
        )
        placements[order] = [bins.place(length) for length in lengths[order].tolist()]
        pieces = pack_binary(ids, lengths_to_offsets(lengths))
        yield [
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            pieces,
            *placements.T,
        ]
