"""Near-duplicate detection by SimHash (Charikar, 2002).

Texts are read once and hashed to 64-bit fingerprints. The fingerprints are deduplicated, then the
Gray-order index links those within a small Hamming distance. Groups are the connected components.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from grainhouse.llm.arrays import expand_ranges
from grainhouse.llm.components import connected_components
from grainhouse.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    select_keyed_texts,
    prepare_texts,
    join_findings,
)
from grainhouse.llm.gray_index import hamming_links
from grainhouse.llm.tasks import Columns, map_texts
from grainhouse.llm.words import PORTION_BYTES, Words, iter_word_chunks
from grainhouse.operators.joins import lookup_join
from grainhouse.sources.scratch import materialise, materialised

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within a Hamming distance of ``max_distance``.

    Fingerprints come from :func:`compute_fingerprints`. Null and empty texts have fingerprint zero and are
    linked like any other. A document with a null id can link others but is ignored when choosing the group id.

    Returns:
        One row per document: ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id in its group.
    """
    return _assign_groups(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _assign_groups(documents, shingle_words, max_distance)
    is_representative = F.expr(
        "bool_or(doc_id <=> component_id AND text_hash = leader_hash) AS stays"
    )
    duplicate_keys = materialise(
        members.groupBy(*DOCUMENT_KEY)
        .agg(is_representative, F.count("*").alias("n"))
        .filter("NOT stays OR n > 1")
    )
    unique_docs, _ = join_findings(
        documents, duplicate_keys.select(*DOCUMENT_KEY), "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays").select(*DOCUMENT_KEY)
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs, temp_col = join_findings(documents, tied_keys, "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy(*document_key_columns()).orderBy(*document_key_columns())
    )
    return unique_docs.union(
        tied_docs.withColumn(temp_col, row_number)
        .filter(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def compute_fingerprints(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A shingle is ``shingle_words`` consecutive words joined by spaces, or all
    words of a shorter text. Shingles are weighted by frequency.
    """
    chunks = iter_word_chunks(pc.ascii_lower(texts), shingle_words - 1)
    valid_chunks = (
        words for offset, words in chunks if offset == 0 or len(words) >= shingle_words
    )
    margins = sum(_compute_bit_margins(words, shingle_words) for words in valid_chunks)
    return np.packbits(margins > 0, axis=1, bitorder="little").view("<i8").ravel()


def _compute_bit_margins(words: Words, shingle_words: int) -> np.ndarray:
    """Return, per text and bit, the number of shingle hashes with the bit set minus the number with it unset."""
    sizes = np.minimum(words.counts, shingle_words)
    counts = np.where(sizes > 0, words.counts - sizes + 1, 0)
    starts = expand_ranges(words.first[:-1], counts)
    shingles = words.phrases(starts, starts + np.repeat(sizes, counts))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(bit_counts) - counts[:, None]


def _fingerprint_batch(rows: pa.RecordBatch, shingle_words: int) -> Columns:
    return [
        *(rows[key_col] for key_col in DOCUMENT_KEY),
        compute_fingerprints(rows["text"], shingle_words),
    ]


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's ``DOCUMENT_KEY`` and ``fingerprint``, and the key of its group's representative."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    schema = "doc_id long, text_hash long, fingerprint long"
    fingerprints = materialise(
        map_texts(
            select_keyed_texts(prepare_texts(documents)),
            fingerprint_fn,
            schema,
            PORTION_BYTES,
        )
    )
    min_key = F.min(
        F.struct(F.col("doc_id").isNull().alias("is_unnamed"), *DOCUMENT_KEY)
    ).alias("leader")
    with materialised(
        fingerprints.groupBy("fingerprint").agg(min_key, F.count("*").alias("copies"))
    ) as distinct:
        with hamming_links(distinct.select("fingerprint"), max_distance) as edges:
            roots = connected_components(edges)
        representatives = materialise(_find_group_representatives(distinct, roots))
    is_singleton = F.col("leader").isNull()
    return lookup_join(fingerprints, representatives, ["fingerprint"]).withColumns(
        {
            "component_id": F.when(is_singleton, F.col("doc_id")).otherwise(
                F.col("leader.doc_id")
            ),
            "leader_hash": F.when(is_singleton, F.col("text_hash")).otherwise(
                F.col("leader.text_hash")
            ),
        }
    )


def _find_group_representatives(distinct: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the representative (``leader``) for each ``fingerprint`` whose group has more than one document."""
    nodes = roots.selectExpr("node AS fingerprint", "root").union(
        roots.select("root", "root").distinct()
    )
    grouped = distinct.join(nodes, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    grouped = materialise(
        grouped.selectExpr(
            "fingerprint", "leader", "coalesce(root, fingerprint) AS root"
        )
    )
    representatives = grouped.groupBy("root").agg(F.min("leader").alias("leader"))
    return lookup_join(grouped.drop("leader"), representatives, ["root"]).drop("root")
