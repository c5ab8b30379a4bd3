"""Batch tokenization with a segment cache, so repeated words are not re-encoded.

A BPE tokenizer pre-tokenizes text with a regex and never merges across a split. Some splits depend
only on the two adjacent characters. Splitting a text at these *stable boundaries* and encoding the
segments independently produces the same token ids. Segments repeat as often as words do, so each
worker keeps a size-limited cache of their ids.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, which training code
reads with ``numpy.frombuffer``. :func:`id_array` converts them to an array column.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, pairwise
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from grainhouse.errors import MissingInputError
from grainhouse.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from grainhouse.llm.tasks import batched_arrow_udf
from grainhouse.sources import files

ID = np.dtype("<u4")
# Large enough to amortize the cost of rehashing the cached segments for every batch.
PORTION_BYTES = 4 * 1024 * 1024

# Pre-tokenizer regexes of the public byte-level and word-end vocabularies. Neither uses lookbehind,
# and no match continues from a letter to a non-letter, or from non-whitespace to whitespace.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

# Tokenizer steps that split at every stable boundary, and steps that never operate across one.
_SUPPORTED_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Non-ASCII Unicode whitespace code points.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MAX_SPACE_BYTES = 3

_MAX_CACHE_BYTES = 24 * 1024 * 1024
_SEGMENTS_PER_CALL = 4096


class StableBoundaries:
    """Finds the positions where both pre-tokenizer regexes split, regardless of surrounding context.

    Args:
        protected_tokens: Strings that must never be split, such as special tokens.
    """

    def __init__(self, protected_tokens: Iterable[str] = ()) -> None:
        letters = list(string.ascii_letters.encode())
        spaces = list(string.whitespace.encode())
        splits = np.zeros((256, 256), bool)
        splits[np.ix_(range(ord("!"), 256), spaces)] = True
        splits[np.ix_(letters, list((string.punctuation + string.digits).encode()))] = (
            True
        )
        for left_byte, right_byte in chain.from_iterable(
            pairwise(token.encode()) for token in protected_tokens
        ):
            splits[left_byte, right_byte] = False
        self._splits = splits.ravel()
        self._wide_spaces = [
            int.from_bytes(chr(code_point).encode()) for code_point in _MULTIBYTE_SPACES
        ]

    def mask(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the stable boundaries among the ``len(data) + 1`` offsets in UTF-8 bytes."""
        is_stable = np.zeros(len(data) + 1, bool)
        is_stable[1:-1] = self._splits[data[:-1].astype(np.uint16) << 8 | data[1:]]
        after_multibyte = np.flatnonzero(is_stable[1:] & (data > 0x7F)) + 1
        suffix = sum(
            data.take(after_multibyte - 1 - i, mode="clip").astype(np.int32) << 8 * i
            for i in range(3)
        )
        is_stable[after_multibyte] = ~(
            np.isin(suffix, self._wide_spaces)
            | np.isin(suffix & 0xFFFF, self._wide_spaces)
        )
        return is_stable


class EncodedTexts(NamedTuple):
    """Token ids and offsets for a batch of concatenated texts.

    Attributes:
        ids: The token ids of all texts.
        byte_offsets: The byte offset of every stable boundary, text start and text end.
        id_offsets: The token offset corresponding to each byte offset.
        text_places: The index into those offsets at which each text starts, followed by the last index.
    """

    ids: np.ndarray
    byte_offsets: np.ndarray
    id_offsets: np.ndarray
    text_places: np.ndarray

    def per_text(self, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-text offsets, appending ``end_id`` to each text if given."""
        offsets = self.id_offsets[self.text_places]
        if end_id is None:
            return self.ids, offsets
        return np.insert(self.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


class SegmentEncoder:
    """Encodes texts segment by segment, caching the token ids of the most frequent segments.

    Args:
        encode_fn: Returns the token ids of each segment in a list.
        boundaries: Where texts may be split. If ``None``, each text is a single segment.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], Sequence[Sequence[int]]],
        boundaries: StableBoundaries | None,
        max_bytes: int = _MAX_CACHE_BYTES,
    ) -> None:
        self._encode = encode_fn
        self._boundaries = boundaries
        self._max_bytes = max_bytes
        self._segments = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode a column of texts. Invalid UTF-8 is treated as the replacement character."""
        data, text_offsets = unpack_binary(texts)
        split_offsets = self.cuts(data, text_offsets)
        ids, offsets = unpack_binary(self._ids_of(pack_binary(data, split_offsets)))
        return EncodedTexts(
            ids.view(ID),
            split_offsets,
            offsets // ID.itemsize,
            np.searchsorted(split_offsets, text_offsets),
        )

    def ids_per_text(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return :meth:`EncodedTexts.per_text` for a batch of texts. A single long text is encoded in chunks."""
        if len(texts) != 1:
            return self.encode(texts).per_text(end_id)
        data, _ = unpack_binary(texts)
        chunks = np.split(data, list(self._sparse_cuts(data)))
        chunk_ids = [
            self.encode(pack_binary(chunk, np.array([0, len(chunk)]))).ids
            for chunk in chunks
        ]
        ids = np.concatenate(
            [*chunk_ids, np.array([] if end_id is None else [end_id], ID)]
        )
        return ids, np.array([0, len(ids)])

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offset of every stable boundary, start and end in concatenated texts, without encoding them."""
        is_split = (
            self._boundaries.mask(data)
            if self._boundaries
            else np.zeros(len(data) + 1, bool)
        )
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _sparse_cuts(self, data: np.ndarray) -> Iterator[int]:
        """Yield the first stable boundary, if any, in each ``PORTION_BYTES`` window of a text after the first."""
        for start in (
            range(PORTION_BYTES, len(data), PORTION_BYTES) if self._boundaries else ()
        ):
            is_stable = self._boundaries.mask(
                data[start - _MAX_SPACE_BYTES : start + PORTION_BYTES]
            )[_MAX_SPACE_BYTES:]
            if is_stable.any():
                yield start + int(is_stable.argmax())

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return each segment's ids. The hash table is built on the batch, which is much smaller than the cache."""
        dict_encoded = segments.dictionary_encode()
        batch_indices = pc.fill_null(
            pc.index_in(self._segments, dict_encoded.dictionary), -1
        ).to_numpy()
        cache_slots = np.full(len(dict_encoded.dictionary), -1)
        cache_slots[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_slots < 0)
        cache_slots[cache_slots < 0] = len(batch_indices) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._ids,
                *map(self._encode_new, batched(misses.to_pylist(), _SEGMENTS_PER_CALL)),
            ]
        )
        segment_slots = cache_slots.take(dict_encoded.indices.to_numpy())
        counts = np.bincount(segment_slots, minlength=len(ids))
        counts[: len(batch_indices)] += self._uses
        self._remember(pa.concat_arrays([self._segments, misses]), ids, counts)
        return ids.take(segment_slots)

    def _encode_new(self, segments: Sequence[bytes]) -> pa.Array:
        encoded = self._encode(
            [segment.decode(errors="replace") for segment in segments]
        )
        return pack_binary(
            np.fromiter(chain.from_iterable(encoded), ID),
            lengths_to_offsets(np.fromiter(map(len, encoded), int)),
        )

    def _remember(self, segments: pa.Array, ids: pa.Array, counts: np.ndarray) -> None:
        while len(ids) and segments.nbytes + ids.nbytes > self._max_bytes:
            most_used = np.sort(np.argsort(-counts, kind="stable")[: len(ids) * 3 // 4])
            segments = segments.take(most_used)
            ids = ids.take(most_used)
            counts = counts[most_used] // 2
        self._segments, self._ids, self._uses = segments, ids, counts


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a vocabulary file to the executors. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    if not os.path.dirname(path):
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
    uri = path if urlparse(path).scheme else f"file://{os.path.abspath(path)}"
    if not files.exists(spark, uri):
        raise MissingInputError(
            f"There is no vocabulary file {path}. Give its whole path, or set TOKENIZER_DIR."
        )
    return spark.sparkContext.broadcast(files.read_text(spark, uri))


@lru_cache(maxsize=1)
def json_encoder(definition: str) -> SegmentEncoder:
    """Return this worker's encoder for a ``tokenizers`` JSON definition. It never adds tokens or truncates.

    If the tokenizer has unsupported steps, texts are encoded whole instead of by segment.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(segments: list[str]) -> list[list[int]]:
        return [
            tokenizer.encode(segment, add_special_tokens=False).ids
            for segment in segments
        ]

    return SegmentEncoder(
        encode, _stable_boundaries_if_supported(json.loads(definition))
    )


def _stable_boundaries_if_supported(settings: dict) -> StableBoundaries | None:
    def matches_any(step: dict, specs: Iterable[dict]) -> bool:
        return any(spec.items() <= step.items() for spec in specs)

    stages = [
        stage
        for name in ("normalizer", "pre_tokenizer")
        if (stage := settings.get(name))
    ]
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers", stage.get("pretokenizers", [stage]))
    ]
    added_tokens = settings.get("added_tokens") or []
    is_supported = (
        any(matches_any(step, _SUPPORTED_PRE_TOKENIZERS) for step in steps)
        and all(
            matches_any(step, _SUPPORTED_PRE_TOKENIZERS + _LOCAL_NORMALIZERS)
            for step in steps
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
    )
    return (
        StableBoundaries(token["content"] for token in added_tokens)
        if is_supported
        else None
    )


def id_array(ids: Column) -> Column:
    """Convert binary token ids to an array of longs, preserving nulls."""

    def to_list_array(values: pa.Array) -> pa.Array:
        data, offsets = unpack_binary(values)
        return pa.ListArray.from_arrays(
            offsets // ID.itemsize, data.view(ID).astype(np.int64)
        )

    return F.when(
        ids.isNotNull(),
        batched_arrow_udf(to_list_array, "array<long>", PORTION_BYTES)(ids),
    )
