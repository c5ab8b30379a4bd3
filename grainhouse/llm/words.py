"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from grainhouse.llm.arrays import (
    lengths_to_offsets,
    count_between,
    pack_binary,
    find_true_runs,
    unpack_binary,
)

# Small enough for the arrays derived from a batch to fit in the CPU cache.
PORTION_BYTES = 512 * 1024
_PHRASE_BATCH_SIZE = 65_536
_REST_OF_WORD = re.compile(rb"[^\x20\x09-\x0D]*")


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: The concatenated bytes of the texts, with a line feed appended to each.
        text_bounds: The start offset of each text in ``data``, followed by the final end offset.
        starts, ends: The start and end offsets of each word in ``data``.
        first: The index of each text's first word, followed by the total word count.
        counts: The word count of each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = unpack_binary(texts)
        self.data = np.insert(data, offsets[1:], ord("\n"))
        self.text_bounds = offsets + np.arange(len(offsets))
        self._in_word = ~is_space(self.data)
        self.starts, self.ends = find_true_runs(self._in_word)
        self.first = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spaced(self) -> np.ndarray:
        """The bytes of all words, each followed by one space."""
        data = self.data.copy()
        keep_mask = self._in_word.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask]

    @cached_property
    def spaced_bounds(self) -> np.ndarray:
        """The start offset of each word in :attr:`spaced`, followed by the final end offset."""
        return lengths_to_offsets(self.ends - self.starts + 1)

    def phrases(self, begin: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each non-empty index range ``[begin, end)``, joined by single spaces."""
        spaced = self.spaced.tobytes()
        for batch_start in range(0, len(begin), _PHRASE_BATCH_SIZE):
            starts = self.spaced_bounds[
                begin[batch_start : batch_start + _PHRASE_BATCH_SIZE]
            ].tolist()
            stops = (
                self.spaced_bounds[end[batch_start : batch_start + _PHRASE_BATCH_SIZE]]
                - 1
            ).tolist()
            yield from [spaced[start:stop] for start, stop in zip(starts, stops)]

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return count_between(mask, self.first)


def iter_word_chunks(texts: pa.Array, overlap: int = 0) -> Iterator[tuple[int, Words]]:
    """Yield ``(word_offset, words)`` for a batch of texts, in chunks of about ``PORTION_BYTES``.

    A multi-text batch already fits in one chunk. A single text is split on whitespace, and each chunk
    starts with the last ``overlap`` words of the previous one, so every n-gram of ``overlap + 1``
    words falls in exactly one chunk.
    """
    if len(texts) != 1:
        yield 0, Words(texts)
        return
    data, _ = unpack_binary(texts)
    start = 0
    word_offset = 0
    chunk_size = PORTION_BYTES
    while (
        stop := _REST_OF_WORD.match(data, min(start + chunk_size, len(data))).end()
    ) < len(data):
        words = Words(pack_binary(data[start:stop], np.array([0, stop - start])))
        stride = len(words) - overlap
        if stride < overlap:
            chunk_size *= 2
            continue
        yield word_offset, words
        start = start + int(words.starts[stride]) if overlap else stop
        word_offset = word_offset + stride
        chunk_size = PORTION_BYTES
    yield word_offset, Words(pack_binary(data[start:], np.array([0, stop - start])))
