"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of unsigned 32-bit ids, with escapes.

The top four bits of each little-endian 64-bit word are a selector, which determines how the other 60
bits are divided into equal-width slots. The first id occupies the lowest bits. A slot of all ones is
an escape: its id is the next entry in a separate array of raw 32-bit ids, so a single outlier doesn't
force wide slots on its neighbours.

Each block of ``BLOCK_SIZE`` ids starts a new word at a recorded offset. This allows encoding to be
vectorised across blocks, and any block to be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from grainhouse.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 512
# Ids per word and bits per id, indexed by selector. The first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_WORD_BITS = 64
_PAYLOAD_BITS = 60
_ESCAPE_BITS = 32
# Batch size: a whole number of blocks, small enough for the intermediate arrays to fit in the CPU cache.
_IDS_AT_ONCE = 128 * BLOCK_SIZE


class EncodedBlocks(NamedTuple):
    """Encoded ids. Both offset arrays have one entry per block, plus a final end offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


# Storage dtype of each ``EncodedBlocks`` field.
DTYPES = EncodedBlocks(
    np.dtype("<u8"), np.dtype("<u4"), np.dtype("<u4"), np.dtype("<u4")
)


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode ids, choosing the selector with the fewest bits per id for each word."""
    batches = np.split(ids, range(_IDS_AT_ONCE, len(ids), _IDS_AT_ONCE))
    best_selectors = np.concatenate([_best_selectors(batch) for batch in batches])
    word_starts = _find_word_starts(best_selectors)
    selectors = best_selectors[word_starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    is_escaped = np.zeros(len(ids), bool)
    for word_indices, count, width in _group_words_by_selector(selectors):
        starts = word_starts[word_indices]
        slot_mask = (1 << width) - 1
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            values = ids[slot:].take(starts).astype(np.uint64)
            is_escaped[starts[values >= slot_mask] + slot] = True
            payload |= np.minimum(values, slot_mask) << slot * width
        words[word_indices] |= payload
    escape_indices = np.flatnonzero(is_escaped)
    block_offsets = np.append(np.arange(0, len(ids), BLOCK_SIZE), len(ids))
    fields = (
        words,
        ids[escape_indices],
        np.searchsorted(word_starts, block_offsets),
        np.searchsorted(escape_indices, block_offsets),
    )
    return EncodedBlocks(*(field.astype(dtype) for field, dtype in zip(fields, DTYPES)))


def decode(
    encoded: EncodedBlocks, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
    n_blocks = len(encoded.word_offsets) - 1
    stop = n_blocks * BLOCK_SIZE if stop is None else stop
    start_block = min(start // BLOCK_SIZE, n_blocks)
    stop_block = min(-(-stop // BLOCK_SIZE), n_blocks)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[stop_block]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    id_offsets = lengths_to_offsets(COUNTS[selectors])
    ids = np.zeros(id_offsets[-1], DTYPES.escapes)
    is_escaped = np.zeros(id_offsets[-1], bool)
    for word_indices, count, width in _group_words_by_selector(selectors):
        starts = id_offsets[word_indices]
        slot_mask = (1 << width) - 1
        payload = words[word_indices]
        for slot in range(count):
            values = payload >> slot * width & slot_mask
            ids[slot:][starts] = values.astype(ids.dtype)
            is_escaped[starts[values == slot_mask] + slot] = True
    ids[is_escaped] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[stop_block]
    ]
    return ids[start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE]


def _group_words_by_selector(
    selectors: np.ndarray,
) -> list[tuple[np.ndarray, int, int]]:
    """Return the word indices, slot count and slot width for each selector in use, skipping zero-width ones."""
    used_selectors = np.flatnonzero(
        (np.bincount(selectors, minlength=len(COUNTS)) > 0) & (WIDTHS > 0)
    )
    return [
        (
            np.flatnonzero(selectors == int(selector)),
            int(COUNTS[selector]),
            int(WIDTHS[selector]),
        )
        for selector in used_selectors
    ]


def _best_selectors(ids: np.ndarray) -> np.ndarray:
    """Return the best selector for a word starting at each position.

    A word cannot cross a block boundary or contain more than one escape.
    """
    best = np.zeros(len(ids), np.uint8)
    min_bits = np.full(len(ids), np.inf, np.float32)
    countdown = np.arange(BLOCK_SIZE, 0, -1, dtype=np.int16)
    remaining_in_block = np.append(
        np.tile(countdown, len(ids) // BLOCK_SIZE),
        countdown[BLOCK_SIZE - len(ids) % BLOCK_SIZE :],
    )
    for selector in reversed(range(len(COUNTS))):
        count = int(COUNTS[selector])
        width = int(WIDTHS[selector])
        escape_counts = _window_sums(ids >= max((1 << width) - 1, 1), count)
        fits = (escape_counts <= min(width, 1)) & (remaining_in_block >= count)
        if not fits.any():
            break
        bits_per_id = escape_counts * np.float32(_ESCAPE_BITS / count) + np.float32(
            _WORD_BITS / count
        )
        is_better = fits & (bits_per_id < min_bits)
        best = np.where(is_better, np.uint8(selector), best)
        min_bits = np.where(is_better, bits_per_id, min_bits)
    return best


def _window_sums(mask: np.ndarray, window_size: int) -> np.ndarray:
    """Count the true values in the sliding window that starts at each position."""
    sums = mask.astype(np.uint8)
    for shift in range(1, window_size):
        sums[:-shift] += mask[shift:].view(np.uint8)
    return sums


def _find_word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Return the position of each word's first id, advancing one word at a time in all blocks at once."""
    is_start = np.zeros(len(best_selectors), bool)
    positions = np.arange(0, len(best_selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[best_selectors[positions]]
        positions = positions[
            (positions % BLOCK_SIZE > 0) & (positions < len(best_selectors))
        ]
    return np.flatnonzero(is_start)
