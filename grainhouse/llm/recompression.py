"""Recompression of a word sequence (Jez, 2015), and selection of an anchor symbol for each window.

Each round first replaces every run of identical symbols with a new symbol. It then pseudo-randomly
classifies each symbol as left or right, and replaces every adjacent left-right pair with a new
symbol. Symbol names and left/right assignments are derived from content hashes, so all tasks agree
on them without a dictionary that would have to be shuffled in every round.

Identical passages therefore produce identical symbols, except near their boundaries. A symbol's
*context* (``reach_start`` to ``reach_end``) is the range of words it depends on: wherever those words
occur, the same symbol is produced at the same relative position. Symbols whose context lies within a
window thus depend only on that window, as does the highest-priority one, the window's *anchor*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from grainhouse.llm.arrays import lengths_to_offsets, expand_ranges
from grainhouse.llm.words import Words

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
# Each round shortens the sequence by a quarter, so the last one produces symbols of about twenty words.
_ROUNDS = 10
# Anchors of this many words rarely match by chance, and longer ones fit in fewer windows.
_SYMBOL_LENGTH_CAP = 7
_WINDOWS_AT_ONCE = 1 << 16
_INDEX_BITS = 24
_UNBOUNDED = 1 << 30


class _Symbols(NamedTuple):
    """Parallel arrays of symbol hashes (``name``) and the half-open word ranges of each symbol and its context."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    reach_start: np.ndarray
    reach_end: np.ndarray

    def take(self, indices: np.ndarray) -> "_Symbols":
        return _Symbols(*(field.take(indices) for field in self))


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each word, eight bytes at a time. These are the lowest-level symbols."""
    lengths = words.ends - words.starts
    block_counts = (lengths + 7) // 8
    byte_offsets = expand_ranges(np.zeros_like(lengths), block_counts) * 8
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(words.data), "<u8", padded, strides=(1,))
    excess_bits = np.maximum(byte_offsets + 8 - np.repeat(lengths, block_counts), 0) * 8
    blocks = uint64_view[
        np.repeat(words.starts, block_counts) + byte_offsets
    ] << excess_bits.view(np.uint64)
    return np.add.reduceat(
        _hash_pair(blocks, byte_offsets.view(np.uint64)),
        lengths_to_offsets(block_counts)[:-1],
    )


def find_window_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's hash and starting word index for each sliding window of ``window`` words.

    The anchor hash combines the symbol's hash with those of the words in its context. Identical windows
    still match, whereas a common phrase in different contexts does not.
    """
    n_windows = max(len(word_hashes) - window + 1, 0)
    anchors = np.empty(n_windows, np.uint64)
    positions = np.empty(n_windows, np.int64)
    for offset in range(0, n_windows, _WINDOWS_AT_ONCE):
        chunk = word_hashes[offset : offset + _WINDOWS_AT_ONCE + window - 1]
        symbols = _Symbols(*map(np.concatenate, zip(*_recompress(chunk, window))))
        best = _select_best_per_window(symbols, len(chunk) - window + 1, window)
        prefix_sums = np.append(np.uint64(0), np.cumsum(chunk))
        context_sums = prefix_sums.take(
            symbols.reach_end, mode="clip"
        ) - prefix_sums.take(symbols.reach_start, mode="clip")
        anchors[offset : offset + len(best)] = (symbols.name + _mix(context_sums)).take(
            best
        )
        positions[offset : offset + len(best)] = symbols.start.take(best) + offset
    return anchors, positions


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mix(_mix(first + _GOLDEN) + second)


def _recompress(word_hashes: np.ndarray, window: int) -> Iterator[_Symbols]:
    """Yield the word-level symbols, then each step's new symbols whose context fits in a window."""
    start = np.arange(len(word_hashes), dtype=np.int32)
    symbols = _Symbols(word_hashes, start, start + 1, start, start + 1)
    yield symbols
    for round_no in range(_ROUNDS):
        runs, is_run = _compress_runs(symbols, word_hashes)
        symbols, is_pair = _compress_pairs(runs, round_no)
        for level, is_new in ((runs, is_run), (symbols, is_pair)):
            yield level.take(
                np.flatnonzero(is_new & (level.reach_end - window <= level.reach_start))
            )


def _compress_runs(
    symbols: _Symbols, word_hashes: np.ndarray
) -> tuple[_Symbols, np.ndarray]:
    """Collapse runs of identical symbols, returning the new sequence and a mask of the collapsed runs.

    One adjacent word usually determines a run's boundary. Otherwise, the run also depends on the adjacent symbol.
    """
    is_repeat = np.append(False, symbols.name[1:] == symbols.name[:-1])
    run_starts = np.flatnonzero(~is_repeat)
    repeat_idx = np.flatnonzero(is_repeat)
    run_ends = np.append(run_starts[1:], len(is_repeat))
    runs = symbols.take(run_starts)._replace(end=symbols.end.take(run_ends - 1))
    is_run = run_ends - run_starts > 1
    runs.name[is_run] = _hash_pair(
        runs.name[is_run], (run_ends - run_starts)[is_run].view(np.uint64)
    )
    np.minimum(runs.reach_start, runs.start - 1, out=runs.reach_start)
    np.maximum(runs.reach_end, runs.end + 1, out=runs.reach_end)
    first_word = word_hashes.take(runs.start)
    last_word = word_hashes.take(runs.end - 1)
    same_end_as_prev = np.flatnonzero(last_word[1:] == last_word[:-1]) + 1
    same_start_as_next = np.flatnonzero(first_word[1:] == first_word[:-1])
    _extend_context(
        runs, repeat_idx - np.arange(1, len(repeat_idx) + 1), symbols, repeat_idx
    )
    _extend_context(runs, same_end_as_prev, symbols, run_starts[same_end_as_prev] - 1)
    _extend_context(runs, same_start_as_next, symbols, run_ends[same_start_as_next])
    return runs, is_run


def _extend_context(
    target: _Symbols, target_idx: np.ndarray, source: _Symbols, source_idx: np.ndarray
) -> None:
    np.minimum.at(target.reach_start, target_idx, source.reach_start[source_idx])
    np.maximum.at(target.reach_end, target_idx, source.reach_end[source_idx])


def _compress_pairs(symbols: _Symbols, round_no: int) -> tuple[_Symbols, np.ndarray]:
    """Merge adjacent left-right pairs, returning the new sequence and a mask of the merged pairs.

    Whether or not it is paired, a left symbol depends on the next symbol, and a right symbol on the previous one.
    """
    is_left = symbols.name & np.uint64(1 << round_no) != 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first_idx = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    adjacent_idx = first_idx - 1 + 2 * is_left.take(first_idx)
    merged = symbols.take(first_idx)
    adjacent = symbols.take(np.clip(adjacent_idx, 0, len(is_left) - 1))
    is_pair = is_pair_start.take(first_idx)
    pairs = np.flatnonzero(is_pair)
    merged.name[pairs], merged.end[pairs] = _hash_pair(
        merged.name.take(pairs), adjacent.name.take(pairs)
    ), adjacent.end.take(pairs)
    np.minimum(merged.reach_start, adjacent.reach_start, out=merged.reach_start)
    np.maximum(merged.reach_end, adjacent.reach_end, out=merged.reach_end)
    merged.reach_end[(adjacent_idx < 0) | (adjacent_idx == len(is_left))] = _UNBOUNDED
    return merged, is_pair


def _select_best_per_window(
    symbols: _Symbols, n_windows: int, window: int
) -> np.ndarray:
    """Return the index of the highest-priority symbol in each window.

    Prefers the longest symbol (up to ``_SYMBOL_LENGTH_CAP``), then the shortest context, the highest
    hash and the most recently created.

    Works like a sparse table in reverse: each symbol's range of windows is covered by two ranges of
    power-of-two length, and maxima are pushed down by halving the ranges until each is a single window.
    """
    first_window = np.maximum(symbols.reach_end - window, 0)
    last_window = np.minimum(symbols.reach_start, n_windows - 1)
    priority = (
        np.minimum(symbols.end - symbols.start, _SYMBOL_LENGTH_CAP).astype(np.int64)
        << 56
        | np.maximum(255 - symbols.reach_end + symbols.reach_start, 0).astype(np.int64)
        << 48
        | (symbols.name >> 40).view(np.int64) << _INDEX_BITS
        | np.arange(len(first_window))
    )
    log2_span = np.frexp(np.maximum(last_window - first_window + 1, 0))[1] - 1
    best = np.zeros(n_windows, np.int64)
    for exponent in reversed(range(window.bit_length())):
        size = 1 << exponent
        candidates = np.flatnonzero(log2_span == exponent)
        best[size:] = np.maximum(best[size:], best[:-size])
        np.maximum.at(best, first_window.take(candidates), priority.take(candidates))
        np.maximum.at(
            best, last_window.take(candidates) - size + 1, priority.take(candidates)
        )
    return best & (1 << _INDEX_BITS) - 1
