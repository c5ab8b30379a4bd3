"""Brute-force reference implementations of the corpus operators, written for readability."""

import re
import struct
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def binary(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def duplicate_positions(sequences: Sequence[Sequence], size: int) -> list[set[int]]:
    """Return each sequence's positions covered by a window that occurs more than once across all sequences."""
    counts = Counter(
        window for sequence in sequences for window in sliding_windows(sequence, size)
    )
    return [
        {
            start + offset
            for start, window in enumerate(sliding_windows(sequence, size))
            if counts[window] > 1
            for offset in range(size)
        }
        for sequence in sequences
    ]


def remove_duplicate_spans(texts: Sequence[str | None], window: int) -> list[list[str]]:
    word_lists = [split_words(text) for text in texts]
    duplicates = duplicate_positions(word_lists, window)
    return [
        [word for i, word in enumerate(words) if i not in positions]
        for words, positions in zip(word_lists, duplicates)
    ]


def base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, code points in words, symbols, duplicate lines and words in duplicate trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(duplicate_positions([words], 3)[0]),
    )


def remove_duplicate_lines(texts: Iterable[str], *sizes: int) -> list[str]:
    """Remove previously seen line n-grams of any of the given sizes, processing texts in order."""
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for indices in [
            window
            for size in sizes
            for window in sliding_windows(non_blank_indices, size)
        ]:
            ngram = tuple(lines[i] for i in indices)
            if ngram in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(ngram)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(shingle), 42)
        for shingle in sliding_windows(words, min(3, len(words)) or 1)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def hamming_components(values: Iterable[int], max_distance: int) -> dict[int, int]:
    values = set(values)
    return components(
        values,
        [
            (a, b)
            for a in values
            for b in values
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )
