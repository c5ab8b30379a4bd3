import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from grainhouse.llm import recompression
from grainhouse.llm.definitions import DEDUPLICATED_SUBSTRINGS_SQL
from grainhouse.llm.queries import deduplicated_substrings
from grainhouse.llm.recompression import find_window_anchors, hash_words
from grainhouse.llm.substrings import dedup_substrings, build_substring_dedup_report
from grainhouse.llm.words import Words
from tests.comparing import assert_same_rows, run_sql
from tests.llm.brute_force import (
    collect_multiset,
    remove_duplicate_spans,
    sliding_windows,
    split_words,
)
from tests.llm.samples import generate_prose, table


def make_words_with_repeats(seed: int, length: int, vocabulary: int) -> list[str]:
    """Generate a word list that mixes random spans, runs, periodic patterns and copies of earlier spans."""
    rng, words = random.Random(seed), []
    while len(words) < length:
        random_span = [
            f"w{rng.randrange(vocabulary)}" for _ in range(rng.randint(1, 45))
        ]
        start = rng.randrange(len(words) + 1)
        periodic_span = random_span[: rng.randint(1, 5)] * rng.randint(2, 20)
        words += rng.choice(
            [
                random_span,
                random_span[:2],
                periodic_span,
                words[start : start + rng.randint(30, 60)],
            ]
        )
    return words[:length]


def compute_anchors(words: list[str], window: int) -> tuple[np.ndarray, np.ndarray]:
    return find_window_anchors(hash_words(Words(pa.array([" ".join(words)]))), window)


def expected_report(documents, window: int) -> Counter:
    deduped_words = remove_duplicate_spans([text for _, text in documents], window)
    word_counts = [(doc_id, len(split_words(text))) for doc_id, text in documents]
    return Counter(
        (doc_id, n_words, n_words - len(words), " ".join(words))
        for (doc_id, n_words), words in zip(word_counts, deduped_words)
    )


@pytest.mark.parametrize("vocabulary", [1, 2, 3, 10, 1000])
@pytest.mark.parametrize("window", [1, 2, 8, 35])
def test_identical_windows_have_same_anchor_and_offset(vocabulary, window, monkeypatch):
    monkeypatch.setattr(recompression, "_WINDOWS_AT_ONCE", 1500)
    words = make_words_with_repeats(window, 20_000, vocabulary)
    seen = {}
    for start, (content, anchor, position) in enumerate(
        zip(sliding_windows(words, window), *compute_anchors(words, window))
    ):
        assert 0 <= position - start < window
        assert seen.setdefault(content, (anchor, position - start)) == (
            anchor,
            position - start,
        )


def test_anchors_are_sparse_and_unique_in_non_repeating_text():
    anchors, positions = compute_anchors(generate_prose(20_000, 1).split(), 35)
    assert len(set(anchors)) == len(set(zip(anchors, positions))) < len(anchors) / 10


def test_report_matches_brute_force_on_edge_cases(spark, documents):
    report_df = build_substring_dedup_report(table(spark, documents))
    assert collect_multiset(
        report_df, "doc_id", "n_words", "n_removed", "kept"
    ) == expected_report(documents, 35)


@pytest.mark.parametrize(("window", "vocabulary"), [(35, 3), (35, 1000), (6, 8)])
def test_report_matches_brute_force_on_repetitive_text(
    cramped_spark, window, vocabulary
):
    words = make_words_with_repeats(vocabulary, 15_000, vocabulary)
    shared_span = words[100:150]
    documents = [
        (n, " ".join(words[n * 75 : n * 75 + 30 + n % 46] + shared_span * (n % 3 == 0)))
        for n in range(200)
    ]
    report_df = build_substring_dedup_report(table(cramped_spark, documents), window)
    assert collect_multiset(
        report_df, "doc_id", "n_words", "n_removed", "kept"
    ) == expected_report(documents, window)


def test_dedup_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "é\n\na b\tc  y\nz",
        " a b c\nü ",
        "p q\na b c\n",
        "a b c",
        "a b\n c k a b c",
        " a  b\n",
        None,
    ]
    df = table(spark, enumerate(texts))
    deduped_df = dedup_substrings(df, window=3)
    assert deduped_df.dtypes == df.dtypes
    expected_texts = ["é\n\ny\nz", " ü ", "p q\n", "", "k", " a  b\n"]
    expected = [(n, text, len(text)) for n, text in enumerate(expected_texts)] + [
        (6, None, None)
    ]
    assert collect_multiset(deduped_df, "doc_id", "text", "n_chars") == Counter(
        expected
    )
    report = build_substring_dedup_report(df, window=3).orderBy("doc_id").collect()
    assert [list(map(tuple, row.removed)) for row in report[2:6]] == [
        [(2, 5)],
        [(0, 3)],
        [(0, 3), (4, 7)],
        [],
    ]


def test_query_matches_sql_definition(spark, small_extracts):
    expected = run_sql(small_extracts, DEDUPLICATED_SUBSTRINGS_SQL, ["documents"])
    assert_same_rows(deduplicated_substrings(spark, small_extracts), expected)
