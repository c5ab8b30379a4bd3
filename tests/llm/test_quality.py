import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from grainhouse.llm.quality_classifier import (
    classify_quality,
    discriminant_from_moments,
)
from grainhouse.llm.quality_rules import (
    BAD,
    drop_low_quality_documents,
    estimate_accuracies,
    evaluate_quality,
)
from grainhouse.llm.queries import quality_scores, quality_verdicts
from grainhouse.llm.statistics import count_statistics
from grainhouse.sources.literals import literal_frame
from tests.llm.brute_force import collect_multiset, base_counts
from tests.llm.samples import generate_prose, table, make_tricky_text

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_noisy_text(n_words: int, seed: int) -> str:
    """Generate synthetic prose with symbols inserted as noise."""
    return generate_prose(n_words, seed).replace(" ", "### " if seed % 2 else " | ")


@pytest.mark.parametrize(
    "texts",
    [
        [None],
        [""],
        ["a"],
        ["a a"],
        ["a a", "a a"],
        [make_tricky_text(n, n) for n in range(200)],
    ],
)
def test_base_counts_match_brute_force(texts):
    stats = count_statistics(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(counts[name] for name in BASE_COUNTS) for counts in stats] == list(
        map(base_counts, texts)
    )


def test_additional_counts_match_hand_computed_values():
    (counts,) = count_statistics(
        pa.array(["The the the café | R2D2 WOW!\n\nof 42."])
    ).to_pylist()
    assert {
        name: count for name, count in counts.items() if name not in BASE_COUNTS
    } == {
        "n_lines": 2,
        "n_letters": 20,
        "n_capitals": 6,
        "n_digits": 4,
        "n_exclamations": 1,
        "n_plain_words": 5,
        "n_letterless_words": 2,
        "n_stop_words": 3,
        "n_distinct_words": 8,
        "n_echoed_words": 1,
        "n_sentences": 2,
    }


def test_evaluates_every_row_and_filter_matches_verdicts(spark, documents):
    df = table(spark, documents)
    verdicts_df = evaluate_quality(df)
    expected = [(doc_id, *base_counts(text)) for doc_id, text in documents]
    expected = [(*row, row[1] < 50 or 2 * row[-1] > row[1]) for row in expected]
    assert collect_multiset(
        verdicts_df, "doc_id", *BASE_COUNTS, "base_failed"
    ) == Counter(expected)
    assert verdicts_df.where(
        "base_failed AND kept OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()
    filtered_df = drop_low_quality_documents(df)
    assert filtered_df.dtypes == df.dtypes
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        verdicts_df.where("kept"), "doc_id"
    )


def test_keeps_documents_failing_one_rule_but_drops_those_failing_several(spark):
    documents = [(n, generate_prose(200, n)) for n in range(40)] + [
        (100 + n, make_noisy_text(200, n)) for n in range(8)
    ]
    verdicts = evaluate_quality(
        table(spark, [*documents, (50, generate_prose(300, 50).replace(".", ""))])
    ).collect()
    assert {row.doc_id for row in verdicts if row.kept} == {*range(40), 50}
    assert [row.votes.sentences for row in verdicts if row.doc_id == 50] == [BAD]


def test_estimates_rule_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((60_000, 5)) < accuracies, 1, -1)
        * (rng.random((60_000, 5)) < 0.8)
    )
    estimated, good_prior = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert [*estimated, good_prior] == pytest.approx([*accuracies, 0.7], abs=0.02)


def test_verdicts_match_sample_labels_when_base_rules_pass(spark, medium_extracts):
    labels_df = spark.read.parquet(f"{medium_extracts}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    verdicts_df = quality_verdicts(spark, medium_extracts).where("NOT base_failed")
    confusion_matrix = collect_multiset(
        verdicts_df.join(labels_df, "doc_id"), "is_good", "kept"
    )
    assert confusion_matrix[True, True] > 99 * confusion_matrix[True, False]
    assert confusion_matrix[False, False] > 19 * confusion_matrix[False, True]


def test_log_densities_match_gaussian_formula():
    rng = np.random.default_rng(2)
    class_samples = [
        rng.normal(size=(n_rows, 3)) @ rng.normal(size=(3, 3)) + n_rows / 50
        for n_rows in (40, 100)
    ]
    augmented = [
        np.column_stack([np.ones(len(samples)), samples]) for samples in class_samples
    ]
    points = np.vstack(class_samples)
    class_covs = [np.cov(samples.T, bias=True) for samples in class_samples]

    def log_density(label: int) -> np.ndarray:
        covariance = 0.9 * (
            0.7 * class_covs[label]
            + 0.3 * (40 * class_covs[0] + 100 * class_covs[1]) / 140
        ) + 0.1 * np.diag(points.var(0))
        centred = points - class_samples[label].mean(0)
        return -0.5 * (
            (centred @ np.linalg.inv(covariance) * centred).sum(1)
            + np.log(np.linalg.det(covariance))
        )

    model = discriminant_from_moments(
        [matrix.T @ matrix for matrix in augmented], pooling=0.3, shrinkage=0.1
    )
    assert model.poor.log_density(points) == pytest.approx(log_density(0))
    assert model.good.log_density(points) == pytest.approx(log_density(1))
    assert model.prior_log_odds == pytest.approx(np.log(101 / 41))
    assert (
        np.argsort(model.log_odds(points))
        == np.argsort(log_density(1) - log_density(0))
    ).all()


def test_scores_every_row_using_only_its_text(any_spark, documents):
    examples = [(100 + n, generate_prose(80 + n, n)) for n in range(30)] + [
        (200 + n, make_noisy_text(80 + n, n)) for n in range(30)
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in examples if doc_id % 3]
    labels += [labels[0], (None, 1), (7, None), (8, 7), (15, 0), (15, 1), (9999, 0)]
    rows = [*documents, *examples, (300, examples[0][1])]
    labels_df = literal_frame(any_spark, labels, "doc_id long, quality int")
    scored_rows = classify_quality(table(any_spark, rows), labels_df).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert all(rows_by_id[doc_id].predicted == (doc_id < 200) for doc_id, _ in examples)
    assert rows_by_id[300].score == pytest.approx(rows_by_id[100].score)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(7, 1), (8, 1)], 0.75)])
def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(
    spark, documents, labels, score
):
    scored_df = classify_quality(
        table(spark, documents),
        literal_frame(spark, labels, "doc_id long, quality int"),
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(documents)
    )


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, medium_extracts, tmp_path
):
    labels = pq.read_table(f"{medium_extracts}/labels.parquet").to_pandas()
    scores = (
        quality_scores(spark, medium_extracts)
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.index
    ]
    holdout = labels.join(scores, "doc_id").query("held_out")
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.9

    labels.loc[holdout.index, "quality"] = 1 - holdout.quality
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_extracts}/documents.parquet")
    flipped_label_scores = (
        quality_scores(spark, str(tmp_path))
        .orderBy("doc_id")
        .toArrow()["score"]
        .to_pylist()
    )
    assert flipped_label_scores == pytest.approx(scores.score.tolist())
