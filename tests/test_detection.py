"""Check the isolation forest jobs against brute-force calculations on a shared set of scores."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from grainhouse import TableStore
from grainhouse.errors import MissingInputError
from grainhouse.monitoring import anomalies, drift, evaluation, metrics, validation
from grainhouse.monitoring.features import FEATURES, contextual_features
from grainhouse.monitoring.labels import ROW_KEY, labelled_transactions
from grainhouse.operators.forest import ForestSettings, IsolationForest
from grainhouse.sources.literals import literal_frame
from tests.builders import make_warehouse
from tests.comparing import collect_rows, collect_values

SMALL_FOREST_SETTINGS = ForestSettings(trees=30, sample_size=256)
TARGET_ANOMALY_TYPES = ["CONTEXTUAL_PRICE", "CORRUPT_QUANTITY"]


@pytest.fixture(scope="module")
def scored(spark, awkward) -> pd.DataFrame:
    return (
        anomalies.score_transactions(spark, awkward, SMALL_FOREST_SETTINGS)
        .toArrow()
        .to_pandas()
    )


def compute_classification_metrics(
    flagged: pd.Series, positive: pd.Series
) -> list[float]:
    tp = (flagged & positive).sum()
    fp = (flagged & ~positive).sum()
    fn = (~flagged & positive).sum()
    return [
        tp,
        fp,
        fn,
        tp / max(tp + fp, 1),
        tp / max(tp + fn, 1),
        2 * tp / max(2 * tp + fp + fn, 1),
    ]


def average_precision(scores: pd.Series, positive: pd.Series) -> float:
    return np.mean([positive[scores >= score].mean() for score in scores[positive]])


@pytest.fixture(scope="module")
def full_size_run(spark, medium_extracts) -> tuple[TableStore, pd.DataFrame]:
    """Run anomaly detection on the sample data with default settings and return the store and scored rows."""
    store = TableStore(spark)
    return (
        store,
        anomalies.anomaly_detection(spark, medium_extracts, store.root)
        .toArrow()
        .to_pandas(),
    )


def test_default_forest_separates_defects_in_alerts_f1_and_histogram(
    spark, empty, full_size_run
):
    store_root = full_size_run[0].root
    alerts = anomalies.forest_alert_budget(
        spark, empty, scores_from=store_root
    ).collect()
    assert (
        len(alerts) == 20
        and sum(alert.defect_type in TARGET_ANOMALY_TYPES for alert in alerts) >= 6
    )
    f1 = dict(
        collect_rows(
            evaluation.forest_operating_points(spark, empty, scores_from=store_root),
            "operating_point",
            "f1",
        )
    )
    assert f1["best_f1"] >= max(0.4, f1["contamination"])
    bins = (
        evaluation.forest_score_histogram(spark, empty, scores_from=store_root)
        .toArrow()
        .to_pandas()
    )
    median_bin = {
        name: np.median(group.bin_no.repeat(group.row_count))
        for name, group in bins.groupby("defect_type")
    }
    assert median_bin["CLEAN"] < min(median_bin[name] for name in TARGET_ANOMALY_TYPES)


def test_sample_data_has_low_quarterly_score_drift(spark, medium_extracts):
    quarters = drift.forest_score_drift(spark, medium_extracts).collect()
    assert quarters and all(
        abs(row.mean_score - row.train_mean_score) < 0.05 for row in quarters
    )
    assert all(
        row.threshold > max(row.mean_score, row.train_mean_score) for row in quarters
    )


def test_default_forest_meets_minimum_cross_validation_score(spark, medium_extracts):
    assert (
        validation.forest_cross_validation(spark, medium_extracts).first().forest_mean
        >= 0.5
    )


def test_cross_validation_scores_out_of_fold_and_reports_per_fold_metrics(
    spark, store, awkward, scored
):
    result = validation.forest_cross_validation(
        spark, awkward, store.root, folds=3, forest=SMALL_FOREST_SETTINGS
    )
    held_out = store.read(validation.HELD_OUT_SCORES).toArrow().to_pandas()
    fold_ids = (scored.txn_timestamp - pd.Timestamp(0)).dt.days.fillna(0) % 3
    expected = []
    for fold, rows in held_out.groupby("fold_no"):
        positive = rows.defect_type == "CONTEXTUAL_PRICE"
        rankings = (rows.unit_cost, rows.anomaly_score)
        precisions = [
            average_precision(scores, positive) if positive.any() else None
            for scores in rankings
        ]
        expected.append(
            (
                fold,
                (fold_ids != fold).sum(),
                (fold_ids == fold).sum(),
                positive.sum(),
                *precisions,
            )
        )
    forest_ap = pd.Series([row[-1] for row in expected]).dropna()
    assert collect_rows(result) == [
        pytest.approx((*row, forest_ap.mean(), forest_ap.std())) for row in expected
    ]

    fold = "coalesce(unix_date(date(txn_timestamp)), 0) % 3 AS fold"
    features = labelled_transactions(spark, awkward).selectExpr("*", fold)
    model = IsolationForest.fit(
        features.where("fold <> 1"), FEATURES, SMALL_FOREST_SETTINGS, unique_by=ROW_KEY
    )
    scores = collect_values(model.score(features.where("fold = 1")), "anomaly_score")
    assert scores == sorted(held_out.anomaly_score[held_out.fold_no == 1])


def test_folds_without_positives_or_training_rows_have_null_metrics(spark):
    warehouse = make_warehouse(
        spark, inventory_cost_txn=[{"txn_timestamp": None}], defect_labels=[{}]
    )
    result = validation.forest_cross_validation(
        spark, warehouse, folds=2, forest=SMALL_FOREST_SETTINGS
    )
    assert collect_rows(result) == [
        (0, 0, 1, 1, 1.0, None, None, None),
        (1, 1, 0, 0, None, None, None, None),
    ]


def test_default_forest_detects_labelled_defects(full_size_run):
    store, rows = full_size_run
    threshold = np.quantile(rows.anomaly_score, 0.998)
    assert (
        average_precision(
            rows.anomaly_score, rows.defect_type.isin(TARGET_ANOMALY_TYPES)
        )
        >= 0.5
    )
    assert (rows.is_flagged == (rows.anomaly_score >= threshold)).all()
    summary = collect_rows(
        store.read(anomalies.DETECTION_SUMMARY),
        "rows_scored",
        "rows_flagged",
        "score_threshold",
    )
    assert summary == [(len(rows), rows.is_flagged.sum(), pytest.approx(threshold))]


def test_low_threshold_flags_inliers_and_stored_scores_are_reused(
    spark, store, awkward, empty, scored
):
    rows = anomalies.anomaly_detection(
        spark, awkward, store.root, contamination=0.9, forest=SMALL_FOREST_SETTINGS
    ).toArrow()
    threshold = np.quantile(scored.anomaly_score, 0.1)
    assert threshold < 0.5 < scored.anomaly_score.max()
    expected = sorted(
        (score, int(score >= threshold)) for score in scored.anomaly_score
    )
    assert (
        sorted((row["anomaly_score"], row["is_flagged"]) for row in rows.to_pylist())
        == expected
    )

    alerts = anomalies.forest_alert_budget(
        spark, empty, budget=3, scores_from=store.root
    )
    assert collect_rows(alerts, "alert_rank", "anomaly_score") == list(
        enumerate(scored.anomaly_score.nlargest(3), start=1)
    )
    assert evaluation.detection_evaluation(
        spark, empty, scores_from=store.root
    ).first().rows_scored == len(scored)


@pytest.mark.parametrize("share", [0.0, 0.03, 0.5])
def test_pr_step_metrics_match_full_curve(cramped_spark, share):
    rng = np.random.default_rng(4)
    scores = pd.Series(np.concatenate([rng.normal(0, 3, 700).round(2), np.zeros(300)]))
    positive = pd.Series(rng.random(len(scores)) < share)
    df = literal_frame(
        cramped_spark, zip(scores, positive), "score double, faulty boolean"
    )
    steps = metrics.pr_steps(df, "score", {"FAULTY": "faulty"})

    best_threshold = max(
        sorted(scores.unique()),
        key=lambda t: compute_classification_metrics(scores >= t, positive)[-1],
    )
    assert metrics.best_f1_threshold(steps) == best_threshold
    expected = average_precision(scores, positive) if share else 0
    assert steps.selectExpr(metrics.AVERAGE_PRECISION).first()[0] == pytest.approx(
        expected
    )


def test_evaluation_reports_metrics_for_each_detector(spark, store, awkward, scored):
    result = evaluation.detection_evaluation(
        spark, awkward, store.root, contamination=0.05, forest=SMALL_FOREST_SETTINGS
    )
    predictions = [
        scored.quantity > 1e6,
        scored.unit_cost > np.quantile(scored.unit_cost, 0.999),
        scored.anomaly_score >= np.quantile(scored.anomaly_score, 0.95),
    ]
    labels = {name: scored.defect_type == name for name in TARGET_ANOMALY_TYPES}
    labels |= {
        "BOTH": scored.defect_type.isin(TARGET_ANOMALY_TYPES),
        "ANY_DEFECT": scored.defect_type != "CLEAN",
    }
    for target, *actual in collect_rows(result):
        positive = labels.pop(target)
        expected = [
            len(scored),
            positive.sum(),
            *[
                x
                for flagged in predictions
                for x in compute_classification_metrics(flagged, positive)
            ],
        ]
        assert actual == pytest.approx(
            [*expected, average_precision(scored.anomaly_score, positive)], abs=5.01e-5
        )
    assert not labels

    (folder,) = store.folders("monitoring/detection_metrics")
    saved = [
        json.loads(line)
        for path in Path(folder).glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert len(saved) == 4


def test_evaluation_raises_without_labels(spark):
    with pytest.raises(
        MissingInputError, match="No transaction carries a defect label"
    ):
        evaluation.detection_evaluation(
            spark, make_warehouse(spark, inventory_cost_txn=[{}])
        )


def test_pr_curve_has_one_point_per_defect(cramped_spark, store, awkward, scored):
    actual = collect_rows(
        evaluation.forest_pr_curve(
            cramped_spark, awkward, store.root, forest=SMALL_FOREST_SETTINGS
        )
    )
    positive = scored.defect_type.isin(TARGET_ANOMALY_TYPES)
    thresholds = sorted(scored.anomaly_score[positive], reverse=True)
    for rank, (point, threshold) in enumerate(
        zip(actual, thresholds, strict=True), start=1
    ):
        tp, fp, _, precision, recall, _ = compute_classification_metrics(
            scored.anomaly_score >= threshold, positive
        )
        assert point == pytest.approx(
            (rank, threshold, tp, fp, precision, recall, positive.sum(), len(scored))
        )

    full_curve = collect_rows(
        store.read("monitoring/forest_pr_curve"), "threshold", "precision", "recall"
    )
    assert full_curve[0] == (None, 1.0, 0.0)
    assert len(full_curve) == scored.anomaly_score.nunique() + 1


def test_operating_points_match_brute_force_metrics(spark, awkward, scored):
    scores = scored.anomaly_score
    positive = scored.defect_type == "CONTEXTUAL_PRICE"
    thresholds = {
        "contamination": np.quantile(scores, 0.998),
        "best_f1": max(
            sorted(scores.unique()),
            key=lambda t: compute_classification_metrics(scores >= t, positive)[-1],
        ),
        "alert_budget": scores.nlargest(7).min(),
    }
    assert (scores >= thresholds["alert_budget"]).sum() == 7
    result = collect_rows(
        evaluation.forest_operating_points(
            spark, awkward, budget=7, forest=SMALL_FOREST_SETTINGS
        )
    )
    assert [row[:2] for row in result] == [
        ("alert_budget", False),
        ("best_f1", True),
        ("contamination", False),
    ]
    for name, _, *actual in result:
        expected = [
            len(scored),
            positive.sum(),
            thresholds[name],
            *compute_classification_metrics(scores >= thresholds[name], positive),
        ]
        assert actual == pytest.approx(expected, abs=5.01e-5)


def test_alert_budget_selects_highest_scores(spark, awkward, scored):
    alerts = anomalies.forest_alert_budget(
        spark, awkward, budget=5, forest=SMALL_FOREST_SETTINGS
    )
    assert collect_rows(alerts, "alert_rank", "anomaly_score") == list(
        enumerate(scored.anomaly_score.nlargest(5), start=1)
    )


def test_alert_ties_are_broken_by_ascending_column_values(spark):
    rows = [{"warehouse_code": code} for code in ("C", "A", None, "B")]
    alerts = anomalies.forest_alert_budget(
        spark,
        make_warehouse(spark, inventory_cost_txn=rows),
        budget=3,
        forest=SMALL_FOREST_SETTINGS,
    )
    assert collect_rows(alerts, "alert_rank", "warehouse_code") == [
        (1, None),
        (2, "A"),
        (3, "B"),
    ]


def test_histogram_matches_numpy(spark, awkward, scored):
    histogram = (
        evaluation.forest_score_histogram(spark, awkward, forest=SMALL_FOREST_SETTINGS)
        .toArrow()
        .to_pandas()
    )
    edges = np.linspace(scored.anomaly_score.min(), scored.anomaly_score.max(), 90)
    assert len(histogram) == 3 * 89
    for name, bins in histogram.sort_values("bin_no").groupby("defect_type"):
        counts, _ = np.histogram(
            scored.anomaly_score[scored.defect_type == name], edges
        )
        assert [*bins.bin_low, bins.bin_high.iloc[-1]] == pytest.approx(edges)
        assert list(bins.row_count) == list(counts) and set(bins.class_rows) == {
            counts.sum()
        }


@pytest.mark.parametrize(
    ("scores", "counts"),
    [([], []), ([0.5, 0.5], [0, 0, 2]), ([0.0, 0.25, 0.75], [1, 1, 1])],
)
def test_histogram_edges(spark, scores, counts):
    df = literal_frame(
        spark,
        [("CLEAN", score) for score in scores],
        "defect_type string, anomaly_score double",
    )
    histogram = evaluation.score_histogram(df, 3).where("defect_type = 'CLEAN'")
    assert collect_rows(histogram, "bin_no", "row_count") == list(enumerate(counts))


def test_drift_compares_each_quarter_with_saved_model_training_quarter(
    spark, store, awkward
):
    report = (
        drift.forest_score_drift(
            spark, awkward, store.root, forest=SMALL_FOREST_SETTINGS
        )
        .orderBy("quarter_start")
        .collect()
    )
    assert [str(row.quarter_start) for row in report] == ["2024-10-01", "2025-01-01"]
    features = contextual_features(spark, awkward)
    for row in report:
        model = IsolationForest.from_frame(
            store.read(f"ml/quarterly_forests/{row.quarter_start}")
        )
        rows = model.score(features).toArrow().to_pandas()
        quarter = pd.Period(row.quarter_start, "Q")
        quarters = rows.txn_timestamp.dt.to_period("Q")
        train, current = (
            rows.anomaly_score[quarters == quarter - 1],
            rows.anomaly_score[quarters == quarter],
        )
        threshold = np.quantile(train, 0.998)
        ks_statistic = max(
            abs((train <= score).mean() - (current <= score).mean())
            for score in {*train, *current}
        )
        expected = (
            len(train),
            len(current),
            threshold,
            (current >= threshold).sum(),
            train.mean(),
            current.mean(),
            ks_statistic,
        )
        assert row[1:] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (anomalies.forest_alert_budget, 0),
        (evaluation.forest_pr_curve, 0),
        (evaluation.forest_operating_points, 3),
        (drift.forest_score_drift, 0),
    ],
)
def test_jobs_handle_empty_input(spark, empty, job, rows):
    assert job(spark, empty).count() == rows
