"""Evaluation of the isolation forest against confirmed defect labels.

Each job computes all its metrics from a single scoring run: either its own, or the
``anomaly_detection`` run whose output directory is passed as ``scores_from``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import run_concurrently
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.monitoring import metrics
from grainhouse.monitoring.anomalies import (
    CONTAMINATION,
    score_threshold,
    score_transactions,
    top_alerts,
)
from grainhouse.monitoring.features import ID_COLUMNS
from grainhouse.monitoring.labels import (
    CLEAN,
    CONTEXTUAL_PRICE,
    CORRUPT_QUANTITY,
    TARGETS,
    select_targets,
)
from grainhouse.monitoring.prices import ALERT_BUDGET, with_rule_flags
from grainhouse.operators.forest import ForestSettings
from grainhouse.operators.joins import union_all
from grainhouse.operators.ordered import explode_range
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.scratch import materialise
from grainhouse.sources.store import TableStore

_HISTOGRAM_CLASSES = (CLEAN, CONTEXTUAL_PRICE, CORRUPT_QUANTITY)


def detection_evaluation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    contamination: float = CONTAMINATION,
    forest: ForestSettings = ForestSettings(),
    scores_from: str | None = None,
) -> DataFrame:
    """Compare the forest with the quantity and price rules for each defect class.

    The rules are baselines: a class that a simple rule detects needs no model. Metrics are written
    as JSON to ``monitoring/detection_metrics``. Raises ``MissingInputError`` if no row has a defect label.
    """
    warehouse = Warehouse.open(spark, source)
    scored = score_transactions(
        spark, warehouse, forest, stored_in=scores_from, require_labels=True
    )
    scored = materialise(
        scored.select("quantity", "unit_cost", "defect_type", "anomaly_score")
    )
    with_flags, threshold, curves = run_concurrently(
        spark,
        lambda: with_rule_flags(scored, warehouse.settings.max_quantity),
        lambda: score_threshold(scored, contamination),
        lambda: metrics.pr_steps(scored, "anomaly_score", TARGETS),
    )
    detectors = {
        "quantity_rule_": "by_quantity = 1",
        "price_rule_": "by_price = 1",
        "forest_": metrics.threshold_condition_sql("anomaly_score", threshold),
    }
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in TARGETS.items()
    )
    counts = (
        with_flags.groupBy(
            "defect_type",
            *[F.expr(expr).alias(f"{name}flags") for name, expr in detectors.items()],
        )
        .agg(F.expr("count(*) AS alike"))
        .selectExpr("*", f"stack({len(TARGETS)}, {stack_args}) AS (target, positive)")
        .groupBy("target")
        .agg(
            F.expr("sum(alike) AS rows_scored"),
            F.expr("sum(if(positive, alike, 0)) AS positives"),
            *[
                c
                for name in detectors
                for c in metrics.confusion_counts(
                    f"{name}flags", "positive", name, "alike"
                )
            ],
        )
    )
    average_precision = curves.groupBy("target").agg(
        F.expr(f"round({metrics.AVERAGE_PRECISION}, 4) AS forest_average_precision")
    )
    metric_columns = [
        column
        for name in detectors
        for column in (
            f"{name}tp",
            f"{name}fp",
            f"{name}fn",
            *metrics.classification_metrics(name, 4),
        )
    ]
    report = counts.join(average_precision, "target").select(
        "target",
        "rows_scored",
        "positives",
        *metric_columns,
        "forest_average_precision",
    )
    return TableStore(spark, output_dir).replace(
        "monitoring/detection_metrics", report, "json"
    )


def forest_pr_curve(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
    scores_from: str | None = None,
) -> DataFrame:
    """Return the forest's precision-recall curve for price and quantity defects, one point per defect.

    The full curve, with a point per distinct score and an end point where nothing is flagged, is
    written to ``monitoring/forest_pr_curve``.
    """
    scored = score_transactions(spark, source, forest, stored_in=scores_from)
    curve = metrics.pr_curves(scored, "anomaly_score", select_targets("BOTH"))
    end_point = literal_frame(
        spark,
        [(0, 0, 0, 1.0, 0.0)],
        "gained bigint, tp bigint, fp bigint, precision double, recall double",
    )
    full_curve = union_all([curve.drop("target"), end_point], fill_missing=True)
    recall_steps = (
        TableStore(spark, output_dir)
        .replace("monitoring/forest_pr_curve", full_curve)
        .filter("gained > 0")
    )
    return explode_range(recall_steps, "tp - gained + 1", "tp", "point_no").select(
        "point_no",
        "threshold",
        "tp",
        "fp",
        "precision",
        "recall",
        "positives",
        "rows_scored",
    )


def forest_operating_points(
    spark: SparkSession,
    source: Source,
    *,
    contamination: float = CONTAMINATION,
    budget: int = ALERT_BUDGET,
    forest: ForestSettings = ForestSettings(),
    scores_from: str | None = None,
) -> DataFrame:
    """Compare three alert thresholds for detecting price defects.

    The contamination and alert budget thresholds need no labels and can be used in production. The
    best-F1 threshold is tuned on the labels, so its result is only an upper bound.
    """
    columns = [
        *ID_COLUMNS,
        "quantity",
        "unit_cost",
        "unit_cost_ratio_to_item",
        "defect_type",
        "anomaly_score",
    ]
    scored = materialise(
        score_transactions(spark, source, forest, stored_in=scores_from).select(
            *columns
        )
    )
    is_positive = TARGETS[CONTEXTUAL_PRICE]
    contamination_threshold, f1_threshold, (rows_scored, positive_count) = (
        run_concurrently(
            spark,
            lambda: score_threshold(scored, contamination),
            lambda: metrics.best_f1_threshold(
                metrics.pr_steps(
                    scored, "anomaly_score", select_targets(CONTEXTUAL_PRICE)
                )
            ),
            lambda: scored.selectExpr("count(*)", f"count_if({is_positive})").first(),
        )
    )

    def evaluate_point(name: str, flagged: DataFrame, threshold) -> DataFrame:
        return flagged.agg(
            F.lit(name).alias("operating_point"),
            F.lit(name == "best_f1").alias("uses_labels"),
            F.expr(f"{rows_scored}L AS rows_scored"),
            F.expr(f"{positive_count}L AS positives"),
            threshold.cast("double").alias("threshold"),
            F.expr(f"count_if({is_positive}) AS tp"),
            F.expr(f"count_if(NOT ({is_positive})) AS fp"),
        )

    points = [
        evaluate_point(
            name,
            scored.filter(metrics.threshold_condition_sql("anomaly_score", cutoff)),
            F.lit(cutoff),
        )
        for name, cutoff in (
            ("contamination", contamination_threshold),
            ("best_f1", f1_threshold),
        )
    ]
    points.append(
        evaluate_point(
            "alert_budget", top_alerts(scored, budget), F.min("anomaly_score")
        )
    )
    counts = union_all(points).withColumn("fn", F.expr("positives - tp"))
    return counts.select("*", *metrics.classification_metrics(decimals=4))


def forest_score_histogram(
    spark: SparkSession,
    source: Source,
    *,
    bins: int = 89,
    forest: ForestSettings = ForestSettings(),
    scores_from: str | None = None,
) -> DataFrame:
    """Build equal-width score histograms for clean, mispriced and corrupt rows to show class separation."""
    scored = score_transactions(spark, source, forest, stored_in=scores_from)
    return score_histogram(
        materialise(scored.select("defect_type", "anomaly_score")), bins
    )


def score_histogram(scored: DataFrame, bins: int) -> DataFrame:
    """Count rows per class and bin over the score range, keeping empty bins. The last bin is right-inclusive."""
    low, high = scored.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    empty_bins = (
        []
        if low is None
        else [(name, n, 0) for name in _HISTOGRAM_CLASSES for n in range(bins)]
    )
    low, high = low or 0.0, high or 0.0
    bin_width = (high - low) / bins

    def edge_sql(index: str) -> str:
        return f"if({index} = {bins}, {high!r}D, {low!r}D + ({index}) * {bin_width!r}D)"

    # Floating-point division can be off by one at a bin edge, so correct it against the reported edges.
    estimated_bin = (
        f"int(coalesce(try_divide(anomaly_score - {low!r}D, {bin_width!r}D), {bins}))"
    )
    corrected_bin = f"guess - int(anomaly_score < {edge_sql('guess')}) + int(anomaly_score >= {edge_sql('guess + 1')})"
    binned = (
        scored.filter(f"defect_type IN {_HISTOGRAM_CLASSES}")
        .withColumn("guess", F.expr(estimated_bin))
        .selectExpr(
            "defect_type",
            f"least({corrected_bin}, {bins - 1}) AS bin_no",
            "1L AS row_count",
        )
    )
    return (
        binned.unionByName(
            literal_frame(scored.sparkSession, empty_bins, binned.schema)
        )
        .groupBy("defect_type", "bin_no")
        .agg(F.expr("sum(row_count) AS row_count"))
        .selectExpr(
            "defect_type",
            "bin_no",
            f"{edge_sql('bin_no')} AS bin_low",
            f"{edge_sql('bin_no + 1')} AS bin_high",
            "row_count",
            "sum(row_count) OVER (PARTITION BY defect_type) AS class_rows",
        )
    )
