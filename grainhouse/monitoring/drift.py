"""Quarter-over-quarter drift monitoring for isolation forest scores."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import map_concurrently, run_concurrently
from grainhouse.models.warehouse import Source
from grainhouse.monitoring.anomalies import CONTAMINATION
from grainhouse.monitoring.features import FEATURES, contextual_features
from grainhouse.operators.forest import ForestSettings, IsolationForest
from grainhouse.operators.joins import lookup_join, union_all
from grainhouse.operators.ordered import cut_into_slices, scan_slices
from grainhouse.operators.quantiles import grouped_quantile
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.scratch import materialise
from grainhouse.sources.store import TableStore

_QUARTER_KEYS = ["quarter_start"]


def forest_score_drift(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    contamination: float = CONTAMINATION,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score each quarter with a forest fitted on the previous quarter and measure score drift.

    ``score_shift`` is the Kolmogorov-Smirnov distance between the two quarters' scores. Each model
    is written to ``ml/quarterly_forests/<quarter>``, the thresholds to ``ml/quarterly_thresholds``
    and the report to ``monitoring/score_drift``.
    """
    store = TableStore(spark, output_dir)
    features_df = contextual_features(spark, source).filter("txn_timestamp IS NOT NULL")
    df = materialise(
        features_df.selectExpr(
            *FEATURES, "trunc(date(txn_timestamp), 'quarter') AS quarter"
        ),
        partition_by="quarter",
    )
    quarters = {row.quarter for row in df.select("quarter").distinct().collect()}

    def fit_and_score_quarter(quarter: date) -> DataFrame:
        is_training = F.col("quarter") == _previous_quarter_start(quarter)
        model = IsolationForest.fit(df.filter(is_training), FEATURES, forest)
        store.replace(f"ml/quarterly_forests/{quarter}", model.to_frame())
        scored = model.score(df.filter(is_training | (F.col("quarter") == quarter)))
        return scored.select(
            F.lit(quarter).alias("quarter_start"),
            is_training.alias("is_training"),
            "anomaly_score",
        )

    quarters_to_score = sorted(
        quarter for quarter in quarters if _previous_quarter_start(quarter) in quarters
    )
    empty_scores = literal_frame(
        spark, [], "quarter_start date, is_training boolean, anomaly_score double"
    )
    scores = materialise(
        union_all(
            [
                empty_scores,
                *map_concurrently(spark, fit_and_score_quarter, quarters_to_score),
            ]
        )
    )

    def save_thresholds() -> DataFrame:
        quantiles = grouped_quantile(
            scores.filter("is_training"),
            _QUARTER_KEYS,
            "anomaly_score",
            1 - contamination,
        )
        return store.replace(
            "ml/quarterly_thresholds",
            quantiles.withColumnRenamed("quantile", "threshold"),
        )

    cumulative, thresholds = run_concurrently(
        spark, lambda: _cumulative_counts(scores), save_thresholds
    )
    return store.replace(
        "monitoring/score_drift", _compare_scores(cumulative, thresholds)
    )


def _previous_quarter_start(quarter_start: date) -> date:
    previous_quarter_end = quarter_start - timedelta(days=1)
    return date(previous_quarter_end.year, previous_quarter_end.month - 2, 1)


def _cumulative_counts(scores: DataFrame) -> DataFrame:
    """Count ``train`` and ``scored`` rows per quarter and distinct score, with running totals."""
    counts = scores.groupBy(*_QUARTER_KEYS, "anomaly_score").agg(
        F.expr("count_if(is_training) AS train"),
        F.expr("count_if(NOT is_training) AS scored"),
    )
    sliced = cut_into_slices(counts, _QUARTER_KEYS, "anomaly_score")
    return scan_slices(sliced, _QUARTER_KEYS, "anomaly_score", sums=["train", "scored"])


def _compare_scores(cumulative: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compare each quarter's score distribution with that of its model's training data."""
    return (
        lookup_join(cumulative, thresholds, _QUARTER_KEYS)
        .groupBy(*_QUARTER_KEYS)
        .agg(
            F.expr("sum(train) AS train_rows"),
            F.expr("sum(scored) AS scored_rows"),
            F.expr("max(threshold) AS threshold"),
            F.expr("sum(if(anomaly_score >= threshold, scored, 0)) AS flagged_rows"),
            F.expr("sum(anomaly_score * train) / sum(train) AS train_mean_score"),
            F.expr("sum(anomaly_score * scored) / sum(scored) AS mean_score"),
            F.expr(
                "max(abs(train_running / train_total - scored_running / scored_total)) AS score_shift"
            ),
        )
    )
