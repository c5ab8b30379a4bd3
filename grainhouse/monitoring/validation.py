"""Cross-validation of the isolation forest, to check how stable the metric from a single seeded run is."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import map_concurrently
from grainhouse.models.warehouse import Source
from grainhouse.monitoring.anomalies import with_anomaly_score
from grainhouse.monitoring.features import FEATURES
from grainhouse.monitoring.labels import (
    CONTEXTUAL_PRICE,
    ROW_KEY,
    TARGETS,
    labelled_transactions,
    select_targets,
)
from grainhouse.monitoring.metrics import AVERAGE_PRECISION, pr_steps
from grainhouse.operators.forest import ForestSettings, IsolationForest
from grainhouse.operators.joins import union_all
from grainhouse.sources.scratch import materialise
from grainhouse.sources.store import Snapshot, TableStore

HELD_OUT_SCORES = "monitoring/held_out_scores"
FOLD_METRICS = "monitoring/cross_validation"


def forest_cross_validation(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    folds: int = 5,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate the forest and the price rule on contextual price defects using k-fold cross-validation.

    Days are assigned to folds round-robin, and undated rows go to the first fold. Each row's fold and
    out-of-fold score are written to ``monitoring/held_out_scores``, and the metrics to ``monitoring/cross_validation``.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    store = TableStore(spark, output_dir)
    fold_no = F.expr(f"coalesce(pmod(unix_date(date(txn_timestamp)), {folds}), 0)")
    labelled_df = materialise(
        labelled_transactions(spark, source).withColumn("fold_no", fold_no), "fold_no"
    )
    models = IsolationForest.fit_without_each_fold(
        labelled_df, FEATURES, forest, ROW_KEY, "fold_no", folds
    )

    def score_fold(fold: int) -> Snapshot:
        scored_df = with_anomaly_score(
            labelled_df.filter(f"fold_no = {fold}"), models[fold]
        )
        columns = ["fold_no", *ROW_KEY, "defect_type", "anomaly_score"]
        return store.draft(HELD_OUT_SCORES, scored_df.select(columns), f"fold-{fold}")

    store.publish(*map_concurrently(spark, score_fold, range(folds)))
    return store.replace(
        FOLD_METRICS, _compute_fold_metrics(store.read(HELD_OUT_SCORES), folds)
    )


def _compute_fold_metrics(scored_df: DataFrame, folds: int) -> DataFrame:
    unpivot_sql = (
        "stack(2, 'rule', unit_cost, 'forest', anomaly_score) AS (detector, score)"
    )
    detector_scores_df = scored_df.selectExpr(
        "fold_no", "defect_type", unpivot_sql
    ).filter("score IS NOT NULL")
    avg_precision_df = (
        pr_steps(
            detector_scores_df,
            "score",
            select_targets(CONTEXTUAL_PRICE),
            keys=["fold_no", "detector"],
        )
        .filter("positives > 0")
        .groupBy("fold_no", "detector")
        .agg(F.expr(f"{AVERAGE_PRECISION} AS measured"))
    )
    all_folds_df = scored_df.sparkSession.range(folds, numPartitions=1).selectExpr(
        "int(id) AS fold_no"
    )
    fold_metrics_df = (
        union_all(
            [
                scored_df.select("fold_no", "defect_type"),
                avg_precision_df,
                all_folds_df,
            ],
            fill_missing=True,
        )
        .groupBy("fold_no")
        .agg(
            F.expr("count(defect_type) AS test_rows"),
            F.expr(f"count_if({TARGETS[CONTEXTUAL_PRICE]}) AS positives"),
            *[
                F.expr(f"max(measured) FILTER (WHERE detector = '{name}') AS {name}")
                for name in ("rule", "forest")
            ],
        )
    )
    # Unpartitioned windows are safe here because there is only one row per fold.
    return fold_metrics_df.selectExpr(
        "fold_no",
        "sum(test_rows) OVER () - test_rows AS train_rows",
        "test_rows",
        "positives",
        "rule AS rule_average_precision",
        "forest AS forest_average_precision",
        "avg(forest) OVER () AS forest_mean",
        "stddev_samp(forest) OVER () AS forest_stddev",
    )
