"""Unsupervised anomaly scoring of inventory rows. Labels are reported with scores but never affect them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainhouse.errors import MissingInputError
from grainhouse.functions import flag
from grainhouse.models.warehouse import Source
from grainhouse.monitoring.features import FEATURES, ID_COLUMNS, validate_features
from grainhouse.monitoring.labels import ROW_KEY, TARGETS, labelled_transactions
from grainhouse.monitoring.metrics import threshold_condition_sql
from grainhouse.monitoring.prices import ALERT_BUDGET
from grainhouse.operators.forest import ForestSettings, IsolationForest
from grainhouse.operators.quantiles import global_quantile
from grainhouse.sources.scratch import materialise
from grainhouse.sources.store import PARTITION_COLUMN, TableStore

SCORED_TRANSACTIONS = "monitoring/scored_transactions"
DETECTION_SUMMARY = "monitoring/detection_summary"

# Expected fraction of anomalous rows.
CONTAMINATION = 0.002
# Rows scoring below this have a longer path length than the average for a random tree.
_HIGH_SCORE_CUTOFF = 0.5


def with_anomaly_score(df: DataFrame, model: IsolationForest | None) -> DataFrame:
    """Add ``anomaly_score``, which is null if there was no training data to fit a model on."""
    return (
        df.withColumn("anomaly_score", F.lit(None).cast("double"))
        if model is None
        else model.score(df)
    )


def score_transactions(
    spark: SparkSession,
    source: Source,
    forest: ForestSettings,
    features: Sequence[str] = FEATURES,
    *,
    stored_in: str | None = None,
    require_labels: bool = False,
) -> DataFrame:
    """Fit an isolation forest on the labelled transactions and add ``anomaly_score``.

    Scoring is lazy and expensive: materialise the required columns before reusing the result.

    Args:
        stored_in: Output directory of an :func:`anomaly_detection` run to read the scores from instead.
    """
    validate_features(features)
    if stored_in:
        df = TableStore(spark, stored_in).read(SCORED_TRANSACTIONS)
    else:
        df = materialise(labelled_transactions(spark, source))
    if require_labels and df.filter(TARGETS["ANY_DEFECT"]).isEmpty():
        raise MissingInputError(
            "No transaction carries a defect label, so no detector can be measured."
        )
    return (
        df
        if stored_in
        else with_anomaly_score(
            df, IsolationForest.fit(df, features, forest, unique_by=ROW_KEY)
        )
    )


def score_threshold(scored: DataFrame, contamination: float) -> float | None:
    """Return the score threshold for the top ``contamination`` fraction of rows."""
    return global_quantile(scored, "anomaly_score", 1 - contamination)


def top_alerts(scored: DataFrame, budget: int) -> DataFrame:
    """Return the top ``budget`` rows ranked by score. Ties are broken by column values, never by labels."""
    alert_columns = [*ID_COLUMNS, "quantity", "unit_cost", "unit_cost_ratio_to_item"]
    sort_order = [F.desc("anomaly_score"), *alert_columns]
    # orderBy + limit takes the top rows per partition, so the window ranks at most ``budget`` rows.
    top_rows = (
        scored.select("anomaly_score", *alert_columns, "defect_type")
        .orderBy(*sort_order)
        .limit(budget)
    )
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("alert_rank"), "*"
    )


def _store_with_flags(
    scored: DataFrame, store: TableStore, contamination: float
) -> float | None:
    """Write the scored rows with ``is_flagged`` and return the threshold.

    The threshold is only known once all rows are scored. Rows are first written unflagged, partitioned
    into low scores and the few high scores, and only partitions that reach the threshold are rewritten.
    """
    partition = F.expr(
        f"if(anomaly_score < {_HIGH_SCORE_CUTOFF}, 'ordinary', 'unusual')"
    )
    unflagged = store.draft(
        SCORED_TRANSACTIONS,
        scored.withColumns({"is_flagged": F.lit(0), PARTITION_COLUMN: partition}),
    )
    df = store.read(unflagged, with_part=True)
    threshold = score_threshold(df, contamination)
    if threshold is not None and threshold >= _HIGH_SCORE_CUTOFF:
        df = df.filter(f"{PARTITION_COLUMN} = 'unusual'")
    flagged = df.withColumn(
        "is_flagged", flag(threshold_condition_sql("anomaly_score", threshold))
    )
    store.publish(unflagged, store.draft(SCORED_TRANSACTIONS, flagged))
    return threshold


def anomaly_detection(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    contamination: float = CONTAMINATION,
    forest: ForestSettings = ForestSettings(),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score every inventory row with an isolation forest and flag the most anomalous ones.

    Writes the scored rows to ``monitoring/scored_transactions``, and the row count, flagged count
    and threshold to ``monitoring/detection_summary``.

    Args:
        contamination: Fraction of rows to flag. Tied scores can cause more to be flagged.
        forest: Isolation forest size and random seed.
    """
    store = TableStore(spark, output_dir)
    threshold = _store_with_flags(
        score_transactions(spark, source, forest, features), store, contamination
    )
    scored = store.read(SCORED_TRANSACTIONS)
    summary = scored.agg(
        F.expr("count(*) AS rows_scored"),
        F.expr("count_if(is_flagged = 1) AS rows_flagged"),
        F.lit(threshold).cast("double").alias("score_threshold"),
        F.lit(contamination).alias("contamination"),
        F.lit(forest.seed).cast("bigint").alias("seed"),
    )
    store.replace(DETECTION_SUMMARY, summary)
    result_columns = ("defect_type", "anomaly_score", "is_flagged")
    return scored.select(
        *FEATURES, "company_key", "item_code", "txn_timestamp", *result_columns
    )


def forest_alert_budget(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    budget: int = ALERT_BUDGET,
    forest: ForestSettings = ForestSettings(),
    scores_from: str | None = None,
) -> DataFrame:
    """Write the highest-scoring rows as alerts, limited to the review capacity ``budget``.

    Set ``scores_from`` to the output directory of a previous ``anomaly_detection`` run to avoid rescoring.
    """
    alerts = top_alerts(
        score_transactions(spark, source, forest, stored_in=scores_from), budget
    )
    return TableStore(spark, output_dir).replace("monitoring/forest_alerts", alerts)
