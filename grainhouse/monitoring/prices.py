"""Detectors that need no model: two global threshold rules and a per-item robust price z-score."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainhouse.functions import flag
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.monitoring import metrics
from grainhouse.monitoring.features import ID_COLUMNS, with_features
from grainhouse.monitoring.labels import (
    CONTEXTUAL_PRICE,
    TARGETS,
    labelled_transactions,
    select_targets,
)
from grainhouse.operators.joins import lookup_join, union_all
from grainhouse.operators.medians import median_and_mad
from grainhouse.operators.quantiles import global_quantile
from grainhouse.session import default_conf
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.scratch import materialise, materialised
from grainhouse.sources.store import TableStore

PRICE_RULE_QUANTILE = 0.999
PRICE_SCORE = "round(abs(unit_cost_z_by_item), 4)"
# Roughly the number of alerts one person can review in a day.
ALERT_BUDGET = 20

_CUT_OFFS_PER_MILLE = (990, 995, 999)
# The rank error of an approximate quantile is at most the row count divided by this value.
_SKETCH_ACCURACY = 20_000


def with_rule_flags(
    df: DataFrame, max_quantity: int, quantile: float = PRICE_RULE_QUANTILE
) -> DataFrame:
    """Add the global ``price_threshold`` and the rule flags ``by_quantity`` and ``by_price``."""
    threshold = global_quantile(df, "unit_cost", quantile)
    return df.withColumn(
        "price_threshold", F.lit(threshold).cast("double")
    ).withColumns(
        {
            "by_quantity": flag(f"quantity > {max_quantity}"),
            "by_price": flag("unit_cost > price_threshold"),
        }
    )


def rule_flags(
    spark: SparkSession, source: Source, *, quantile: float = PRICE_RULE_QUANTILE
) -> DataFrame:
    """Return inventory rows with a quantity above the maximum or a unit cost above a global quantile."""
    warehouse = Warehouse.open(spark, source)
    measures = ["quantity", "unit_cost"]
    df = warehouse.live_inventory().select(*ID_COLUMNS, *measures).fillna(0.0, measures)
    return with_rule_flags(df, warehouse.settings.max_quantity, quantile).filter(
        "by_quantity + by_price > 0"
    )


def approx_price_threshold(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate global unit cost thresholds to within 0.01% rank error, and count the rows above each."""
    costs = (
        Warehouse.open(spark, source)
        .live_inventory()
        .selectExpr("coalesce(unit_cost, 0) AS cost")
    )
    quantiles = [per_mille / 1000 for per_mille in _CUT_OFFS_PER_MILLE]
    thresholds = sorted(
        costs.approxQuantile("cost", quantiles, 1 / _SKETCH_ACCURACY)
    ) or [None] * len(quantiles)

    def summarise_threshold(per_mille: int, threshold: float | None):
        cutoff = F.lit(threshold).cast("double")
        return F.struct(
            F.lit(per_mille).alias("per_mille"),
            F.count("*").alias("row_count"),
            cutoff.alias("threshold"),
            F.count_if(F.col("cost") > cutoff).alias("rows_above"),
        )

    summaries = F.array(*map(summarise_threshold, _CUT_OFFS_PER_MILLE, thresholds))
    return costs.agg(summaries.alias("outcomes")).select(F.inline("outcomes"))


def price_score_pr_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the precision-recall curve of the per-item price score, the baseline for model comparison."""
    curve = metrics.pr_curves(
        labelled_transactions(spark, source),
        PRICE_SCORE,
        select_targets(CONTEXTUAL_PRICE),
    )
    average_precision = curve.selectExpr(metrics.AVERAGE_PRECISION).scalar()
    return curve.select(
        "threshold",
        "tp",
        "fp",
        "precision",
        "recall",
        average_precision.alias("average_precision"),
    )


def daily_price_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    budget: int = ALERT_BUDGET,
) -> DataFrame:
    """Write daily alerts for the rows whose price deviates most from the item's median.

    Tied rows share a rank and are all kept. Only each day's top ``budget`` scores are shuffled for
    ranking; they are then joined back to select all matching rows, which may exceed the budget.
    """
    transactions = Warehouse.open(spark, source).live_inventory()
    statistics = materialise(median_and_mad(transactions, "item_code", ["unit_cost"]))
    price_columns = ["unit_cost", "unit_cost_ratio_to_item"]
    scores = (
        with_features(
            transactions, statistics, features=[*price_columns, "unit_cost_z_by_item"]
        )
        .filter("txn_timestamp IS NOT NULL AND unit_cost_z_by_item <> 0")
        .selectExpr(
            "date(txn_timestamp) AS txn_date",
            *ID_COLUMNS,
            *price_columns,
            f"{PRICE_SCORE} AS price_score",
        )
    )
    with materialised(scores) as scored:
        alerts = lookup_join(
            scored,
            _top_scores_per_day(scored, budget),
            ["txn_date", "price_score"],
            "inner",
        )
        columns = ["txn_date", "alert_rank", *ID_COLUMNS, *price_columns, "price_score"]
        return TableStore(spark, output_dir).replace(
            "monitoring/daily_price_alerts", alerts.select(*columns)
        )


def _top_scores_per_day(scored: DataFrame, budget: int) -> DataFrame:
    """Rank each day's top ``budget`` scores.

    The window group limit optimisation makes each task shuffle only its own top scores. By default,
    Spark applies it only for limits up to 1,000, so the threshold is raised to cover ``budget``.
    """
    daily_window = Window.partitionBy("txn_date").orderBy(F.desc("price_score"))
    ranks = (
        scored.select(
            "txn_date",
            "price_score",
            F.row_number().over(daily_window).alias("position"),
        )
        .filter(f"position <= {budget} AND price_score > 0")
        .groupBy("txn_date", "price_score")
        .agg(F.expr("min(position) AS alert_rank"))
    )
    group_limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(max(budget, 1000))
    }
    with default_conf(scored.sparkSession, group_limit_conf):
        return materialise(ranks)


def price_threshold_holdout(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    test_from: date = date(2024, 9, 1),
) -> DataFrame:
    """Tune the price score threshold for F1 on rows before ``test_from``, and evaluate it on the rest.

    The holdout avoids the optimistic bias of tuning and evaluating on the same labels. The tuned
    threshold is written to ``ml/price_threshold``.
    """
    scored = materialise(
        labelled_transactions(spark, source).selectExpr(
            f"if(date(txn_timestamp) < DATE '{test_from}', 'TRAIN', 'TEST') AS period",
            f"{PRICE_SCORE} AS score",
            "defect_type",
        )
    )
    curve = metrics.pr_steps(
        scored.filter("period = 'TRAIN'"), "score", select_targets(CONTEXTUAL_PRICE)
    )
    threshold = metrics.best_f1_threshold(curve)
    threshold_df = literal_frame(
        spark, [(threshold, test_from)], "threshold double, trained_before date"
    )
    TableStore(spark, output_dir).replace("ml/price_threshold", threshold_df)

    period_placeholders = literal_frame(spark, [("TRAIN",), ("TEST",)], "period string")
    return (
        union_all([scored, period_placeholders], fill_missing=True)
        .groupBy("period")
        .agg(
            F.lit(threshold).cast("double").alias("threshold"),
            F.expr("count(score) AS row_count"),
            *metrics.confusion_counts(
                metrics.threshold_condition_sql("score", threshold),
                TARGETS[CONTEXTUAL_PRICE],
            ),
        )
        .select("*", *metrics.classification_metrics())
    )
