"""Confirmed defect labels, joined to feature rows for detector evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.functions import flag, rounded, trimmed
from grainhouse.models.facts import recomputed_amount
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.monitoring.features import FEATURES, LEAKY_COLUMNS, contextual_features
from grainhouse.monitoring.metrics import AVERAGE_PRECISION, pr_steps
from grainhouse.operators.grouping import min_row_per_key
from grainhouse.operators.joins import (
    SALT,
    null_safe_lookup_join,
    sparse_lookup_join,
    union_all,
)
from grainhouse.operators.quantiles import grouped_quantile
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import INVENTORY, INVENTORY_CODES
from grainhouse.sources.scratch import materialise

CLEAN = "CLEAN"
CORRUPT_QUANTITY = "CORRUPT_QUANTITY"
CONTEXTUAL_PRICE = "CONTEXTUAL_PRICE"

# Positive-class condition per detection target. Data quality checks cover bad dates and duplicates.
TARGETS = {
    CORRUPT_QUANTITY: f"defect_type = '{CORRUPT_QUANTITY}'",
    CONTEXTUAL_PRICE: f"defect_type = '{CONTEXTUAL_PRICE}'",
    "BOTH": f"defect_type IN ('{CORRUPT_QUANTITY}', '{CONTEXTUAL_PRICE}')",
    "ANY_DEFECT": f"defect_type <> '{CLEAN}'",
}

# The timestamp is not a join key: labels have none, and staging would have changed it anyway.
_LABEL_JOIN_KEYS = (
    "company_key",
    *INVENTORY_CODES,
    "line_seq",
    "quantity",
    "unit_cost",
)
# Unique key of a labelled row.
ROW_KEY = (*_LABEL_JOIN_KEYS, "txn_timestamp")


def select_targets(*names: str) -> dict[str, str]:
    """Return the subset of ``TARGETS`` with the given names."""
    return {name: TARGETS[name] for name in names}


def _round_to_label_precision(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "quantity": rounded("coalesce(quantity, 0)", 3),
            "unit_cost": rounded("coalesce(unit_cost, 0)", 4),
        }
    )


def _normalise_for_join(raw: DataFrame) -> DataFrame:
    """Normalise the join keys of raw label or inventory rows."""
    renamed = _round_to_label_precision(raw).withColumnRenamed(
        "company_code", "company_key"
    )
    return renamed.withColumns({column: trimmed(column) for column in INVENTORY_CODES})


def labelled_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the feature rows, then join the confirmed defect labels to them.

    Quantity and cost are rounded to the labels' precision, and rows are deduplicated. Rows with no
    matching label are CLEAN; conflicting labels resolve to the alphabetically first defect type.
    """
    warehouse = Warehouse.open(spark, source)
    labels = (
        _normalise_for_join(warehouse.labels())
        .groupBy(*_LABEL_JOIN_KEYS)
        .agg(F.expr("min(defect_type) AS defect_type"))
    )
    features = _round_to_label_precision(
        contextual_features(spark, warehouse, together=["txn_timestamp"])
    )
    # After a salted join, duplicates are already co-located, so grouping by the salt avoids shuffling wide rows.
    deduplicated = min_row_per_key(
        features, (*ROW_KEY, SALT) if SALT in features.columns else ROW_KEY
    ).drop(SALT)
    inventory = _round_to_label_precision(warehouse.live_inventory())
    return sparse_lookup_join(
        deduplicated, labels, _LABEL_JOIN_KEYS, sample_from=inventory
    ).fillna({"defect_type": CLEAN})


def label_match_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many transactions each distinct label matches and whether another label conflicts with it.

    Labels have no timestamp, so a label is MATCHED only if it matches exactly one live row. It is
    AMBIGUOUS if it matches several, NOT_LIVE if it matches only non-live rows, and UNMATCHED otherwise.
    Every status except MATCHED distorts evaluation metrics.
    """
    warehouse = Warehouse.for_audit(spark, source)
    labels = materialise(
        _normalise_for_join(warehouse.labels())
        .groupBy(*_LABEL_JOIN_KEYS, "defect_type")
        .agg(F.expr("count(*) AS label_rows"))
        .groupBy(*_LABEL_JOIN_KEYS)
        .agg(F.expr("collect_list(struct(defect_type, label_rows)) AS verdicts"))
    )
    transactions = _normalise_for_join(warehouse[INVENTORY]).select(
        *_LABEL_JOIN_KEYS, "is_deleted"
    )
    match_counts = (
        null_safe_lookup_join(
            transactions, labels.drop("verdicts"), _LABEL_JOIN_KEYS, "left_semi"
        )
        .groupBy(F.struct(*_LABEL_JOIN_KEYS).alias("fits"))
        .agg(
            F.expr("count_if(is_deleted = 0) AS live_rows"),
            F.expr("count(*) AS all_rows"),
        )
    )
    return labels.join(
        match_counts, F.struct(*_LABEL_JOIN_KEYS) == F.col("fits"), "left"
    ).selectExpr(
        *_LABEL_JOIN_KEYS,
        "inline(verdicts)",
        "int(size(verdicts) > 1) AS is_disputed",
        "coalesce(live_rows, 0) AS live_rows",
        "coalesce(all_rows - live_rows, 0) AS other_rows",
        """CASE WHEN live_rows = 1 THEN 'MATCHED' WHEN live_rows > 1 THEN 'AMBIGUOUS'
                WHEN all_rows > 0 THEN 'NOT_LIVE' ELSE 'UNMATCHED' END AS status""",
    )


def defect_class_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count labels and labelled rows per defect class, and summarise the ratio of price to item median."""
    warehouse = Warehouse.open(spark, source)
    price_ratios = materialise(
        labelled_transactions(spark, warehouse).selectExpr(
            "defect_type", "unit_cost_ratio_to_item AS ratio"
        )
    )
    labels = warehouse.labels().selectExpr("defect_type", "true AS is_label")
    medians = grouped_quantile(price_ratios, ["defect_type"], "ratio", 0.5)
    return (
        union_all([price_ratios, labels, medians], fill_missing=True)
        .groupBy("defect_type")
        .agg(
            F.expr("count(is_label) AS label_rows"),
            F.expr("count(ratio) AS row_count"),
            F.expr("avg(ratio) AS mean_ratio"),
            F.expr("max(quantile) AS median_ratio"),
            F.expr("max(ratio) AS max_ratio"),
        )
    )


def feature_leakage_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how well each feature and each excluded column ranks defects on its own.

    An average precision near 1 indicates label leakage.
    """
    warehouse = Warehouse.open(spark, source)
    columns = [*FEATURES, *LEAKY_COLUMNS]
    targets = select_targets(CORRUPT_QUANTITY, CONTEXTUAL_PRICE)
    scores = (
        materialise(
            labelled_transactions(spark, warehouse).select(*FEATURES, "defect_type")
        )
        .withColumn("amount_if_recomputed", recomputed_amount())
        # Invert the flag so that higher means more anomalous, as for the other columns.
        .withColumn(
            "is_quantity_reliable",
            flag(f"quantity > {warehouse.settings.max_quantity}"),
        )
        .selectExpr(
            "defect_type",
            f"posexplode(array({', '.join(columns)})) AS (column_no, value)",
        )
        .withColumn("score", rounded("abs(value)", 4))
    )
    column_metrics = (
        pr_steps(scores, "score", targets, keys=["column_no"])
        .groupBy("column_no", "target")
        .agg(
            F.expr("max(positives) AS positives"),
            F.expr(f"{AVERAGE_PRECISION} AS average_precision"),
        )
    )
    column_target_pairs = literal_frame(
        spark,
        [
            (i, name, target, int(name in LEAKY_COLUMNS))
            for i, name in enumerate(columns)
            for target in targets
        ],
        "column_no int, feature string, target string, is_excluded int",
    )
    return (
        column_target_pairs.join(column_metrics, ["column_no", "target"], "left")
        .select("feature", "target", "is_excluded", "positives", "average_precision")
        .fillna(0)
    )
