"""Contextual features that compare each inventory row with its item's baseline.

A price of 45 is normal for a pump but anomalous for a washer, so a global threshold cannot detect
incorrect prices. Baselines use the median and median absolute deviation (MAD), which are robust to
the outliers being detected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from grainhouse.errors import LeakageError
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.operators.joins import SALT, lookup_join
from grainhouse.operators.medians import MAD_TO_SIGMA, median_and_mad
from grainhouse.sources.scratch import materialise

ID_COLUMNS = (
    "company_key",
    "item_code",
    "warehouse_code",
    "cost_component_code",
    "txn_timestamp",
    "line_seq",
)

# Input features of the anomaly model, in order.
FEATURES = (
    "quantity",
    "unit_cost",
    "transaction_amount",
    "unit_cost_z_by_item",
    "unit_cost_ratio_to_item",
    "quantity_z_by_item",
    "amount_per_unit",
    "amount_z_by_item",
    "hour_of_day",
    "is_wip",
    "item_txn_count",
)

# Fact columns that encode the corrupt-quantity rule. Using them would leak the label and inflate metrics.
LEAKY_COLUMNS = ("is_quantity_reliable", "amount_if_recomputed")

# Items with fewer rows have an unreliable MAD and would produce false positives.
MIN_ITEM_ROWS = 20


def validate_features(features: Sequence[str]) -> None:
    """Raise if any column leaks the label or is not a known feature."""
    if leaky := [name for name in features if name in LEAKY_COLUMNS]:
        raise LeakageError(
            f"{', '.join(leaky)} would leak the label and cannot be a feature."
        )
    if unknown := [name for name in features if name not in FEATURES]:
        raise ValueError(f"Unknown features: {', '.join(unknown)}")


def item_statistics(transactions: DataFrame) -> DataFrame:
    """Compute each item's row count and the exact median and MAD of cost, quantity and amount."""
    return median_and_mad(
        transactions, "item_code", ["unit_cost", "quantity", "transaction_amount"]
    )


def _finite_or_zero_sql(expr: str) -> str:
    return f"if(abs({expr}) < double('inf'), {expr}, 0)"


def _robust_z_sql(column: str) -> str:
    z_score = f"({column} - {column}_median) / ({MAD_TO_SIGMA}D * {column}_mad)"
    return _finite_or_zero_sql(
        f"if(row_count >= {MIN_ITEM_ROWS} AND {column}_mad > 0, {z_score}, 0)"
    )


def with_features(
    transactions: DataFrame,
    statistics: DataFrame,
    *extra_columns: str,
    features: Sequence[str] = FEATURES,
    together: Sequence[str] = (),
) -> DataFrame:
    """Return the ``ID_COLUMNS``, any ``extra_columns`` and the ``features``, which are always finite.

    Items missing from :func:`item_statistics` get neutral defaults: z-scores 0 and price ratio 1. The
    statistics only need the measures used by the selected features. For ``together``, see :func:`lookup_join`.
    """
    feature_exprs = {
        "quantity": _finite_or_zero_sql("quantity"),
        "unit_cost": _finite_or_zero_sql("unit_cost"),
        "transaction_amount": _finite_or_zero_sql("transaction_amount"),
        "unit_cost_z_by_item": _robust_z_sql("unit_cost"),
        "unit_cost_ratio_to_item": _finite_or_zero_sql(
            "if(unit_cost_median > 0, unit_cost / unit_cost_median, 1)"
        ),
        "quantity_z_by_item": _robust_z_sql("quantity"),
        "amount_per_unit": _finite_or_zero_sql(
            "if(quantity > 0, transaction_amount / quantity, 0)"
        ),
        "amount_z_by_item": _robust_z_sql("transaction_amount"),
        "hour_of_day": "coalesce(hour(txn_timestamp), 0)",
        "is_wip": "coalesce(is_wip, 0)",
        "item_txn_count": "coalesce(row_count, 0)",
    }
    joined = lookup_join(
        transactions,
        statistics,
        ["item_code"],
        rows_per_key="row_count",
        together=together,
    )
    extra_columns = (*extra_columns, SALT) if SALT in joined.columns else extra_columns
    return joined.selectExpr(
        *ID_COLUMNS,
        *extra_columns,
        *[f"{feature_exprs[name]} AS {name}" for name in features],
    )


def item_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each item's exact median and median absolute deviation of cost, quantity and amount."""
    return item_statistics(Warehouse.open(spark, source).live_inventory())


def contextual_features(
    spark: SparkSession,
    source: Source,
    *,
    features: Sequence[str] = FEATURES,
    together: Sequence[str] = (),
) -> DataFrame:
    """Compute features for each live inventory row relative to its item's history. No labels are read.

    Args:
        together: Columns the caller will group by in addition to the item. See :func:`lookup_join`.
    """
    validate_features(features)
    transactions = Warehouse.open(spark, source).live_inventory()
    return with_features(
        transactions,
        materialise(item_statistics(transactions)),
        features=features,
        together=together,
    )
