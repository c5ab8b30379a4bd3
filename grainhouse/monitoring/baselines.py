"""Alternative per-item baselines: cheap sketch-based approximations and outlier-trimmed statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.functions import trimmed
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.monitoring.features import MIN_ITEM_ROWS
from grainhouse.operators.grouping import aggregate_sorted
from grainhouse.operators.joins import lookup_join
from grainhouse.operators.outliers import compute_trimmed_statistics
from grainhouse.sources.scratch import materialise
from grainhouse.sources.store import TableStore

_MEASURES = ("unit_cost", "quantity", "total_amount")
# The rank error of an approximate median is at most the item's row count divided by this value.
_SKETCH_ACCURACY = 500


def _get_item_transactions(warehouse: Warehouse, *measures: str) -> DataFrame:
    df = warehouse.live("inventory_cost_txn").select(
        trimmed("item_code").alias("item_code"), *measures
    )
    return df.filter("item_code IS NOT NULL")


def approx_item_baselines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Estimate each item's median and median absolute deviation of cost, quantity and amount.

    Each task pre-aggregates its rows into small quantile sketches, so heavily skewed items cost no
    more to shuffle than others. The result is written to ``monitoring/approx_item_baselines``.
    """
    df = _get_item_transactions(Warehouse.open(spark, source), *_MEASURES)

    def median_sql(expr: str) -> str:
        return f"percentile_approx({expr}, 0.5, {_SKETCH_ACCURACY})"

    # Materialise so that deviations are computed from the same estimates that are reported.
    medians = materialise(
        aggregate_sorted(
            df,
            ["item_code"],
            *[F.expr(f"{median_sql(name)} AS {name}_median") for name in _MEASURES],
        )
    )
    measure_structs = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS value_count, max({name}_median) AS median_value,
                   {median_sql(f"abs({name} - {name}_median)")} AS mad)"""
        for name in _MEASURES
    )
    with_medians = lookup_join(df, medians, ["item_code"])
    item_stats = aggregate_sorted(
        with_medians, ["item_code"], F.expr(f"array({measure_structs}) AS measures")
    )
    baselines = item_stats.select("item_code", F.inline("measures"))
    return TableStore(spark, output_dir).replace(
        "monitoring/approx_item_baselines", baselines
    )


def outlier_free_item_prices(
    spark: SparkSession, source: Source, *, max_z: float = 3.5
) -> DataFrame:
    """Compute each item's baseline price by iteratively removing outliers until convergence."""
    costs = _get_item_transactions(Warehouse.open(spark, source), "unit_cost")
    baselines = compute_trimmed_statistics(
        costs, "item_code", "unit_cost", max_z, MIN_ITEM_ROWS
    )
    return baselines.withColumnsRenamed({"passes": "rounds", "median": "median_cost"})
