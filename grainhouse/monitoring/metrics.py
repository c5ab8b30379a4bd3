"""Precision and recall metrics, which unlike accuracy remain informative under heavy class imbalance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grainhouse.functions import ratio_or_zero
from grainhouse.operators.ordered import (
    cut_into_slices,
    scan_slices,
    with_rank_in_array,
)
from grainhouse.operators.quantiles import log_bucket_sql
from grainhouse.operators.sizing import max_group_rows
from grainhouse.sources.scratch import materialise

# Aggregate over the points of one curve: the sum of each recall increment times its precision.
AVERAGE_PRECISION = "coalesce(try_divide(sum(gained * precision), sum(gained)), 0D)"

# Limit on broadcast scores, as a multiple of the per-task group row limit: 8 MB by default.
_BROADCAST_GROUPS = 2
# Broadcast scores are bucketed into bands about 6% wide, so each row only searches nearby scores.
_BAND_RESOLUTION = 16


def pr_curves(
    df: DataFrame, score_expr: str, targets: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute precision-recall curves, with one point per group, ``target`` and distinct score (``threshold``).

    Each point has ``tp``, ``fp``, ``precision``, ``recall``, the number of positives at exactly that
    score (``gained``), and the curve totals ``positives`` and ``rows_scored``.

    Args:
        targets: Mapping from target name to the SQL condition that selects its positives.
    """
    counts = _counts_per_threshold(
        df.withColumn("_score", F.expr(score_expr)), targets, [*keys, "_score"]
    )
    return _curve_points(
        cut_into_slices(counts.drop("_score"), keys, "threshold"), targets, keys
    )


def pr_steps(
    df: DataFrame, score_expr: str, targets: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute a subset of the :func:`pr_curves` points sufficient for average precision and best F1.

    Includes every point where recall increases, and the last point. Positives are rare, so their scores
    are broadcast and the other rows are counted between them, which avoids sorting every distinct
    score. Falls back to the full curves if there are too many positives. ``df`` is read twice.
    """
    scored = df.withColumn("_score", F.expr(score_expr))
    banded = scored.withColumn(
        "_band", F.expr(log_bucket_sql("_score", _BAND_RESOLUTION)).cast("int")
    )
    band_keys = [*keys, "_band"]
    positives = materialise(
        banded.filter(" OR ".join(f"({t})" for t in targets.values())).select(
            *band_keys, "_score"
        )
    )
    positive_count = positives.count()
    if positive_count > _BROADCAST_GROUPS * max_group_rows(df.sparkSession):
        return pr_curves(df, score_expr, targets, keys)
    positive_scores = positives.groupBy(*band_keys).agg(
        F.expr("sort_array(collect_set(_score)) AS _levels")
    )
    ranked = with_rank_in_array(
        banded.join(F.broadcast(positive_scores), band_keys, "left"),
        "_step",
        "get(_levels, {})",
        "_score",
        positive_count,
    )
    return _curve_points(
        _counts_per_threshold(ranked, targets, [*band_keys, "_step"]), targets, keys
    )


def _counts_per_threshold(
    df: DataFrame, targets: Mapping[str, str], group_keys: Sequence[str]
) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        F.expr("min(_score) AS threshold"),
        F.expr("count(*) AS scored"),
        *[
            F.expr(f"count_if({condition}) AS hits_{i}")
            for i, condition in enumerate(targets.values())
        ],
    )


def _curve_points(
    counts: DataFrame, targets: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    hit_columns = {name: f"hits_{i}" for i, name in enumerate(targets)}
    totals = scan_slices(
        counts,
        keys,
        "threshold",
        descending=True,
        sums=["scored", *hit_columns.values()],
    )
    target_structs = ", ".join(
        f"struct('{name}' AS target, {column} AS gained, {column}_running AS tp, {column}_total AS positives)"
        for name, column in hit_columns.items()
    )
    return totals.selectExpr("*", f"inline(array({target_structs}))").select(
        *keys,
        "target",
        "threshold",
        "gained",
        "tp",
        F.expr("scored_running - tp AS fp"),
        ratio_or_zero("tp", "scored_running").alias("precision"),
        ratio_or_zero("tp", "positives").alias("recall"),
        "positives",
        F.expr("scored_total AS rows_scored"),
    )


def best_f1_threshold(curve: DataFrame) -> float | None:
    """Return the lowest threshold that maximises F1 on a single curve, or None if the curve is empty."""
    f1 = ratio_or_zero("2 * tp", "tp + fp + positives")
    best = curve.orderBy(f1.desc(), "threshold").select("threshold").first()
    return None if best is None else best.threshold


def threshold_condition_sql(score_expr: str, threshold: float | None) -> str:
    """Build the SQL condition that flags scores at or above ``threshold``. If it is None, nothing is flagged."""
    return "false" if threshold is None else f"{score_expr} >= {threshold!r}D"


def confusion_counts(
    predicted: str, actual: str, prefix: str = "", weight: str = "1L"
) -> list[Column]:
    """Build ``tp``, ``fp`` and ``fn`` aggregates from two SQL conditions, weighting each row by ``weight``."""

    def weighted_count(condition: str, name: str) -> Column:
        return F.expr(
            f"coalesce(sum(if({condition}, {weight}, 0L)), 0L) AS {prefix}{name}"
        )

    return [
        weighted_count(f"({predicted}) AND ({actual})", "tp"),
        weighted_count(f"({predicted}) AND NOT ({actual})", "fp"),
        weighted_count(f"NOT ({predicted}) AND ({actual})", "fn"),
    ]


def classification_metrics(
    prefix: str = "", decimals: int | None = None
) -> list[Column]:
    """Build ``precision``, ``recall`` and ``f1`` columns from :func:`confusion_counts`; 0 where undefined."""
    tp, fp, fn = (f"{prefix}{count}" for count in ("tp", "fp", "fn"))
    ratios = {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }
    return [
        (ratio if decimals is None else F.round(ratio, decimals)).alias(
            f"{prefix}{name}"
        )
        for name, ratio in ratios.items()
    ]
