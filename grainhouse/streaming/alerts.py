"""Streaming volume alerts, price alerts and anomaly scores for inventory extracts."""

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import run_concurrently
from grainhouse.functions import safe_divide
from grainhouse.models.warehouse import Source, Warehouse
from grainhouse.monitoring import volume
from grainhouse.monitoring.anomalies import (
    CONTAMINATION,
    score_threshold,
    with_anomaly_score,
)
from grainhouse.monitoring.features import (
    FEATURES,
    ID_COLUMNS,
    MIN_ITEM_ROWS,
    item_statistics,
    with_features,
)
from grainhouse.operators.forest import ForestSettings, IsolationForest
from grainhouse.operators.joins import lookup_join
from grainhouse.operators.medians import MAD_TO_SIGMA, median_and_mad
from grainhouse.sources.extracts import extracted_through
from grainhouse.sources.literals import literal_frame
from grainhouse.sources.schemas import INVENTORY
from grainhouse.sources.scratch import materialise
from grainhouse.sources.store import TableStore
from grainhouse.streaming.feeds import IngestOptions, read_feed, run_stream
from grainhouse.streaming.inventory import empty_inventory_extract, stage_inventory_rows

DAILY_COUNTS = "streams/daily_counts"
VOLUME_ALERTS = "streams/volume_alerts"
PRICE_BASELINES = "ml/price_baselines"
PRICE_ALERTS = "streams/price_alerts"
SCORER = "ml/scorer"
SCORED_TRANSACTIONS = "streams/scored_transactions"

_DEFAULT_HISTORY_END = date(2024, 9, 30)
_VOLUME_ALERT_SCHEMA = """
    company_key bigint, txn_date date, row_count bigint, expected double, poisson_residual double,
    direction string"""


def _stage_active_rows(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    return stage_inventory_rows(
        warehouse, raw_df.filter("is_deleted = 0")
    ).withColumnRenamed("total_amount", "transaction_amount")


def _load_history(warehouse: Warehouse, cutoff_date: date) -> DataFrame:
    return _stage_active_rows(
        warehouse, extracted_through(warehouse[INVENTORY], cutoff_date)
    )


def stream_volume_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: IngestOptions = IngestOptions(),
    window: int = volume.WINDOW_DAYS,
    threshold: float = volume.THRESHOLD,
) -> DataFrame:
    """Maintain a table of outage and spike alerts as extracts arrive.

    After each micro-batch, all days are rescored from the stored daily counts. A company that stops
    sending data therefore triggers an alert as soon as other companies report later dates, and
    alerts resolved by late-arriving rows are removed.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)
    staged_df = _stage_active_rows(
        warehouse, read_feed(warehouse, store, INVENTORY, arrivals)
    )
    daily_counts_df = volume.count_per_day(
        staged_df.selectExpr("company_key", "date(txn_timestamp) AS txn_date")
    )

    def refresh_alerts(batch_df: DataFrame, _: int) -> None:
        series_df = volume.daily_series(
            store.replace(DAILY_COUNTS, batch_df), warehouse["stg_companies"]
        )
        scored_df = volume.score_days(series_df, window, threshold, trailing=True)
        store.replace(VOLUME_ALERTS, scored_df.filter("is_anomaly").drop("is_anomaly"))

    store.create_if_missing(
        VOLUME_ALERTS, literal_frame(spark, [], _VOLUME_ALERT_SCHEMA).schema
    )
    return run_stream(
        daily_counts_df, store, VOLUME_ALERTS, refresh_alerts, arrivals, "complete"
    )


def _append_each_batch(
    stream_df: DataFrame,
    store: TableStore,
    table: str,
    transform,
    arrivals: IngestOptions,
) -> DataFrame:
    store.create_if_missing(
        table, transform(empty_inventory_extract(store.spark)).schema
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.put_part(table, f"batch-{batch_id}", transform(batch_df))

    return run_stream(stream_df, store, table, append_batch, arrivals)


def stream_price_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: IngestOptions = IngestOptions(),
    history_through: date = _DEFAULT_HISTORY_END,
    max_z: float = 5.0,
) -> DataFrame:
    """Alert on incoming rows whose price is an outlier against the item's saved baseline.

    The baselines are computed once, from the extracts through ``history_through``, and saved to
    ``ml/price_baselines``. An item with zero median absolute deviation (MAD) has no z-score, so it
    alerts when the price is at least twice its median.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)

    def load_or_compute_baselines() -> DataFrame:
        if not store.exists(PRICE_BASELINES):
            history_df = _load_history(warehouse, history_through).filter(
                "unit_cost IS NOT NULL"
            )
            stats_df = median_and_mad(history_df, "item_code", ["unit_cost"]).filter(
                f"row_count >= {MIN_ITEM_ROWS}"
            )
            new_baselines_df = stats_df.selectExpr(
                "item_code", "unit_cost_median AS median_cost", "unit_cost_mad AS mad"
            )
            store.replace(PRICE_BASELINES, new_baselines_df)
        return store.read(PRICE_BASELINES)

    baselines_df, stream_df = run_concurrently(
        spark,
        load_or_compute_baselines,
        lambda: read_feed(warehouse, store, INVENTORY, arrivals),
    )

    def detect_price_outliers(raw_df: DataFrame) -> DataFrame:
        return (
            lookup_join(
                _stage_active_rows(warehouse, raw_df),
                baselines_df,
                ["item_code"],
                "inner",
            )
            .withColumn(
                "price_z",
                safe_divide("unit_cost - median_cost", f"{MAD_TO_SIGMA}D * mad"),
            )
            .filter(
                f"abs(price_z) >= {max_z} OR (mad = 0 AND median_cost > 0 AND unit_cost >= 2 * median_cost)"
            )
            .select(*ID_COLUMNS, "extract_date", "unit_cost", "median_cost", "price_z")
        )

    return _append_each_batch(
        stream_df, store, PRICE_ALERTS, detect_price_outliers, arrivals
    )


@dataclass(frozen=True)
class Scorer:
    """The item statistics, isolation forest and threshold used for anomaly scoring.

    ``forest`` and ``threshold`` are None if there was no history to train on.
    """

    statistics: DataFrame
    forest: IsolationForest | None
    threshold: float | None

    @staticmethod
    def train(
        history_df: DataFrame,
        store: TableStore,
        forest: ForestSettings,
        contamination: float,
    ) -> None:
        """Train a scorer on historical transactions and save it.

        The statistics and trees are written under a new scorer ID. The ID is published last, with
        the threshold, so readers never mix artifacts from different training runs.
        """
        scorer_id = uuid4().hex
        stats_df = store.replace(
            f"{SCORER}/{scorer_id}/item_statistics", item_statistics(history_df)
        )
        features_df = materialise(with_features(history_df, stats_df).select(*FEATURES))
        model = IsolationForest.fit(features_df, FEATURES, forest)
        threshold = None
        if model is not None:
            threshold, _ = run_concurrently(
                store.spark,
                lambda: score_threshold(
                    materialise(model.score(features_df).select("anomaly_score")),
                    contamination,
                ),
                lambda: store.replace(f"{SCORER}/{scorer_id}/forest", model.to_frame()),
            )
        metadata_df = literal_frame(
            store.spark, [(scorer_id, threshold)], "scorer_id string, threshold double"
        )
        store.replace(SCORER, metadata_df)

    @classmethod
    def load(cls, store: TableStore) -> "Scorer":
        """Load the most recently saved scorer."""
        scorer_id, threshold = store.read(SCORER).first()
        forest = (
            None
            if threshold is None
            else IsolationForest.from_frame(store.read(f"{SCORER}/{scorer_id}/forest"))
        )
        return cls(
            store.read(f"{SCORER}/{scorer_id}/item_statistics"), forest, threshold
        )

    def score(self, transactions_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return each transaction's features, ``anomaly_score`` and ``is_flagged``."""
        scored_df = with_anomaly_score(
            with_features(transactions_df, self.statistics, *passthrough_cols),
            self.forest,
        )
        return scored_df.withColumn(
            "is_flagged", (F.col("anomaly_score") >= F.lit(self.threshold)).cast("int")
        )


def stream_anomaly_scoring(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    arrivals: IngestOptions = IngestOptions(),
    history_through: date = _DEFAULT_HISTORY_END,
    contamination: float = CONTAMINATION,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score incoming inventory rows with a saved isolation forest.

    The model is trained once, on the extracts through ``history_through``, and reloaded on restart,
    so a row's score doesn't depend on its arrival time.
    """
    warehouse = Warehouse.open(spark, source)
    store = TableStore(spark, output_dir)

    def load_or_train_scorer() -> Scorer:
        if not store.exists(SCORER):
            Scorer.train(
                _load_history(warehouse, history_through), store, forest, contamination
            )
        return Scorer.load(store)

    scorer, stream_df = run_concurrently(
        spark,
        load_or_train_scorer,
        lambda: read_feed(warehouse, store, INVENTORY, arrivals),
    )

    def score_batch(raw_df: DataFrame) -> DataFrame:
        output_features = (
            "quantity",
            "unit_cost",
            "unit_cost_z_by_item",
            "unit_cost_ratio_to_item",
        )
        scored_df = scorer.score(_stage_active_rows(warehouse, raw_df), "extract_date")
        return scored_df.select(
            *ID_COLUMNS, "extract_date", *output_features, "anomaly_score", "is_flagged"
        )

    return _append_each_batch(
        stream_df, store, SCORED_TRANSACTIONS, score_batch, arrivals
    )
