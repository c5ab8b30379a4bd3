"""Isolation forest with distributed sampling, training and scoring."""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grainhouse.concurrency import map_concurrently
from grainhouse.functions import surrogate_key
from grainhouse.operators import trees
from grainhouse.operators.sizing import repartition_small_input
from grainhouse.sources.scratch import materialise

# Pickle the trees module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(trees)

# These limit the size of the broadcast model. A tree has fewer than two 40-byte nodes per sampled row
# and an index under 100 KB: 20 MB in total with the default settings, and about 500 MB at most.
MAX_TREES = 2000
MAX_SAMPLED_ROWS = 4_000_000
# One task trains each batch of trees (the ``grove`` column) and receives the batch's whole sample pool at once.
_TREES_PER_BATCH = 38
# Pool sizes are random. This minimum expected size ensures that a pool covers one tree's sample.
_MIN_POOL_ROWS = 1000
_TREE_SCHEMA = """
    tree_no int, feature array<bigint>, cut array<double>, left array<bigint>, size array<bigint>,
    path_length array<double>"""


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters: number of trees, sample size per tree and random seed."""

    trees: int = 300
    sample_size: int = 4096
    seed: int = 20260917

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 2:
            raise ValueError("A forest needs at least one tree and two rows per tree")
        if self.trees > MAX_TREES or self.trees * self.sample_size > MAX_SAMPLED_ROWS:
            raise ValueError(
                f"A forest must not exceed {MAX_TREES} trees or {MAX_SAMPLED_ROWS} sampled rows"
            )


class IsolationForest:
    """A fitted isolation forest. Model size is bounded by its settings, regardless of data volume."""

    def __init__(
        self, spark: SparkSession, features: Sequence[str], tree_table: pa.Table
    ) -> None:
        self.spark = spark
        self.features = tuple(features)
        self._grown = tree_table.sort_by("tree_no")

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        settings: ForestSettings = ForestSettings(),
        unique_by: Sequence[str] = (),
    ) -> "IsolationForest | None":
        """Fit a forest on finite, non-null feature columns. Return None if the input is empty.

        All randomness is derived from the seed and the row values, so the model is unaffected by
        partitioning, row order and task retries. ``df`` is scanned up to three times.

        Args:
            unique_by: Optional columns that uniquely identify a row. Providing them avoids a shuffle.
        """
        row_count = df.count()
        if row_count == 0:
            return None
        fraction = _pool_fraction(row_count, settings)
        if not unique_by and _is_sparse(fraction, settings):
            df = _prefilter_sampled_rows(df, features, fraction, settings)
        return cls._grown_on(
            _distinct_points(df, features, unique_by, settings.seed),
            row_count,
            features,
            settings,
        )

    @classmethod
    def fit_without_each_fold(
        cls,
        df: DataFrame,
        features: Sequence[str],
        settings: ForestSettings,
        unique_by: Sequence[str],
        fold_col: str,
        num_folds: int,
    ) -> "list[IsolationForest | None]":
        """Fit one forest per fold, equivalent to :meth:`fit` on the other folds, sharing one sampling pass.

        Args:
            unique_by: Columns that uniquely identify a row.
            fold_col: Column containing the zero-based fold number.
        """
        if not unique_by:
            raise ValueError(
                "Folds can share a sample only if some columns tell all rows apart"
            )
        fold_sizes = dict(df.groupBy(fold_col).count().collect())
        train_sizes = [
            sum(fold_sizes.values()) - fold_sizes.get(fold, 0)
            for fold in range(num_folds)
        ]
        fractions = [
            _pool_fraction(count, settings) if count else 0.0 for count in train_sizes
        ]
        points_df = _distinct_points(df, features, unique_by, settings.seed, fold_col)
        if _is_sparse(max(fractions), settings):
            points_df = materialise(
                _filter_sampled_points(points_df, max(fractions), settings)
            )

        def fit_excluding_fold(fold: int) -> "IsolationForest | None":
            train_df = points_df.filter(f"{fold_col} <> {fold}")
            return (
                cls._grown_on(train_df, train_sizes[fold], features, settings)
                if train_sizes[fold]
                else None
            )

        return map_concurrently(df.sparkSession, fit_excluding_fold, range(num_folds))

    @classmethod
    def _grown_on(
        cls,
        points_df: DataFrame,
        row_count: int,
        features: Sequence[str],
        settings: ForestSettings,
    ) -> "IsolationForest":
        """Train a forest for a dataset of ``row_count`` rows. ``points_df`` may omit points that no pool samples."""
        train_batch = _make_batch_trainer(
            features, settings, min(settings.sample_size, row_count)
        )
        trees_df = (
            _sample_batch_pools(
                points_df, _pool_fraction(row_count, settings), settings
            )
            .repartitionById(_tree_batch_count(settings), "grove")
            .groupBy("grove")
            .applyInArrow(train_batch, _TREE_SCHEMA)
        )
        return cls(points_df.sparkSession, features, trees_df.toArrow())

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "IsolationForest | None":
        """Load a forest from the output of :meth:`to_frame`. Return None if it is empty."""
        table = model_df.select("features", "tree_no", *trees.Tree._fields).toArrow()
        if table.num_rows == 0:
            return None
        return cls(
            model_df.sparkSession,
            table["features"][0].as_py(),
            table.drop_columns("features"),
        )

    def to_frame(self) -> DataFrame:
        """Return the model as a DataFrame with one row per tree, so it can be saved as a table."""
        model_df = self.spark.createDataFrame(self._grown, _TREE_SCHEMA)
        return model_df.withColumn("features", F.lit(list(self.features)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, between 0 and 1. Rows that are easier to isolate score higher."""
        return repartition_small_input(df).withColumn(
            "anomaly_score", self.score_column()
        )

    def score_column(self) -> Column:
        """Return the anomaly score as a column expression. Only the feature columns are sent to Python."""
        broadcast_scorer = self._shared_scorer

        @F.arrow_udf("double")
        def anomaly_score(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            scorer = pickle.loads(broadcast_scorer.value)
            for columns in batches:
                columns = columns if isinstance(columns, tuple) else (columns,)
                matrix = np.column_stack(
                    [c.to_numpy(zero_copy_only=False) for c in columns]
                )
                yield pa.array(scorer(matrix))

        return anomaly_score(*[F.expr(f"double({name})") for name in self.features])

    @cached_property
    def _shared_scorer(self) -> Broadcast:
        arrays = [
            [cell.values.to_numpy() for cell in self._grown[f]]
            for f in trees.Tree._fields
        ]
        forest = [trees.Tree(*fields) for fields in zip(*arrays, strict=True)]
        return self.spark.sparkContext.broadcast(
            cloudpickle.dumps(trees.Scorer(forest, len(self.features)))
        )


def _distinct_points(
    df: DataFrame,
    features: Sequence[str],
    unique_by: Sequence[str],
    seed: int,
    *passthrough_cols: str,
) -> DataFrame:
    """Return feature vectors with a sampling hash. Without ``unique_by``, duplicates are counted in ``copies``."""
    distinct_df = (
        df.withColumn("count", F.lit(1)) if unique_by else df.groupBy(*features).count()
    )
    return distinct_df.select(
        *[F.expr(f"double({name}) AS {name}") for name in features],
        surrogate_key(f"{seed}L", *(unique_by or features)).alias("identity"),
        F.expr("count AS copies"),
        *passthrough_cols,
    )


def _tree_batch_count(settings: ForestSettings) -> int:
    return math.ceil(settings.trees / _TREES_PER_BATCH)


def _pool_fraction(row_count: int, settings: ForestSettings) -> float:
    """Return the sampling fraction needed to cover the combined samples of one batch of trees."""
    return min(
        1.0, max(_TREES_PER_BATCH * settings.sample_size, _MIN_POOL_ROWS) / row_count
    )


def _is_sparse(fraction: float, settings: ForestSettings) -> bool:
    """Return whether the combined sample pools are expected to be smaller than the input."""
    return 0 < fraction * _tree_batch_count(settings) < 1


def _sampled_copies_sql(fraction: float, batch_id: str | int) -> str:
    """Return SQL for ``copies * fraction`` with stochastic rounding. The result is non-decreasing in both."""
    return f"floor(copies * {fraction!r}D + shiftrightunsigned(xxhash64(identity, {batch_id}), 11) / {2**53}D)"


def _filter_sampled_points(
    points_df: DataFrame, fraction: float, settings: ForestSettings
) -> DataFrame:
    """Keep the points that are sampled into at least one batch's pool."""
    is_sampled = " OR ".join(
        f"{_sampled_copies_sql(fraction, i)} > 0"
        for i in range(_tree_batch_count(settings))
    )
    # A plain filter would be pushed below the ``identity`` projection and recompute that hash for each batch.
    return points_df.withColumn(
        "_once", F.expr(f"explode(if({is_sampled}, array(0), NULL))")
    ).drop("_once")


def _prefilter_sampled_rows(
    df: DataFrame, features: Sequence[str], fraction: float, settings: ForestSettings
) -> DataFrame:
    """Keep all rows whose feature vector is sampled into any pool, shuffling hashes instead of features.

    Points with colliding hashes are counted together, which can only retain extra rows. The number of
    broadcast hashes is bounded by the total pool size, which depends only on the settings.
    """
    feature_hash = surrogate_key(f"{settings.seed}L", *features)
    counts_df = df.groupBy(feature_hash.alias("identity")).agg(
        F.expr("count(*) AS copies")
    )
    sampled_hashes_df = _filter_sampled_points(
        counts_df, fraction, settings
    ).selectExpr("identity AS _pooled")
    return df.join(
        F.broadcast(sampled_hashes_df), feature_hash == F.col("_pooled"), "left_semi"
    )


def _sample_batch_pools(
    points_df: DataFrame, fraction: float, settings: ForestSettings
) -> DataFrame:
    """Draw a uniform sample of all rows for each batch of trees."""
    return (
        points_df.withColumn(
            "grove", F.expr(f"explode(sequence(0, {_tree_batch_count(settings) - 1}))")
        )
        .withColumn("copies", F.expr(_sampled_copies_sql(fraction, "grove")))
        .filter("copies > 0")
    )


def _make_batch_trainer(
    features: Sequence[str], settings: ForestSettings, sample_size: int
):
    """Return a function that trains a batch of trees, each on its own sample of the batch's pool."""
    tree_count = settings.trees
    trees_per_batch = _TREES_PER_BATCH
    seed = settings.seed % 2**64

    def train_batch(pool: pa.Table) -> pa.Table:
        first_tree = pool["grove"][0].as_py() * trees_per_batch
        points = np.column_stack([pool[name].to_numpy() for name in features])
        sort_order = np.argsort(pool["identity"].to_numpy())
        pool_indices = np.repeat(sort_order, pool["copies"].to_numpy()[sort_order])
        tree_numbers = range(first_tree, min(first_tree + trees_per_batch, tree_count))
        fitted_trees = []
        for tree_no in tree_numbers:
            rng = np.random.default_rng([seed, tree_no])
            sample = points[rng.choice(pool_indices, sample_size, replace=False)]
            fitted_trees.append(trees.build_tree(sample, rng))
        return pa.table(
            {
                "tree_no": pa.array(tree_numbers, pa.int32()),
                **{
                    field: [getattr(tree, field) for tree in fitted_trees]
                    for field in trees.Tree._fields
                },
            }
        )

    return train_batch
