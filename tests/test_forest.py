import re

import numpy as np
import pytest

from grainhouse.operators import trees
from grainhouse.operators.forest import ForestSettings, IsolationForest
from grainhouse.sources.literals import literal_frame
from tests.comparing import collect_rows, collect_values
from tests.plans import executed_plans

SMALL_FOREST_SETTINGS = ForestSettings(trees=40, sample_size=64)
FEATURES = ["x", "y"]


@pytest.fixture(scope="module")
def points() -> list[tuple[float, float]]:
    """Return a Gaussian cluster, a duplicated point making up a third of the rows, and one outlier."""
    cluster = np.random.default_rng(0).normal(size=(4000, 2)).tolist()
    return [*map(tuple, cluster), *[(6.0, 6.0)] * 2000, (-30.0, 30.0)]


def make_features_df(spark, rows):
    return literal_frame(spark, rows, "x double, y double")


def find_leaf(tree: trees.Tree, point) -> tuple[int, int]:
    node, depth = 0, 0
    while np.isfinite(tree.cut[node]):
        node = tree.left[node] + (point[tree.feature[node]] > tree.cut[node])
        depth = depth + 1
    return node, depth


def test_trees_isolate_samples_and_scores_match_published_formula():
    rng = np.random.default_rng(1)
    sample = np.column_stack(
        [rng.normal(size=200), rng.integers(0, 2, 200), np.ones(200)]
    ).round(1)
    forest = [trees.build_tree(sample, rng) for _ in range(5)]

    path_lengths = np.zeros(len(sample))
    for tree in forest:
        leaves = [find_leaf(tree, point) for point in sample]
        for leaf, depth in set(leaves):
            row_indices = [
                i for i, assignment in enumerate(leaves) if assignment[0] == leaf
            ]
            assert depth == 8 or len(np.unique(sample[row_indices], axis=0)) == 1
            path_lengths[row_indices] += depth + trees.average_path_length(
                len(row_indices)
            )
    avg_path_length = 2 * (np.log(199) + np.euler_gamma) - 2 * 199 / 200
    assert trees.Scorer(forest, 3)(sample) == pytest.approx(
        2 ** (-path_lengths / 5 / avg_path_length)
    )


def test_indexed_scores_match_tree_traversal_regardless_of_batch_size():
    rng = np.random.default_rng(3)
    rows = np.column_stack(
        [rng.uniform(size=2500), rng.lognormal(0, 2, 2500), rng.integers(0, 3, 2500)]
    )
    forest = [
        trees.build_tree(rng.choice(rows, 1024, replace=False), rng) for _ in range(35)
    ]
    assert max(np.isinf(tree.cut).sum() for tree in forest) > 64
    boundary_points = np.repeat(
        forest[0].cut[np.isfinite(forest[0].cut), None], 3, axis=1
    )
    test_points = np.vstack([rows, boundary_points, [[-1e300] * 3, [1e300] * 3]])

    path_lengths = np.mean(
        [
            [tree.path_length[find_leaf(tree, point)[0]] for point in test_points]
            for tree in forest
        ],
        axis=0,
    )
    scorer = trees.Scorer(forest, 3)
    scores = scorer(test_points)
    assert scores == pytest.approx(
        2 ** (-path_lengths / trees.average_path_length(1024)), rel=1e-12
    )
    assert [scorer(point[None])[0] for point in test_points[-50:]] == list(scores[-50:])


def reference_path_lengths(
    sample: np.ndarray,
    test_points: np.ndarray,
    rng: np.random.Generator,
    depth: int = 0,
):
    splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
    if depth == 6 or len(splittable_features) == 0:
        return np.full(len(test_points), depth + trees.average_path_length(len(sample)))
    feature = rng.choice(splittable_features)
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    left = sample[sample[:, feature] <= threshold]
    right = sample[sample[:, feature] > threshold]
    path_lengths = [
        reference_path_lengths(subset, test_points, rng, depth + 1)
        for subset in (left, right)
    ]
    return np.where(test_points[:, feature] <= threshold, *path_lengths)


def test_scores_match_reference_forest_with_uniform_sampling(spark, points):
    all_points = np.array(points)
    rng = np.random.default_rng(2)
    test_points = np.array(sorted([*points[:40], *points[-2:]]))
    path_lengths = [
        reference_path_lengths(
            rng.choice(all_points, 64, replace=False), test_points, rng
        )
        for _ in range(800)
    ]
    expected = 2 ** (-np.mean(path_lengths, axis=0) / trees.average_path_length(64))

    model = IsolationForest.fit(
        make_features_df(spark, points),
        FEATURES,
        ForestSettings(trees=800, sample_size=64),
    )
    actual = [
        score
        for _, _, score in collect_rows(
            model.score(make_features_df(spark, test_points.tolist()))
        )
    ]
    assert actual == pytest.approx(expected, abs=0.02)


def test_model_depends_on_seed_but_not_row_order_or_partitioning(spark, points):
    def fit_and_score(df, settings):
        return collect_rows(
            IsolationForest.fit(df, FEATURES, settings).score(
                make_features_df(spark, points[:50])
            )
        )

    baseline = fit_and_score(
        make_features_df(spark, points).coalesce(1), SMALL_FOREST_SETTINGS
    )
    assert (
        fit_and_score(
            make_features_df(spark, points[::-1]).repartition(5), SMALL_FOREST_SETTINGS
        )
        == baseline
    )
    assert (
        fit_and_score(make_features_df(spark, points), ForestSettings(40, 64, seed=1))
        != baseline
    )


def test_save_and_load_preserves_scores(spark, store, points):
    df = make_features_df(spark, points[:30])
    model = IsolationForest.fit(df, FEATURES, SMALL_FOREST_SETTINGS)
    saved_df = store.replace("ml/forest", model.to_frame())
    assert collect_rows(saved_df.selectExpr("tree_no", "size[0]")) == [
        (n, 30) for n in range(40)
    ]
    assert collect_rows(IsolationForest.from_frame(saved_df).score(df)) == collect_rows(
        model.score(df)
    )


@pytest.mark.parametrize("copies", [1, 5])
def test_identical_rows_score_one_half(spark, copies):
    df = make_features_df(spark, [(1.0, 1.0)] * copies)
    scores = collect_values(
        IsolationForest.fit(df, ["x"], SMALL_FOREST_SETTINGS).score(df), "anomaly_score"
    )
    assert scores == pytest.approx([0.5] * copies)


def test_fit_returns_none_for_empty_input(spark):
    assert IsolationForest.fit(make_features_df(spark, []), FEATURES) is None


def test_settings_reject_model_too_large_to_broadcast():
    with pytest.raises(ValueError, match="must not exceed"):
        ForestSettings(trees=10_000)


def test_count_edges_below_handles_values_on_between_and_beyond_edges():
    edges = np.array([-np.inf, 1, 2, 2.5, 7, np.inf])
    values = np.array([-3, 1, 1.5, 3, 7, 9])
    assert list(trees._count_edges_below(edges, values)) == [1, 1, 2, 4, 4, 5]


def test_fold_models_share_one_sampling_pass_and_match_separate_fits(spark):
    df = spark.range(20_000).selectExpr(
        "id", "sin(id) AS x", "cos(3 * id) AS y", "int(id % 7 % 3) AS fold"
    )
    with executed_plans(spark) as plans:
        models = IsolationForest.fit_without_each_fold(
            df, FEATURES, SMALL_FOREST_SETTINGS, ["id"], "fold", 3
        )
    assert sum("SIN(" in plan for plan in plans) == 1
    for fold, model in enumerate(models):
        expected_model = IsolationForest.fit(
            df.filter(f"fold <> {fold}"),
            FEATURES,
            SMALL_FOREST_SETTINGS,
            unique_by=["id"],
        )
        assert collect_rows(model.to_frame()) == collect_rows(expected_model.to_frame())


def test_sample_semi_join_precedes_shuffle_without_changing_model(spark, monkeypatch):
    duplicates_df = spark.range(30_000).selectExpr(
        "if(id % 4 = 0, 0, id % 17000) AS n", "if(id % 8 = 0, -1D, 1D) AS sign"
    )
    df = duplicates_df.selectExpr("sign * sin(n) AS x", "cos(3 * n) AS y")
    with executed_plans(spark) as plans:
        model = IsolationForest.fit(df, FEATURES, SMALL_FOREST_SETTINGS)
    assert re.search(
        r"Exchange hashpartitioning\(x#.*BroadcastHashJoin[^\n]*LeftSemi",
        plans[-1],
        re.DOTALL,
    )
    monkeypatch.setattr("grainhouse.operators.forest._is_sparse", lambda *_: False)
    assert collect_rows(model.to_frame()) == collect_rows(
        IsolationForest.fit(df, FEATURES, SMALL_FOREST_SETTINGS).to_frame()
    )
