"""Tree ensembles and the boosted-tree trainer: scoring paths, TreeSHAP and training laws."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from valuecast.operators import trees as tr
from valuecast.operators.trees import Ensemble, Tree, distinct_ways, score, shap_values


def stump(feature, threshold, low, high, low_cover, high_cover, missing_left=True):
    return Tree([feature, -1, -1], [threshold, 0.0, 0.0], [missing_left] * 3, [0.0, low, high],
                [low_cover + high_cover, low_cover, high_cover])


def random_tree(rng: random.Random, n_features: int, depth: int) -> Tree:
    width = 2 ** (depth + 1) - 1
    feat, thr, ml, val, cov = [-1] * width, [0.0] * width, [True] * width, [0.0] * width, [0.0] * width

    def build(i, d, cover):
        cov[i] = cover
        if d == depth or rng.random() < 0.2:
            val[i] = rng.uniform(-10, 10)
            return
        feat[i] = rng.randrange(n_features)
        thr[i] = rng.uniform(0, 1)
        ml[i] = rng.random() < 0.5
        left = max(1.0, round(cover * rng.uniform(0.2, 0.8)))
        build(2 * i + 1, d + 1, left)
        build(2 * i + 2, d + 1, max(1.0, cover - left))

    build(0, 0, 100.0)
    return Tree(feat, thr, ml, val, cov)


def expectation(tree: Tree, x, known: set) -> float:
    """Cover-weighted expectation of a tree when only the features in ``known`` follow ``x``."""
    def walk(i):
        f = tree.feature[i]
        if f < 0:
            return tree.value[i]
        left, right = 2 * i + 1, 2 * i + 2
        if f in known:
            v = x[f]
            go_left = tree.missing_left[i] if math.isnan(v) else v <= tree.threshold[i]
            return walk(left if go_left else right)
        return (tree.cover[left] * walk(left) + tree.cover[right] * walk(right)) / tree.cover[i]
    return walk(0)


def brute_force_shap(tree: Tree, x, n_features: int) -> list[float]:
    phi = [0.0] * n_features
    others = list(range(n_features))
    for i in range(n_features):
        rest = [j for j in others if j != i]
        for k in range(len(rest) + 1):
            w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
            for s in itertools.combinations(rest, k):
                phi[i] += w * (expectation(tree, x, set(s) | {i}) - expectation(tree, x, set(s)))
    return phi


def test_stump_shap_hand_computed():
    ens = Ensemble(["x"], [stump(0, 0.5, 0.0, 10.0, 50, 50)])
    assert ens.expected_value() == 5.0
    phi = shap_values(ens, np.array([[0.1], [0.9]]))
    assert phi[0, 0] == -5.0 and phi[1, 0] == 5.0


@pytest.mark.parametrize("seed", range(6))
def test_tree_shap_matches_brute_force(seed):
    rng = random.Random(seed)
    n_features = 4
    tree = random_tree(rng, n_features, depth=4)
    X = np.array([[rng.uniform(0, 1) if rng.random() > 0.15 else float("nan") for _ in range(n_features)]
                  for _ in range(8)])
    phi = tr.tree_shap(tree, X, n_features)
    ens = Ensemble([f"f{i}" for i in range(n_features)], [tree])
    preds = tr.predict_numpy(ens.arrays(), X)
    for r in range(len(X)):
        expected = brute_force_shap(tree, X[r], n_features)
        assert np.allclose(phi[r], expected, atol=1e-9)
        assert math.isclose(ens.expected_value() + phi[r].sum(), preds[r], abs_tol=1e-9)


def test_expression_and_arrow_scoring_agree(spark):
    rng = random.Random(7)
    trees = [random_tree(rng, 3, 5) for _ in range(40)]
    ens = Ensemble(["a", "b", "c"], trees, base=1.5)
    rows = [(i, rng.uniform(0, 1), None if i % 7 == 0 else rng.uniform(0, 1), float("nan") if i % 5 == 0 else rng.uniform(0, 1))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    by_expr = {r.id: r.prediction for r in df.withColumn("prediction", tr.ensemble_expression(ens)).collect()}
    by_arrow = {r.id: r.prediction for r in score(df, ens).collect()}
    assert by_expr.keys() == by_arrow.keys()
    for k in by_expr:
        assert math.isclose(by_expr[k], by_arrow[k], abs_tol=1e-9)


@pytest.fixture(scope="module")
def toy(spark):
    """Rows made up for the test: y = 3a plus a step in b, with noise."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        a, b = rng.uniform(0, 10), rng.uniform(0, 10)
        rows.append((i, a, b, 3 * a + (5.0 if b > 5 else 0.0) + rng.uniform(-0.5, 0.5)))
    return spark.createDataFrame(rows, "id long, a double, b double, y double").cache()


def test_rows_that_go_the_same_way_at_every_split_are_grouped():
    rng = np.random.default_rng(3)
    left = (rng.random((40, 70)) < 0.5)[rng.integers(0, 40, 500)]
    first, group = distinct_ways(left)
    assert len(first) == len(np.unique(left, axis=0)) and (left[first][group] == left).all()
    assert [len(x) for x in distinct_ways(np.zeros((3, 0), bool))] == [1, 3] and len(distinct_ways(left[:0])[0]) == 0
