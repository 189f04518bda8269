"""Tree Shapley values and interactions against brute-force subset enumeration."""

from __future__ import annotations

import itertools
from math import factorial

import numpy as np

from hedonic.operators.shapley import compile_paths, interaction_batch, shap_batch
from hedonic.operators.stored_trees import Node, Tree
from hedonic.plans.tree_explain import dependence, mean_interactions


def random_tree(rng, p, depth, tree_id=1, weight=1.0):
    t = Tree("m", tree_id, weight)
    counter = [0]

    def grow(d, cover):
        nid = counter[0]
        counter[0] += 1
        if d == depth or rng.random() < 0.15:
            t.nodes[nid] = Node(nid, None, None, None, None, cover, float(rng.normal(100, 30)))
            return nid
        f = f"f{rng.integers(p)}"
        share = rng.uniform(0.2, 0.8)
        node = Node(nid, f, float(rng.uniform(0, 1)), None, None, cover, 0.0)
        t.nodes[nid] = node
        node.left = grow(d + 1, cover * share)
        node.right = grow(d + 1, cover * (1 - share))
        return nid

    grow(0, 100.0)
    return t


def game_value(trees, x, S, features):
    idx = {f: i for i, f in enumerate(features)}

    def val(t, nid):
        node = t.nodes[nid]
        if node.is_leaf:
            return node.value
        j = idx[node.feature]
        if j in S:
            return val(t, node.left if x[j] <= node.threshold else node.right)
        lc, rc = t.nodes[node.left].cover, t.nodes[node.right].cover
        return (lc * val(t, node.left) + rc * val(t, node.right)) / (lc + rc)

    return sum(t.weight * val(t, 0) for t in trees)


def brute(trees, x, features):
    p = len(features)
    players = range(p)
    phi = np.zeros(p)
    inter = np.zeros((p, p))
    for i in players:
        others = [k for k in players if k != i]
        for r in range(p):
            for S in itertools.combinations(others, r):
                w = factorial(r) * factorial(p - r - 1) / factorial(p)
                phi[i] += w * (game_value(trees, x, set(S) | {i}, features) - game_value(trees, x, set(S), features))
    for i, j in itertools.permutations(players, 2):
        others = [k for k in players if k not in (i, j)]
        for r in range(p - 1):
            for S in itertools.combinations(others, r):
                w = factorial(r) * factorial(p - r - 2) / (2 * factorial(p - 1))
                s = set(S)
                inter[i, j] += w * (game_value(trees, x, s | {i, j}, features) - game_value(trees, x, s | {i}, features)
                                    - game_value(trees, x, s | {j}, features) + game_value(trees, x, s, features))
    for i in players:
        inter[i, i] = phi[i] - sum(inter[i, j] for j in players if j != i)
    return phi, inter, game_value(trees, x, set(), features), game_value(trees, x, set(players), features)


def test_matches_enumeration():
    rng = np.random.default_rng(7)
    p = 5
    features = [f"f{i}" for i in range(p)]
    for trial in range(6):
        trees = [random_tree(rng, p, depth=4, tree_id=k, weight=float(rng.uniform(0.2, 1.5))) for k in range(2)]
        X = rng.uniform(0, 1, size=(4, p))
        paths = compile_paths(trees, features)
        phi, base, pred = shap_batch(X, paths, p)
        inter = interaction_batch(X, paths, p)
        for r in range(X.shape[0]):
            bphi, binter, bbase, bpred = brute(trees, X[r], features)
            assert np.allclose(phi[r], bphi, atol=1e-8)
            assert np.allclose(inter[r], binter, atol=1e-8)
            assert np.isclose(base, bbase) and np.isclose(pred[r], bpred)
            assert np.isclose(base + phi[r].sum(), pred[r])
            assert np.allclose(inter[r], inter[r].T, atol=1e-8)


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_mean_interactions_need_no_sort_of_all_values(spark):
    rows = spark.createDataFrame([(i, a, b, float(v)) for i, sign in ((1, 1), (2, -3))
                                  for a, b, v in (("a", "a", 5), ("a", "b", sign), ("b", "a", sign), ("b", "b", 7))],
                                 "dwelling_id long, feature_i string, feature_j string, value double")
    found = mean_interactions(rows)
    assert {tuple(r) for r in found.collect()} == {("a", "a", 0.0), ("a", "b", 2.0), ("b", "a", 2.0), ("b", "b", 0.0)}
    assert "Sort" not in _plan(found)


def test_dependence_holds_no_table_of_listings_in_every_task(spark):
    shap = spark.createDataFrame([(i, f, float(i * x), float(i)) for i in (1, 2) for f, x in (("a", 1), ("b", 10), ("c", 100))],
                                 "dwelling_id long, feature string, feature_value double, phi double")
    matrix = spark.createDataFrame([("a", "a", 0.0), ("a", "b", 1.0), ("a", "c", 2.0)], "feature_i string, feature_j string, mean_abs double")
    found = dependence(shap, matrix, ("a",))
    assert {tuple(r) for r in found.collect()} == {(1, "a", 1.0, 1.0, "c", 100.0), (2, "a", 2.0, 2.0, "c", 200.0)}
    assert "SortMergeJoin [dwelling_id" in _plan(found)
