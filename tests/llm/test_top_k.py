"""Exact search against brute force, and that the trees do skip pairs."""

import numpy as np

from hedonic.llm import top_k
from hedonic.llm.top_k import CoverTree, nearest, search


def brute_force(ids, rows, asked, k):
    scores = {}
    for q in asked:
        order = sorted((-int(rows[i] @ rows[q]), ids[i]) for i in range(len(ids)) if i != q)[:k]
        scores[ids[q]] = [(name, -score) for score, name in order]
    return scores


def test_matches_brute_force_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 8))
    vectors = np.round(centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * 0.05, 2)
    vectors[500:560] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(901, None, "x"), (902, [float("nan")] * 8, "x"), (903, [None] * 8, "x"), (None, vectors[0].tolist(), "x"), (904, [], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string").repartition(3)
    found = nearest(df, df.where("vec_id % 50 = 0"), k=5).toPandas()
    want = brute_force(list(range(900)), np.floor(vectors * 256), range(0, 900, 50), 5)
    got = {q: list(zip(g.vec_id, g.score)) for q, g in found.sort_values("rank").groupby("query_id")}
    assert got == want
    assert nearest(df.limit(0), df, k=5).count() == 0
    few = nearest(df.where("vec_id < 3"), df.where("vec_id = 0"), k=5).toPandas()
    assert few["rank"].tolist() == [1, 2]


def test_vectors_are_never_sent_to_every_task(spark, capsys, monkeypatch):
    monkeypatch.setattr(top_k, "TREE", 16)
    monkeypatch.setattr(top_k, "HELD", 2)
    vectors = np.random.default_rng(2).integers(-9, 9, (300, 4)) / 4
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(df, df.where("vec_id % 3 = 0"), k=5)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    got = {q: list(zip(g.vec_id, g.score)) for q, g in found.toPandas().sort_values("rank").groupby("query_id")}
    assert got == brute_force(list(range(300)), np.floor(vectors * 256), range(0, 300, 3), 5)


def test_distant_nodes_are_skipped(monkeypatch):
    rng = np.random.default_rng(1)
    rows = (np.eye(16)[rng.integers(0, 16, 4000)] * 1000 + rng.normal(size=(4000, 16))).round()
    tree, asked = CoverTree(rows), CoverTree(rows[:100])
    assert sorted(tree.order) == list(range(4000))
    compared = 0
    original = np.lexsort

    def counting(keys, axis):
        nonlocal compared
        compared += keys[0].size
        return original(keys, axis)
    monkeypatch.setattr(top_k.np, "lexsort", counting)
    scores, ids = search(asked, np.arange(100), tree, np.arange(4000), 5, np.full(100, -np.inf))
    assert compared < 100 * 4000 / 4
    for q in range(100):
        order = sorted((-(rows[i] @ rows[q]), i) for i in range(4000) if i != q)[:5]
        assert ids[q].tolist() == [i for _, i in order]
