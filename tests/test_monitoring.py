"""Backtest, drift and partial dependence against plain NumPy versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hedonic.operators.drift import column_drift
from hedonic.operators.growing_window import score_by_earlier
from hedonic.operators.linear import gram_stats, least_norm
from hedonic.operators.partial_dependence import partial_dependence
from hedonic.operators.stored_trees import Node, Tree


def made_up(seed, n):
    rng = np.random.default_rng(seed)
    df = pd.DataFrame({"month": rng.integers(0, 7, n), "x": rng.integers(0, 30, n).astype(float), "z": rng.normal(2_000, 20, n),
                       "same": 4.0, "kind": rng.choice(["a", "b", "c", "d"], n, p=[0.1, 0.5, 0.3, 0.1])})
    df["price"] = 5 * df.x - df.z + 40 * (df.kind == "b") + rng.normal(size=n)
    df.loc[df.month < 3, "kind"] = df.kind.where(df.kind != "d", "b")  # d is unseen at first
    for c in ("x", "z", "kind"):
        df[c] = df[c].astype(object).where(rng.random(n) > 0.1, None)
    return df


def plain_prediction(train, test):
    def design(rows):
        out = [np.ones(len(rows))]
        for c in ("x", "z", "same"):
            past, now = (r[c].astype(float).fillna(train[c].astype(float).median()) for r in (train, rows))
            out.append((now - past.mean()) / (past.std(ddof=0) or 1.0))
        mode = train.kind.mode().min()
        levels = sorted(train.kind.dropna().unique())
        return np.column_stack(out + [(rows.kind.fillna(mode) == level).astype(float) for level in levels[1:]])

    x, mean = design(train)[:, 1:], train.price.mean()
    center = x.mean(axis=0)
    w = np.linalg.lstsq(x - center, train.price - mean, rcond=1e-10)[0]
    return mean + (design(test)[:, 1:] - center) @ w


def test_each_period_is_predicted_from_earlier_ones(spark):
    df = made_up(1, 600)
    rows = spark.createDataFrame([tuple(r) for r in df.astype(object).itertuples(index=False)],
                                 "month int, x double, z double, same double, kind string, price double")
    found = score_by_earlier(rows, "month", 2, ["x", "z", "same"], ["kind"], "price").toPandas()
    assert sorted(found.month.unique()) == [2, 3, 4, 5, 6]
    for month, part in found.groupby("month"):
        train, test = df[df.month < month], df[df.month == month]
        assert (part.n_train == len(train)).all()
        want = dict(zip(test.price, plain_prediction(train, test)))
        assert part.prediction.to_numpy() == pytest.approx(part.label.map(want).to_numpy(), abs=1e-6)


def test_ties_between_fits_go_to_the_smallest_coefficients(spark):
    rows = spark.createDataFrame([(m, float(i), float(i), 10.0 * i) for m in range(2) for i in range(5)], "month int, x double, twin double, price double")
    found = score_by_earlier(rows, "month", 1, ["x", "twin"], [], "price").collect()
    assert [r.prediction for r in found] == pytest.approx([r.label for r in found])
    design = rows.select(F.array("x", "twin").alias("features"), F.col("price").alias("label"))
    assert least_norm(gram_stats(design)[()])[0] == pytest.approx([5, 5])


def test_drift_matches_plain_distances(spark):
    rng = np.random.default_rng(2)
    old = pd.DataFrame({"x": rng.normal(size=700), "k": rng.integers(0, 5, 700), "c": rng.choice(["a", "b"], 700), "gone": "a"})
    new = pd.DataFrame({"x": rng.normal(0.4, 2, size=300), "k": rng.integers(2, 9, 300), "c": rng.choice(["b", "c", "d"], 300), "gone": "a"})
    schema = "x double, k long, c string, gone string, none double"
    frames = []
    for df in (old, new):
        rows = [[None if rng.random() < 0.1 else v for v in r] + [1.0 if df is old else None] for r in df.astype(object).to_numpy().tolist()]
        if df is new:
            rows = [[*r[:3], None, r[4]] for r in rows]
        frames.append(rows)
    found = column_drift(*(spark.createDataFrame(rows, schema) for rows in frames), ["x", "k", "none"], ["c", "gone"])
    found = {r.column_name: r for r in found.collect()}
    a, b = (pd.DataFrame(rows, columns=["x", "k", "c", "gone", "none"]) for rows in frames)
    for c in ("x", "k"):
        values, old_values, new_values = (np.array(v, float) for v in ([*a[c].dropna(), *b[c].dropna()], a[c].dropna(), b[c].dropna()))
        gap = max(abs((old_values <= v).mean() - (new_values <= v).mean()) for v in values)
        assert found[c].distance == pytest.approx(gap) and found[c].n_unseen is None
        assert found[c].missing_old == pytest.approx(a[c].isna().mean()) and found[c].missing_new == pytest.approx(b[c].isna().mean())
    shares = [s.c.value_counts(normalize=True).reindex(list("abcd"), fill_value=0) for s in (a, b)]
    assert found["c"].distance == pytest.approx((shares[0] - shares[1]).abs().sum() / 2)
    assert found["c"].n_unseen == b.c.isin(["c", "d"]).sum()
    assert found["gone"].distance is None and found["gone"].n_unseen == 0
    assert found["none"].distance is None and found["none"].missing_new == 1 and len(found) == 5


def test_partial_dependence_matches_replacing_the_input(spark):
    rng = np.random.default_rng(3)

    def random_tree(tree_id):
        tree, pending = Tree("m", tree_id, 0.5), [(0, 0)]
        while pending:
            node, depth = pending.pop()
            leaf = depth == 4 or depth and rng.random() < 0.2
            kids = (None, None) if leaf else (2 * node + 1, 2 * node + 2)
            tree.nodes[node] = Node(node, None if leaf else "abc"[rng.integers(3)], None if leaf else float(rng.integers(0, 9)), *kids, 1.0, rng.normal())
            pending += [] if leaf else [(kid, depth + 1) for kid in kids]
        return tree

    def predict(tree, row):
        node = tree.nodes[0]
        while not node.is_leaf:
            node = tree.nodes[node.left if row[node.feature] <= node.threshold else node.right]
        return tree.weight * node.value

    trees = [random_tree(i) for i in range(5)]
    rows = [dict(zip("abcd", map(float, r))) for r in rng.integers(-1, 11, (80, 4))]
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], "a double, b double, c double, d double").repartition(3)
    found = partial_dependence(frame, trees, list("abcd")).collect()
    assert {r.feature for r in found} == set("abc")
    for r in found:
        value = r.upper if r.upper is not None else r.lower + 1
        assert r.mean_prediction == pytest.approx(np.mean([sum(predict(t, row | {r.feature: value}) for t in trees) for row in rows]))
        assert r.n_rows == sum((r.lower is None or row[r.feature] > r.lower) and (r.upper is None or row[r.feature] <= r.upper) for row in rows)
    assert partial_dependence(frame.limit(0), trees, list("abcd")).where("mean_prediction is not null or n_rows > 0").count() == 0
