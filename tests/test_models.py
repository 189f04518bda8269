"""Metrics, preparation, linear fits, neighbours and trees against independent NumPy results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hedonic.functions.metrics import regression_metrics
from hedonic.operators.features import fit_preparation
from hedonic.operators.linear import alpha_path, alpha_max, elastic_net, gram_stats, ols, ridge
from hedonic.plans.evaluation import histogram

METRIC_CASES = [
    ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5], 0, 0, 1),
    ([1, 2, 3, 4], [2, 3, 4, 5], 1, 1, 0.2),
    ([1, 2, 3, 4], [10, 20, 30, 40], 22.5, 24.6475, -485),
    ([10, 20, 30], [12, 19, 31], 1.3333, 1.4142, 0.97),
    ([5, 6, 7], [0, 0, 0], 6, 6.0553, -54),
    ([3, 3, 3], [3, 3, 3], 0, 0, 1),
    ([3, 3, 3], [3, 3, 4], 1 / 3, math.sqrt(1 / 3), 0),
]


@pytest.mark.parametrize("y,p,mae,rmse,r2", METRIC_CASES)
def test_metrics(spark, y, p, mae, rmse, r2):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert r["mae"] == pytest.approx(mae, abs=1e-4)
    assert r["rmse"] == pytest.approx(rmse, abs=1e-4)
    assert r["r2"] == pytest.approx(r2, abs=1e-4)


def test_preparation_edge_cases(spark):
    rows = [(1.0, "b"), (2.0, "a"), (3.0, "c"), (4.0, "b"), (None, "a"), (float("nan"), None), (5.0, None),
            (6.0, None)]
    train = spark.createDataFrame(rows, "x double, c string").withColumn("k", F.lit(7.0))
    prep = fit_preparation(train, numeric=["x", "k"], categorical=["c"], scale=True)
    assert prep.medians["x"] == 3.5 and prep.modes["c"] == "a"
    assert prep.levels["c"] == ["a", "b", "c"]
    out = prep.transform(spark.createDataFrame([(None, "z"), (2.0, "b")], "x double, c string")
                         .withColumn("k", F.lit(7.0))).collect()
    names = prep.feature_names
    assert names == ["num__x", "num__k", "cat__c_b", "cat__c_c"]
    assert out[0]["features"][2:] == [0.0, 0.0]        # unseen level gives zeros
    assert out[0]["features"][1] == 0.0                # constant column standardises to 0
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    assert fit_preparation(small, numeric=["x"], categorical=[], scale=False).medians["x"] == 2.5


def _random_design(spark, rng, n=300, p=4):
    X = rng.normal(size=(n, p))
    y = X @ rng.normal(size=p) * 10 + 3 + rng.normal(size=n)
    df = spark.createDataFrame([(i, [float(v) for v in X[i]], float(y[i])) for i in range(n)],
                               "id long, features array<double>, label double")
    return X, y, df


def test_ols_and_ridge_match_numpy(spark):
    rng = np.random.default_rng(3)
    X, y, df = _random_design(spark, rng)
    st = gram_stats(df.repartition(3))[()]
    w, b = ols(st)
    Z = np.column_stack([np.ones(len(y)), X])
    ref = np.linalg.lstsq(Z, y, rcond=None)[0]
    assert np.allclose(np.concatenate([[b], w]), ref, atol=1e-8)
    Xc, yc = X - X.mean(0), y - y.mean()
    wr, _ = ridge(st, 5.0)
    assert np.allclose(wr, np.linalg.solve(Xc.T @ Xc + 5.0 * np.eye(X.shape[1]), Xc.T @ yc), atol=1e-8)


def test_lasso_kkt(spark):
    rng = np.random.default_rng(4)
    X, y, df = _random_design(spark, rng)
    st = gram_stats(df)[()]
    n = len(y)
    for a in alpha_path(alpha_max(st), 10)[::3]:
        w, b = elastic_net(st, float(a), 1.0)
        grad = (X - X.mean(0)).T @ ((y - y.mean()) - (X - X.mean(0)) @ w) / n
        for j in range(len(w)):
            if w[j] == 0:
                assert abs(grad[j]) <= a * (1 + 1e-6)
            else:
                assert grad[j] == pytest.approx(a * np.sign(w[j]), rel=1e-5)


def test_histogram_closed_last_bin(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "r double")
    rows = {r["bin"]: r["count"] for r in histogram(df, "r", 20).collect()}
    assert len(rows) == 20 and sum(rows.values()) == 5 and rows[19] == 1
