"""Linear regression from sufficient statistics.

One distributed pass computes, per group, the cross-product matrix of
[1, x, y] (each partition sums its Arrow batches with NumPy, then a small
shuffle adds the partials).  Everything else is model-sized algebra on the
driver: ordinary least squares, ridge for any penalty, exact leave-one-out
error, and lasso / elastic-net paths by coordinate descent on the covariance.
Held-out squared error of a fold follows from that fold's own statistics, so
a whole penalty path over k folds costs a single pass over the data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .features import load_json, save_json


@dataclass
class GramStats:
    """Sums over rows of z z' with z = [1, x_1..x_p, y]."""

    g: np.ndarray

    @property
    def p(self) -> int:
        return self.g.shape[0] - 2

    @property
    def n(self) -> float:
        return float(self.g[0, 0])

    def __add__(self, other: "GramStats") -> "GramStats":
        return GramStats(self.g + other.g)

    def __sub__(self, other: "GramStats") -> "GramStats":
        return GramStats(self.g - other.g)

    def centered(self):
        """Means and centred cross-products: (mx, my, Sxx, Sxy, Syy)."""
        n = self.n
        p = self.p
        sx = self.g[0, 1:p + 1]
        sy = self.g[0, p + 1]
        mx, my = sx / n, sy / n
        sxx = self.g[1:p + 1, 1:p + 1] - n * np.outer(mx, mx)
        sxy = self.g[1:p + 1, p + 1] - n * mx * my
        syy = self.g[p + 1, p + 1] - n * my * my
        return mx, my, sxx, sxy, syy

    def sse(self, coef: np.ndarray, intercept: float) -> float:
        """Sum of squared errors of a linear model over the rows summarised."""
        beta = np.concatenate([[intercept], coef, [-1.0]])
        return float(max(beta @ self.g @ beta, 0.0))


def _partial_gram(batches, group_cols, features_col, label_col, p_holder):
    acc: dict = {}
    for pdf in batches:
        if pdf.empty:
            continue
        X = np.stack(pdf[features_col].to_numpy()).astype(float)
        y = pdf[label_col].to_numpy(dtype=float)
        Z = np.column_stack([np.ones(len(y)), X, y])
        if group_cols:
            keys = pdf[group_cols].astype(object).itertuples(index=False, name=None)
            codes, uniq = pd.factorize(pd.Series(list(keys)))
            for gi, key in enumerate(uniq):
                Zg = Z[codes == gi]
                g = Zg.T @ Zg
                acc[key] = acc[key] + g if key in acc else g
        else:
            g = Z.T @ Z
            acc[()] = acc[()] + g if () in acc else g
    for key, g in acc.items():
        row = dict(zip(group_cols, key))
        row["stats"] = g.ravel()
        yield pd.DataFrame([row])


def gram_stats(df: DataFrame, features_col: str = "features", label_col: str = "label",
               group_cols: list[str] | None = None) -> dict:
    """Cross-product statistics per group (key tuple; () without groups)."""
    group_cols = list(group_cols or [])
    data = df.select(*group_cols, features_col, F.col(label_col).cast("double").alias(label_col))
    schema = T.StructType([data.schema[c] for c in group_cols] +
                          [T.StructField("stats", T.ArrayType(T.DoubleType()))])
    partials = data.mapInPandas(
        lambda it: _partial_gram(it, group_cols, features_col, label_col, None), schema)
    summed = (partials.select(*group_cols, F.posexplode("stats").alias("pos", "v"))
              .groupBy(*group_cols, "pos").agg(F.sum("v").alias("v")))
    rows = summed.collect()  # groups x (p + 2)^2 numbers: model-sized
    by_key: dict = {}
    for r in rows:
        key = tuple(r[c] for c in group_cols)
        by_key.setdefault(key, {})[r["pos"]] = r["v"]
    out = {}
    for key, cells in by_key.items():
        size = int(round(np.sqrt(len(cells))))
        g = np.zeros(size * size)
        for pos, v in cells.items():
            g[pos] = v
        out[key] = GramStats(g.reshape(size, size))
    return out


@dataclass
class LinearModel:
    feature_names: list[str]
    coef: list[float]
    intercept: float
    alpha: float | None = None

    def prediction(self, features_col: str = "features") -> Column:
        terms = [F.col(features_col)[i] * F.lit(float(w)) for i, w in enumerate(self.coef)]
        expr = F.lit(float(self.intercept))
        for t in terms:
            expr = expr + t
        return expr

    def prediction_from(self, exprs: list[Column]) -> Column:
        """The prediction as one expression over per-feature expressions."""
        expr = F.lit(float(self.intercept))
        for e, w in zip(exprs, self.coef):
            expr = expr + e * F.lit(float(w))
        return expr

    def predict(self, df: DataFrame, features_col: str = "features",
                out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.prediction(features_col))

    def coefficient_rows(self) -> list[tuple]:
        rows = [(i, n, float(w)) for i, (n, w) in enumerate(zip(self.feature_names, self.coef))]
        rows.append((-1, "intercept", float(self.intercept)))
        return rows

    def to_json(self) -> str:
        return json.dumps({"feature_names": self.feature_names, "coef": list(map(float, self.coef)),
                           "intercept": float(self.intercept), "alpha": self.alpha})

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, self.to_json(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(**json.loads(load_json(spark, path)))


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(a, b)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, b, rcond=None)[0]


def ols(stats: GramStats) -> tuple[np.ndarray, float]:
    """Least squares with an intercept."""
    mx, my, sxx, sxy, _ = stats.centered()
    w = _solve(sxx, sxy)
    return w, float(my - mx @ w)


def least_norm(stats: GramStats) -> tuple[np.ndarray, float]:
    """Least squares with an intercept; among equally good fits, the one with the smallest sum of squared coefficients."""
    mx, my, sxx, sxy, _ = stats.centered()
    w = np.linalg.pinv(sxx, rcond=1e-11, hermitian=True) @ sxy if len(sxy) else sxy
    return w, float(my - mx @ w)


def ridge(stats: GramStats, alpha: float) -> tuple[np.ndarray, float]:
    """Minimise SSE + alpha * |w|^2 with an unpenalised intercept."""
    mx, my, sxx, sxy, _ = stats.centered()
    w = _solve(sxx + alpha * np.eye(len(sxy)), sxy)
    return w, float(my - mx @ w)


def elastic_net(stats: GramStats, alpha: float, l1_ratio: float = 1.0,
                w0: np.ndarray | None = None, tol: float = 1e-10, max_iter: int = 100_000) -> tuple[np.ndarray, float]:
    """Minimise SSE/(2n) + alpha*rho*|w|_1 + alpha*(1-rho)*|w|^2/2 by coordinate descent.

    Works on the centred covariance, so each sweep costs O(p^2) regardless of n.  After each sweep the problem is solved
    outright for the coefficients that aren't zero; once their signs and the others' zeros hold, that is the optimum.
    """
    n = stats.n
    mx, my, sxx, sxy, _ = stats.centered()
    a = sxx / n
    c = sxy / n
    p = len(c)
    w = np.zeros(p) if w0 is None else w0.astype(float).copy()
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    diag = np.diag(a)
    scale = max(float(np.max(np.abs(c))), 1e-300)
    for _ in range(max_iter):
        max_delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                w[j] = 0.0
                continue
            r = c[j] - a[j] @ w + diag[j] * w[j]
            new = np.sign(r) * max(abs(r) - l1, 0.0) / (diag[j] + l2)
            d = new - w[j]
            if d != 0.0:
                w[j] = new
                max_delta = max(max_delta, abs(d) * diag[j])
        if max_delta <= tol * scale:
            break
        on = np.flatnonzero(w)
        if len(on) and (exact := _settled(a, c, on, np.sign(w[on]), l1, l2, tol * scale)) is not None:
            w = exact
            break
    return w, float(my - mx @ w)


def _settled(a: np.ndarray, c: np.ndarray, on: np.ndarray, signs: np.ndarray, l1: float, l2: float, slack: float) -> np.ndarray | None:
    """The optimum, if exactly the coefficients ``on`` are non-zero with these signs; None if they aren't."""
    try:
        found = np.linalg.solve(a[np.ix_(on, on)] + l2 * np.eye(len(on)), c[on] - l1 * signs)
    except np.linalg.LinAlgError:
        return None
    w = np.zeros(len(c))
    w[on] = found
    rest = c - a @ w - l2 * w
    # The first test also rejects solutions of nearly singular systems.
    exact = np.abs(rest[on] - l1 * signs).max() <= slack and (np.sign(found) == signs).all()
    return w if exact and np.abs(np.delete(rest, on)).max(initial=0.0) <= l1 + slack else None


def alpha_max(stats: GramStats, l1_ratio: float = 1.0) -> float:
    """Smallest penalty giving all-zero coefficients: max |x'(y - ybar)| / (n * rho)."""
    _, _, _, sxy, _ = stats.centered()
    return float(np.max(np.abs(sxy)) / (stats.n * l1_ratio))


def alpha_path(a_max: float, n_alphas: int = 100, ratio: float = 1e-3) -> np.ndarray:
    return np.logspace(np.log10(a_max), np.log10(a_max * ratio), n_alphas)


def ridge_loo_mse(df: DataFrame, stats_by_key: dict, alphas: list[float], group_cols: list[str] | None = None,
                  features_col: str = "features", label_col: str = "label") -> dict:
    """Exact leave-one-out MSE of ridge for each alpha (and group), in one pass.

    With the intercept free, the hat matrix is 11'/n + Xc (Sxx + alpha I)^-1 Xc'
    (Xc centred by the group's mean), so the LOO residual is e_i / (1 - h_i).
    ``stats_by_key`` maps a group key tuple (``()`` without groups) to GramStats.
    Returns {(key, alpha): mse}.
    """
    group_cols = list(group_cols or [])
    params = {}
    for key, st in stats_by_key.items():
        mx, my, sxx, sxy, _ = st.centered()
        p = len(sxy)
        per = []
        for a in alphas:
            inv = np.linalg.inv(sxx + a * np.eye(p))
            w = inv @ sxy
            per.append((inv, w, my - mx @ w))
        params[key] = (mx, st.n, per)

    def per_batch(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = (list(pdf[group_cols].astype(object).itertuples(index=False, name=None))
                    if group_cols else [()] * len(pdf))
            X_all = np.stack(pdf[features_col].to_numpy()).astype(float)
            y_all = pdf[label_col].to_numpy(dtype=float)
            codes, uniq = pd.factorize(pd.Series(keys, dtype=object))
            for gi, key in enumerate(uniq):
                key = tuple(key) if isinstance(key, tuple) else (key,)
                mx, n, per = params[key]
                sel = codes == gi
                X, y = X_all[sel], y_all[sel]
                Xc = X - mx
                for i, (inv, w, b) in enumerate(per):
                    e = y - (X @ w + b)
                    h = 1.0 / n + np.einsum("ij,jk,ik->i", Xc, inv, Xc)
                    acc[(key, i)] = acc.get((key, i), 0.0) + float(np.sum((e / (1.0 - h)) ** 2))
        rows = [dict(zip(group_cols, key), a=i, s=v) for (key, i), v in acc.items()]
        if rows:
            yield pd.DataFrame(rows)

    data = df.select(*group_cols, features_col, F.col(label_col).cast("double").alias(label_col))
    schema = T.StructType([data.schema[c] for c in group_cols] +
                          [T.StructField("a", T.IntegerType()), T.StructField("s", T.DoubleType())])
    sums = data.mapInPandas(per_batch, schema).groupBy(*group_cols, "a").agg(F.sum("s").alias("s")).collect()
    out = {}
    for r in sums:
        key = tuple(r[c] for c in group_cols)
        out[(key, alphas[r["a"]])] = r["s"] / params[key][1]
    return out


def choose_ridge_alpha(loo: dict, key: tuple, alphas: list[float]) -> float:
    """Smallest LOO error; ties go to the smaller alpha."""
    return min(sorted(alphas), key=lambda a: loo[(key, a)])


def lasso_path_cv(fold_stats: dict, l1_ratio: float = 1.0, n_alphas: int = 100, ratio: float = 1e-3):
    """Fit the penalty path on each 'all but one fold' set, score on that fold.

    ``fold_stats`` maps fold -> GramStats of that fold's rows.  Returns
    (alphas, mse[alpha_index, fold index], nonzero[alpha_index, fold index], folds).
    """
    folds = sorted(fold_stats)
    total = sum((fold_stats[f] for f in folds[1:]), fold_stats[folds[0]])
    alphas = alpha_path(alpha_max(total, l1_ratio), n_alphas, ratio)
    mse = np.zeros((len(alphas), len(folds)))
    nnz = np.zeros((len(alphas), len(folds)), dtype=int)
    for k, f in enumerate(folds):
        train = total - fold_stats[f]
        w = None
        for i, a in enumerate(alphas):
            w, b = elastic_net(train, float(a), l1_ratio, w0=w)
            mse[i, k] = fold_stats[f].sse(w, b) / fold_stats[f].n
            nnz[i, k] = int(np.count_nonzero(w))
    return alphas, mse, nnz, folds, total


def choose_path_alpha(alphas: np.ndarray, mse: np.ndarray) -> int:
    """Index of the smallest mean fold MSE; ties go to the larger alpha (earlier index)."""
    means = mse.mean(axis=1)
    return int(np.argmin(means))
