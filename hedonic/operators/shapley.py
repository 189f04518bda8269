"""Exact path-dependent tree Shapley values and interaction values.

For a leaf of value v whose root path tests the distinct features D (d of
them), let z_j be the product of child-cover / (left + right cover) ratios of
its splits on j, and o_j = 1 when the row satisfies all of them.  The game
restricted to that leaf is v * prod(o over S) * prod(z over D \\ S), so

    phi_i  = v (o_i - z_i) sum_S  s!(d-s-1)!/d!         G(S, D \\ {i})
    Phi_ij = v (o_i - z_i)(o_j - z_j) sum_S s!(d-s-2)!/(2 (d-1)!) G(S, D \\ {i, j})
    base   = v prod z

where the subset sums are the coefficients of prod_j (z_j + o_j t), computed
for a whole Arrow batch at once.  Trees are weighted and summed.  The Spark
side is one ``mapInPandas`` over rows whose tree inputs were computed as
column expressions; model data travels in the task closure (model-sized).
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .stored_trees import Tree


@dataclass
class LeafPath:
    weight_value: float              # tree_weight * leaf value
    feats: np.ndarray                # distinct feature indices on the path (d,)
    z: np.ndarray                    # cover ratio product per distinct feature (d,)
    conds: list                      # (local index, global feature, threshold, go_left)


def compile_paths(trees: list[Tree], features: list[str]) -> list[LeafPath]:
    index = {f: i for i, f in enumerate(features)}
    out = []
    for t in trees:
        for leaf, path in t.paths().items():
            local: dict[int, int] = {}
            zs: list[float] = []
            conds = []
            for nid, went_left in path:
                node = t.nodes[nid]
                g = index[node.feature]
                if g not in local:
                    local[g] = len(zs)
                    zs.append(1.0)
                lc, rc = t.nodes[node.left].cover, t.nodes[node.right].cover
                total = lc + rc
                ratio = ((lc if went_left else rc) / total) if total > 0 else 0.0
                zs[local[g]] *= ratio
                conds.append((local[g], g, float(node.threshold), went_left))
            feats = np.array(sorted(local, key=lambda g: local[g]), dtype=int)
            out.append(LeafPath(t.weight * t.nodes[leaf].value, feats, np.array(zs), conds))
    return out


def _ones(X: np.ndarray, lp: LeafPath) -> np.ndarray:
    o = np.ones((X.shape[0], len(lp.feats)))
    for k, g, thr, left in lp.conds:
        ok = X[:, g] <= thr if left else X[:, g] > thr
        o[:, k] *= ok
    return o


def _subset_sum(o: np.ndarray, z: np.ndarray, members: list[int], weights: np.ndarray) -> np.ndarray:
    """sum_s weights[s] * coef_s of prod_{j in members} (z_j + o_j t), per row."""
    n = o.shape[0]
    coef = np.zeros((n, len(members) + 1))
    coef[:, 0] = 1.0
    for m, j in enumerate(members):
        nxt = coef * z[j]
        nxt[:, 1:m + 2] += coef[:, :m + 1] * o[:, j:j + 1]
        coef = nxt
    return coef @ weights[:len(members) + 1]


def _phi_weights(d: int) -> np.ndarray:
    return np.array([factorial(s) * factorial(d - s - 1) / factorial(d) for s in range(d)])


def _pair_weights(d: int) -> np.ndarray:
    return np.array([factorial(s) * factorial(d - s - 2) / (2.0 * factorial(d - 1)) for s in range(d - 1)])


def shap_batch(X: np.ndarray, paths: list[LeafPath], p: int):
    """(phi n x p, base scalar, prediction n)."""
    n = X.shape[0]
    phi = np.zeros((n, p))
    pred = np.zeros(n)
    base = 0.0
    for lp in paths:
        d = len(lp.feats)
        base += lp.weight_value * float(np.prod(lp.z)) if d else lp.weight_value
        if d == 0:
            pred += lp.weight_value
            continue
        o = _ones(X, lp)
        pred += lp.weight_value * np.prod(o, axis=1)
        w = _phi_weights(d)
        for i in range(d):
            rest = [j for j in range(d) if j != i]
            s = _subset_sum(o, lp.z, rest, w)
            phi[:, lp.feats[i]] += lp.weight_value * (o[:, i] - lp.z[i]) * s
    return phi, base, pred


def interaction_batch(X: np.ndarray, paths: list[LeafPath], p: int) -> np.ndarray:
    """Shapley interaction values, n x p x p, rows summing to phi."""
    n = X.shape[0]
    inter = np.zeros((n, p, p))
    phi = np.zeros((n, p))
    for lp in paths:
        d = len(lp.feats)
        if d == 0:
            continue
        o = _ones(X, lp)
        w1 = _phi_weights(d)
        for i in range(d):
            rest = [j for j in range(d) if j != i]
            phi[:, lp.feats[i]] += lp.weight_value * (o[:, i] - lp.z[i]) * _subset_sum(o, lp.z, rest, w1)
        if d < 2:
            continue
        w2 = _pair_weights(d)
        for i in range(d):
            for j in range(i + 1, d):
                rest = [k for k in range(d) if k not in (i, j)]
                v = lp.weight_value * (o[:, i] - lp.z[i]) * (o[:, j] - lp.z[j]) * _subset_sum(o, lp.z, rest, w2)
                gi, gj = lp.feats[i], lp.feats[j]
                inter[:, gi, gj] += v
                inter[:, gj, gi] += v
    diag = phi - inter.sum(axis=2)
    idx = np.arange(p)
    inter[:, idx, idx] = diag
    return inter


def _matrix(pdf: pd.DataFrame, p: int) -> np.ndarray:
    return np.column_stack([pdf[f"__x{i}"].to_numpy(dtype=float) for i in range(p)]) if p else np.zeros((len(pdf), 0))


def shap_values(inputs: DataFrame, trees: list[Tree], features: list[str], id_col: str = "dwelling_id") -> DataFrame:
    """Long table: id, feature, feature_value, phi, base_value, prediction."""
    p = len(features)
    paths = compile_paths(trees, features)
    id_type = inputs.schema[id_col].dataType

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            X = _matrix(pdf, p)
            phi, base, pred = shap_batch(X, paths, p)
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(), "x": list(X), "phi": list(phi),
                                "base_value": np.full(len(pdf), base), "prediction": pred})

    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("x", T.ArrayType(T.DoubleType())),
                           T.StructField("phi", T.ArrayType(T.DoubleType())),
                           T.StructField("base_value", T.DoubleType()), T.StructField("prediction", T.DoubleType())])
    wide = inputs.select(id_col, *[f"__x{i}" for i in range(p)]).mapInPandas(run, schema)
    names = F.array(*[F.lit(f) for f in features])
    return (wide.select(id_col, "base_value", "prediction",
                        F.posexplode(F.arrays_zip(names.alias("feature"), F.col("x").alias("feature_value"),
                                                  F.col("phi").alias("phi"))).alias("pos", "z"))
            .select(id_col, F.col("z.feature").alias("feature"), F.col("z.feature_value").alias("feature_value"),
                    F.col("z.phi").alias("phi"), "base_value", "prediction"))


def shap_interactions(inputs: DataFrame, trees: list[Tree], features: list[str],
                      id_col: str = "dwelling_id") -> DataFrame:
    """Long table: id, feature_i, feature_j, value (all p^2 ordered pairs)."""
    p = len(features)
    paths = compile_paths(trees, features)
    id_type = inputs.schema[id_col].dataType
    fi = np.repeat(np.array(features, dtype=object), p)
    fj = np.tile(np.array(features, dtype=object), p)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            inter = interaction_batch(_matrix(pdf, p), paths, p)
            n = len(pdf)
            yield pd.DataFrame({id_col: np.repeat(pdf[id_col].to_numpy(), p * p),
                                "feature_i": np.tile(fi, n), "feature_j": np.tile(fj, n),
                                "value": inter.reshape(-1)})

    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("feature_i", T.StringType()),
                           T.StructField("feature_j", T.StringType()), T.StructField("value", T.DoubleType())])
    return inputs.select(id_col, *[f"__x{i}" for i in range(p)]).mapInPandas(run, schema)


def interaction_matrix(inputs: DataFrame, trees: list[Tree], features: list[str]) -> DataFrame:
    """Mean |interaction| per ordered pair, diagonal 0; reduced inside each batch."""
    p = len(features)
    paths = compile_paths(trees, features)

    def run(batches):
        total = np.zeros((p, p))
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            total += np.abs(interaction_batch(_matrix(pdf, p), paths, p)).sum(axis=0)
            n += len(pdf)
        if n:
            yield pd.DataFrame({"i": np.repeat(np.arange(p), p), "j": np.tile(np.arange(p), p),
                                "s": total.reshape(-1), "n": np.full(p * p, n)})

    schema = "i int, j int, s double, n long"
    sums = (inputs.select(*[f"__x{i}" for i in range(p)]).mapInPandas(run, schema)
            .groupBy("i", "j").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    names = F.array(*[F.lit(f) for f in features])
    return sums.select(F.element_at(names, F.col("i") + 1).alias("feature_i"),
                       F.element_at(names, F.col("j") + 1).alias("feature_j"),
                       F.when(F.col("i") == F.col("j"), F.lit(0.0)).otherwise(F.col("s") / F.col("n")).alias("mean_abs"))
