"""Tree models stored as node tables: routing, prediction and importances.

A node table has one row per node (model_id, tree_id, node_id, parent_id,
feature, threshold, left_id, right_id, cover, value, tree_weight); a row goes
left when ``feature <= threshold``.  Models are small, so the driver reads the
node table once and compiles each tree into a nested CASE
expression: routing then runs inside whole-stage codegen, with no join.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .features import Preparation

INDICATOR_COLUMNS = ("city", "kind", "garage", "garden")


@dataclass
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    cover: float
    value: float
    parent: int | None = None

    @property
    def is_leaf(self) -> bool:
        """A node whose split is incomplete sends no row on: it counts as a leaf, with its own value."""
        return None in (self.feature, self.threshold, self.left, self.right)


@dataclass
class Tree:
    model_id: str
    tree_id: int
    weight: float
    nodes: dict[int, Node] = field(default_factory=dict)

    def leaves(self) -> list[int]:
        return [n for n, node in self.nodes.items() if node.is_leaf]

    def paths(self) -> dict[int, list[tuple[int, bool]]]:
        """Leaf -> [(split node, went_left)] from the root."""
        out: dict[int, list[tuple[int, bool]]] = {}

        def walk(nid, acc):
            node = self.nodes[nid]
            if node.is_leaf:
                out[nid] = list(acc)
                return
            walk(node.left, acc + [(nid, True)])
            walk(node.right, acc + [(nid, False)])

        walk(0, [])
        return out

    def depth_of(self) -> dict[int, int]:
        depth = {0: 0}
        stack = [0]
        while stack:
            nid = stack.pop()
            node = self.nodes[nid]
            if not node.is_leaf:
                for c in (node.left, node.right):
                    depth[c] = depth[nid] + 1
                    stack.append(c)
        return depth


def load_trees(nodes: DataFrame) -> dict[str, list[Tree]]:
    """Read a node table (copies of a node collapse) into trees, by model."""
    distinct = nodes.dropDuplicates(["model_id", "tree_id", "node_id"])
    rows = distinct.collect()
    models: dict[str, dict[int, Tree]] = {}
    for r in rows:
        trees = models.setdefault(r["model_id"], {})
        t = trees.setdefault(r["tree_id"], Tree(r["model_id"], r["tree_id"], float(r["tree_weight"])))
        t.nodes[r["node_id"]] = Node(r["node_id"], r["feature"], r["threshold"], r["left_id"],
                                     r["right_id"], float(r["cover"]), float(r["value"]), r["parent_id"])
    return {m: [trees[k] for k in sorted(trees)] for m, trees in sorted(models.items())}


def tree_features(nodes: DataFrame) -> list[str]:
    """Distinct tested features of the whole table, in code-point order."""
    rows = nodes.where(F.col("feature").isNotNull()).select("feature").distinct().collect()
    return sorted(r["feature"] for r in rows)


def tree_input(prep: Preparation, feature: str) -> Column:
    """The value a stored tree tests for ``feature``.

    Numeric columns take their imputed value; ``<column>_<level>`` is the 0/1
    indicator of the imputed categorical column being that level.
    """
    if feature in prep.medians:
        return prep.imputed(feature)
    for c in INDICATOR_COLUMNS:
        if feature.startswith(c + "_"):
            level = feature[len(c) + 1:]
            return F.coalesce((prep.imputed_category(c) == F.lit(level)).cast("double"), F.lit(0.0))
    raise KeyError(f"no tree input for feature {feature!r}")


def route_expr(tree: Tree, x_of, nid: int = 0) -> Column:
    """Leaf id reached from ``nid`` as one nested CASE expression."""
    node = tree.nodes[nid]
    if node.is_leaf:
        return F.lit(nid).cast("bigint")
    return (F.when(x_of(node.feature) <= F.lit(float(node.threshold)), route_expr(tree, x_of, node.left))
            .otherwise(route_expr(tree, x_of, node.right)))


def leaf_value_expr(tree: Tree, x_of, nid: int = 0) -> Column:
    node = tree.nodes[nid]
    if node.is_leaf:
        return F.lit(float(node.value))
    return (F.when(x_of(node.feature) <= F.lit(float(node.threshold)), leaf_value_expr(tree, x_of, node.left))
            .otherwise(leaf_value_expr(tree, x_of, node.right)))


def inputs_frame(df: DataFrame, prep: Preparation, features: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus one column per tree feature (named ``__x<i>``)."""
    return df.select(*keep, *[tree_input(prep, f).alias(f"__x{i}") for i, f in enumerate(features)])


def leaf_assignment(df: DataFrame, models: dict[str, list[Tree]], features: list[str],
                    id_col: str = "dwelling_id") -> DataFrame:
    """One row per input row and tree: model_id, tree_id, leaf_id, leaf_value."""
    index = {f: i for i, f in enumerate(features)}

    def x_of(f):
        return F.col(f"__x{index[f]}")

    structs = []
    for model_id, trees in models.items():
        for t in trees:
            structs.append(F.struct(F.lit(model_id).alias("model_id"), F.lit(t.tree_id).cast("bigint").alias("tree_id"),
                                    route_expr(t, x_of).alias("leaf_id"),
                                    leaf_value_expr(t, x_of).alias("leaf_value")))
    return (df.select(id_col, F.explode(F.array(*structs)).alias("t"))
            .select(id_col, "t.model_id", "t.tree_id", "t.leaf_id", "t.leaf_value"))


def prediction_exprs(models: dict[str, list[Tree]], features: list[str]) -> dict[str, Column]:
    index = {f: i for i, f in enumerate(features)}

    def x_of(f):
        return F.col(f"__x{index[f]}")

    out = {}
    for model_id, trees in models.items():
        expr = F.lit(0.0)
        for t in trees:
            expr = expr + F.lit(t.weight) * leaf_value_expr(t, x_of)
        out[model_id] = expr
    return out


def node_profile(df: DataFrame, tree: Tree, features: list[str], label: str = "price",
                 id_col: str = "dwelling_id") -> DataFrame:
    """Per node: rows reaching it, their mean label and population variance.

    Each row is routed to its leaf, then expanded to the leaf's ancestors
    (at most depth + 1 rows) and aggregated per node.
    """
    index = {f: i for i, f in enumerate(features)}

    def x_of(f):
        return F.col(f"__x{index[f]}")

    paths = tree.paths()
    ancestors = F.create_map(*[x for leaf, p in paths.items()
                               for x in (F.lit(leaf), F.array(*[F.lit(n) for n, _ in p], F.lit(leaf)))])
    routed = df.select(F.col(label).cast("double").alias("__y"), route_expr(tree, x_of).alias("__leaf"))
    stats = (routed.select("__y", F.explode(F.element_at(ancestors, F.col("__leaf"))).alias("node_id"))
             .groupBy("node_id").agg(F.count(F.lit(1)).alias("n_rows"), F.avg("__y").alias("mean_price"),
                                     F.var_pop("__y").alias("mse")))
    depth = tree.depth_of()
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(nid, depth.get(nid, 0), None if node.is_leaf else f"{node.feature} <= {float(node.threshold)!r}")
         for nid, node in sorted(tree.nodes.items())], "node_id bigint, depth int, rule string")
    return (meta.join(stats, "node_id", "left")
            .select("node_id", "depth", "rule", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    "mean_price", "mse"))


def impurity_importance(nodes: DataFrame) -> DataFrame:
    """Share of squared-error reduction per feature, tree_weight-averaged per model."""
    n = nodes.dropDuplicates(["model_id", "tree_id", "node_id"])
    kids = n.select("model_id", "tree_id", F.col("node_id").alias("kid"), F.col("cover").alias("kc"),
                    F.col("value").alias("kv"))
    splits = n.where(F.col("feature").isNotNull() & F.col("left_id").isNotNull())
    left = kids.withColumnRenamed("kid", "left_id").withColumnRenamed("kc", "nl").withColumnRenamed("kv", "ml")
    right = kids.withColumnRenamed("kid", "right_id").withColumnRenamed("kc", "nr").withColumnRenamed("kv", "mr")
    red = (splits.join(left, ["model_id", "tree_id", "left_id"]).join(right, ["model_id", "tree_id", "right_id"])
           .select("model_id", "tree_id", "feature",
                   (F.col("nl") * F.col("nr") / (F.col("nl") + F.col("nr")) *
                    (F.col("ml") - F.col("mr")) ** 2).alias("red")))
    per_tree = red.groupBy("model_id", "tree_id", "feature").agg(F.sum("red").alias("raw"))
    w_tree = Window.partitionBy("model_id", "tree_id")
    shares = per_tree.withColumn("share", F.when(F.sum("raw").over(w_tree) > 0,
                                                 F.col("raw") / F.sum("raw").over(w_tree)).otherwise(0.0))
    weights = n.select("model_id", "tree_id", "tree_weight").distinct()
    w_model = Window.partitionBy("model_id")
    weights = weights.withColumn("w", F.col("tree_weight") / F.sum("tree_weight").over(w_model))
    imp = (shares.join(weights, ["model_id", "tree_id"])
           .groupBy("model_id", "feature").agg(F.sum(F.col("w") * F.col("share")).alias("importance")))
    tested = tree_features(n)
    grid = (n.select("model_id").distinct()
            .select("model_id", F.explode(F.array(*[F.lit(f) for f in tested])).alias("feature")))
    full = (grid.join(imp, ["model_id", "feature"], "left")
            .select("model_id", "feature", F.coalesce("importance", F.lit(0.0)).alias("importance")))
    w_rank = Window.partitionBy("model_id").orderBy(F.col("importance").desc(), F.col("feature"))
    return full.withColumn("rank", F.row_number().over(w_rank).cast("int"))
