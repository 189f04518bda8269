"""Jobs over the stored tree models: prediction, routing, node profiles,
importances and Shapley explanations of held-out listings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import partial_dependence as partial
from ..operators import shapley, stored_trees
from ..operators.features import Preparation, fit_preparation
from ..session import scratch_path
from ..sources import tables
from .common import clean_split

DEPENDENCE_FEATURES = ("surface", "distance_km")
TOP_PAIRS = 15
DECISION_ROWS = 20


@dataclass
class StoredTrees:
    data: DataFrame
    prep: Preparation
    models: dict
    features: list[str]

    def inputs(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        return stored_trees.inputs_frame(rows, self.prep, self.features, keep)

    def test_inputs(self) -> DataFrame:
        return self.inputs(self.data.where(F.col("is_test")), ["dwelling_id"])


def load(spark: SparkSession, data_dir: str) -> StoredTrees:
    data = clean_split(spark, data_dir)
    prep = fit_preparation(data.where(~F.col("is_test")), scale=False)
    nodes = tables.tree_nodes(spark, data_dir)
    return StoredTrees(data, prep, stored_trees.load_trees(nodes), stored_trees.tree_features(nodes))


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    st = load(spark, data_dir)
    preds = stored_trees.prediction_exprs(st.models, st.features)
    inputs = st.inputs(st.data, ["dwelling_id"])
    structs = [F.struct(F.lit(m).alias("model_id"), e.alias("prediction")) for m, e in preds.items()]
    return (inputs.select("dwelling_id", F.explode(F.array(*structs)).alias("p"))
            .select("dwelling_id", "p.model_id", "p.prediction"))


def tree_leaf_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    st = load(spark, data_dir)
    return stored_trees.leaf_assignment(st.inputs(st.data, ["dwelling_id"]), st.models, st.features)


def tree_node_profile(spark: SparkSession, data_dir: str, model_id: str = "single") -> DataFrame:
    st = load(spark, data_dir)
    train = st.inputs(st.data.where(~F.col("is_test")), ["dwelling_id", "price"])
    return stored_trees.node_profile(train, st.models[model_id][0], st.features)


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_trees.impurity_importance(tables.tree_nodes(spark, data_dir))


def _shap(st: StoredTrees, model_id: str, ids: DataFrame | None = None) -> DataFrame:
    """Shapley values of the held-out listings, or of those whose dwelling_id is in ``ids``."""
    inputs = st.test_inputs() if ids is None else st.test_inputs().join(ids, "dwelling_id", "left_semi")
    return shapley.shap_values(inputs, st.models[model_id], st.features)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shap(load(spark, data_dir), "single")


def forest_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _shap(load(spark, data_dir), "forest")


def summarise_shap(shap: DataFrame) -> DataFrame:
    """Per feature: mean |phi|, mean phi, corr(value, phi) (NULL if either is constant), rank."""
    agg = shap.groupBy("feature").agg(
        F.avg(F.abs("phi")).alias("mean_abs_phi"), F.avg("phi").alias("mean_phi"),
        F.var_pop("feature_value").alias("vx"), F.var_pop("phi").alias("vp"),
        F.covar_pop("feature_value", "phi").alias("c"))
    corr = F.when((F.col("vx") > 0) & (F.col("vp") > 0), F.col("c") / F.sqrt(F.col("vx") * F.col("vp")))
    w = Window.orderBy(F.col("mean_abs_phi").desc(), F.col("feature"))  # one row per feature
    return agg.select("feature", "mean_abs_phi", "mean_phi", corr.alias("corr"),
                      F.row_number().over(w).cast("int").alias("rank"))


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise_shap(shap_values(spark, data_dir))


def breakdown(shap: DataFrame) -> DataFrame:
    w = Window.partitionBy("dwelling_id").orderBy(F.abs("phi").desc(), F.col("feature"))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return shap.select(
        "dwelling_id", F.row_number().over(w).cast("int").alias("step"), "feature", "phi",
        F.signum("phi").cast("int").alias("sign"),
        (F.col("base_value") + F.sum("phi").over(run)).alias("cumulative"))


def shap_breakdown(spark: SparkSession, data_dir: str, ids: list[int] | None = None) -> DataFrame:
    st = load(spark, data_dir)
    if ids is not None:
        chosen = spark.createDataFrame([(int(i),) for i in set(ids)], "dwelling_id bigint")
    else:
        chosen = st.data.where(F.col("is_test")).agg(F.min("dwelling_id").alias("dwelling_id"))
    return breakdown(_shap(st, "single", chosen))


def decision_paths(rows: DataFrame) -> DataFrame:
    order = rows.groupBy("feature").agg(F.avg(F.abs("phi")).alias("m"))
    order = order.select("feature", F.row_number().over(Window.orderBy("m", "feature")).cast("int").alias("position"))
    w = (Window.partitionBy("dwelling_id").orderBy("position")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(F.broadcast(order), "feature")
            .select("dwelling_id", "position", "feature",
                    (F.col("base_value") + F.sum("phi").over(w)).alias("cumulative")))


def shap_decision_paths(spark: SparkSession, data_dir: str, n: int = DECISION_ROWS) -> DataFrame:
    st = load(spark, data_dir)
    first = st.data.where(F.col("is_test")).select("dwelling_id").orderBy("dwelling_id").limit(n)
    return decision_paths(_shap(st, "single", first))


def shap_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    st = load(spark, data_dir)
    return shapley.shap_interactions(st.test_inputs(), st.models["single"], st.features)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    st = load(spark, data_dir)
    return shapley.interaction_matrix(st.test_inputs(), st.models["single"], st.features)


def mean_interactions(inter: DataFrame) -> DataFrame:
    """Mean |interaction| per ordered pair, diagonal 0, from the values of each listing."""
    # All that is aggregated are numbers, which need no sort of the values.
    means = inter.groupBy("feature_i", "feature_j").agg(F.avg(F.abs("value")).alias("mean_abs"))
    diagonal = F.col("feature_i") == F.col("feature_j")
    return means.withColumn("mean_abs", F.when(diagonal, F.lit(0.0)).otherwise(F.col("mean_abs")))


def strongest_pairs(matrix: DataFrame, n: int = TOP_PAIRS) -> DataFrame:
    pairs = matrix.where(F.col("feature_i") < F.col("feature_j"))
    top = pairs.orderBy(F.col("mean_abs").desc(), "feature_i", "feature_j").limit(n)
    w = Window.orderBy(F.col("mean_abs").desc(), "feature_i", "feature_j")  # at most n rows
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature_i", "feature_j", "mean_abs")


def top_interactions(spark: SparkSession, data_dir: str, n: int = TOP_PAIRS) -> DataFrame:
    return strongest_pairs(interaction_matrix(spark, data_dir), n)


def dependence(shap: DataFrame, matrix: DataFrame, features=DEPENDENCE_FEATURES) -> DataFrame:
    """Per row and chosen feature: value, phi, strongest partner and its value."""
    cand = matrix.where(F.col("feature_i").isin(*features) & (F.col("feature_i") != F.col("feature_j")))
    w = Window.partitionBy("feature_i").orderBy(F.col("mean_abs").desc(), "feature_j")
    partner = (cand.withColumn("r", F.row_number().over(w)).where("r = 1")
               .select(F.col("feature_i").alias("feature"), F.col("feature_j").alias("partner")))
    own = shap.where(F.col("feature").isin(*features)).select("dwelling_id", "feature", "feature_value", "phi")
    other = (shap.select("dwelling_id", F.col("feature").alias("partner"), F.col("feature_value").alias("partner_value"))
             .join(F.broadcast(partner.select("partner")), "partner", "left_semi"))
    # Both sides have a row per listing, however small their files are: too many for every task to hold.
    return (own.join(F.broadcast(partner), "feature").join(other.hint("merge"), ["dwelling_id", "partner"])
            .select("dwelling_id", "feature", "feature_value", "phi", "partner", "partner_value"))


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    st = load(spark, data_dir)
    shap = _shap(st, "single")
    matrix = shapley.interaction_matrix(st.test_inputs(), st.models["single"], st.features)
    return dependence(shap, matrix)


def explain_tree_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attributions, interactions, top pairs and dependence tables, written once each."""
    out_dir = out_dir or scratch_path(spark, "explain_tree_model")
    st = load(spark, data_dir)
    inputs = st.test_inputs()
    shapley.shap_values(inputs, st.models["single"], st.features).write.mode("overwrite").parquet(f"{out_dir}/shap_values")
    shap = spark.read.parquet(f"{out_dir}/shap_values")
    shapley.shap_interactions(inputs, st.models["single"], st.features).write.mode("overwrite").parquet(
        f"{out_dir}/shap_interactions")
    inter = spark.read.parquet(f"{out_dir}/shap_interactions")
    matrix = mean_interactions(inter)
    matrix.write.mode("overwrite").parquet(f"{out_dir}/interaction_matrix")
    matrix = spark.read.parquet(f"{out_dir}/interaction_matrix")
    strongest_pairs(matrix).write.mode("overwrite").parquet(f"{out_dir}/top_interactions")
    dep = dependence(shap, matrix)
    for f in DEPENDENCE_FEATURES:
        dep.where(F.col("feature") == f).write.mode("overwrite").parquet(f"{out_dir}/dependence_{f}")
    return summarise_shap(shap)


def partial_dependence(spark: SparkSession, data_dir: str, model_id: str = "forest") -> DataFrame:
    """How the stored forest's mean price moves with each feature while the held-out listings keep their other features."""
    st = load(spark, data_dir)
    return partial.partial_dependence(st.test_inputs().drop("dwelling_id"), st.models[model_id], st.features)
