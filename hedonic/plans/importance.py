"""Permutation importance of the raw feature columns for the linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.metrics import r2_from
from ..operators.split import with_global_rank
from ..sources.tables import FEATURE_COLUMNS
from .common import fit_linear

REPEATS = 20
SEED = 42


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = REPEATS) -> DataFrame:
    """Drop in held-out R² when one raw column is shuffled among test rows, over ``repeats``.

    In repeat r the row ranked i by dwelling_id takes the column value of the
    row ranked i by md5('<seed>:<r>:<dwelling_id>').  All repeats rank in one
    bucketed global sort; one equi-join on rank hands each row its donor row,
    and all columns are scored from that join in one aggregate.
    """
    fit = fit_linear(spark, data_dir)
    test = fit.data.where(F.col("is_test")).select("dwelling_id", "price", *FEATURE_COLUMNS)
    by_id, n = with_global_rank(test, F.col("dwelling_id"), [F.col("dwelling_id")], "i")
    reps = test.select("dwelling_id", *FEATURE_COLUMNS,
                       F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("r"))
    h = F.md5(F.concat_ws(":", F.lit(str(SEED)), F.col("r").cast("string"), F.col("dwelling_id").cast("string")))
    reps = reps.withColumn("__h", h)
    # Monotone numeric key for bucketing: repeat first, then the leading 12 hex digits of the digest.
    bkey = F.col("r").cast("double") * F.lit(2.0 ** 48) + F.conv(F.substring("__h", 1, 12), 16, 10).cast("double")
    donors, _ = with_global_rank(reps, bkey, [F.col("r"), F.col("__h"), F.col("dwelling_id")], "__g")
    donors = donors.select("r", (F.col("__g") - F.col("r") * F.lit(n)).alias("i"),
                           *[F.col(c).alias(f"d__{c}") for c in FEATURE_COLUMNS])
    pairs = by_id.join(donors, "i")
    label = F.col("price").cast("double")
    structs = []
    for c in FEATURE_COLUMNS:
        swapped = {k: (F.col(f"d__{k}") if k == c else F.col(k)) for k in FEATURE_COLUMNS}
        structs.append(F.struct(F.lit(c).alias("column_name"), *[v.alias(k) for k, v in swapped.items()]))
    shuffled = pairs.select("r", label.alias("label"), F.explode(F.array(*structs)).alias("s")).select(
        "r", "label", "s.*")
    pred = fit.model.prediction_from(fit.prep.feature_exprs())
    e = F.col("label") - pred
    per = shuffled.groupBy("column_name", "r").agg(F.sum(e * e).alias("sse"),
                                                   (F.var_pop("label") * F.count("label")).alias("sst"))
    base = fit.scored(test).agg(F.sum((F.col("label") - F.col("prediction")) ** 2).alias("sse"),
                                (F.var_pop("label") * F.count("label")).alias("sst")).first()
    base_r2 = 1.0 - base["sse"] / base["sst"] if base["sst"] else (1.0 if base["sse"] == 0 else 0.0)
    drops = per.select("column_name", (F.lit(base_r2) - r2_from(F.col("sse"), F.col("sst"))).alias("drop"))
    out = drops.groupBy("column_name").agg(F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop"))
    w = Window.orderBy(F.col("mean_drop").desc(), "column_name")  # one row per column
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
