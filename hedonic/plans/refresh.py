"""Refit the price model on new files and changes, and publish it only if it beats the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.metrics import regression_metrics
from ..operators.cleaning import clean_features
from ..operators.split import holdout_split
from ..session import scratch_path
from ..sources import tables
from ..sources.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from .common import clean_split, fit_linear_on
from .ingest import apply_dwelling_updates, ingest_listing_files

LEARNED = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "price"]


def refresh_price_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare the current linear model with one that also knows the listing changes and the agencies' files.

    Both are tested on the held-out listings in their present state; no listing of theirs is learned from.  Writes below
    ``out_dir``: the listings, the rejected file lines (files/quarantine), both models' metrics, and the winner with its
    preparation (published).  Equal errors keep the current model.
    """
    out_dir = out_dir or scratch_path(spark, "refresh_price_model")
    listings = holdout_split(apply_dwelling_updates(spark, data_dir, f"{out_dir}/listings"))
    lines = ingest_listing_files(spark, data_dir, f"{out_dir}/files")
    from_files = clean_features(lines.where("price > 0"), tables.towns(spark, data_dir)).select(*LEARNED, F.lit(False).alias("is_test"))
    known = listings.where("not is_test").select(*LEARNED, "is_test").unionByName(from_files)
    known.write.parquet(f"{out_dir}/learned")
    models = {"current": fit_linear_on(clean_split(spark, data_dir)), "refreshed": fit_linear_on(spark.read.parquet(f"{out_dir}/learned"))}

    answers = [F.struct(F.lit(name).alias("model"), F.lit(prep.n_train).cast("long").alias("n_train"),
                        model.prediction_from(prep.feature_exprs()).alias("prediction")) for name, (prep, model) in models.items()]
    scored = listings.where("is_test").select(F.col("price").alias("label"), F.inline(F.array(*answers)))
    results = {r["model"]: r for r in regression_metrics(scored, by=["model", "n_train"]).collect()}
    better = results and results["refreshed"]["rmse"] < results["current"]["rmse"]
    winner = "refreshed" if better else "current"
    prep, model = models[winner]
    prep.save(spark, f"{out_dir}/published/preparation")
    model.save(spark, f"{out_dir}/published/model")
    rows = [(name, r["n_train"], r["n"], r["mae"], r["rmse"], r["r2"], name == winner) for name, r in results.items()]
    (spark.createDataFrame(rows, "model string, n_train long, n_test long, mae double, rmse double, r2 double, published boolean")
     .write.parquet(f"{out_dir}/comparison"))
    return spark.read.parquet(f"{out_dir}/comparison")
