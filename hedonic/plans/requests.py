"""Valuation requests priced with the saved linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.features import Preparation
from ..operators.linear import LinearModel
from ..session import scratch_path
from .common import fit_linear
from .neighbours import clean_requests


def save_linear_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit the least-squares model on the training listings and save it with its preparation."""
    fit = fit_linear(spark, data_dir)
    fit.prep.save(spark, f"{model_dir}/preparation")
    fit.model.save(spark, f"{model_dir}/model")


def load_linear_model(spark: SparkSession, model_dir: str) -> tuple[Preparation, LinearModel]:
    return Preparation.load(spark, f"{model_dir}/preparation"), LinearModel.load(spark, f"{model_dir}/model")


def score_requests(requests: DataFrame, prep: Preparation, model: LinearModel) -> DataFrame:
    """request_id and predicted_price; each prediction uses its own row only."""
    return requests.select("request_id", model.prediction_from(prep.feature_exprs()).alias("predicted_price"))


def score_price_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "score_price_requests")
    save_linear_model(spark, data_dir, f"{out_dir}/model")
    prep, model = load_linear_model(spark, f"{out_dir}/model")
    score_requests(clean_requests(spark, data_dir), prep, model).write.mode("overwrite").parquet(
        f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")
