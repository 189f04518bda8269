"""Linear pricing jobs: fit, evaluate on held-out listings, report coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.metrics import regression_metrics
from ..session import scratch_path
from .common import fit_linear

UNITS = {  # unit of each raw-scale coefficient of the numeric features
    "surface": "EUR per m2",
    "bedrooms": "EUR per bedroom",
    "bathrooms": "EUR per bathroom",
    "year_built": "EUR per year",
    "distance_km": "EUR per km",
}


def train_evaluate_linear(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship job: raw listings -> clean -> split -> prepare -> least squares -> metrics.

    Saves the fitted preparation and model and writes the test predictions
    under ``out_dir``; the returned metrics are computed from the written
    predictions.
    """
    out_dir = out_dir or scratch_path(spark, "train_evaluate_linear")
    fit = fit_linear(spark, data_dir)
    fit.prep.save(spark, f"{out_dir}/preparation")
    fit.model.save(spark, f"{out_dir}/model")
    fit.scored_test(["dwelling_id"]).write.mode("overwrite").parquet(f"{out_dir}/predictions")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    m = regression_metrics(preds)
    return m.select(F.lit(fit.prep.n_train).cast("bigint").alias("n_train"),
                    F.col("n").cast("bigint").alias("n_test"), "mae", "rmse", "r2")


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients (per standardised unit / indicator) and intercept."""
    fit = fit_linear(spark, data_dir)
    return spark.createDataFrame(fit.model.coefficient_rows(),
                                 "position int, feature string, coefficient double")


def coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients per standardised unit and in raw units, intercept restated."""
    fit = fit_linear(spark, data_dir)
    prep, model = fit.prep, fit.model
    rows = []
    shift = 0.0
    for name, beta in zip(model.feature_names, model.coef):
        if name.startswith("num__"):
            col = name[len("num__"):]
            raw = beta / prep.stds[col]
            shift += beta * prep.means[col] / prep.stds[col]
            rows.append((name, float(beta), float(raw), UNITS.get(col, "EUR per unit")))
        else:
            rows.append((name, float(beta), float(beta), "EUR vs first level"))
    rows.append(("intercept", float(model.intercept), float(model.intercept - shift), "EUR"))
    return spark.createDataFrame(rows, "feature string, coef_standardised double, coef_raw double, unit string")
