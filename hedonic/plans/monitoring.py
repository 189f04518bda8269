"""Does a price model still hold: backtests through time and drift of the valuation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..functions.metrics import regression_metrics
from ..operators.drift import column_drift
from ..operators.growing_window import score_by_earlier
from ..session import scratch_path
from ..sources.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from .common import clean_split, clean_table
from .neighbours import clean_requests

#: Months that only serve to learn from.
WARM_UP = 6


def backtest_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Error of each month's listings under a linear model that has seen only earlier months; written as a table."""
    out_dir = out_dir or scratch_path(spark, "backtest_by_month")
    rows = clean_table(spark, data_dir).withColumn("month", utc_month("listed_at"))
    scored = score_by_earlier(rows, "month", WARM_UP, list(NUMERIC_FEATURES), list(CATEGORICAL_FEATURES), "price")
    (regression_metrics(scored, by=["month", "n_train"]).select("month", "n_train", F.col("n").alias("n_test"), "mae", "rmse", "r2")
     .write.mode("overwrite").parquet(f"{out_dir}/backtest"))
    return spark.read.parquet(f"{out_dir}/backtest")


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the valuation requests differ from the listings that the model learned from, feature by feature."""
    train = clean_split(spark, data_dir).where(~F.col("is_test"))
    drift = column_drift(train, clean_requests(spark, data_dir), list(NUMERIC_FEATURES), list(CATEGORICAL_FEATURES))
    return drift.select("column_name", F.col("missing_old").alias("missing_train"), F.col("missing_new").alias("missing_requests"),
                        "distance", "n_unseen")
