"""Reports on the held-out predictions of the least-squares model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..functions.metrics import regression_metrics as _metrics
from .common import clean_split, fit_linear

N_BINS = 20
Z_LIMIT = 3.0


def scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with label (price) and the linear model's prediction."""
    return fit_linear(spark, data_dir).scored_test()


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(scored_test(spark, data_dir))


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per (clean city, kind) of the test rows, before imputation."""
    return _metrics(scored_test(spark, data_dir), by=["city", "kind"])


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_test(spark, data_dir).withColumn("month", utc_month("listed_at"))
    return _metrics(scored, by=["month"])


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constant predictor answering the training mean price."""
    data = clean_split(spark, data_dir)
    train_mean = data.where(~F.col("is_test")).agg(F.avg(F.col("price").cast("double"))).first()[0]
    test = (data.where(F.col("is_test"))
            .select(F.col("price").cast("double").alias("label"), F.lit(train_mean).alias("prediction")))
    return _metrics(test).select(F.lit(train_mean).alias("train_mean"),
                                 F.col("n").cast("bigint").alias("n_test"), "mae", "rmse", "r2")


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted, error and residual per test row, plus shared axis bounds."""
    scored = scored_test(spark, data_dir).select("dwelling_id", "label", "prediction")
    b = scored.agg(F.least(F.min("label"), F.min("prediction")).alias("lo"),
                   F.greatest(F.max("label"), F.max("prediction")).alias("hi")).first()
    return scored.select(
        "dwelling_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
        (F.col("prediction") - F.col("label")).alias("error"),
        (F.col("label") - F.col("prediction")).alias("residual"),
        F.lit(b["lo"]).cast("double").alias("axis_min"), F.lit(b["hi"]).cast("double").alias("axis_max"))


def _residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_test(spark, data_dir).select(
        "dwelling_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
        (F.col("label") - F.col("prediction")).alias("residual"))


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _residuals(spark, data_dir)
    return r.agg(F.count("residual").alias("n"), F.avg("residual").alias("mean"),
                 F.stddev_samp("residual").alias("std"), F.min("residual").alias("min"),
                 F.max("residual").alias("max"))


def histogram(values: DataFrame, col: str, bins: int = N_BINS) -> DataFrame:
    """Equal-width histogram over [min, max]; last bin closed; empty bins kept.

    The bounds are two scalars; each value's bin is computed in place and
    counted with a partial aggregate, then joined to all ``bins`` bins.
    """
    spark = values.sparkSession
    b = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    if lo is None:
        lo, hi = 0.0, 0.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    v = F.col(col)
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(w)), F.lit(0)), F.lit(bins - 1))
    # Correct float rounding so that bin b holds exactly [lo + b w, lo + (b + 1) w).
    def lower_of(g):
        return F.lit(lo) + g * F.lit(w)

    fixed = (F.when((guess > 0) & (v < lower_of(guess)), guess - 1)
             .when((guess < bins - 1) & (v >= lower_of(guess + 1)), guess + 1)
             .otherwise(guess)).cast("int")
    counts = values.where(v.isNotNull()).groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_residuals(spark, data_dir), "residual", N_BINS)


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _residuals(spark, data_dir)
    s = r.agg(F.avg("residual").alias("m"), F.stddev_samp("residual").alias("s")).first()
    if s["s"] is None or s["s"] == 0:
        return r.select("dwelling_id", "actual", "predicted", "residual", F.lit(None).cast("double").alias("z")).limit(0)
    z = (F.col("residual") - F.lit(s["m"])) / F.lit(s["s"])
    return r.select("dwelling_id", "actual", "predicted", "residual", z.alias("z")).where(F.abs("z") > Z_LIMIT)
