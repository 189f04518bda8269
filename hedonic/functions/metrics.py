"""Aggregate expressions for regression metrics.

R² is 1 - SSE/SST with SST around the mean of the labels in scope; a constant
label set gives 1 when predicted exactly and 0 otherwise (neither Spark's
``regr_r2`` nor ``RegressionEvaluator`` follows that rule).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def r2_from(sse: Column, sst: Column) -> Column:
    return (F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(1.0) - sse / sst))


def metric_aggs(label: str = "label", prediction: str = "prediction",
                prefix: str = "") -> list[Column]:
    """n, mae, rmse, sse, sst as aggregate columns (rows with NULL skipped)."""
    y = F.col(label).cast("double")
    e = y - F.col(prediction).cast("double")
    ok = F.col(label).isNotNull() & F.col(prediction).isNotNull()
    e_ok = F.when(ok, e)
    y_ok = F.when(ok, y)
    return [
        F.count(e_ok).alias(f"{prefix}n"),
        F.avg(F.abs(e_ok)).alias(f"{prefix}mae"),
        F.sqrt(F.avg(e_ok * e_ok)).alias(f"{prefix}rmse"),
        F.sum(e_ok * e_ok).alias(f"{prefix}_sse"),
        (F.var_pop(y_ok) * F.count(y_ok)).alias(f"{prefix}_sst"),
    ]


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """One row (or one row per group of ``by``): n, mae, rmse, r2."""
    by = list(by or [])
    aggs = metric_aggs(label, prediction)
    grouped = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    return grouped.select(
        *by, "n", "mae", "rmse",
        r2_from(F.col("_sse"), F.col("_sst")).alias("r2"))
