"""Asking-price histories, and valuations beside the price that was asked at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..operators.adjusted_index import adjusted_index
from ..operators.features import fit_preparation
from ..operators.price_history import price_at, price_periods
from ..session import checkpoint_root, scratch_path
from ..sources import tables
from .common import clean_table
from .requests import score_price_requests


def listing_price_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every listing's asking price as periods with a start and an end; written as a table."""
    out_dir = out_dir or scratch_path(spark, "listing_price_history")
    periods = price_periods(tables.dwellings(spark, data_dir), tables.dwelling_updates(spark, data_dir))
    periods.write.mode("overwrite").parquet(f"{out_dir}/history")
    return spark.read.parquet(f"{out_dir}/history")


def asking_price_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for existing listings with the model's price and the price asked at that moment, and their ratio."""
    asked = (tables.price_requests(spark, data_dir).where("ref_dwelling_id is not null")
             .select(F.col("ref_dwelling_id").alias("dwelling_id"), F.col("requested_at").alias("at"), "request_id"))
    return (price_at(asked, listing_price_history(spark, data_dir)).join(score_price_requests(spark, data_dir), "request_id")
            .select("request_id", F.col("dwelling_id").alias("ref_dwelling_id"), F.col("at").alias("requested_at"), "asking_price",
                    "predicted_price", F.try_divide("asking_price", "predicted_price").alias("ratio")))


def quality_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How asking prices move per region and month when the mix of dwellings on offer is held constant."""
    checkpoint_root(spark)
    towns = tables.towns(spark, data_dir).groupBy(F.col("name").alias("city")).agg(F.min_by("region", "town_id").alias("region"))
    rows = clean_table(spark, data_dir).join(F.broadcast(towns), "city", "left").withColumn("month", utc_month("listed_at")).checkpoint()
    prepared = fit_preparation(rows).transform(rows, keep=["region", "month", "price"])
    return adjusted_index(prepared, "region", "month")
