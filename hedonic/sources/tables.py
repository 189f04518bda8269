"""Readers for the listing tables stored as Parquet.

Each table lives at ``<data_dir>/<name>.parquet``.  Readers only declare the
scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("dwellings", "price_requests", "dwelling_updates", "listing_files",
          "towns", "tree_nodes", "tuning_grid")

# The nine model features of a listing, in table order.
NUMERIC_FEATURES = ("surface", "bedrooms", "bathrooms", "year_built", "distance_km")
CATEGORICAL_FEATURES = ("city", "kind", "garage", "garden")
FEATURE_COLUMNS = ("surface", "bedrooms", "bathrooms", "year_built", "city", "kind",
                   "garage", "garden", "distance_km")
TARGET = "price"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dwellings")


def towns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "towns")


def price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_requests")


def dwelling_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dwelling_updates")


def listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_files")


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")


def tuning_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tuning_grid")
