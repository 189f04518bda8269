"""Design-matrix jobs: imputation, scaling and encoding learned on train rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import Preparation, fit_preparation, missing_to_null
from ..sources.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from .common import clean_split


def _prep(spark: SparkSession, data_dir: str, scale: bool) -> tuple[DataFrame, Preparation]:
    data = clean_split(spark, data_dir)
    return data, fit_preparation(data.where(~F.col("is_test")), scale=scale)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    data, prep = _prep(spark, data_dir, scale=False)
    return data.select("dwelling_id", *[prep.imputed(c).alias(c) for c in NUMERIC_FEATURES
                                        if c in prep.numeric])


def approx_median_impute(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Fill missing numbers with approximate training medians, at most n / accuracy ranks from the middle.

    For columns with too many distinct values for an exact median. A column without training values stays missing.
    """
    data = clean_split(spark, data_dir)
    present = {c: missing_to_null(data, c).cast("double") for c in NUMERIC_FEATURES}
    fill = data.where(~F.col("is_test")).agg(
        *[F.percentile_approx(v, 0.5, accuracy).alias(c) for c, v in present.items()]).first()
    return data.select("dwelling_id", *[F.coalesce(v, F.lit(fill[c])).cast("double").alias(c)
                                        for c, v in present.items()])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    data, prep = _prep(spark, data_dir, scale=False)
    return data.select("dwelling_id", *[prep.imputed_category(c).alias(c) for c in CATEGORICAL_FEATURES])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    data, prep = _prep(spark, data_dir, scale=True)
    return data.select("dwelling_id", *[prep.standardized(c).alias(c) for c in NUMERIC_FEATURES
                                        if c in prep.numeric])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    data, prep = _prep(spark, data_dir, scale=True)
    only_cat = Preparation(**{**prep.__dict__, "numeric": []})
    return only_cat.long_format(data)


def prepare_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    data, prep = _prep(spark, data_dir, scale=True)
    return prep.long_format(data)


def prepare_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    data, prep = _prep(spark, data_dir, scale=False)
    return prep.long_format(data)
