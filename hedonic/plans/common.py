"""Shared first steps of the listing jobs: clean, split, prepare, fit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_dwellings
from ..operators.features import Preparation, fit_preparation
from ..operators.linear import LinearModel, gram_stats, ols
from ..operators.split import holdout_split
from ..sources import tables


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_dwellings(tables.dwellings(spark, data_dir), tables.towns(spark, data_dir))


def clean_split(spark: SparkSession, data_dir: str, materialize: bool = True) -> DataFrame:
    """Clean listings with ``is_test``.

    Jobs that pass over the training table several times materialise it once
    with a reliable checkpoint (in the session's checkpoint folder), which
    also cuts the lineage back to the raw scan and the dedupe shuffle.
    """
    df = holdout_split(clean_table(spark, data_dir))
    if materialize:
        from ..session import checkpoint_root
        checkpoint_root(spark)
        df = df.checkpoint(eager=True)
    return df


@dataclass
class LinearFit:
    data: DataFrame          # clean listings with is_test
    prep: Preparation
    model: LinearModel

    def design(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        return self.prep.transform(df, keep=keep)

    def scored(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Rows of ``df`` with label (price as double) and prediction."""
        keep = list(keep) if keep is not None else list(df.columns)
        return (df.select(*keep, F.col("price").cast("double").alias("label"),
                          self.model.prediction_from(self.prep.feature_exprs()).alias("prediction")))

    def scored_test(self, keep: list[str] | None = None) -> DataFrame:
        keep = keep or ["dwelling_id", "listed_at", "city", "kind"]
        return self.scored(self.data.where(F.col("is_test")), keep)


def fit_linear_on(data: DataFrame, scale: bool = True) -> tuple[Preparation, LinearModel]:
    """Prepare and fit least squares on the ``is_test = false`` rows of ``data``."""
    train = data.where(~F.col("is_test"))
    prep = fit_preparation(train, scale=scale)
    design = prep.transform(train, keep=["price"])
    stats = gram_stats(design, "features", "price")[()]
    w, b = ols(stats)
    return prep, LinearModel(prep.feature_names, [float(x) for x in w], float(b))


def fit_linear(spark: SparkSession, data_dir: str) -> LinearFit:
    data = clean_split(spark, data_dir)
    prep, model = fit_linear_on(data)
    return LinearFit(data, prep, model)
