"""Feature preparation learned on training rows: impute, scale, one-hot encode.

``fit_preparation`` computes every statistic in ONE aggregate over the
training rows (optionally one group per cross-validation training set):
exact medians, modes, sorted level sets and the moments of the *imputed*
numeric columns, combined analytically from the moments of the present values.
The fitted ``Preparation`` is a model-sized object; applying it is a single
projection of column expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES



def missing_to_null(df: DataFrame, col: str) -> Column:
    """NULL for NULL or NaN (NaN only exists in float columns)."""
    c = F.col(col)
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


@dataclass
class Preparation:
    """Learned statistics of the design matrix.

    numeric: kept numeric columns (a column with no training value is dropped)
    categorical: categorical columns, each with its sorted training levels
    scale: z-score the numeric columns (linear models) or keep raw units (trees)
    """

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float]
    means: dict[str, float]
    stds: dict[str, float]
    modes: dict[str, str | None]
    levels: dict[str, list[str]]
    scale: bool = True
    n_train: int = 0
    types: dict[str, str] = field(default_factory=dict)

    # ----- names -----
    def numeric_names(self) -> list[str]:
        return [f"num__{c}" for c in self.numeric]

    def indicator_levels(self) -> list[tuple[str, str]]:
        return [(c, lv) for c in self.categorical for lv in self.levels.get(c, [])[1:]]

    def indicator_names(self) -> list[str]:
        return [f"cat__{c}_{lv}" for c, lv in self.indicator_levels()]

    @property
    def feature_names(self) -> list[str]:
        return self.numeric_names() + self.indicator_names()

    # ----- expressions -----
    def imputed(self, c: str, nan_aware: bool = True) -> Column:
        col = F.col(c).cast("double")
        if nan_aware:
            col = F.when(~F.isnan(col), col)
        return F.coalesce(col, F.lit(float(self.medians[c])))

    def standardized(self, c: str) -> Column:
        return (self.imputed(c) - F.lit(self.means[c])) / F.lit(self.stds[c])

    def imputed_category(self, c: str) -> Column:
        mode = self.modes.get(c)
        return F.coalesce(F.col(c), F.lit(mode).cast("string")) if mode is not None else F.col(c)

    def numeric_exprs(self) -> list[Column]:
        f = self.standardized if self.scale else self.imputed
        return [f(c) for c in self.numeric]

    def indicator_exprs(self) -> list[Column]:
        return [(self.imputed_category(c) == F.lit(lv)).cast("double") for c, lv in self.indicator_levels()]

    def feature_exprs(self) -> list[Column]:
        """One double expression per feature, in feature order; never NULL."""
        out = self.numeric_exprs()
        for e in self.indicator_exprs():
            out.append(F.coalesce(e, F.lit(0.0)))
        return out

    def transform(self, df: DataFrame, keep: list[str] | None = None,
                  features_col: str = "features") -> DataFrame:
        """Add the design row as an ``array<double>`` column."""
        keep = list(keep) if keep is not None else list(df.columns)
        return df.select(*keep, F.array(*self.feature_exprs()).alias(features_col))

    def long_format(self, df: DataFrame, id_col: str = "dwelling_id") -> DataFrame:
        """One row per (id, feature): id, position, feature, value."""
        names = self.feature_names
        structs = [F.struct(F.lit(i).alias("position"), F.lit(n).alias("feature"), e.alias("value"))
                   for i, (n, e) in enumerate(zip(names, self.feature_exprs()))]
        return (df.select(F.col(id_col), F.explode(F.array(*structs)).alias("f"))
                .select(id_col, F.col("f.position").cast("int").alias("position"),
                        F.col("f.feature").alias("feature"), F.col("f.value").alias("value")))

    # ----- persistence (through Spark, so the path may be shared storage) -----
    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(spark, self.to_json(), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        return cls.from_json(load_json(spark, path))


def save_json(spark: SparkSession, text: str, path: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_json(spark: SparkSession, path: str) -> str:
    return spark.read.text(path).first()[0]


def _stat_aggs(df: DataFrame, numeric: list[str], categorical: list[str]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in numeric:
        v = missing_to_null(df, c).cast("double")
        aggs += [F.median(v).alias(f"{c}__med"), F.count(v).alias(f"{c}__cnt"),
                 F.avg(v).alias(f"{c}__avg"), F.var_pop(v).alias(f"{c}__var"),
                 (F.min(v) == F.max(v)).alias(f"{c}__constant")]
    for c in categorical:
        aggs += [F.mode(F.col(c), True).alias(f"{c}__mode"),
                 F.sort_array(F.collect_set(F.col(c))).alias(f"{c}__levels")]
    return aggs


def _from_row(row, numeric: list[str], categorical: list[str], scale: bool) -> Preparation:
    n = row["__n"]
    kept, med, mean, std = [], {}, {}, {}
    for c in numeric:
        m = row[f"{c}__med"]
        if m is None:
            continue  # no training value: the column is left out
        kept.append(c)
        n1 = row[f"{c}__cnt"]
        mu1 = row[f"{c}__avg"]
        m2_1 = row[f"{c}__var"] * n1
        k = n - n1  # imputed cells, all equal to the median
        mu = (n1 * mu1 + k * m) / n
        m2 = m2_1 + (m - mu1) ** 2 * n1 * k / n
        sd = math.sqrt(max(m2 / n, 0.0))
        if row[f"{c}__constant"]:  # exactly, where sums would leave a tiny deviation
            mu, sd = m, 0.0
        med[c], mean[c], std[c] = float(m), float(mu), (sd if sd > 0 else 1.0)
    modes, levels = {}, {}
    for c in categorical:
        lv = list(row[f"{c}__levels"] or [])
        modes[c] = row[f"{c}__mode"]
        levels[c] = lv
    return Preparation(numeric=kept, categorical=list(categorical), medians=med, means=mean,
                       stds=std, modes=modes, levels=levels, scale=scale, n_train=int(n))


def fit_preparation(train: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES,
                    scale: bool = True) -> Preparation:
    """Learn the preparation from ``train`` in one aggregate job."""
    numeric, categorical = list(numeric), list(categorical)
    row = train.agg(*_stat_aggs(train, numeric, categorical)).first()
    return _from_row(row, numeric, categorical, scale)


def fit_preparation_by(df: DataFrame, group_col: str, numeric=NUMERIC_FEATURES,
                       categorical=CATEGORICAL_FEATURES, scale: bool = True) -> dict:
    """One preparation per value of ``group_col``, all in one aggregate job."""
    numeric, categorical = list(numeric), list(categorical)
    rows = df.groupBy(group_col).agg(*_stat_aggs(df, numeric, categorical)).collect()
    return {r[group_col]: _from_row(r, numeric, categorical, scale) for r in rows}


def training_sets(df: DataFrame, fold_col: str, k: int, out: str = "train_set") -> DataFrame:
    """Each row once per cross-validation training set it belongs to (k - 1 copies)."""
    sets = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda s: s != F.col(fold_col))
    return df.withColumn(out, F.explode(sets))
