"""Quality-adjusted index and model refresh against plain pandas and NumPy versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hedonic.operators.adjusted_index import adjusted_index
from hedonic.plans import refresh
from hedonic.plans.common import clean_table
from hedonic.plans.requests import load_linear_model
from hedonic.operators.split import holdout_split
from hedonic.sources.tables import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def plain_index(df):
    out = {}
    for region, part in df.groupby("region", dropna=False):
        months = sorted(part.month.unique())
        x = np.column_stack([np.stack(part.features), *[(part.month == m).astype(float) for m in months[1:]]])
        y = np.log(part.price)
        w = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-8)[0]
        steps = [0.0, *w[len(part.features.iloc[0]):]]
        out |= {(None if pd.isna(region) else region, m): ((part.month == m).sum(), 100 * np.exp(c)) for m, c in zip(months, steps)}
    return out


def test_index_matches_plain_least_squares(spark):
    rng = np.random.default_rng(4)
    n = 500
    x = rng.normal(size=n)
    df = pd.DataFrame({"region": rng.choice(["north", "south", None], n), "month": rng.integers(0, 6, n)})
    df["features"] = [[a, a * 2, float(b), 1.0] for a, b in zip(x.tolist(), rng.integers(0, 2, n))]  # two columns are redundant
    df["price"] = np.exp(12 + 0.3 * x + 0.05 * df.month + rng.normal(0, 0.1, n)).round() + 1
    df.loc[n] = ["lonely", 3, [0.0, 0.0, 1.0, 1.0], 5.0]
    rows = spark.createDataFrame(df.astype(object).where(df.notna(), None).values.tolist(),
                                 "region string, month int, features array<double>, price double").repartition(3)
    found = {(r.region, r.month): (r.n, r.price_index) for r in adjusted_index(rows, "region", "month").collect()}
    want = plain_index(df)
    assert found.keys() == want.keys() and found["lonely", 3] == (1, 100.0)
    for key, (count, value) in want.items():
        assert found[key] == (count, pytest.approx(value, rel=1e-6))
    dearer = adjusted_index(rows.withColumn("price", F.col("price") * F.when(F.col("region") == "north", 7).otherwise(1)), "region", "month")
    assert {(r.region, r.month): r.price_index for r in dearer.collect()} == pytest.approx({k: v[1] for k, v in found.items()})
    assert adjusted_index(rows.limit(0), "region", "month").count() == 0


def plain_errors(train, test):
    """Held-out errors of least squares on imputed, scaled and encoded columns."""
    def design(rows):
        out = [np.ones(len(rows))]
        for c in NUMERIC_FEATURES:
            past, now = (r[c].astype(float).fillna(train[c].astype(float).median()) for r in (train, rows))
            out.append((now - past.mean()) / past.std(ddof=0))
        for c in CATEGORICAL_FEATURES:
            value = rows[c].fillna(train[c].mode().min())
            out += [(value == level).astype(float) for level in sorted(train[c].dropna().unique())[1:]]
        return np.column_stack(out)

    w = np.linalg.lstsq(design(train), train.price.astype(float), rcond=None)[0]
    error = test.price - design(test) @ w
    return error.abs().mean(), np.sqrt((error ** 2).mean()), 1 - (error ** 2).sum() / ((test.price - test.price.mean()) ** 2).sum()


def test_refreshed_model_is_published_only_if_better(spark, mid_dir, tmp_path):
    found = {r.model: r for r in refresh.refresh_price_model(spark, mid_dir, str(tmp_path)).collect()}
    now = holdout_split(spark.read.parquet(f"{tmp_path}/listings/listings")).toPandas()
    test = now[now.is_test]
    learned = {"current": holdout_split(clean_table(spark, mid_dir)).where("not is_test").toPandas(),
               "refreshed": spark.read.parquet(f"{tmp_path}/learned").toPandas()}
    from_files = spark.read.parquet(f"{tmp_path}/files/listings").where("price > 0").count()
    assert found["refreshed"].n_train == (~now.is_test).sum() + from_files
    for name, train in learned.items():
        row = found[name]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert (row.mae, row.rmse, row.r2) == pytest.approx(plain_errors(train, test), rel=1e-6)
    assert [r.model for r in found.values() if r.published] == [min(found, key=lambda m: (found[m].rmse, m))]
    prep, _ = load_linear_model(spark, f"{tmp_path}/published")
    assert prep.n_train == next(r.n_train for r in found.values() if r.published)
    assert spark.read.parquet(f"{tmp_path}/files/quarantine").where("reason is null").count() == 0
