"""Exact medians against NumPy, with one dominant group of distinct values."""

from __future__ import annotations

import numpy as np
import pytest

from hedonic.operators.medians import exact_medians
from hedonic.plans.common import clean_split
from hedonic.plans.features import approx_median_impute


def test_matches_numpy(spark):
    rng = np.random.default_rng(8)
    groups = {"large": rng.normal(size=30_000), "even": np.array([4.0, 1.0, 9.0, 2.0]), "one": np.array([3.0]),
              "equal": np.full(7, 5.0), None: np.array([1.0, 2.0])}
    rows = spark.createDataFrame([(g, float(v), None if g == "one" else float(-2 * v))
                                  for g, values in groups.items() for v in values], "g string, a double, b double")
    found = {r["g"]: (r["a_mid"], r["b_mid"]) for r in exact_medians(rows, ["g"], {"a_mid": "a", "b_mid": "b"}).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g][0] == pytest.approx(np.median(values), rel=1e-12)
        assert found[g][1] == (None if g == "one" else pytest.approx(-2 * np.median(values), rel=1e-12))


def test_approximate_medians_fill_only_missing_values(spark, small_dir):
    columns = ["surface", "bedrooms", "bathrooms", "year_built", "distance_km"]
    before = clean_split(spark, small_dir).toPandas().set_index("dwelling_id").sort_index()
    after = approx_median_impute(spark, small_dir).toPandas().set_index("dwelling_id").sort_index()
    for c in columns:
        missing = before[c].isna()
        train = before.loc[~before["is_test"], c].dropna().astype(float)
        assert (after.loc[~missing, c] == before.loc[~missing, c].astype(float)).all()
        assert after.loc[missing, c].nunique() <= 1
        low, high = np.quantile(train, 0.495, method="lower"), np.quantile(train, 0.505, method="higher")
        assert after.loc[missing, c].between(low, high).all()
