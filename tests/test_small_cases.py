"""Hand-made cases: folds with different levels, constant columns, odd listing lines and what cleaning reads."""

import numpy as np
import pytest

from hedonic.operators.features import fit_preparation
from hedonic.plans.common import clean_table
from hedonic.plans.listings import take_rows
from hedonic.plans.tree_explain import shap_breakdown, shap_decision_paths, shap_values
from hedonic.sources.listing_files import parse_lines


def test_constant_column_becomes_zero(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(None,)] * 3, "x double")
    prep = fit_preparation(df, numeric=["x"], categorical=[])
    assert {r.features[0] for r in prep.transform(df).collect()} == {0.0}


def test_bad_listing_lines_are_rejected_not_lost(spark):
    header = "surface,bedrooms,bathrooms,year_built,city,kind,garage,garden,distance_km,price"
    good = "80,3,1,1990,Town,flat,yes,no,2.5,100000"
    lines = [("a", 1, header), ("a", 2, good), ("a", 3, good.replace("100000", "12345678901234567890")), ("b", 2, good)]
    df = spark.createDataFrame([(i, f, n, line) for i, (f, n, line) in enumerate(lines)], "line_id long, file_name string, line_no long, line string")
    assert {(r.file_name, r.line_no): r.reason for r in parse_lines(df).collect()} == {("a", 2): None, ("a", 3): "bad_price", ("b", 2): "bad_header"}


def test_cleaning_leaves_the_description_alone(spark, small_dir):
    plan = clean_table(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "price" in plan and "description" not in plan


def test_no_ids_give_no_rows(spark, small_dir):
    assert take_rows(spark, small_dir, ids=[]).count() == 0


def test_reports_of_few_rows_equal_the_full_values(spark, small_dir):
    full = {(r.dwelling_id, r.feature): r for r in shap_values(spark, small_dir).collect()}
    first = min(i for i, _ in full)
    steps = shap_breakdown(spark, small_dir).collect()
    assert {(r.dwelling_id, r.feature): r.phi for r in steps} == pytest.approx({k: r.phi for k, r in full.items() if k[0] == first})
    paths = shap_decision_paths(spark, small_dir, n=3).collect()
    assert sorted({r.dwelling_id for r in paths}) == sorted({i for i, _ in full})[:3]
