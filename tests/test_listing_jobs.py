"""Listing jobs against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hedonic.plans import listings
from hedonic.plans.listings import (CITY_PRICE_SUMMARY_SQL, CLEAN_DWELLINGS_SQL, DEDUPE_DWELLINGS_SQL,
                                    DROP_UNLABELLED_SQL, HOLDOUT_SPLIT_SQL, KFOLD_ASSIGN_SQL,
                                    LATE_ARRIVAL_REPORT_SQL, MONTHLY_PRICE_INDEX_SQL, NULL_PROFILE_SQL,
                                    RESOLVE_TOWNS_SQL, TAKE_ROWS_SQL, VALIDATION_REPORT_SQL)

from .conftest import assert_same_rows, run_sql

CASES = [
    ("clean_dwellings", listings.clean_dwellings, CLEAN_DWELLINGS_SQL, ["dwelling_id"]),
    ("dedupe_dwellings", listings.dedupe_dwellings, DEDUPE_DWELLINGS_SQL, ["dwelling_id"]),
    ("drop_unlabelled", listings.drop_unlabelled, DROP_UNLABELLED_SQL, None),
    ("resolve_towns", listings.resolve_towns, RESOLVE_TOWNS_SQL, ["raw_city"]),
    ("holdout_split", listings.holdout_split, HOLDOUT_SPLIT_SQL, ["dwelling_id"]),
    ("kfold_assign", listings.kfold_assign, KFOLD_ASSIGN_SQL, ["dwelling_id"]),
    ("city_price_summary", listings.city_price_summary, CITY_PRICE_SUMMARY_SQL, ["city"]),
    ("monthly_price_index", listings.monthly_price_index, MONTHLY_PRICE_INDEX_SQL, ["city", "month"]),
    ("late_arrival_report", listings.late_arrival_report, LATE_ARRIVAL_REPORT_SQL, ["town", "month"]),
    ("null_profile", listings.null_profile, NULL_PROFILE_SQL, ["position"]),
    ("validation_report", listings.validation_report, VALIDATION_REPORT_SQL, ["rule"]),
    ("take_rows", listings.take_rows, TAKE_ROWS_SQL, ["dwelling_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, mid_dir, name, job, sql, key):
    actual = job(spark, mid_dir).toPandas()
    expected = run_sql(mid_dir, sql)
    assert_same_rows(actual, expected, key)


def test_clean_is_idempotent_on_city(spark, small_dir):
    clean = listings.clean_dwellings(spark, small_dir)
    cities = clean.select("city").where(F.col("city").isNotNull()).distinct()
    towns = spark.read.parquet(f"{small_dir}/towns.parquet").select(F.col("name").alias("city"))
    assert cities.join(towns, "city", "left_anti").count() == 0


def test_kfold_sizes_thirteen_rows(spark):
    from hedonic.operators.split import kfold_assign
    df = spark.range(13).withColumnRenamed("id", "dwelling_id")
    sizes = [r["count"] for r in kfold_assign(df, 5).groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [3, 3, 3, 2, 2]


def test_global_rank_is_partition_independent(spark):
    from hedonic.operators.split import with_global_rank
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "k").repartition(7)
    ranked, n = with_global_rank(df, F.col("k"), [F.col("k")], "r")
    got = [r["r"] for r in ranked.orderBy("k").collect()]
    assert n == len(got) and got == list(range(n))
