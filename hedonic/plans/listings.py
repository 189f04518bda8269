"""Jobs over the listing table itself: cleaning, quality reports, town
summaries and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import hours_between, utc_month
from ..operators import cleaning
from ..operators.medians import exact_medians, same_group
from ..operators.split import holdout_split as _holdout
from ..operators.split import kfold_assign as _kfold
from ..operators.towns import city_mapping, resolve_city
from ..operators.towns import resolve_towns as _resolve_towns
from ..session import checkpoint_root, scratch_path
from ..sources import tables
from ..sources.csv import LISTING_CSV_COLUMNS, csv_scan, csv_sink
from .common import clean_table

LATE_AFTER_HOURS = 7 * 24.0


def clean_dwellings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean table and its quarantine; return the clean table."""
    out_dir = out_dir or scratch_path(spark, "clean_dwellings")
    paths = cleaning.write_clean_dwellings(tables.dwellings(spark, data_dir),
                                           tables.towns(spark, data_dir), out_dir)
    return spark.read.parquet(paths["clean"])


def dedupe_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each listing, values untouched."""
    return cleaning.latest_versions(tables.dwellings(spark, data_dir))


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_unlabelled(tables.dwellings(spark, data_dir))


def resolve_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resolve_towns(tables.dwellings(spark, data_dir), tables.towns(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout(clean_table(spark, data_dir)).select("dwelling_id", "is_test")


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    train = _holdout(clean_table(spark, data_dir)).where(~F.col("is_test")).select("dwelling_id")
    return _kfold(train, k).select("dwelling_id", "fold")


def take_rows(spark: SparkSession, data_dir: str, ids: list[int] | None = None, n: int = 5) -> DataFrame:
    """Chosen listings by id, or the ``n`` smallest ids (a top-n report)."""
    clean = clean_table(spark, data_dir)
    if ids is not None:
        wanted = spark.createDataFrame([(int(i),) for i in set(ids)], "dwelling_id bigint")
        return clean.join(F.broadcast(wanted), "dwelling_id", "left_semi")
    return clean.orderBy("dwelling_id").limit(n)


def feature_roles(spark: SparkSession, data_dir: str, target: str = "price") -> DataFrame:
    """Role of each clean column by type: target, numeric, categorical or other."""
    schema = clean_table(spark, data_dir).schema
    rows = []
    for i, f in enumerate(schema.fields):
        if f.name == target:
            role = "target"
        elif f.name.endswith("_id") or isinstance(f.dataType, (T.TimestampType, T.DateType,
                                                               T.TimestampNTZType)):
            role = "other"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        elif isinstance(f.dataType, T.StringType):
            role = "categorical"
        else:
            role = "other"
        rows.append((i, f.name, role))
    return spark.createDataFrame(rows, "position int, column_name string, role string")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per raw column (NULL, plus NaN in float columns), one aggregate."""
    raw = tables.dwellings(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in raw.schema.fields:
        c = F.col(f.name)
        miss = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(f.name))
    wide = raw.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.col(f.name).alias("n_missing")) for i, f in enumerate(raw.schema.fields)]))
    return (wide.select(F.col("__n").alias("n_rows"), stack.alias("s"))
            .select(F.col("s.position").cast("int").alias("position"), "s.column_name",
                    F.col("s.n_missing").cast("bigint").alias("n_missing"),
                    F.col("n_rows").cast("bigint").alias("n_rows")))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per data-quality rule over the raw rows."""
    raw = tables.dwellings(spark, data_dir)
    towns = tables.towns(spark, data_dir)
    s = F.col("surface")
    s_ok = ~F.isnan(s)
    row = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("price").isNull()).alias("price_missing"),
        F.count_if(F.col("price") <= 0).alias("price_nonpositive"),
        F.count_if(s.isNull() | F.isnan(s)).alias("surface_missing"),
        F.count_if(s_ok & ((s <= 0) | (s > cleaning.SURFACE_MAX))).alias("surface_out_of_range"),
        F.count_if((F.col("year_built") < cleaning.YEAR_MIN) | (F.col("year_built") > cleaning.YEAR_MAX))
        .alias("year_out_of_range"),
        F.count_distinct(F.col("dwelling_id")).alias("ids"),
    ).first()
    n_distinct = raw.distinct().count()
    mapping = city_mapping(raw, towns)
    per_city = raw.groupBy(F.col("city").alias("raw_city")).agg(F.count(F.lit(1)).alias("c"))
    unmatched = (per_city.join(mapping, "raw_city")
                 .where(F.col("town_id").isNull() & F.col("city").isNotNull())
                 .agg(F.coalesce(F.sum("c"), F.lit(0))).first()[0])
    n = row["n"]
    counts = [
        ("price_missing", row["price_missing"]),
        ("price_nonpositive", row["price_nonpositive"]),
        ("surface_missing", row["surface_missing"]),
        ("surface_out_of_range", row["surface_out_of_range"]),
        ("year_out_of_range", row["year_out_of_range"]),
        ("city_unmatched", int(unmatched)),
        ("exact_repeat", n - n_distinct),
        ("superseded", n_distinct - row["ids"]),
    ]
    return spark.createDataFrame([(r, int(v), (v / n) if n else 0.0) for r, v in counts],
                                 "rule string, violations bigint, share double")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical town and listing month: rows, late rows, largest delay."""
    raw = tables.dwellings(spark, data_dir).select("city", "listed_at", "ingested_at")
    with_town = resolve_city(raw, tables.towns(spark, data_dir), "city", keep_town=True)
    delay = hours_between("ingested_at", "listed_at")
    return (with_town.groupBy(F.col("town"), utc_month("listed_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(delay > LATE_AFTER_HOURS).alias("n_late"),
                 F.max(delay).alias("max_delay_hours")))


def city_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    prices = (clean_table(spark, data_dir)
              .select("city", "price", (F.col("price") / F.col("surface")).alias("per_m2")).checkpoint())
    summary = prices.groupBy("city").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"),
                                         F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    medians = exact_medians(prices, ["city"], {"median_price": "price", "median_price_per_m2": "per_m2"})
    return (summary.alias("s").join(medians.alias("m"), same_group("s", "m", ["city"]))
            .select("s.city", "n", "mean_price", "median_price", "min_price", "max_price", "median_price_per_m2"))


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    prices = (clean_table(spark, data_dir).where(F.col("surface").isNotNull())
              .select("city", utc_month("listed_at").alias("month"), (F.col("price") / F.col("surface")).alias("per_m2"))
              .checkpoint())
    by = ["city", "month"]
    medians = exact_medians(prices, by, {"median_price_per_m2": "per_m2"})
    return (prices.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).alias("s")
            .join(medians.alias("m"), same_group("s", "m", by))
            .select("s.city", "s.month", "n", "median_price_per_m2"))


def approx_price_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """p10, p50, p90 per town with rank error at most n / accuracy (mergeable sketch)."""
    clean = clean_table(spark, data_dir)
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (clean.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("city", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def approx_distinct_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings per town from a HyperLogLog sketch, next to the exact row count."""
    raw = tables.dwellings(spark, data_dir).select("dwelling_id", "city")
    with_town = resolve_city(raw, tables.towns(spark, data_dir), "city", keep_town=True)
    return (with_town.groupBy("town")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("dwelling_id", 14)).alias("est"))
            .select("town", "n_rows",
                    F.least(F.col("est"), F.col("n_rows")).cast("bigint").alias("approx_listings")))


def export_listings_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean listings as headed CSV files; return the folder read back."""
    out_dir = out_dir or scratch_path(spark, "export_listings_csv")
    clean = clean_table(spark, data_dir)
    csv_sink(clean.select(*LISTING_CSV_COLUMNS), out_dir)
    return csv_scan(spark, out_dir)


def table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance checks of the training table, one row per check."""
    from ..operators.features import fit_preparation
    clean = clean_table(spark, data_dir)
    expected = list(cleaning.CLEAN_COLUMNS)
    stats = clean.agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("price").isNull()).alias("null_price"),
                      F.count_if(F.col("price") <= 0).alias("bad_price")).first()
    split = _holdout(clean)
    prep = fit_preparation(split.where(~F.col("is_test")), scale=True)
    long = prep.long_format(split)
    bad_features = long.where(F.col("value").isNull() | F.isnan("value")).count()
    again = clean_table(spark, data_dir)
    diff = clean.exceptAll(again).count() + again.exceptAll(clean).count()
    rows = [
        ("rows_present", stats["n"] > 0, 0 if stats["n"] > 0 else 1),
        ("column_order", clean.columns == expected, 0 if clean.columns == expected else 1),
        ("price_not_null", stats["null_price"] == 0, stats["null_price"]),
        ("price_positive", stats["bad_price"] == 0, stats["bad_price"]),
        ("features_complete", bad_features == 0, bad_features),
        ("reads_equal", diff == 0, diff),
    ]
    return spark.createDataFrame([(a, bool(b), int(c)) for a, b, c in rows],
                                 "check_name string, passed boolean, failing_rows bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their
# names).  Each states the same result as the job above it, independently
# of the Spark code, and the test suite compares the two.
# ---------------------------------------------------------------------------

TOWN_KEYS_SQL = """
SELECT lower(regexp_replace(nfc_normalize(trim(spelling)), '\\s', '', 'g')) AS key,
       min(town_id) AS town_id, arg_min(name, town_id) AS name
FROM (SELECT town_id, name, unnest(list_prepend(name, aliases)) AS spelling FROM towns)
GROUP BY 1
"""

CITY_MAPPING_SQL = f"""
SELECT raw_city, k.town_id, k.name, coalesce(k.name, nullif(text, '')) AS city
FROM (SELECT raw_city,
             nfc_normalize(regexp_replace(raw_city, '^\\s+|\\s+$', '', 'g')) AS text
      FROM (SELECT DISTINCT city AS raw_city FROM dwellings WHERE city IS NOT NULL)) r
LEFT JOIN ({TOWN_KEYS_SQL}) k
  ON k.key = lower(regexp_replace(r.text, '\\s', '', 'g'))
"""

LATEST_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dwelling_id
      ORDER BY listed_at DESC, ingested_at DESC, price DESC NULLS LAST) AS rn
  FROM dwellings) WHERE rn = 1
"""

CLEAN_DWELLINGS_SQL = f"""
SELECT d.dwelling_id, d.listed_at,
  CASE WHEN NOT isnan(d.surface) AND d.surface > 0 AND d.surface <= 2000 THEN d.surface END AS surface,
  CASE WHEN d.bedrooms >= 0 THEN d.bedrooms END AS bedrooms,
  CASE WHEN d.bathrooms >= 0 THEN d.bathrooms END AS bathrooms,
  CASE WHEN d.year_built BETWEEN 1800 AND 2030 THEN d.year_built END AS year_built,
  m.city,
  nullif(lower(regexp_replace(d.kind, '^\\s+|\\s+$', '', 'g')), '') AS kind,
  nullif(lower(regexp_replace(d.garage, '^\\s+|\\s+$', '', 'g')), '') AS garage,
  nullif(lower(regexp_replace(d.garden, '^\\s+|\\s+$', '', 'g')), '') AS garden,
  CASE WHEN NOT isnan(d.distance_km) AND d.distance_km >= 0 THEN d.distance_km END AS distance_km,
  d.price
FROM ({LATEST_VERSIONS_SQL}) d
LEFT JOIN ({CITY_MAPPING_SQL}) m ON d.city = m.raw_city
WHERE d.price IS NOT NULL AND d.price > 0
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT dwelling_id,
       (('0x' || substr(md5(CAST(dwelling_id AS VARCHAR)), 1, 8))::UBIGINT % 5) = 0 AS is_test
FROM ({CLEAN_DWELLINGS_SQL})
"""

DEDUPE_DWELLINGS_SQL = LATEST_VERSIONS_SQL

DROP_UNLABELLED_SQL = "SELECT * FROM dwellings WHERE price IS NOT NULL"

RESOLVE_TOWNS_SQL = f"""
SELECT c.raw_city, c.n_rows, m.town_id, m.name
FROM (SELECT city AS raw_city, count(*) AS n_rows FROM dwellings WHERE city IS NOT NULL GROUP BY 1) c
JOIN ({CITY_MAPPING_SQL}) m USING (raw_city)
"""

KFOLD_ASSIGN_SQL = f"""
WITH t AS (
  SELECT c.dwelling_id FROM ({CLEAN_DWELLINGS_SQL}) c JOIN ({HOLDOUT_SPLIT_SQL}) s USING (dwelling_id)
  WHERE NOT s.is_test),
r AS (SELECT dwelling_id, row_number() OVER (ORDER BY dwelling_id) - 1 AS r0, count(*) OVER () AS n FROM t)
SELECT dwelling_id,
  CAST(CASE WHEN r0 < (n % 5) * (n // 5 + 1) THEN r0 // (n // 5 + 1)
            ELSE (n % 5) + (r0 - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold
FROM r
"""

CITY_PRICE_SUMMARY_SQL = f"""
SELECT city, count(*) AS n, avg(price) AS mean_price, median(price::DOUBLE) AS median_price,
       min(price) AS min_price, max(price) AS max_price,
       median(CASE WHEN surface IS NOT NULL THEN price / surface END) AS median_price_per_m2
FROM ({CLEAN_DWELLINGS_SQL}) GROUP BY city
"""

MONTHLY_PRICE_INDEX_SQL = f"""
SELECT city, CAST(date_trunc('month', timezone('UTC', listed_at)) AS DATE) AS month, count(*) AS n,
       median(price / surface) AS median_price_per_m2
FROM ({CLEAN_DWELLINGS_SQL}) WHERE surface IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT m.name AS town, CAST(date_trunc('month', timezone('UTC', d.listed_at)) AS DATE) AS month,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(d.ingested_at) - epoch_us(d.listed_at) > 7 * 24 * 3600 * 1000000::BIGINT) AS n_late,
       max((epoch_us(d.ingested_at) - epoch_us(d.listed_at)) / 3600000000.0) AS max_delay_hours
FROM dwellings d LEFT JOIN ({CITY_MAPPING_SQL}) m ON d.city = m.raw_city
GROUP BY 1, 2
"""

NULL_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS n_rows FROM dwellings)
SELECT * FROM (
  SELECT 0 AS position, 'dwelling_id' AS column_name, count(*) FILTER (WHERE dwelling_id IS NULL) AS n_missing FROM dwellings
  UNION ALL SELECT 1, 'listed_at', count(*) FILTER (WHERE listed_at IS NULL) FROM dwellings
  UNION ALL SELECT 2, 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM dwellings
  UNION ALL SELECT 3, 'surface', count(*) FILTER (WHERE surface IS NULL OR isnan(surface)) FROM dwellings
  UNION ALL SELECT 4, 'bedrooms', count(*) FILTER (WHERE bedrooms IS NULL) FROM dwellings
  UNION ALL SELECT 5, 'bathrooms', count(*) FILTER (WHERE bathrooms IS NULL) FROM dwellings
  UNION ALL SELECT 6, 'year_built', count(*) FILTER (WHERE year_built IS NULL) FROM dwellings
  UNION ALL SELECT 7, 'city', count(*) FILTER (WHERE city IS NULL) FROM dwellings
  UNION ALL SELECT 8, 'kind', count(*) FILTER (WHERE kind IS NULL) FROM dwellings
  UNION ALL SELECT 9, 'garage', count(*) FILTER (WHERE garage IS NULL) FROM dwellings
  UNION ALL SELECT 10, 'garden', count(*) FILTER (WHERE garden IS NULL) FROM dwellings
  UNION ALL SELECT 11, 'distance_km', count(*) FILTER (WHERE distance_km IS NULL OR isnan(distance_km)) FROM dwellings
  UNION ALL SELECT 12, 'price', count(*) FILTER (WHERE price IS NULL) FROM dwellings
  UNION ALL SELECT 13, 'description', count(*) FILTER (WHERE description IS NULL) FROM dwellings
) CROSS JOIN n
"""

VALIDATION_REPORT_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM dwellings),
d AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT * FROM dwellings)),
ids AS (SELECT count(DISTINCT dwelling_id) AS n_ids FROM dwellings),
r AS (
  SELECT 'price_missing' AS rule, count(*) FILTER (WHERE price IS NULL) AS violations FROM dwellings
  UNION ALL SELECT 'price_nonpositive', count(*) FILTER (WHERE price <= 0) FROM dwellings
  UNION ALL SELECT 'surface_missing', count(*) FILTER (WHERE surface IS NULL OR isnan(surface)) FROM dwellings
  UNION ALL SELECT 'surface_out_of_range', count(*) FILTER (WHERE NOT isnan(surface) AND (surface <= 0 OR surface > 2000)) FROM dwellings
  UNION ALL SELECT 'year_out_of_range', count(*) FILTER (WHERE year_built < 1800 OR year_built > 2030) FROM dwellings
  UNION ALL SELECT 'city_unmatched', count(*) FROM dwellings x JOIN ({CITY_MAPPING_SQL}) m ON x.city = m.raw_city
            WHERE m.town_id IS NULL AND m.city IS NOT NULL
  UNION ALL SELECT 'exact_repeat', (SELECT n FROM n) - (SELECT n_distinct FROM d)
  UNION ALL SELECT 'superseded', (SELECT n_distinct FROM d) - (SELECT n_ids FROM ids))
SELECT rule, violations, violations / (SELECT n FROM n) AS share FROM r
"""

TAKE_ROWS_SQL = f"SELECT * FROM ({CLEAN_DWELLINGS_SQL}) ORDER BY dwelling_id LIMIT 5"
