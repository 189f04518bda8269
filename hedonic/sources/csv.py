"""CSV files with a header: missing values as empty fields, no index column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_CSV_COLUMNS = ("surface", "bedrooms", "bathrooms", "year_built", "city", "kind",
                       "garage", "garden", "distance_km", "price")

LISTING_CSV_SCHEMA = ("surface double, bedrooms bigint, bathrooms bigint, year_built bigint, "
                      "city string, kind string, garage string, garden string, "
                      "distance_km double, price bigint")

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',               # a quote inside a field is doubled
    "nullValue": "",             # NULL is an empty field
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_sink(df: DataFrame, path: str) -> None:
    """Write headed CSV part files into ``path`` (one header line per file)."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("emptyValue", '""').csv(path)


def csv_scan(spark: SparkSession, path: str, schema: str | None = LISTING_CSV_SCHEMA) -> DataFrame:
    """Read headed CSV with a declared schema (inferred only when ``schema`` is None)."""
    reader = spark.read.options(**_CSV_OPTIONS).option("mode", "PERMISSIVE")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)
