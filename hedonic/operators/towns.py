"""Resolve free-text town names to the canonical towns list.

A raw value is trimmed, composed to NFC and compared, ignoring case and white
space, with each town's name and aliases.  The Python normalisation runs over
the distinct raw values only; rows pick up the result through an equi-join on
the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import normalise_batches

_NORM_FIELDS = [T.StructField("text", T.StringType()), T.StructField("key", T.StringType())]


def _normalise(df: DataFrame, column: str) -> DataFrame:
    schema = T.StructType(list(df.schema.fields) + _NORM_FIELDS)
    return df.mapInPandas(lambda it: normalise_batches(it, column), schema)


def town_keys(towns: DataFrame) -> DataFrame:
    """One row per matching key: key, town_id, name (names and aliases)."""
    spellings = towns.select(
        "town_id", "name",
        F.explode(F.array_union(F.array(F.col("name")),
                                F.coalesce(F.col("aliases"), F.array().cast("array<string>"))))
        .alias("spelling"))
    keyed = _normalise(spellings, "spelling").where(F.col("key").isNotNull())
    # A key shared by two towns goes to the smaller town_id, deterministically.
    return (keyed.groupBy("key")
            .agg(F.min_by(F.struct("town_id", "name"), F.col("town_id")).alias("t"))
            .select("key", F.col("t.town_id").alias("town_id"), F.col("t.name").alias("name")))


def city_mapping(raw: DataFrame, towns: DataFrame, column: str = "city") -> DataFrame:
    """Map each distinct raw value of ``column``: raw_city, town_id, name, city.

    ``city`` is the canonical name when matched, else the trimmed NFC text
    (NULL when empty).
    """
    distinct = raw.select(F.col(column).alias("raw_city")).where(F.col("raw_city").isNotNull()).distinct()
    normalised = _normalise(distinct, "raw_city")
    keys = town_keys(towns)
    return (normalised.join(keys, "key", "left")
            .select("raw_city", "town_id", "name",
                    F.coalesce(F.col("name"), F.col("text")).alias("city")))


def resolve_city(df: DataFrame, towns: DataFrame, column: str = "city",
                 keep_town: bool = False, source: DataFrame | None = None) -> DataFrame:
    """Replace ``column`` by its resolved value (optionally add town_id and town).

    ``source`` is the table whose distinct raw values build the mapping
    (default ``df``); passing the raw scan avoids recomputing upstream shuffles.
    """
    mapping = city_mapping(source if source is not None else df, towns, column)
    extra = [F.col("m.town_id").alias("town_id"), F.col("m.name").alias("town")] if keep_town else []
    out_cols = [F.col("m.city").alias(c) if c == column else F.col(f"d.{c}") for c in df.columns]
    return (df.alias("d").join(mapping.alias("m"), F.col(f"d.{column}") == F.col("m.raw_city"), "left")
            .select(*out_cols, *extra))


def resolve_towns(dwellings: DataFrame, towns: DataFrame) -> DataFrame:
    """Every distinct raw city with its row count and matched town."""
    counts = (dwellings.where(F.col("city").isNotNull())
              .groupBy(F.col("city").alias("raw_city")).agg(F.count(F.lit(1)).alias("n_rows")))
    mapping = city_mapping(dwellings, towns)
    return (counts.join(mapping, "raw_city", "left")
            .select("raw_city", "n_rows", F.col("town_id").cast("bigint").alias("town_id"), "name"))
