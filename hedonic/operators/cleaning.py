"""From raw listings to the training table.

``latest_versions`` keeps one row per listing; ``clean_features`` applies the
text and range rules to the nine features; ``clean_dwellings`` combines both
and drops unlabelled rows.  The same feature rules serve valuation requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_token
from .towns import resolve_city

CLEAN_COLUMNS = ("dwelling_id", "listed_at", "surface", "bedrooms", "bathrooms", "year_built",
                 "city", "kind", "garage", "garden", "distance_km", "price")

# Valid ranges: values outside become NULL.
SURFACE_MAX = 2000.0
YEAR_MIN, YEAR_MAX = 1800, 2030


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def latest_versions(df: DataFrame, key: str = "dwelling_id") -> DataFrame:
    """One row per ``key``: latest listed_at, then ingested_at, then larger price.

    Exact repeats collapse.  The remaining columns only break exact ties, so
    the choice is deterministic.  ``row_number() == 1`` lets Spark insert a
    partial group limit before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, "listed_at", "ingested_at", "price")]
    order = [F.col("listed_at").desc(), F.col("ingested_at").desc(),
             F.col("price").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(key).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
            .where(F.col("__rn") == 1).drop("__rn"))


def clean_features(df: DataFrame, towns: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Apply the text and range rules to whichever feature columns ``df`` has.

    ``source`` (default ``df``) provides the distinct raw city values.
    """
    cols = set(df.columns)
    out = df
    exprs = {}
    if "surface" in cols:
        s = nan_to_null(F.col("surface"))
        exprs["surface"] = F.when((s > 0) & (s <= SURFACE_MAX), s)
    if "distance_km" in cols:
        d = nan_to_null(F.col("distance_km"))
        exprs["distance_km"] = F.when(d >= 0, d)
    if "year_built" in cols:
        y = F.col("year_built")
        exprs["year_built"] = F.when((y >= YEAR_MIN) & (y <= YEAR_MAX), y)
    for c in ("bedrooms", "bathrooms"):
        if c in cols:
            exprs[c] = F.when(F.col(c) >= 0, F.col(c))
    for c in ("kind", "garage", "garden"):
        if c in cols:
            exprs[c] = clean_token(c)
    if exprs:
        out = out.withColumns(exprs)
    if "city" in cols:
        out = resolve_city(out, towns, "city", source=source)
    return out


def clean_dwellings(raw: DataFrame, towns: DataFrame) -> DataFrame:
    """One valid, normalised, labelled row per listing (the training table)."""
    latest = latest_versions(raw.select(*CLEAN_COLUMNS, "ingested_at"))
    labelled = latest.where(F.col("price").isNotNull() & (F.col("price") > 0))
    slim = labelled.select(*CLEAN_COLUMNS)
    return clean_features(slim, towns, source=raw).select(*CLEAN_COLUMNS)


def quarantine_dwellings(raw: DataFrame) -> DataFrame:
    """Rows that ``clean_dwellings`` leaves out, with the reason."""
    others = [c for c in raw.columns if c not in ("dwelling_id", "listed_at", "ingested_at", "price")]
    order = [F.col("listed_at").desc(), F.col("ingested_at").desc(),
             F.col("price").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy("dwelling_id").orderBy(*order)
    ranked = raw.withColumn("__rn", F.row_number().over(w))
    reason = (F.when(F.col("__rn") > 1, F.lit("superseded_or_repeat"))
              .when(F.col("price").isNull(), F.lit("price_missing"))
              .when(F.col("price") <= 0, F.lit("price_nonpositive")))
    return ranked.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("__rn")


def write_clean_dwellings(raw: DataFrame, towns: DataFrame, out_dir: str) -> dict:
    """Write the clean table and the quarantine table under ``out_dir``."""
    clean = clean_dwellings(raw, towns)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean_dwellings")
    quarantine_dwellings(raw).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return {"clean": f"{out_dir}/clean_dwellings", "quarantine": f"{out_dir}/quarantine"}


def drop_unlabelled(df: DataFrame, target: str = "price") -> DataFrame:
    """Rows with a target, unchanged; the target is never imputed."""
    return df.where(F.col(target).isNotNull())
