"""Distances between the distributions of two tables, column by column, from merged value counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values in which running counts are formed side by side.
RANGES = 64


def _value_counts(old: DataFrame, new: DataFrame, columns: list[str], dtype: str) -> DataFrame:
    """column_name, value, and how many rows of each table hold it; nulls are left out."""
    def melted(rows: DataFrame, side: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(dtype).alias("value")) for c in columns])
        return rows.select(F.inline(cells), F.lit(side).alias("side")).where("value is not null")

    return (melted(old, "old").unionAll(melted(new, "new")).groupBy("column_name", "value")
            .agg(F.count_if(F.col("side") == "old").alias("old"), F.count_if(F.col("side") == "new").alias("new")))


def _largest_gap(counts: DataFrame) -> DataFrame:
    """The largest difference between the two shares of values up to any point, by column.

    A column's values are cut into ranges; running counts start afresh in each and the ranges' totals are added.
    """
    cuts = counts.groupBy("column_name").agg(F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 1_000).alias("cuts"))
    ranged = (counts.join(F.broadcast(cuts), "column_name")  # a row for each column
              .withColumn("range", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts"))
    inside = Window.partitionBy("column_name", "range").orderBy("value")
    column = Window.partitionBy("column_name")
    totals = ranged.groupBy("column_name", "range").agg(F.sum("old").alias("old_here"), F.sum("new").alias("new_here"))
    before = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("column_name", "range", *(e for side in ("old", "new") for e in (
        F.coalesce(F.sum(f"{side}_here").over(before), F.lit(0)).alias(f"{side}_before"), F.sum(f"{side}_here").over(column).alias(f"{side}_all"))))
    running = ranged.select("column_name", "range", *(F.sum(side).over(inside).alias(side) for side in ("old", "new")))

    def share(side: str) -> Column:
        return F.try_divide(F.col(side) + F.col(f"{side}_before"), F.col(f"{side}_all"))

    return (running.join(F.broadcast(offsets), ["column_name", "range"]).groupBy("column_name")
            .agg(F.max(F.abs(share("old") - share("new"))).alias("distance")))


def _moved_share(counts: DataFrame) -> DataFrame:
    """Half the sum of the levels' differences in share, and how many new rows hold a level that the old ones lack."""
    totals = counts.groupBy("column_name").agg(F.sum("old").alias("old_all"), F.sum("new").alias("new_all"))
    gap = F.abs(F.try_divide("old", "old_all") - F.try_divide("new", "new_all"))
    return (counts.join(F.broadcast(totals), "column_name").groupBy("column_name")
            .agg((F.sum(gap) / 2).alias("distance"), F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("n_unseen")))


def column_drift(old: DataFrame, new: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """How far ``new`` departs from ``old`` in each column: missing_old, missing_new, distance and n_unseen.

    The distance lies between 0 and 1: for numbers the largest difference between the cumulative shares (Kolmogorov and
    Smirnov), for categories the share of rows that would have to change level.  It is null if a side has no value.
    """
    distances = (_largest_gap(_value_counts(old, new, numeric, "double")).withColumn("n_unseen", F.lit(None).cast("long"))
                 .unionByName(_moved_share(_value_counts(old, new, categorical, "string"))))

    def missing(rows: DataFrame, name: str) -> DataFrame:
        shares = rows.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in [*numeric, *categorical]])
        return shares.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(name)) for c in shares.columns])))

    unseen = F.when(~F.col("column_name").isin(numeric), F.coalesce("n_unseen", F.lit(0)))
    return (reduce(lambda a, b: a.join(b, "column_name", "left"), [missing(old, "missing_old"), missing(new, "missing_new"), distances])
            .withColumn("n_unseen", unseen))
