"""Asking prices through time: periods built from events, and the price that applied at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_periods(listings: DataFrame, changes: DataFrame) -> DataFrame:
    """Every listing's price as periods without gaps: dwelling_id, price, valid_from and valid_to (null: still open).

    A listing row sets its price at ``listed_at``, an update at ``changed_at``; prices that are missing or not positive
    set nothing.  The earliest delete ends the history.  Of several events at one time the update wins, then the larger
    update_id, then the larger price.  Changes of unknown dwellings are left out.  Neither the order of the rows nor
    repeats nor late arrival matter, since only event times are used.
    """
    price, nothing = F.when(F.col("price") > 0, F.col("price")), F.lit(None)
    listed = listings.select("dwelling_id", F.col("listed_at").alias("at"), F.lit(True).alias("listed"), F.lit(False).alias("deleted"),
                             F.when(price.isNotNull(), F.struct(F.lit(0).alias("update"), nothing.cast("long").alias("update_id"),
                                                                price.alias("price"))).alias("event"))
    changed = changes.select("dwelling_id", F.col("changed_at").alias("at"), F.lit(False).alias("listed"),
                             (F.col("op") == "delete").alias("deleted"),
                             F.when(price.isNotNull() & (F.col("op") == "update"), F.struct(
                                 F.lit(1).alias("update"), F.col("update_id").cast("long").alias("update_id"), price.alias("price"))).alias("event"))
    # One shuffle by dwelling serves the grouping and both windows.
    moments = (listed.unionByName(changed).repartition("dwelling_id").groupBy("dwelling_id", "at")
               .agg(F.max("event").getField("price").alias("price"), F.max("listed").alias("listed"), F.max("deleted").alias("deleted")))
    dwelling = Window.partitionBy("dwelling_id")
    by_time = dwelling.orderBy("at")
    known = (moments.withColumn("end", F.min(F.when(F.col("deleted"), F.col("at"))).over(dwelling))
             .withColumn("known", F.max("listed").over(dwelling))
             .where(F.col("known") & F.col("price").isNotNull() & (F.col("end").isNull() | (F.col("at") < F.col("end")))))
    steps = known.withColumn("before", F.lag("price").over(by_time)).where("before is null or before <> price")
    return steps.select("dwelling_id", "price", F.col("at").alias("valid_from"),
                        F.coalesce(F.lead("at").over(by_time), "end").alias("valid_to"))


def price_at(moments: DataFrame, periods: DataFrame) -> DataFrame:
    """``moments`` (dwelling_id, at and others) with ``asking_price``, the price of the period that holds ``at``, or null.

    Moments are sorted in among the periods' starts and take the last one before them, so no pair of a moment and a
    period is formed.  A moment at which a period starts belongs to it; one at which it ends doesn't.
    """
    others = [c for c in moments.columns if c not in ("dwelling_id", "at")]
    starts = periods.select("dwelling_id", F.col("valid_from").alias("at"), F.struct("price", "valid_to").alias("period"))
    merged = starts.unionByName(moments.select("dwelling_id", "at", F.struct(*others).alias("moment")), allowMissingColumns=True)
    so_far = Window.partitionBy("dwelling_id").orderBy("at", F.col("moment").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("period", F.last("period", ignorenulls=True).over(so_far)).where("moment is not null")
    open_then = F.col("period.valid_to").isNull() | (F.col("at") < F.col("period.valid_to"))
    return found.select("dwelling_id", "at", "moment.*", F.when(open_then, F.col("period.price")).alias("asking_price"))
