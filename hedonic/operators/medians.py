"""Exact medians of groups of any size.

A built-in exact median keeps every distinct value of a group in one task.
Here a sketch first finds a narrow range that must hold the middle values;
only values inside the range are then ranked, and all below it are just counted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The sketch errs by n / SKETCH_ACCURACY ranks, a tenth of the distance between the middle and each end of the range.
SKETCH_ACCURACY = 10_000
RANGE = [0.499, 0.501]


def same_group(left: str, right: str, by: list[str]) -> Column:
    """Equality of the grouping columns, where nulls are one group."""
    return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in by])


def exact_medians(rows: DataFrame, by: list[str], medians: dict[str, str]) -> DataFrame:
    """One row per group with the median of each column in ``medians`` (new name -> column), ignoring nulls.

    The mean of the two middle values for an even count.  A group without any value is left out.  ``rows`` is read twice.
    """
    key = [*by, "column"]
    values = (rows.select(*by, F.posexplode(F.array(*[F.col(c).cast("double") for c in medians.values()]))
                          .alias("column", "value")).where(F.col("value").isNotNull()))
    ranges = values.groupBy(*key).agg(F.count(F.lit(1)).alias("n"),
                                      F.percentile_approx("value", RANGE, SKETCH_ACCURACY).alias("range"))
    low, high = F.col("r.range")[0], F.col("r.range")[1]
    counted = (values.alias("v").join(ranges.alias("r"), same_group("v", "r", key)).where(F.col("v.value") <= high)
               .groupBy(*[F.col(f"v.{c}") for c in key], "r.n", F.when(F.col("v.value") >= low, F.col("v.value"))
                        .alias("value"))
               .agg(F.count(F.lit(1)).alias("c")))
    upto = F.sum("c").over(Window.partitionBy(*key).orderBy(F.col("value").asc_nulls_first()))

    def at(rank: Column) -> Column:
        return (F.col("upto") >= rank) & (F.col("upto") - F.col("c") < rank)

    def median(column: int) -> Column:
        middle = [F.max(F.when((F.col("column") == column) & at(rank), F.col("value")))
                  for rank in (F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)]
        return (middle[0] + middle[1]) / 2

    return (counted.withColumn("upto", upto).groupBy(*by)
            .agg(*[median(i).alias(name) for i, name in enumerate(medians)]))
