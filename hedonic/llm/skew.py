"""Joins that stay balanced when one group holds a large share of all rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds more than one in so many rows, so there are fewer large groups than this.
LARGE_SHARE = 1_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of ``rows`` with ``groups``, which has one row per ``key`` and the group's number of rows in ``size``.

    The few large groups are broadcast, so their rows stay where they are; only the others are shuffled.  Rows without a
    key match nothing and aren't shuffled either.  Both tables are read more than once and should be stored ones.
    """
    large = groups.where(F.col(size) * LARGE_SHARE > rows.count())
    keyed = rows.where(F.col(key).isNotNull())
    small = groups.join(F.broadcast(large.select(key)), key, "left_anti")
    parts = [keyed.join(F.broadcast(large), key),
             keyed.join(F.broadcast(large.select(key)), key, "left_anti").join(small, key, "left"),
             rows.where(F.col(key).isNull())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
