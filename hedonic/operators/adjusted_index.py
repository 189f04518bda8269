"""Price index of a changing mix of items: what a period adds to the price when all features stay the same.

One least-squares fit per group explains the logarithm of the price by the features and one indicator per period.  The
products of indicators and features are the periods' own sums, so a group needs one full matrix and each period only one
line of sums, however many periods there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linear import GramStats, gram_stats, least_norm


def with_periods(total: np.ndarray, periods: np.ndarray) -> GramStats:
    """Add the indicators of all periods but the first to the sums over [1, x, y]; ``periods`` has a line [n, x, y] of each."""
    inner, later = len(total) - 1, periods[1:]
    out = np.zeros((len(total) + len(later),) * 2)
    own = [*range(inner), len(out) - 1]
    out[np.ix_(own, own)] = total
    added = np.arange(inner, len(out) - 1)
    out[np.ix_(added, own)], out[np.ix_(own, added)] = later, later.T
    out[added, added] = later[:, 0]
    return GramStats(out)


def adjusted_index(rows: DataFrame, group: str, period: str, features: str = "features", price: str = "price") -> DataFrame:
    """Index of each ``group`` and ``period``: 100 in the group's first period, and 100 exp(c) in the others.

    ``rows`` has the features as an array of doubles and positive prices; c is the period's coefficient in the group's own
    fit.  Among equally good fits, the one with the smallest sum of squared coefficients counts.  Rows without a group
    form one of their own.  Returns group, period, n (rows) and price_index.

    The driver gets one matrix per group and one line per period, not rows.
    """
    spark = rows.sparkSession
    logs = rows.select(group, period, F.col(features).alias("features"), F.log(F.col(price).cast("double")).alias("label")).checkpoint()
    first = logs.select(F.size("features")).first()
    width = first[0] if first else 0
    sums = logs.groupBy(group, period).agg(
        F.count("*").alias("n"), F.array(*[F.sum(F.get("features", F.lit(i))) for i in range(width)], F.sum("label")).alias("sums"))
    found = {}
    for row in sums.collect():
        found.setdefault(row[group], []).append((row[period], [row["n"], *row["sums"]]))
    out = []
    for (key,), total in gram_stats(logs, group_cols=[group]).items():
        periods = sorted(found[key])
        coef, _ = least_norm(with_periods(total.g, np.array([line for _, line in periods], float)))
        steps = [0.0, *coef[width:]]
        out += [(key, p, int(line[0]), float(100 * np.exp(c))) for (p, line), c in zip(periods, steps)]
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return spark.createDataFrame(out, f"`{group}` {types[group]}, `{period}` {types[period]}, n long, price_index double")
