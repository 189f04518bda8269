"""Linear models on a growing window: one fit per period, each on all rows of earlier periods.

Rows are summed once, by period, over columns from which any window's design matrix follows linearly: numbers with 0 for
missing, flags for what is missing, and an indicator for every level.  A window's sums are then those of its periods
added up, and imputing and scaling by the window's own statistics are a change of basis.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .features import missing_to_null
from .linear import GramStats, gram_stats, least_norm


@dataclass
class Columns:
    """Layout of the summed columns; position 0 of the sums is the count."""

    numeric: list[str]
    levels: dict[str, list[str]]

    def array(self, df: DataFrame):
        """The columns as an array of doubles."""
        values = [missing_to_null(df, c).cast("double") for c in self.numeric]
        cells = [F.coalesce(v, F.lit(0.0)) for v in values] + [v.isNull().cast("double") for v in values]
        for c, levels in self.levels.items():
            cells += [F.coalesce((F.col(c) == level).cast("double"), F.lit(0.0)) for level in levels] + [F.col(c).isNull().cast("double")]
        return F.array(*cells)

    def basis(self, sums: np.ndarray, medians: dict[str, float | None]) -> np.ndarray:
        """The prepared features of the rows in ``sums`` as combinations of [1, columns], one line per feature."""
        n, width, lines = sums[0, 0], len(sums) - 1, []
        for i, c in enumerate(self.numeric):
            if medians.get(c) is None:
                continue  # no value so far: the column is left out
            line = np.zeros(width)
            line[1 + i], line[1 + len(self.numeric) + i] = 1.0, medians[c]
            mean, square = line @ sums[:-1, 0] / n, line @ sums[:-1, :-1] @ line / n
            variance = square - mean ** 2
            line[0] = -mean
            lines.append(line / np.sqrt(variance) if variance > 1e-11 * square else line)
        at = 1 + 2 * len(self.numeric)
        for levels in self.levels.values():
            seen = [(sums[at + i, 0], level, at + i) for i, level in enumerate(levels) if sums[at + i, 0] > 0.5]
            common = min(seen, key=lambda s: (-s[0], s[1]), default=(0, None, 0))[1]
            for _, level, place in seen[1:]:  # levels are sorted, and the first one is the base
                line = np.zeros(width)
                line[place], line[at + len(levels)] = 1.0, float(level == common)
                lines.append(line)
            at += len(levels) + 1
        return np.array(lines).reshape(-1, width)


def _growing_medians(rows: DataFrame, period: str, periods: list, numeric: list[str]) -> dict:
    """Exact median of each column over all rows before each period: {(period, column): median}."""
    cells = F.array(*[F.struct(F.lit(c).alias("name"), missing_to_null(rows, c).cast("double").alias("value")) for c in numeric])
    counts = (rows.select(period, F.inline(cells)).where("value is not null").groupBy(period, "name", "value").agg(F.count("*").alias("n")))
    later = F.filter(F.array(*[F.lit(p) for p in periods]), lambda p: p > F.col(period))
    windows = counts.select("name", "value", "n", F.explode(later).alias("until")).groupBy("until", "name", "value").agg(F.sum("n").alias("n"))
    window = Window.partitionBy("until", "name")
    ranked = windows.select("until", "name", "value", F.sum("n").over(window.orderBy("value")).alias("upto"), F.sum("n").over(window).alias("all"))

    def at(rank):
        return F.min(F.when(F.col("upto") >= rank, F.col("value")))

    found = ranked.groupBy("until", "name").agg(((at(F.floor((F.col("all") + 1) / 2)) + at(F.ceil((F.col("all") + 1) / 2))) / 2).alias("median"))
    return {(r["until"], r["name"]): r["median"] for r in found.collect()}  # periods x columns


def score_by_earlier(rows: DataFrame, period: str, skip: int, numeric: list[str], categorical: list[str], label: str) -> DataFrame:
    """Predict each row by least squares on the rows of all earlier periods; the first ``skip`` periods are left out.

    Numbers are imputed by the median and standardised, categories imputed by the commonest level and turned into
    indicators, all from the earlier rows.  Among equally good fits the one with the smallest coefficients counts.
    Returns the period, n_train, label and prediction.
    """
    spark = rows.sparkSession
    found = rows.agg(F.count("*"), *[F.sort_array(F.collect_set(c)).alias(c) for c in categorical]).first()
    columns = Columns(numeric, {c: found[c] for c in categorical})
    design = rows.select(period, F.col(label).cast("double").alias("label"), columns.array(rows).alias("features")).checkpoint()
    sums = {key[0]: stats.g for key, stats in gram_stats(design, group_cols=[period]).items()}
    periods = sorted(sums)
    medians = _growing_medians(rows, period, periods[skip:], numeric) if len(periods) > skip else {}
    models, so_far = [], 0
    for i, p in enumerate(periods):
        if i >= skip and i:
            basis = columns.basis(so_far, {c: medians.get((p, c)) for c in numeric})
            change = np.zeros((len(basis) + 2, len(so_far)))
            change[0, 0], change[1:-1, :-1], change[-1, -1] = 1.0, basis, 1.0
            coef, intercept = least_norm(GramStats(change @ so_far @ change.T))
            weights = coef @ basis
            weights[0] += intercept
            models.append((p, int(round(so_far[0, 0])), weights.tolist()))
        so_far = so_far + sums[p]
    table = spark.createDataFrame(models, f"{period} {rows.schema[period].dataType.simpleString()}, n_train long, weights array<double>")
    weights = F.slice("weights", F.lit(2), F.size("features"))
    dot = F.aggregate(F.zip_with("features", weights, lambda x, w: x * w), F.lit(0.0), lambda a, v: a + v)
    return design.join(F.broadcast(table), period).select(period, "n_train", "label", (dot + F.get("weights", F.lit(0))).alias("prediction"))
