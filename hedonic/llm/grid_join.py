"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors of cosine ``c`` lie ``sqrt(2 - 2c)`` apart.  The vectors are turned onto their principal axes and sorted by
the grid cells, of that width, of their leading coordinates.  Intervals of this order are joined recursively: pairs of
intervals that are provably too far apart are skipped, those that are provably close enough are linked as a whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components, merge_roots, roots_of, saved
from .vectors import matrix, unpacked

GRID_DIMENSIONS = 6
#: Vectors in an interval that is joined as one unit of work, and in one that is compared directly.
BLOCK, LEAF = 4096, 256
#: Keeps rounding from skipping or accepting pairs on the threshold unseen.
SLACK = 1e-9


def _unit(vectors: pd.Series, dim: int) -> tuple[np.ndarray, np.ndarray]:
    values, whole = matrix(vectors, dim)
    values /= np.maximum(np.abs(values).max(axis=1, keepdims=True), 1e-300)  # keeps squares in range
    norms = np.linalg.norm(values, axis=1)
    whole &= norms > 0
    return values / np.where(whole, norms, 1)[:, None], whole


def principal_axes(vectors: DataFrame, dim: int) -> np.ndarray:
    """Axes of the unit vectors by decreasing spread; tasks send one matrix of sums, of which the total is collected."""
    def sums(batches):
        total = np.zeros((dim, dim))
        for batch in batches:
            unit, whole = _unit(batch["vector"], dim)
            total += unit[whole].T @ unit[whole]
        i, j = np.indices((dim, dim))
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    rows = vectors.select("vector").mapInPandas(sums, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect()
    moments = np.zeros((dim, dim))
    for i, j, total in rows:
        moments[i, j] = total
    return np.linalg.eigh(moments)[1][:, ::-1]


class Interval:
    """A run of the grid order with its bounding box, and the ball around its mean."""

    def __init__(self, rows: np.ndarray, first: int):
        self.rows, self.first = rows, first
        self.low, self.high, self.centre = rows.min(axis=0), rows.max(axis=0), rows.mean(axis=0)
        self.radius = np.sqrt(((rows - self.centre) ** 2).sum(axis=1).max())
        self.halves: list[Interval] = []

    def split(self) -> list[Interval]:
        if not self.halves:
            half = len(self.rows) // 2
            self.halves = [Interval(self.rows[:half], self.first), Interval(self.rows[half:], self.first + half)]
        return self.halves

    def range_to(self, other: Interval) -> tuple[float, float]:
        """Bounds of the distance between a vector here and one there."""
        gap = np.maximum(0, np.maximum(self.low - other.high, other.low - self.high))
        apart, reach = np.linalg.norm(self.centre - other.centre), self.radius + other.radius
        return max(np.linalg.norm(gap), apart - reach), apart + reach


def join_intervals(left: np.ndarray, right: np.ndarray | None, cosine: float, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row and the root of its connected set, among the rows of ``left`` and then of ``right``.

    Rows of ``left`` are joined with those of ``right``, or with each other if that is None.
    """
    width, n = np.sqrt(2 - 2 * cosine), len(left) + (0 if right is None else len(right))
    links, parent = np.zeros(n, np.int64), np.arange(n)
    a = Interval(left, 0)
    pending = [(a, a if right is None else Interval(right, len(left)))]
    while pending:
        a, b = pending.pop()
        nearest, farthest = a.range_to(b)
        if nearest > width + SLACK:
            continue
        mine, theirs = np.arange(a.first, a.first + len(a.rows)), np.arange(b.first, b.first + len(b.rows))
        if farthest < width - SLACK:
            links[mine] += len(theirs) - (a is b)
            if a is not b:
                links[theirs] += len(mine)
            merge_roots(parent, np.r_[mine, theirs])
        elif max(len(mine), len(theirs)) > leaf:
            if a is b:
                first, second = a.split()
                pending += [(first, first), (first, second), (second, second)]
            elif len(mine) >= len(theirs):
                pending += [(half, b) for half in a.split()]
            else:
                pending += [(a, half) for half in b.split()]
        else:
            near = a.rows @ b.rows.T >= cosine
            if a is b:
                np.fill_diagonal(near, False)
            links[mine] += near.sum(axis=1)
            if a is not b:
                links[theirs] += near.sum(axis=0)
            for i in np.flatnonzero(near.any(axis=1)):
                merge_roots(parent, np.r_[mine[i], theirs[near[i]]])
    return links, roots_of(parent, parent)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                 cosine: float = 0.93, block: int = BLOCK, leaf: int = LEAF) -> DataFrame:
    """Link all vectors of equal ``group_col`` whose cosine is at least ``cosine``.

    Returns one row per input row: id_col, n_links (other vectors linked directly), component_id (the smallest id that
    links reach, itself included) and kept (whether that is its own).  No pairs are returned: each unit of work sums up
    a row's links and keeps one link of each connected set.

    Rows whose vector is null, all zero or holds null or non-finite components, or whose group or id is null, have no
    links.  Shorter vectors count as padded with zeros.  Rows under one id share its links.  Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("group"), F.col(vector_col).alias("vector"))
    valid = rows.where("id is not null and group is not null and size(vector) > 0")
    dim = valid.agg(F.max(F.size("vector"))).first()[0] or 1
    axes, width = principal_axes(valid, dim), np.sqrt(2 - 2 * cosine)

    def to_grid(batches):
        for batch in batches:
            unit, whole = _unit(batch["vector"], dim)
            turned = unit[whole] @ axes
            cells = np.floor(turned[:, :GRID_DIMENSIONS] / width).astype(np.int32)
            yield batch.loc[whole, ["id", "group"]].assign(cells=list(cells), unit=[row.tobytes() for row in turned])

    kind = valid.schema["group"].dataType.simpleString()
    placed = saved(valid.mapInPandas(to_grid, f"id long, group {kind}, cells array<int>, unit binary"), "grid")

    def to_blocks(batches):
        """Cut the sorted rows of a partition into intervals of one group."""
        ids, units, group = [], [], None

        def interval():
            box = unpacked(b"".join(units), dim)
            return pd.DataFrame({"group": [group], "low": [box.min(axis=0)], "high": [box.max(axis=0)],
                                 "ids": [np.array(ids, "<i8").tobytes()], "units": [box.tobytes()]})
        for batch in batches:
            for key, identity, unit in zip(batch["group"], batch["id"], batch["unit"]):
                if ids and (key != group or len(ids) == block):
                    yield interval()
                    ids, units = [], []
                group = key
                ids.append(identity)
                units.append(unit)
        if ids:
            yield interval()

    ordered = placed.repartitionByRange("group", "cells", "id").sortWithinPartitions("group", "cells", "id")
    cut = ordered.select("group", "id", "unit").mapInPandas(
        to_blocks, f"group {kind}, low array<double>, high array<double>, ids binary, units binary")
    blocks = saved(cut.withColumn("block", F.monotonically_increasing_id()), "blocks")

    left = blocks.select("group", F.col("block").alias("a"), F.col("low").alias("a_low"), F.col("high").alias("a_high"))
    right = blocks.select("group", F.col("block").alias("b"), F.col("low").alias("b_low"), F.col("high").alias("b_high"))
    gaps = F.zip_with(F.zip_with("a_low", "b_high", lambda x, y: x - y), F.zip_with("b_low", "a_high", lambda x, y: x - y),
                      lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), F.lit(2)))
    distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x))
    close = left.join(right, "group").where("a <= b").where(distance <= width + SLACK).select("a", "b")
    work = (close.join(blocks.select(F.col("block").alias("a"), F.col("ids").alias("a_ids"), F.col("units").alias("a_units")), "a")
            .join(blocks.select(F.col("block").alias("b"), F.col("ids").alias("b_ids"), F.col("units").alias("b_units")), "b"))

    def link(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                same = row.a == row.b
                ids = np.frombuffer(row.a_ids if same else row.a_ids + row.b_ids, "<i8")
                links, root = join_intervals(unpacked(row.a_units, dim), None if same else unpacked(row.b_units, dim), cosine, leaf)
                linked = links > 0
                yield pd.DataFrame({"id": ids[linked], "links": links[linked], "root": ids[root[linked]]})

    found = saved(work.mapInPandas(link, "id long, links long, root long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    reached = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    component = F.coalesce("component", "id")
    return (rows.select("id").join(counts, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))
