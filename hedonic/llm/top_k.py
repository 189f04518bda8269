"""Exact top-k search by inner product over pairs of cover trees, one over queries and one over data.

A node covers its vectors within a radius around its centre, which bounds every inner product between two nodes.  A pair
of nodes is skipped once that bound is below the worst k-th score in the node of queries.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graph import saved
from .vectors import matrix, unpacked

#: Vectors in one tree, children of a node and vectors in a leaf at most.
TREE, FAN_OUT, LEAF = 4096, 32, 256
#: Data trees, and groups of queries, that a task holds at most on average.
HELD = 64


class CoverTree:
    """Nodes hold ranges of ``order``; children's centres lie at least as far apart as each reaches."""

    def __init__(self, rows: np.ndarray):
        self.rows, self.order = rows, np.arange(len(rows))
        self.start, self.end, self.centre, self.radius, self.children = [], [], [], [], []
        pending = [self._node(0, len(rows), 0)] if len(rows) else []
        while pending:
            node = pending.pop()
            if self.end[node] - self.start[node] > LEAF and self.radius[node] > 0:
                self.children[node] = self._split(node)
                pending += self.children[node]
        self.norm = np.linalg.norm(rows[self.centre], axis=1) if self.centre else np.empty(0)
        self.reach = np.array(self.radius)

    def _node(self, start: int, end: int, centre: int) -> int:
        members = self.rows[self.order[start:end]]
        self.start.append(start)
        self.end.append(end)
        self.centre.append(centre)
        self.radius.append(float(np.sqrt(((members - self.rows[centre]) ** 2).sum(axis=1).max())))
        self.children.append([])
        return len(self.start) - 1

    def _split(self, node: int) -> list[int]:
        """Take the farthest vector as the next centre until all lie within half the node's radius."""
        start, end = self.start[node], self.end[node]
        members = self.order[start:end].copy()
        centres, owner = [self.centre[node]], np.zeros(len(members), np.int64)
        away = ((self.rows[members] - self.rows[centres[0]]) ** 2).sum(axis=1)
        while len(centres) < FAN_OUT and away.max() > self.radius[node] ** 2 / 4:
            centres.append(int(members[away.argmax()]))
            new = ((self.rows[members] - self.rows[centres[-1]]) ** 2).sum(axis=1)
            owner[new < away] = len(centres) - 1
            away = np.minimum(away, new)
        self.order[start:end] = members[np.argsort(owner, kind="stable")]
        edges = start + np.r_[0, np.cumsum(np.bincount(owner, minlength=len(centres)))]
        return [self._node(int(a), int(b), c) for a, b, c in zip(edges[:-1], edges[1:], centres) if b > a]


def search(queries: CoverTree, query_ids: np.ndarray, data: CoverTree, data_ids: np.ndarray, k: int,
           known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores and ids of each query among ``data``; ties go to the smaller id, a query's own id is left out.

    ``known`` are k-th scores that each query has reached elsewhere; results below them may be missing.
    """
    scores, ids = np.full((len(query_ids), k), -np.inf), np.full((len(query_ids), k), np.iinfo(np.int64).max)
    least = known.copy()
    pending = [(0, 0, np.inf)] if len(query_ids) and len(data_ids) else []
    while pending:
        q, d, bound = pending.pop()
        asked = queries.order[queries.start[q]:queries.end[q]]
        if bound < least[asked].min():
            continue
        if not queries.children[q] and not data.children[d]:
            held = data.order[data.start[d]:data.end[d]]
            found = queries.rows[asked] @ data.rows[held].T
            found[query_ids[asked][:, None] == data_ids[held]] = -np.inf
            reached = found >= least[asked][:, None]
            better, useful = reached.any(axis=1), reached.any(axis=0)
            if not better.any():
                continue
            asked, held, found = asked[better], held[useful], found[np.ix_(better, useful)]
            both = np.hstack([scores[asked], found])
            names = np.hstack([ids[asked], np.broadcast_to(data_ids[held], found.shape)])
            best = np.lexsort((names, -both), axis=-1)[:, :k]
            scores[asked], ids[asked] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
            least[asked] = np.maximum(known[asked], scores[asked, -1])
            continue
        qs, ds = np.array(queries.children[q] or [q]), np.array(data.children[d] or [d])
        centres = queries.rows[np.take(queries.centre, qs)] @ data.rows[np.take(data.centre, ds)].T
        bounds = (centres + queries.reach[qs][:, None] * data.norm[ds] + queries.norm[qs][:, None] * data.reach[ds]
                  + queries.reach[qs][:, None] * data.reach[ds])
        bounds += 1e-9 * np.abs(bounds) + 1e-6  # rounding never skips a pair
        i, j = np.unravel_index(np.argsort(bounds, axis=None), bounds.shape)  # the most promising pair is taken next
        pending += zip(qs[i].tolist(), ds[j].tolist(), bounds[i, j].tolist())
    return scores, ids


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            scale: int = 256) -> DataFrame:
    """For each of ``queries`` the ``k`` rows of ``vectors`` with the highest integer inner product.

    Each component x counts as floor(scale * x).  Returns (query_id, rank from 1, id_col, score), fewer ranks if there
    are fewer rows; ties go to the smaller id, and a row is no match for its own id.  Scores are exact below 2^53.

    Rows whose id or vector is null or empty, or whose vector holds null or non-finite components, take no part.
    Shorter vectors count as padded with zeros.  Other columns are not read.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .where("id is not null and size(vector) > 0"))

    wanted = usable(queries)
    dim = usable(vectors).agg(F.max(F.size("vector"))).first()[0] or 1
    dim = max(dim, wanted.agg(F.max(F.size("vector"))).first()[0] or 1)

    def to_groups(batches):
        ids, rows = np.empty(0, np.int64), np.empty((0, dim))
        for batch in batches:
            values, whole = matrix(batch["vector"], dim)
            ids = np.r_[ids, batch["id"].to_numpy(np.int64)[whole]]
            rows = np.vstack([rows, np.floor(values[whole] * scale)])
            while len(ids) >= TREE:
                yield pd.DataFrame({"ids": [ids[:TREE].tobytes()], "vectors": [rows[:TREE].tobytes()]})
                ids, rows = ids[TREE:], rows[TREE:]
        if len(ids):
            yield pd.DataFrame({"ids": [ids.tobytes()], "vectors": [rows.tobytes()]})

    def grouped(df: DataFrame, name: str) -> DataFrame:
        dealt = df.repartition(max(1, ceil(df.count() / TREE)), "id")
        packed = dealt.mapInPandas(to_groups, "ids binary, vectors binary")
        return saved(packed.select(F.monotonically_increasing_id().alias(name), F.struct("ids", "vectors").alias(f"{name}_rows")), name)

    data, asked = grouped(usable(vectors), "tree"), grouped(wanted, "asked")
    # Each task searches the trees of one slot for the queries of one band.  All of this is dealt out by shuffles: either
    # side can be too large to be sent to every task.
    trees, cores = max(1, data.count()), vectors.sparkSession.sparkContext.defaultParallelism
    slots, bands = max(ceil(trees / HELD), min(trees, 2 * cores)), max(1, ceil(asked.count() / HELD))

    def dealt(groups: DataFrame, name: str, own: str, n_own: int, other: str, n_other: int):
        """Each group in one slot or band of its own side, once for all of the other side."""
        return (groups.select(f"{name}_rows.*", F.pmod(F.xxhash64(name), F.lit(n_own).cast("long")).alias(own),
                              F.explode(F.expr(f"sequence(0L, {n_other - 1}L)")).alias(other))
                .repartition(slots * bands, "slot", "band").groupBy("slot", "band"))

    def run(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        asked = [(np.frombuffer(row.ids, "<i8"), CoverTree(unpacked(row.vectors, dim))) for row in wanted.itertuples()]
        best = [(np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)) for ids, _ in asked]
        for row in held.itertuples():
            tree, tree_ids = CoverTree(unpacked(row.vectors, dim)), np.frombuffer(row.ids, "<i8")
            for i, (ids, queries) in enumerate(asked):
                found = search(queries, ids, tree, tree_ids, k, best[i][0][:, -1])
                scores, names = (np.hstack(pair) for pair in zip(best[i], found))
                order = np.lexsort((names, -scores), axis=-1)[:, :k]
                best[i] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
        rows = [pd.DataFrame({"query_id": np.repeat(ids, k), "id": names.ravel(), "score": scores.ravel()})
                for (ids, _), (scores, names) in zip(asked, best)]
        rows = pd.concat(rows or [pd.DataFrame({"query_id": [], "id": [], "score": []})])
        return rows[np.isfinite(rows["score"])].astype("int64")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = (dealt(data, "tree", "slot", slots, "band", bands).cogroup(dealt(asked, "asked", "band", bands, "slot", slots))
             .applyInPandas(run, "query_id long, id long, score long").withColumn("rank", F.row_number().over(best)))
    return found.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
