"""Partial dependence of a stored forest, in one pass over the rows for all features and thresholds.

A leaf's value counts for a row and a replaced input if the row passes all of the leaf's tests on other features and the
input passes the rest.  So it is enough to count, for every leaf and every feature on its path, the rows that pass the
other tests; the whole curve of each feature follows from these counts.  No row is ever predicted with a replaced input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored_trees import Tree


def partial_dependence(inputs: DataFrame, trees: list[Tree], features: list[str]) -> DataFrame:
    """Mean prediction over all rows when one input is moved into each interval between the forest's thresholds.

    ``inputs``: one column of doubles without nulls per name in ``features``, in that order.  Returns feature, step (from
    0), lower and upper (the interval's bounds; the upper one belongs to it), n_rows that lie in it, and mean_prediction.
    """
    thresholds = {f: np.unique([n.threshold for t in trees for n in t.nodes.values() if not n.is_leaf and n.feature == f])
                  for f in features}
    thresholds = {f: cuts for f, cuts in thresholds.items() if len(cuts)}
    paths = [(tree, leaf, [(tree.nodes[n], left) for n, left in path]) for tree in trees for leaf, path in tree.paths().items()]
    # What to count: the rows that pass a leaf's tests, without those on one feature (None: with all of them).
    counted = [(i, f) for i, (_, _, path) in enumerate(paths) for f in {None, *(n.feature for n, _ in path)}]
    first, size = {}, len(counted)
    for f, cuts in thresholds.items():
        first[f], size = size, size + len(cuts) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            x = dict(zip(features, batch.to_numpy(float).T))
            tests = [[(n.feature, (x[n.feature] <= n.threshold) == left) for n, left in path] for _, _, path in paths]
            for slot, (i, f) in enumerate(counted):
                passed = np.full(len(batch), True)
                for feature, met in tests[i]:
                    if feature != f:
                        passed &= met
                total[slot] += passed.sum()
            for f, cuts in thresholds.items():
                total[first[f]:first[f] + len(cuts) + 1] += np.bincount(np.searchsorted(cuts, x[f]), minlength=len(cuts) + 1)
        yield pd.DataFrame({"slot": np.arange(size), "n": total})

    total = np.zeros(size, np.int64)
    for r in inputs.mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():  # model-sized
        total[r["slot"]] = r["n"]
    rows = []
    for f, cuts in thresholds.items():
        here = total[first[f]:first[f] + len(cuts) + 1]
        sums = np.zeros(len(cuts) + 1)
        for slot, (i, left_out) in enumerate(counted):
            tree, leaf, path = paths[i]
            own = [(n.threshold, left) for n, left in path if n.feature == f]
            if left_out == (f if own else None):
                low = max((np.searchsorted(cuts, t) + 1 for t, left in own if not left), default=0)
                high = min((np.searchsorted(cuts, t) + 1 for t, left in own if left), default=len(cuts) + 1)
                sums[low:high] += tree.weight * tree.nodes[leaf].value * total[slot]
        bounds = [None, *cuts.tolist(), None]
        rows += [(f, step, bounds[step], bounds[step + 1], int(n), float(s / here.sum()) if here.sum() else None)
                 for step, (n, s) in enumerate(zip(here, sums))]
    return inputs.sparkSession.createDataFrame(
        rows, "feature string, step int, lower double, upper double, n_rows long, mean_prediction double")
