"""What each text filter removes, alone and after the others, for every order in which they could run.

Each filter's failing documents are kept as sorted lists of row numbers, one list per part of the corpus and range of
numbers.  A range is short, so one task merges its lists: the union of any set of filters grows by one list at a time,
and what a filter still removes after that set is its list without the union.  Only the sizes leave the task; their sums
over all ranges answer every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graph import saved
from .skew import join_groups

UPPER = bytes(range(ord("A"), ord("Z") + 1))
SIGNS = b"#$%&*|"
#: One task merges the lists of 2 to this power consecutive row numbers at a time.
RANGE_BITS = 17
SIZES = ["removed", "gone", "good_lost", "toxic_lost"]


def text_failures(text: str | None) -> int:
    """Bits of the filters that a text fails: 1 for under 200 words, 2 for repetitive, 4 for capitals, 8 for signs."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, UPPER))) > 3 * len(text)) << 2
            | (len(data.translate(None, SIGNS)) < len(data)) << 3)


def outside(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The sorted ``ids`` that the sorted ``others`` lack; the shorter list leaps through the longer one."""
    if len(ids) <= len(others):
        at = np.minimum(np.searchsorted(others, ids), len(others) - 1)
        return ids[others[at] != ids] if len(others) else ids
    at = np.searchsorted(ids, others)
    on = at < len(ids)
    return np.delete(ids, at[on][ids[at[on]] == others[on]])


def merged(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Union of two sorted lists."""
    new = outside(ids, others)
    return np.insert(others, np.searchsorted(others, new), new)


def removal_sizes(failing: list[np.ndarray], outcomes: list[np.ndarray]) -> Iterator[tuple]:
    """For each filter and set of earlier ones: filter, set as bits, removed, gone in all, removed of each outcome."""
    unions = [np.empty(0, np.int64)]
    for earlier in range(1, 1 << len(failing)):
        last = earlier.bit_length() - 1
        unions.append(merged(failing[last], unions[earlier ^ 1 << last]))
    for earlier, union in enumerate(unions):
        for f, ids in enumerate(failing):
            if not earlier >> f & 1:
                removed = outside(ids, union)
                yield (f, earlier, len(removed), len(union) + len(removed),
                       *(len(removed) - len(outside(removed, of)) for of in outcomes))


def _failing_rows(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """part, row number, id and failed filters of each document; the fifth filter takes copies of a smaller id's text."""
    failures = F.pandas_udf(lambda texts: pd.Series([text_failures(t) for t in texts], dtype="int32"), "int")
    rows = saved(docs.select(F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                             F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                             F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest"),
                             failures(text_col).alias("fails")), "failures")
    copies = saved(rows.groupBy("digest").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1"), "copies")
    later = F.coalesce(F.col("id") > F.col("first"), F.lit(False)).cast("int")
    return join_groups(rows, copies, "digest", "n").select("part", "row", "id", (F.col("fails") + 16 * later).alias("fails"))


def posting_lists(rows: DataFrame, names: list[str]) -> DataFrame:
    """Sorted row numbers of each list by part and range of rows.

    ``rows``: part, row, weight (0 if the row is listed only, not counted) and bits, the lists that it belongs to.
    """
    lists = [F.sort_array(F.collect_list(F.when(F.getbit("bits", F.lit(i)) == 1, F.col("row")))).alias(name)
             for i, name in enumerate(names)]
    return rows.groupBy("part", F.shiftright("row", RANGE_BITS).alias("range")).agg(F.sum("weight").alias("docs"), *lists)


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """Effect of five filters on each part of a corpus, in all 120 orders.

    Filters: A under 200 words, B fewer than half of the words distinct, C over 3 % capitals, D any of # $ % & * |,
    E text of a smaller id.  ``labels``: the id, quality and toxic (1 if so).  Returns one row per part, filter_order and
    step: kept (after the step), removed (by it), redundant (failing, but removed before), unique_fails (failing no other
    filter), good_lost, toxic_lost (removed with that label) and shapley (removed by the filter, summed over all orders).
    Null texts are empty and a null part is ''.  Every row counts, repeated ones and those without an id too; only the
    latter never are copies or labelled.  Repeated labels count once.  An empty table gives an empty result.
    """
    filters = "ABCDE"
    rows = saved(_failing_rows(docs, id_col, text_col, part_col), "failing-rows")
    known = (labels.where("quality = 1 or toxic = 1").groupBy(F.col(id_col).alias("id"))
             .agg((F.max(F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0))) * 32
                   + F.max(F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0))) * 64).alias("bits")))
    listed = (rows.select("part", "row", F.lit(1).alias("weight"), F.col("fails").alias("bits"))
              .unionByName(rows.join(known, "id").select("part", "row", F.lit(0).alias("weight"), "bits")))
    postings = posting_lists(listed, [*filters, "good", "toxic"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, _, docs_here, *lists in batch.itertuples(index=False, name=None):
                lists = [np.asarray(ids, np.int64) for ids in lists]
                sizes = pd.DataFrame(removal_sizes(lists[:5], lists[5:]), columns=["filter", "before", *SIZES])
                yield sizes.assign(part=part, docs=docs_here, failing=[len(lists[f]) for f in sizes["filter"]])

    columns = [*SIZES, "docs", "failing"]
    sizes = (postings.mapInPandas(count, "filter int, before int, " + ", ".join(f"{c} long" for c in SIZES)
                                  + ", part string, docs long, failing long")
             .groupBy("part", "filter", "before").agg(*(F.sum(c).alias(c) for c in columns)))
    others = (1 << len(filters)) - 1
    mine = Window.partitionBy("part", "filter")  # 16 rows
    n_before = F.bit_count("before")
    orders = F.factorial(n_before) * F.factorial(len(filters) - 1 - n_before)
    last = F.col("before") + F.call_function("shiftleft", F.lit(1), F.col("filter")) == others
    sizes = sizes.select("*", F.sum(orders * F.col("removed")).over(mine).alias("shapley"),
                         F.max(F.when(last, F.col("removed"))).over(mine).alias("unique_fails"))
    steps = [("".join(order), i + 1, filters.index(f), sum(1 << filters.index(g) for g in order[:i]))
             for order in permutations(filters) for i, f in enumerate(order)]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, before int")
    return sizes.join(F.broadcast(steps), ["filter", "before"]).select(
        "part", "filter_order", "step", (F.col("docs") - F.col("gone")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley")
