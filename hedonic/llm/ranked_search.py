"""Ranked lexical search by the NRA algorithm ("no random access") over impact-sorted posting lists.

A first pass keeps, of every document, only the counts of the terms that the searches ask for.  With the corpus counts
known, tasks turn their share of these rows into posting lists sorted by impact, a term's contribution to the score.  A
search reads its lists from the top.  What it has read of a document is a lower bound of its score; the next entries of
the lists that haven't shown it yet limit what can still come.  It stops when no other document can reach the best ones
and all of these have their final score.  A task carries its worst kept score on to its next lists, which end the sooner.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graph import saved

#: Only ASCII letters and digits and all other characters beyond ASCII make up terms; A-Z count as a-z.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Distinct terms of the searches that are served by one pass over the documents.
TERMS_PER_PASS = 1_000_000
#: Entries that a task holds as posting lists at a time.
SHARD_POSTINGS = 2_000_000
FIRST_READ = 64
#: Length normalisation in percent.
B = 75


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class Postings:
    """Posting lists of some documents, each sorted by falling impact."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray):
        """``norms``: length factor of each document; ``sizes``: how many of the ``terms`` and ``counts`` are its own."""
        doc = np.repeat(np.arange(len(ids)), sizes)
        impact = weights[terms] * (10 ** 9 * counts // (1000 * counts + 8 * norms[doc]))
        order = np.lexsort((-impact, terms))
        self.ids, self.doc, self.impact = ids, doc[order], impact[order]
        self.start = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def best(self, query: dict[int, int], k: int, least: int = 1,
             read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for a query (term -> repeats) that score at least ``least``.

        ``read``: entries taken from each list in the first round; every further round takes four times as many.
        """
        lists = [(repeats, self.start[t], self.start[t + 1]) for t, repeats in query.items() if self.start[t] < self.start[t + 1]]
        lower, at = np.zeros(len(self.ids), np.int64), [first for _, first, _ in lists]
        while True:
            for i, (repeats, _, end) in enumerate(lists):
                until = min(at[i] + read, end)
                lower[self.doc[at[i]:until]] += repeats * self.impact[at[i]:until]
                at[i] = until
            coming = [repeats * int(self.impact[now]) if now < end else 0 for (repeats, _, end), now in zip(lists, at)]
            upper = lower + sum(coming)
            for (_, first, _), now, bound in zip(lists, at, coming):
                if bound:
                    upper[self.doc[first:now]] -= bound
            worst = max(least, int(np.partition(lower, -k)[-k]) if len(lower) >= k else 0)
            live = np.flatnonzero(upper >= worst)
            if (lower[live] == upper[live]).all():
                top = live[np.lexsort((self.ids[live], -lower[live]))[:k]]
                return self.ids[top], lower[top]
            read *= 4


def _count_terms(docs: DataFrame, number: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """id, number of terms, and the numbers and counts of the known terms of each document."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                words = terms_of(text)
                known = [(number[t], n) for t, n in Counter(words).items() if t in number]
                rows.append((doc, len(words), [t for t, _ in known], [n for _, n in known]))
            yield pd.DataFrame(rows, columns=["id", "n", "terms", "counts"])

    return (docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(count, "id long, n long, terms array<int>, counts array<int>"))


def _search(docs: DataFrame, queries: list[Counter], k: int, id_col: str, text_col: str, shard_postings: int) -> DataFrame:
    """The best documents for each query: query (its number), doc, score, rank."""
    number = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
    asked = [{number[t]: n for t, n in q.items()} for q in queries]
    counted = saved(_count_terms(docs, number, id_col, text_col), "term-counts")
    n_docs, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(number), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per known term
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked]
        for rows in _shards(batches, shard_postings):
            norms = 100 - B + B * rows["n"].to_numpy(np.int64) * n_docs // total
            flat = [np.concatenate(rows[c].to_numpy()).astype(np.int64) for c in ("terms", "counts")]
            postings = Postings(rows["id"].to_numpy(np.int64), norms, rows["terms"].map(len).to_numpy(), *flat, weights)
            for i, query in enumerate(asked):
                ids, scores = found[i]
                more = postings.best(query, k, scores[-1] if len(scores) == k else 1)
                ids, scores = np.concatenate([ids, more[0]]), np.concatenate([scores, more[1]])
                top = np.lexsort((ids, -scores))[:k]
                found[i] = ids[top], scores[top]
        for i, (ids, scores) in enumerate(found):
            yield pd.DataFrame({"query": i, "doc": ids, "score": scores})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (counted.where(F.size("terms") > 0).mapInPandas(search, "query int, doc long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def _shards(batches: Iterator[pd.DataFrame], shard_postings: int) -> Iterator[pd.DataFrame]:
    """Put batches together until they hold enough postings to be worth a search."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["terms"].map(len).sum())
        if size >= shard_postings:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if size:
        yield pd.concat(held, ignore_index=True)


def _passes(items: DataFrame, item_col: str, text_col: str, terms_per_pass: int) -> Iterator[list[tuple]]:
    """Items with the counts of their terms, in blocks that share one pass; only one block is held at a time."""
    block, terms = [], set()
    for item, text in items.select(item_col, text_col).toLocalIterator():
        query = Counter(terms_of(text))
        block.append((item, query))
        terms |= query.keys()
        if len(terms) >= terms_per_pass:
            yield block
            block, terms = [], set()
    yield block


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", terms_per_pass: int = TERMS_PER_PASS,
                     shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """The ``k`` documents that match the text of each item best, by a whole-number variant of BM25.

    Returns item, rank (from 1), document id (long) and score, for scores above 0; equal scores go by ascending id.
    Repeated terms of an item count as often as they occur.  Null and empty texts match nothing and don't count as
    documents, nor do documents without an id, which can't be reported.  Repeated rows are ranked one by one, and so are
    repeated items.  Other columns are not read; an empty table on either side gives an empty result.
    """
    spark, item_type = docs.sparkSession, items.schema[item_col].dataType.simpleString()
    results = []
    for block in _passes(items, item_col, text_col, terms_per_pass):
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query int, item {item_type}")
        found = _search(docs, [query for _, query in block], k, id_col, text_col, shard_postings) if block else spark.createDataFrame(
            [], "query int, doc long, score long, rank int")
        results.append(found.join(F.broadcast(names), "query")
                       .select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))
    return reduce(DataFrame.unionByName, results)
