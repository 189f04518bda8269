"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hedonic.llm.ranked_search import Postings, search_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k=10):
    counts = [(d, Counter(terms(t))) for d, t in docs if d is not None and terms(t)]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            scores += [(-score, doc)] * (score > 0)
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("postings, terms_per_pass", [(2_000_000, 1_000_000), (300, 20)])
def test_matches_scoring_everything(spark, postings, terms_per_pass):
    rng = random.Random(2)
    vocabulary = [w + str(i) for i, w in enumerate(["the", "Of", "été", "ÉTÉ", "straße", "x_y", "café-bar"] * 12)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i * 37 % 401, " ".join(rng.choices(vocabulary, weights, k=rng.choice([3, 20, 90])))) for i in range(400)]
    docs += [(500 + i, docs[5][1]) for i in range(30)]  # ties beyond the last rank
    docs += [(600, None), (601, ""), (602, "?!"), (None, "the0 of1"), (603, "the0 " * 60_000), (604, "rare \x7f rare"), (604, "rare \x7f rare")]
    items = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40])))) for i in range(25)]
    items += [(30, None), (31, "unknown words"), (32, "RARE"), (33, docs[5][1]), (34, "the0 THE0 the0"), (None, "rare")]
    found = search_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, terms int").repartition(2),
                             spark.createDataFrame(items, "item_id long, text string"), terms_per_pass=terms_per_pass, shard_postings=postings)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("read", [1, 5, 1_000])
def test_reading_stops_only_with_final_scores(read):
    rng = np.random.default_rng(read)
    for _ in range(40):
        held = rng.random((60, 8)) < rng.random(8)
        counts = rng.integers(1, 4, held.shape)
        norms, weights = rng.integers(25, 200, 60), rng.integers(0, 9, 8) * 1_000
        postings = Postings(np.arange(60), norms, held.sum(axis=1), np.nonzero(held)[1], counts[held], weights)
        query = {t: int(rng.integers(1, 3)) for t in range(0, 8, 2)}
        score = sum(n * held[:, t] * weights[t] * (10 ** 9 * counts[:, t] // (1000 * counts[:, t] + 8 * norms)) for t, n in query.items())
        want = [(i, score[i]) for i in np.lexsort((np.arange(60), -score))[:5] if score[i] > 0]
        assert list(zip(*postings.best(query, 5, read=read))) == want
