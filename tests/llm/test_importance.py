"""Importance resampling: held-out accuracy on labelled texts, exact ranks and odd rows."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hedonic.llm import importance
from hedonic.llm.importance import PART, importance_sample, keep_sampled, kth_largest, ngram_buckets


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    shown = F.xxhash64("doc_id") % 2 == 0
    out = importance_sample(docs, labels.where(shown)).join(labels.where(~shown), "doc_id")
    kept = {r.quality: r.kept for r in out.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.98
    assert kept[0] < 0.1


def test_odd_rows_and_clashing_columns(spark):
    # Texts made up for this test.
    rng = random.Random(3)
    good = [" ".join(rng.choices("the cat sat on a warm mat and saw birds".split(), k=40)) for _ in range(60)]
    bad = [" ".join(rng.choices("$$$ ||| %%% buy ### now".split(), k=40)) for _ in range(20)]
    rows = [(i, t, i) for i, t in enumerate(good + bad)] + [(None, good[0], 1), (3, good[3], 3), (200, None, 0), (201, "", 0),
                                                            (202, "x" * (PART + 5) + " the cat sat", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, target int")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 80, 2)] + [(4, 1), (5, None)], "doc_id long, quality int")
    kept = keep_sampled(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len([i for i in ids if i is not None and i < 60]) >= 58
    assert not [i for i in ids if i is not None and 60 <= i < 80]
    assert importance_sample(docs, labels).count() == len(rows)
    assert keep_sampled(docs.limit(0), labels).count() == 0
    assert keep_sampled(docs, labels.limit(0)).count() == len(rows)


def test_ngrams_do_not_depend_on_neighbouring_texts():
    texts = [b"one two two, two", b"", b"   ", "é ü!".encode(), b"a"]

    def of(texts):
        return sorted((int(o), int(b)) for owners, buckets in ngram_buckets(texts) for o, b in zip(owners, buckets))

    alone = sorted((i, b) for i, t in enumerate(texts) for _, b in of([t]))
    assert of(texts) == alone
    assert len([o for o, _ in alone if o == 0]) == 5 + 4


@pytest.mark.parametrize("part", [1, 2, 7, 64])
def test_long_texts_have_the_same_ngrams_as_in_one_piece(monkeypatch, part):
    rng = random.Random(part)
    texts = ["".join(rng.choices("ab  ,;\té", k=rng.randrange(1, 300))).encode() for _ in range(60)] + [b"x" * 700 + b" y", b"  ", b"ab"]
    whole = Counter((int(o), int(b)) for owners, buckets in ngram_buckets(texts) for o, b in zip(owners, buckets))
    monkeypatch.setattr(importance, "PART", part)
    assert Counter((int(o), int(b)) for owners, buckets in ngram_buckets(texts) for o, b in zip(owners, buckets)) == whole


@pytest.mark.parametrize("k", [1, 37, 4_000, 5_000])
def test_kth_largest_is_exact(spark, k):
    values = [(i * 7919 % 5003) / 7 for i in range(5_000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert kth_largest(df, "v", k, rows=100) == sorted(values, reverse=True)[k - 1]
    assert kth_largest(spark.range(5_000).selectExpr("1d as v"), "v", k, rows=100) == 1
