"""Quality selection of texts by importance resampling.

Two bag-of-n-gram models over hashed buckets, one of target texts and one of the raw corpus, give each text the log
ratio of its probabilities under them.  Adding Gumbel noise to these log weights and keeping the k largest keys draws k
texts without replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .graph import saved

BUCKETS = 1 << 15
#: Labelled target texts that the target model is fitted on at most; the raw model always counts all texts.
TARGET_SAMPLE = 50_000
#: N-grams drawn from the raw model that smooth the target model.
BACKOFF = 1_000
#: Bytes of text that are hashed at once.
PART = 1 << 20

#: Kind of each byte: 0 white space, 1 letters, digits and all bytes beyond ASCII, 2 other signs.
KINDS = np.array([0 if b <= 32 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def _runs(data: np.ndarray, place: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Start and sum of every run of letters and digits, and of every run of other signs.

    ``place`` is the number of bytes that the first run already has, if it goes on from an earlier part.
    """
    kinds = KINDS[data]
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    starts = edges[:-1][kinds[edges[:-1]] > 0] if len(edges) else edges
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    places = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    places[:starts[1] if len(starts) > 1 else None] += place
    return starts, np.add.reduceat(np.where(kinds > 0, data, 0) * POWERS[places & 255], starts)


def _hashes(sums: np.ndarray) -> np.ndarray:
    return (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words; all repeats of the word before are one n-gram, whatever the word."""
    same = hashes[:-1] == hashes[1:]
    return np.where(same, 1, hashes[:-1] * np.uint64(3) + hashes[1:]) * np.uint64(0x94D049BB133111EB)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(49)).astype(np.int64)


def _long_text_buckets(text: bytes):
    """Yield the buckets of one text in parts; the last word of a part, finished or not, is carried into the next."""
    before, begun, place, kind = np.empty(0, np.uint64), np.empty(0, np.uint64), 0, 0
    for at in range(0, len(text) + 1, PART):
        data = np.frombuffer(text[at:at + PART] + (b" " if at + PART > len(text) else b""), np.uint8)
        goes_on = place > 0 and KINDS[data[0]] == kind
        starts, sums = _runs(data, place if goes_on else 0)
        if goes_on:
            sums[:1] += begun
        else:
            sums = np.r_[begun, sums]
        kind = KINDS[data[-1]]
        if kind:
            place = len(data) - starts[-1] + (place if goes_on and len(starts) == 1 else 0)
            sums, begun = sums[:-1], sums[-1:]
        else:
            place, begun = 0, begun[:0]
        words = _hashes(sums)
        known = np.r_[before, words]
        yield _buckets(np.r_[words, _pairs(known)])
        before = known[-1:]


def ngram_buckets(texts: list[bytes]):
    """Yield (indexes of texts, buckets) of all their words and pairs of neighbouring words, a bounded part at a time."""
    def hashed(parts, owners):
        starts, sums = _runs(np.frombuffer(b" ".join(parts), np.uint8))
        hashes = _hashes(sums)
        owner = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="right")
        near = owner[1:] == owner[:-1]
        return np.asarray(owners)[np.r_[owner, owner[1:][near]]], _buckets(np.r_[hashes, _pairs(hashes)[near]])

    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        if len(text) > PART:
            for buckets in _long_text_buckets(text):
                yield np.full(len(buckets), i), buckets
            continue
        if size + len(text) > PART and parts:
            yield hashed(parts, owners)
            parts, owners, size = [], [], 0
        if text:
            parts.append(text)
            owners.append(i)
            size += len(text)
    if parts:
        yield hashed(parts, owners)


def _encoded(texts) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in texts]


def fit_ratio(docs: DataFrame, text_col: str, target_col: str) -> np.ndarray:
    """Log ratio of each bucket's share in the texts flagged by ``target_col`` to its share in all texts.

    Every task sends its two sums per bucket; only the final BUCKETS rows reach the driver.
    """
    def count(batches):
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            texts, target = _encoded(batch["text"]), batch["target"].to_numpy(bool)
            for owner, bucket in ngram_buckets(texts):
                sums[0] += np.bincount(bucket, minlength=BUCKETS)
                sums[1] += np.bincount(bucket[target[owner]], minlength=BUCKETS)
        used = np.flatnonzero(sums[0])
        yield pd.DataFrame({"bucket": used, "raw": sums[0, used], "target": sums[1, used]})

    flagged = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(target_col), F.lit(False)).alias("target"))
    rows = flagged.mapInPandas(count, "bucket int, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    raw, target = np.full(BUCKETS, 1e-3), np.zeros(BUCKETS)
    for bucket, n, m in rows:
        raw[bucket] += n
        target[bucket] += m
    share = raw / raw.sum()
    return np.log((target + BACKOFF * share) / (target.sum() + BACKOFF)) - np.log(share)


def log_weight(spark: SparkSession, text, ratio: np.ndarray):
    """Column expression: the sum of ``ratio`` over the n-grams of the column ``text``; 0 for a text without words."""
    shared = spark.sparkContext.broadcast(ratio)

    def weigh(texts: pd.Series) -> pd.Series:
        sums = np.zeros(len(texts))
        for owner, bucket in ngram_buckets(_encoded(texts)):
            sums += np.bincount(owner, shared.value[bucket], len(texts))
        return pd.Series(sums)

    return F.pandas_udf(weigh, "double")(text)


def gumbel(key, seed: int):
    """Column expression: standard Gumbel noise that depends only on ``key`` and ``seed``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(df: DataFrame, column: str, k: int, rows: int = 50_000) -> float:
    """The exact ``k``-th largest value of ``column``, found by narrowing a range until it holds few rows."""
    value = F.col(column)
    while (n := df.count()) > rows:
        share = 1 - k / n
        low, high = df.agg(F.percentile_approx(value, [max(0.0, share - 1e-3), min(1.0, share + 1e-3)], 10_000)).first()[0]
        above = df.where(value > high).count()
        inside = df.where(value.between(low, high))
        if low == high or not above < k <= above + (m := inside.count()) or m == n:
            break
        df, k = inside, k - above
    return df.select(value.alias("value")).orderBy(F.desc("value")).limit(k).agg(F.min("value")).first()[0]


def fit_selection(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, seed: int):
    """Fit both models and draw the sample; returns the log weight and the key as columns, and the key to reach."""
    spark = docs.sparkSession
    good = F.col(label_col) == 1
    targets = (labels.where(good).select(F.col(id_col).alias("target_id")).distinct()
               .orderBy(F.xxhash64("target_id"), "target_id").limit(TARGET_SAMPLE))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    flagged = texts.join(F.broadcast(targets), F.col("id") == F.col("target_id"), "left")
    ratio = fit_ratio(flagged.select("text", F.col("target_id").isNotNull().alias("target")), "text", "target")
    share = labels.agg(F.avg(good.cast("double"))).first()[0]
    weight = log_weight(spark, F.col(text_col), ratio)
    key = weight + gumbel(F.col(id_col), seed)
    if not share:
        return weight, key, float("-inf")
    drawn = saved(docs.select(weight.alias("weight"), F.col(id_col).alias("id")), "weights")
    wanted = drawn.agg(F.sum(F.least(F.lit(1.0), share * F.exp(F.least("weight", F.lit(50.0)))))).first()[0]
    keys = drawn.select((F.col("weight") + gumbel(F.col("id"), seed)).alias("key"))
    return weight, key, kth_largest(keys, "key", round(wanted)) if wanted and wanted >= 0.5 else float("inf")


def importance_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", seed: int = 0) -> DataFrame:
    """Draw the texts that resemble the labelled good ones; one row per text with its weight and whether it was drawn.

    ``labels`` (id_col, label_col: 1 is good) names the target texts; up to TARGET_SAMPLE of them fit the target model.
    The sample's size k is the number of target texts that the weights let expect in ``docs``: the sum of each text's
    probability of being one, given the share of good labels.  Texts whose keys tie with the k-th are all drawn.

    Returns id_col, log_weight, sample_key and kept.  Null and empty texts weigh 0.  Without a good label everything is
    kept.  Rows that share an id get the same noise; a null id is an id like others.
    """
    weight, key, least = fit_selection(docs, labels, id_col, text_col, label_col, seed)
    scored = docs.select(F.col(id_col), weight.alias("log_weight"))
    key = F.col("log_weight") + gumbel(F.col(id_col), seed)
    return scored.withColumn("sample_key", key).withColumn("kept", F.col("sample_key") >= least)


def keep_sampled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "quality", seed: int = 0) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that importance_sample() draws."""
    _, key, least = fit_selection(docs, labels, id_col, text_col, label_col, seed)
    return docs.where(key >= least)
