"""Repeatable row splits: holdout by id hash, global ranks and ordered folds.

A global rank must not run as one unpartitioned window.  ``with_global_rank``
cuts the order key into quantile buckets, ranks inside each bucket in
parallel and adds each bucket's offset (a table of one row per bucket).
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import is_test_row
from ..session import shuffle_partitions

ROWS_PER_BUCKET = 200_000


def holdout_split(df: DataFrame, id_col: str = "dwelling_id", test_buckets: int = 5) -> DataFrame:
    """Add ``is_test``: about one row in ``test_buckets``, from the id alone."""
    return df.withColumn("is_test", is_test_row(id_col, test_buckets))


def with_global_rank(df: DataFrame, bucket_key: Column, order: list[Column],
                     rank_col: str = "rank0") -> tuple[DataFrame, int]:
    """Add a 0-based rank in ``order`` over the whole DataFrame; also return n.

    ``bucket_key`` is a numeric expression that never decreases along ``order``
    (e.g. the id itself, or a hash prefix when ordering by the hash).
    """
    spark = df.sparkSession
    keyed = df.withColumn("__bkey", bucket_key.cast("double"))
    max_b = max(1, shuffle_partitions(spark))
    probe = keyed.agg(F.count(F.lit(1)).alias("n"),
                      F.percentile_approx("__bkey", [i / max_b for i in range(1, max_b)], 10000)
                      .alias("q") if max_b > 1 else F.lit(None).alias("q")).first()
    n = probe["n"]
    n_buckets = max(1, min(max_b, math.ceil(n / ROWS_PER_BUCKET)))
    if n_buckets > 1 and probe["q"]:
        step = max_b / n_buckets
        picks = sorted({probe["q"][min(len(probe["q"]) - 1, int(round(step * i)) - 1)]
                        for i in range(1, n_buckets)})
        splits = [-math.inf] + [float(x) for x in picks] + [math.inf]
        keyed = Bucketizer(splits=splits, inputCol="__bkey", outputCol="__bucket",
                           handleInvalid="keep").transform(keyed)
        keyed = keyed.withColumn("__bucket", F.col("__bucket").cast("int"))
    else:
        keyed = keyed.withColumn("__bucket", F.lit(0))
    counts = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__cnt"))
    w_off = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: a bounded table, so the unpartitioned window is cheap.
    offsets = counts.select("__bucket", F.coalesce(F.sum("__cnt").over(w_off), F.lit(0)).alias("__off"))
    w = Window.partitionBy("__bucket").orderBy(*order)
    ranked = keyed.withColumn("__rn", F.row_number().over(w))
    out = (ranked.join(F.broadcast(offsets), "__bucket")
           .withColumn(rank_col, (F.col("__off") + F.col("__rn") - 1).cast("bigint"))
           .drop("__bkey", "__bucket", "__rn", "__off"))
    return out, n


def fold_of_rank(rank0: Column, n: Column | int, k: int) -> Column:
    """Contiguous folds: the first n mod k folds hold floor(n/k) + 1 rows."""
    n_c = F.lit(n) if isinstance(n, int) else n
    q = F.floor(n_c / k)
    r = n_c % k
    big = r * (q + 1)
    return (F.when(rank0 < big, F.floor(rank0 / (q + 1)))
            .otherwise(r + F.floor((rank0 - big) / F.greatest(q, F.lit(1))))).cast("int")


def kfold_assign(df: DataFrame, k: int = 5, id_col: str = "dwelling_id",
                 fold_col: str = "fold") -> DataFrame:
    """Contiguous, unshuffled folds over rows sorted by ``id_col``."""
    ranked, n = with_global_rank(df, F.col(id_col), [F.col(id_col)], "__rank0")
    return ranked.withColumn(fold_col, fold_of_rank(F.col("__rank0"), n, k)).drop("__rank0")
