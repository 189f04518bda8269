"""Connected components of a link table, computed as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (src long, dst long) with the smallest node it can reach.

    Alternates the large-star and small-star steps: each node's larger, then its smaller neighbours are linked to the
    smallest one, until only stars around the smallest nodes are left.  A node with very many links is never gathered:
    minima are pre-aggregated and joins can split it.  Links with a null end and self links are ignored.  Returns
    (node, component) for all nodes with a link except the components' smallest ones.
    """
    ends = links.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    stars = saved(ends.distinct(), "links")
    before = None
    while before != (now := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst") % (1 << 40))).first())):
        before = now
        both = stars.unionAll(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
        large = (both.join(lowest, "src").where("dst > src")
                 .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = (large.join(lowest, "src")
                 .select(F.expr("if(dst = low, src, dst)").alias("src"), F.col("low").alias("dst")).distinct())
        stars = saved(small, "links")
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))


def merge_roots(parent, members) -> None:
    """Join the sets of ``members`` in the union-find array ``parent``; the smallest root stays."""
    roots = roots_of(parent, members)
    parent[roots] = roots.min()


def roots_of(parent, members):
    """Root of each of ``members``."""
    roots = parent[members]
    while (parent[roots] != roots).any():
        roots = parent[roots]
    return roots
