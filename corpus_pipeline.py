"""From raw documents to packed training sequences: select by quality, drop near-duplicates, mask secrets, pack.

Each stage takes the documents that the stage before kept, and all but the last return them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hedonic.llm import importance, jobs, packing, secrets, simhash
from hedonic.session import scratch_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the importance sample draws."""
    return importance.keep_sampled(docs, jobs.read(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return secrets.mask_secrets(docs, path_col="source")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 1024 ids."""
    return packing.pack(docs, jobs.tokenizer_dir())


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again before the next."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
