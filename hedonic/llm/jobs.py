"""The operators applied to whole tables: one function of (spark, folder of the tables) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import (exact_dedup, filter_audit, grid_join, importance, packing, ranked_search, secrets, simhash, top_k, url_filter,
               warc, word_bpe)
from .graph import saved
from .skew import join_groups

#: Rules for page addresses as (verdict, host, path).
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document as a good text, and whether the importance sample keeps it."""
    return importance.importance_sample(read(spark, folder, "documents"), read(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with its place in the packed sequences and a checksum of its ids."""
    pieces = packing.pack(read(spark, folder, "documents"), tokenizer_dir())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential-like value in the documents and whether the forest takes it for a credential."""
    return secrets.scan_secrets(read(spark, folder, "documents"), path_col="source")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read(spark, folder, "embeddings")
    return top_k.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of equal label with a cosine of at least 0.93."""
    return grid_join.near_vectors(read(spark, folder, "embeddings"), cosine=0.93)


def word_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word-level tokens of every document, with digests of its ids and of the text they decode to."""
    coded = word_bpe.encode_and_decode(read(spark, folder, "documents"), tokenizer_dir())
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read these back and describe the record of each page."""
    pages = warc.with_revisits(read(spark, folder, "pages"))
    name = F.lit("urn:page:")
    records = pages.select(F.concat(name, "page_id").alias("record_id"), F.col("url").alias("uri"), "payload", "payload_digest",
                           F.concat(name, "refers_to").alias("refers_to"))
    files = saved(warc.write_archives(records, scratch_path(spark, "archives")), "archive-files")
    found = saved(warc.read_archives(files).select(
        "record_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("sha1")), "archive-records")
    copies = found.where("refers_to is not null").groupBy("refers_to").agg(F.count("*").alias("copies"))
    full = found.select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"))
    described = join_groups(found, saved(copies.join(full, "refers_to"), "archive-copies"), "refers_to", "copies")
    page = [F.substring_index(c, ":", -1).cast("long").alias(a) for c, a in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    digest = F.when(F.col("record_type") == "response", F.col("sha1")).otherwise(F.col("payload_digest"))
    return described.select(
        page[0], F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", page[1])


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page; a page whose text is labelled as poor or toxic counts against its host."""
    bad = F.greatest((F.col("quality") == 0).cast("int"), F.col("toxic").cast("int"))
    outcomes = read(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return url_filter.judge_urls(read(spark, folder, "pages"), outcomes, URL_RULES)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of texts, equal but for white space, that every document belongs to, and whether it is the one that stays."""
    return exact_dedup.exact_duplicates(read(spark, folder, "documents"), hash_all=True)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes from every language, in every order of the filters."""
    return filter_audit.audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark passage best."""
    return ranked_search.search_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=10)
