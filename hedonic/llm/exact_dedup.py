"""Exact duplicates by progressive refinement: length, then a hash of the first characters, then a hash of the whole.

Each step looks only at texts that the steps before could not tell apart.  Length and first characters come from the
same read, which merely counts them.  What it found is kept as a set of bits of fixed size, small enough for every task,
so the second read decides in place which texts need a full hash: no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graph import saved
from .skew import join_groups

WHITE_SPACE = " \t\n\x0b\x0c\r"
HEAD_CHARS = 256
#: Bits of the set (2 MB).  More texts than this hash to a taken bit when there are very many copies; they are then
#: hashed in full for nothing, which costs time but changes no result.
SLOTS = 1 << 24


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space))
    return text


def _shared_slots(texts: DataFrame, slots: int) -> DataFrame:
    """Bits of all (length, first characters) that more than one text has, as 64-bit words."""
    shared = texts.groupBy("size", "head").agg(F.count("*").alias("n")).where("n > 1")
    slot = _slot(slots)
    return (shared.groupBy(F.shiftright(slot, 6).alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))).alias("bits")))


def _slot(slots: int) -> Column:
    return F.pmod(F.xxhash64("size", "head"), F.lit(slots))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hash_all: bool = False,
                     slots: int = SLOTS) -> DataFrame:
    """Group texts that are equal but for white space, and choose the one of each group that stays.

    Returns one row per input row: ``id_col``, keep_id (the id that stays: most characters in the original text, then the
    smallest id), group_size and kept.  ``hash_all`` adds text_sha256, the digest of each text without white space, for
    unique texts too.  Null texts are empty, and all empty texts are equal.  A row without an id stays only if every row
    of its group lacks one; repeated rows under the id that stays are all kept, as nothing tells them apart.  Other
    columns are not read; an empty table gives an empty result.
    """
    text = F.col("squeezed")
    texts = (docs.select(F.col(id_col).alias("id"), F.char_length(F.coalesce(text_col, F.lit(""))).alias("chars"),
                         squeezed(F.col(text_col)).alias("squeezed"))
             .select("id", "chars", "squeezed", F.char_length(text).alias("size"),
                     F.xxhash64(F.left(text, F.lit(HEAD_CHARS))).alias("head")))
    slot = _slot(slots)
    marked = texts.join(F.broadcast(_shared_slots(texts, slots)), F.shiftright(slot, 6) == F.col("word"), "left")
    shared = F.coalesce(F.getbit("bits", (slot % 64).cast("int")) == 1, F.lit(False))
    digest = F.sha2("squeezed", 256)
    rows = saved(marked.select("id", "chars", F.when(shared, digest).alias("digest"),
                               *([digest.alias("text_sha256")] if hash_all else [])), "text-hashes")
    best = F.min(F.struct((-F.col("chars")).alias("fewer"), F.col("id").isNull().alias("no_id"), F.col("id")))
    groups = saved(rows.where("digest is not null").groupBy("digest")
                   .agg(F.count("*").alias("group_size"), best.getField("id").alias("keep_id")).where("group_size > 1"),
                   "copies")
    found = join_groups(rows, groups, "digest", "group_size")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        F.col("id").eqNullSafe(keep).alias("kept"), *(["text_sha256"] if hash_all else []))
