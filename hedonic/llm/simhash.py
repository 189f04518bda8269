"""Near-duplicate texts by SimHash fingerprints, linked through BK-trees.

Two fingerprints that differ in at most ``r`` bits agree on at least two of ``r + 2`` equal bands.  Each fingerprint is
therefore filed under every pair of its bands, and one BK-tree per file finds the links inside it: no link is lost and
no fingerprint meets more than those that share half its bits.  Files that many fingerprints share are split once more
by the same rule over the remaining bits, which bounds each tree.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import connected_components, merge_roots, roots_of, saved

SEED = 42
ALL_BITS = (1 << 64) - 1
#: Fingerprints in a file from which it is split by further bits.
SPLIT_ABOVE = 2_000


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles as an unsigned number.

    A-Z count as lower case and only ASCII white space separates words.  Each shingle votes with the bits of its XXH64;
    a bit is set if over half the votes are.  A text shorter than a shingle is one shingle; one without words has 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    votes = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


class BKTree:
    """Tree over 64-bit keys in which each node's children are keyed by their Hamming distance to it."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.children = keys, {}
        pending = [np.arange(len(keys))]
        while pending:
            members = pending.pop()
            node, rest = int(members[0]), members[1:]
            away = np.bitwise_count(keys[rest] ^ keys[node])
            self.children[node] = {}
            for distance in np.unique(away):
                part = rest[away == distance]
                self.children[node][int(distance)] = int(part[0])
                pending.append(part)

    def within(self, probes: np.ndarray, radius: int):
        """Yield (node, indexes of the probes within ``radius`` of it); follows only edges that can lead to some."""
        pending = [(0, np.arange(len(probes)))]
        while pending:
            node, live = pending.pop()
            away = np.bitwise_count(probes[live] ^ self.keys[node]).astype(np.int16)
            if len(hits := live[away <= radius]):
                yield node, hits
            for distance, child in self.children[node].items():
                if len(near := live[np.abs(away - distance) <= radius]):
                    pending.append((child, near))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _band_masks(free: int, radius: int) -> list[int]:
    """Masks of all pairs of the ``radius + 2`` bands into which the set bits of ``free`` are cut."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    bands = [sum(part.tolist()) for part in np.array_split(np.array(bits, dtype=object), radius + 2) if len(part)]
    return [a | b for a, b in combinations(bands, 2)] or [free]


def link_fingerprints(nodes: DataFrame, max_bits: int, split_above: int = SPLIT_ABOVE) -> DataFrame:
    """Links (src, dst) that connect the distinct fingerprints of ``nodes`` (node long, fingerprint long).

    Fingerprints within ``max_bits`` bits are connected, directly or over others; of a dense group only a spanning
    forest is returned, never all pairs.
    """
    first = _band_masks(ALL_BITS, max_bits)
    second = [[mask | more for more in _band_masks(ALL_BITS & ~mask, max_bits)] for mask in first]
    fingerprint = F.col("fingerprint")

    def files(number: int, masks: list[int]):
        return [F.struct(F.lit(number + i).alias("band"), fingerprint.bitwiseAND(F.lit(_signed(m))).alias("bits"))
                for i, m in enumerate(masks)]

    filed = nodes.select("node", "fingerprint", F.inline(F.array(*files(0, first))))
    sizes = filed.groupBy("band", "bits").agg(F.count("*").alias("size")).where("size > 1")
    finer = F.coalesce(*(F.when(F.col("band") == i, F.array(*files(len(first) * (i + 1), masks)))
                         for i, masks in enumerate(second)))
    same = F.array(F.struct(F.col("band"), F.col("bits")))
    groups = (filed.join(sizes, ["band", "bits"])
              .select("node", "fingerprint", F.inline(F.when(F.col("size") > split_above, finer).otherwise(same)))
              .groupBy("band", "bits").agg(F.collect_list("node").alias("nodes"), F.collect_list("fingerprint").alias("keys"))
              .where(F.size("nodes") > 1).select("nodes", "keys"))

    def search(batches):
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for ids, keys in zip(batch["nodes"], batch["keys"]):
                keys, parent = np.asarray(keys).view(np.uint64), np.arange(len(keys))
                for _, hits in BKTree(keys).within(keys, max_bits):
                    if len(hits) > 1:
                        merge_roots(parent, hits)
                root = roots_of(parent, parent)
                linked = root != np.arange(len(keys))
                found.append(np.stack([np.asarray(ids)[linked], np.asarray(ids)[root[linked]]]))
            src, dst = np.concatenate(found, axis=1)
            yield pd.DataFrame({"src": src, "dst": dst})

    return groups.mapInPandas(search, "src long, dst long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: ``id_col``, fingerprint (long, the 64 bits as a signed number) and component_id, the
    smallest id that can be reached.  Null and empty texts have fingerprint 0 and are linked like any other.  A row
    without an id gets a component, but never names one, unless all rows of its fingerprint lack an id: then it is null.
    Other columns of ``docs`` are not read; an empty table gives an empty result.
    """
    hashed = F.pandas_udf(lambda texts: pd.Series([simhash(t, shingle) for t in texts], dtype="uint64").astype("int64"), "long")
    prints = saved(docs.select(F.col(id_col).cast("long").alias("id"), hashed(F.col(text_col)).alias("fingerprint")), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("node")).where("node is not null")
    reached = connected_components(link_fingerprints(nodes, max_bits))
    component = saved(nodes.join(reached, "node", "left")
                      .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "components")
    return prints.join(component, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """``docs`` without the rows whose group, as near_duplicates() finds it, has a smaller id; all columns stay.

    Rows without an id can't be told apart and stay, and so do repeated rows under the group's smallest id.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    later = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(later, id_col, "left_anti").select(docs.columns)
