"""Encode texts with a word-level BPE vocabulary by encoding each distinct word once, and decode ids again.

The vocabulary drops white space and never merges across it.  Texts are therefore split at white space; each block of
texts is stored as places in its own word list; the lists of all blocks are dealt out by word, so that each distinct word
is encoded by one task, once; and the ids go back to the blocks by their places in the lists.  No word occurrence is
shuffled, and a word that is in every text is sent once per block.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import shuffle_partitions

#: Bytes of text in a block, unless one text is longer, and token ids that a task passes on at once.
BLOCK_BYTES, HELD_IDS = 1 << 23, 1 << 20
#: Distinct words that a task remembers; beyond, it starts a new table and encodes words that come again once more.
KNOWN_WORDS = 1_000_000


@cache
def word_tokenizer(folder: str) -> Tokenizer:
    """The tokenizer file in ``folder``; its vocabulary has fewer than 65,536 entries, so ids fit into two bytes."""
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def pieces(folder: str) -> list[str]:
    """The table of pieces by id, one for each entry of the vocabulary."""
    tokenizer = word_tokenizer(folder)
    return [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]


def _packed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def _unpacked(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _to_blocks(batches, lists: int):
    """Blocks of texts, each with its distinct words in ``lists`` sorted lists by hash.

    A text is stored as its words' places in all lists of its block, one after the other.  The name ``block`` depends on
    the texts, so another pass finds the same ones.
    """
    def block():
        words = np.array(sorted(index), dtype=object)
        number = np.array([zlib.crc32(w) % lists for w in words], np.int64)
        order = np.argsort(number, kind="stable")
        place = np.empty(len(words), "<u4")
        place[np.fromiter(map(index.__getitem__, words[order]), np.int64, len(words))] = np.arange(len(words))
        ends = np.cumsum(np.bincount(number, minlength=lists))
        dealt = [_packed(b"\n".join(part)) if len(part) else b"" for part in np.split(words[order], ends[:-1])]
        places = place[np.concatenate(codes)].view(np.uint8).reshape(-1, 4).T  # like bytes together pack better
        return pd.DataFrame({"block": [np.uint64(name.intdigest()).astype(np.int64)], "ids": [ids], "sizes": [sizes],
                             "places": [_packed(places.tobytes())], "n_words": [len(words)], "words": [dealt]})

    ids, sizes, codes, index, held = [], [], [], defaultdict(count().__next__), 0
    name = xxhash.xxh64(str(TaskContext.get().partitionId()))
    for batch in batches:
        for identity, text in zip(batch["id"].astype(object).where(batch["id"].notna(), None), batch["text"]):
            data = (text or "").encode("utf-8", "surrogatepass")
            if ids and held + len(data) > BLOCK_BYTES:
                yield block()
                ids, sizes, codes, index, held = [], [], [], defaultdict(count().__next__), 0
            words = data.split()
            ids.append(None if identity is None else int(identity))
            sizes.append(len(words))
            codes.append(np.fromiter(map(index.__getitem__, words), "<u4", len(words)))
            held += len(data)
            name.update(data + b"\n")
    if ids:
        yield block()


def encode_and_decode(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text and the text that they decode to.

    Returns one row per input row: id_col, ids (little-endian unsigned 32-bit integers) and decoded.  Null and empty texts
    have no ids and decode to an empty text.  Repeated rows and null ids stay.  Other columns are not read.  The order of
    the input must not change between two passes over it, as for stored tables; otherwise the job fails.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    lists = shuffle_partitions(docs.sparkSession)
    blocks = texts.mapInPandas(lambda batches: _to_blocks(batches, lists),
                               "block long, ids array<long>, sizes array<int>, places binary, n_words int, words array<binary>")

    def encode(batches):
        """Encode the words of each list, every distinct one once."""
        tokenizer, known = word_tokenizer(tokenizer_dir), {}
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                words = _unpacked(row.words).split(b"\n")
                if len(known) > KNOWN_WORDS:
                    known = {}
                new = [w for w in words if w not in known]
                coded = tokenizer.encode_batch([w.decode("utf-8", "surrogatepass") for w in new], add_special_tokens=False)
                known.update((w, np.array(c.ids, "<u4").astype("<u2").tobytes()) for w, c in zip(new, coded))
                found = [known[w] for w in words]
                rows.append((row.block, row.number, _packed(np.array([len(f) // 2 for f in found], "<u4").tobytes()), _packed(b"".join(found))))
            yield pd.DataFrame(rows, columns=["block", "number", "counts", "coded"])

    dealt = blocks.select("block", F.posexplode("words").alias("number", "words")).where(F.octet_length("words") > 0)
    table = dealt.repartition("number").mapInPandas(encode, "block long, number int, counts binary, coded binary")
    tables = table.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("number", "counts", "coded"))).alias("table"))
    joined = blocks.drop("words").join(tables, "block", "left")

    def rebuild(batches):
        piece = np.array(pieces(tokenizer_dir), dtype=object)
        for batch in batches:
            for row in batch.itertuples(index=False):
                parts = [] if row.table is None else row.table
                length = np.frombuffer(b"".join(_unpacked(p["counts"]) for p in parts), "<u4").astype(np.int64)
                coded = np.frombuffer(b"".join(_unpacked(p["coded"]) for p in parts), "<u2").astype("<u4")
                if len(length) != row.n_words:
                    raise RuntimeError("the texts came in another order in the second pass; store them first")
                start = np.cumsum(length) - length
                places = np.frombuffer(_unpacked(row.places), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
                out, held = [], 0
                for identity, words in zip(row.ids, np.split(places, np.cumsum(row.sizes)[:-1])):
                    n = length[words]
                    ids = coded[np.repeat(start[words] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                    out.append((identity, ids.tobytes(), " ".join(piece[ids])))
                    if (held := held + len(ids)) > HELD_IDS:
                        yield _rows(out)
                        out, held = [], 0
                yield _rows(out)

    return joined.mapInPandas(rebuild, "id long, ids binary, decoded string").withColumnRenamed("id", id_col)


def _rows(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["id", "ids", "decoded"])
    return frame.astype({"id": "Int64"})
