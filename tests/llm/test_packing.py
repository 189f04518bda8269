"""Packed sequences against another tokenizer: every id once, little padding, few cuts."""

import os

import numpy as np
from tokenizers import Tokenizer

from hedonic.llm.packing import Sequences, pack

FOLDER = os.environ["TOKENIZER_DIR"]


def test_every_id_lies_in_one_piece(spark):
    texts = [None, "", " ", "one two  three\n\n x", "a<|endoftext|>b <|endoftext|>", "it's ÄÖ 日本語 12345 🙂  x", "x" * 50_000, "word " * 9_000]
    texts += [f"text {i} " * (i % 700) for i in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "again"), (None, "no id", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    out = pack(docs, FOLDER).toPandas()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        mine = out[out.doc_id == i].sort_values(["start", "sequence_id"])
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (mine.doc_tokens == len(want)).all()
        if i != 3:
            assert np.frombuffer(b"".join(mine.tokens), "<u4").tolist() == want
            assert mine.start.tolist() == [0, *np.cumsum(mine.length)[:-1]]
    assert out[out.doc_id == 3].length.sum() == 2 * len([*tokenizer.encode(texts[3]).ids, 0])
    assert out.doc_id.isna().sum() >= 1
    for _, sequence in out.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert (total := sequence.length.sum()) <= 1024 and (total > 1024 - 16 or total & (total - 1) == 0)
    assert pack(docs.limit(0), FOLDER).count() == 0


def packed(sizes, capacity=1024):
    sequences = Sequences(0, capacity)
    for doc, size in enumerate(sizes):
        sequences.add(doc, np.arange(size, dtype="<u4"))
    sequences.finish()
    found = {}
    for doc, start, data, total, number, offset in sequences.done:
        found.setdefault(doc, []).append((start, np.frombuffer(data, "<u4")))
        assert total == sizes[doc]
    for doc, size in enumerate(sizes):
        assert np.array_equal(np.concatenate([ids for _, ids in sorted(found[doc], key=lambda p: p[0])]), np.arange(size))
    return sequences.done, found


def test_short_texts_stay_whole_and_little_is_padded():
    rng = np.random.default_rng(1)
    sizes = np.minimum(rng.lognormal(6, 1, 4_000).astype(int) + 1, 30_000).tolist()
    done, found = packed(sizes)
    short = [doc for doc, size in enumerate(sizes) if size < 1024]
    assert np.mean([len(found[doc]) == 1 for doc in short]) > 0.9
    used = {}
    for _, _, data, _, number, _ in done:
        used[number] = used.get(number, 0) + len(data) // 4
    padding = sum(1024 - n for n in used.values() if n & (n - 1))
    assert padding < 0.01 * sum(sizes)
    assert sum(n < 1000 for n in used.values()) <= 10


def test_any_sizes_are_packed_whole():
    rng = np.random.default_rng(2)
    for capacity in (1, 2, 64, 1024):
        for high in (2, 20, 600, 5_000):
            packed(rng.integers(1, high, 200).tolist(), capacity)
    packed([1] * 3_000)
    packed([513] * 500)
