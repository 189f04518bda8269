"""Ids and decoded texts against the tokenizer run on whole texts."""

import os

import numpy as np
from tokenizers import Tokenizer

from hedonic.llm.word_bpe import encode_and_decode

FOLDER = os.environ["TOKENIZER_DIR"]


def test_equals_tokenizer_on_whole_texts(spark):
    texts = [None, "", "  \n ", "Hello,  WORLD!! it's they'll 'sun 'Tis x'll", "a<|endoftext|>b <|STARTOFTEXT|> <|startoftext|>",
             "ΟΔΟΣ Σ İstanbul É é ́x  nb sp \x1c\x1d \u0085z", "日本語 🙂🙂 ½ ² १२३ 12345", "x" * 30_000, "many words " * 20_000]
    texts += [f"word{i % 37} Other-{i % 11}, the {i}" for i in range(400)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[3], "y"), (3, texts[3], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = encode_and_decode(docs, FOLDER).toPandas()
    assert len(out) == len(rows)
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    for row in out.itertuples():
        want = tokenizer.encode(texts[3 if np.isnan(row.doc_id) else int(row.doc_id)] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == tokenizer.decode(want, skip_special_tokens=False)
    assert encode_and_decode(docs.limit(0), FOLDER).count() == 0
