"""Exact duplicates against a plain comparison of all texts."""

import hashlib
import re

import pytest

from hedonic.llm.exact_dedup import exact_duplicates

SPACE = re.compile("[\x20\x09-\x0d]")


def plain(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), doc is None, doc))
    out = []
    for doc, text in rows:
        group = groups[SPACE.sub("", text or "")]
        keep = min(group, key=lambda g: (g[0], g[1], g[2] or 0))[2]
        out.append((doc, keep, len(group), doc == keep, hashlib.sha256(SPACE.sub("", text or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("slots", [1 << 24, 64])
def test_matches_comparison_of_all_texts(spark, slots):
    long = "many words " * 30_000
    texts = ["one two", "onetwo", "one\ttwo \n", "one\x0btw\x0co\r", "one two", "One two", None, "", " \n ", "x" * 300 + "a", "x" * 300 + "b",
             " " + "x" * 300 + "b", long, long + "!", long.replace(" ", "  "), "été \U0001f600", "été\U0001f600"]
    rows = [(100 - i, t) for i, t in enumerate(texts)] + [(98, "one\ttwo \n"), (None, "one two"), (None, "alone"), (7, "same"), (3, "same"), (5, "same")]
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, digest string, size int")
    found = exact_duplicates(df, hash_all=True, slots=slots)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows)


def test_one_group_holds_most_rows(spark):
    df = spark.range(3_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'copied text', concat('text ', id div 2)) as text")
    rows = [tuple(r) for r in df.collect()]
    assert sorted(map(tuple, exact_duplicates(df).collect()), key=str) == [r[:4] for r in plain(rows)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
