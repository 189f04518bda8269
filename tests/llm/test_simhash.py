"""SimHash groups against brute force, and links of components against plain search."""

import random

import numpy as np
import pytest
import xxhash

from hedonic.llm.graph import connected_components
from hedonic.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates, simhash


def plain_simhash(text):
    words, word = [], ""
    for c in text or "":
        c = c.lower() if "A" <= c <= "Z" else c
        if c in " \t\n\x0b\x0c\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c
    words += [word] * bool(word)
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    votes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in votes) > len(votes)) if votes else 0


def components(nodes, linked):
    left, out = set(nodes), {}
    while left:
        first = min(left)
        group, todo = {first}, [first]
        while todo:
            at = todo.pop()
            near = {x for x in left - group if linked(at, x)}
            group |= near
            todo += near
        out |= dict.fromkeys(group, first)
        left -= group
    return out


def test_simhash_matches_definition():
    for text in [None, "", " \n", "One", "one TWO", "a b c", "Á B\x0bc\x1cd é x", "x y z " * 50, "it's a test, of ÄÖ words\t\tand more"]:
        assert simhash(text) == plain_simhash(text)


@pytest.mark.parametrize("split_above", [2_000, 5])
def test_all_links_within_distance_are_found(spark, split_above):
    rng = random.Random(5)
    keys = {rng.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for key in list(keys):
        for _ in range(6):
            key ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            keys.add(key)
            key ^= 1 << rng.randrange(64)
    nodes = list(enumerate(sorted(keys)))
    signed = [(i, k - (1 << 64) if k >> 63 else k) for i, k in nodes]
    df = spark.createDataFrame(signed, "node long, fingerprint long")
    found = dict(connected_components(link_fingerprints(df, 2, split_above)).toPandas().itertuples(index=False, name=None))
    key = dict(nodes)
    assert {i: found.get(i, i) for i in key} == components(key, lambda a, b: (key[a] ^ key[b]).bit_count() <= 2)


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, None)]
    found = dict(connected_components(spark.createDataFrame(links, "src long, dst long")).toPandas().itertuples(index=False, name=None))
    assert found == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 160)}


def test_near_duplicates_with_odd_rows(spark):
    rng = random.Random(1)
    base = [rng.choice("abcdefgh") * 3 + str(rng.randrange(90)) for _ in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:-1] + ["end"]), None, "", "  ", "other words here", "long " * 40_000]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, "other words here", "y", 1), (6, "other words here", "x", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    out = near_duplicates(docs).toPandas()
    assert len(out) == len(rows)
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {int(r.doc_id): int(r.component_id) for r in out.itertuples() if not np.isnan(r.doc_id)} == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "same text in all three", 1), (2, "Same text in ALL three", 2), (9, "something else entirely here now", 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.node for r in kept.collect()) == [2, 3, 4]
