"""Filter audit against running the filters one after the other, in every order."""

import random
from itertools import permutations

import numpy as np

from hedonic.llm.filter_audit import audit_filters, merged, outside


def fails(text, doc, rows):
    words = text.split()
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in rows)}


def plain(rows, labels):
    out = {}
    for part in {p or "" for _, _, p in rows}:
        docs = [(d, fails(t or "", d, rows)) for d, t, p in rows if (p or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[1][f]]
                left = [d for d in left if not d[1][f]]
                total[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(d[1][f] for d in docs) - len(gone),
                    sum(d[1][f] and sum(d[1].values()) == 1 for d in docs),
                    *(sum(labels.get(d[0], (0, 0))[i] == 1 for d in gone) for i in (0, 1))]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_matches_running_the_filters(spark):
    rng = random.Random(4)
    rows, labels = [], {}
    for doc in range(150):
        words = [rng.choice("abcdefghij") * rng.randint(1, 40) for _ in range(rng.choice([150, 230, 600]))]
        text = " ".join(words) + " UPPER CASE" * rng.choice([0, 0, 300]) + rng.choice(["", "", " 5 %"])
        rows.append((doc * 7 % 151, text if rng.random() < 0.8 or not rows else rng.choice(rows)[1], rng.choice(["en", "de", None])))
        if doc % 3:
            labels[doc] = (rng.choice([0, 1, None]), rng.choice([0, 1]))
    rows += [(200, None, "en"), (201, "", "empty"), (202, "a\x0bb", "fr"), (203, "w " * 50_000, "long"), (None, None, "fr"), (None, "clean " * 3, "fr")]
    rows += [(204, " ".join(f"w{i}" for i in range(300)), "clean")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, row int").repartition(3)
    marks = spark.createDataFrame([(d, *v) for d, v in labels.items()] + [(None, 1, 1), (1, *labels[1])], "doc_id long, quality int, toxic int")
    found = audit_filters(docs, marks).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == plain(rows, labels)
    assert len(found) == 600 * len({p or "" for _, _, p in rows})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_sorted_lists():
    rng = np.random.default_rng(3)
    for sizes in [(0, 0), (0, 5), (5, 0), (200, 3), (3, 200), (90, 90)]:
        a, b = (np.unique(rng.integers(0, 250, n)) for n in sizes)
        assert outside(a, b).tolist() == sorted(set(a) - set(b))
        assert merged(a, b).tolist() == sorted(set(a) | set(b))
