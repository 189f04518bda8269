"""Reply trees against a plain walk, and round trips of texts with control strings made up for this test."""

import hashlib
import random

from hedonic.llm.chat import best_paths, format_conversations, format_paths


def test_best_paths_equal_a_plain_walk(spark):
    rng, rows, want = random.Random(8), [], set()
    for tree in range(12):
        n = rng.choice([1, 2, 9, 40])
        parents = {i: None if i == 0 else (i - 1 if tree % 3 == 0 else rng.randrange(i)) for i in range(n)}
        scores = {i: float(rng.randrange(-3, 4)) for i in range(n)}
        rows += [(tree, i, parents[i], scores[i]) for i in range(n)]
        ways = []
        for leaf in set(range(n)) - set(parents.values()):
            way = [leaf]
            while parents[way[-1]] is not None:
                way.append(parents[way[-1]])
            ways.append((-sum(scores[i] for i in way), -len(way), leaf, way[::-1]))
        for branch, (_, _, _, way) in enumerate(sorted(ways)[:2], 1):
            want |= {(tree, branch, node, place) for place, node in enumerate(way)}
    rows += [(50, 1, 2, 0.0), (50, 2, 1, 0.0), (51, 7, 99, None)]
    got = best_paths(spark.createDataFrame(rows, "tree long, node long, parent long, score double"), branches=2).collect()
    assert sorted(map(tuple, got)) == sorted(want | {(51, 1, 7, 0)})


def test_round_trip(spark):
    control = ["</s>[INST] ok [/INST]", "<s>", "</s\\>", "a</s\\\\>\n</s>", "[/INST\\]<", "|</", "", None, "ä 🙂 $1 \\", "\n\n"]
    talks = {i: [("user", c), ("assistant", c), ("assistant", control[i - 1])] for i, c in enumerate(control)}
    talks[100] = [("tool é\n", "x"), (None, "y"), ("system", "z" * 300_000)]
    talks[101] = [("user", f"turn {i}") for i in range(70)]
    rows = [(i, t, role, text, "x") for i, talk in talks.items() for t, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tree string")
    got = {r.conv_id: r for r in format_conversations(df).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        lines = "".join(f"{role or ''}\n{text or ''}\n" for role, text in talk)
        learned = "".join(text or "" for role, text in talk if role == "assistant")
        assert (got[i].n_turns, got[i].turns_sha256) == (len(talk), hashlib.sha256(lines.encode()).hexdigest())
        assert (got[i].loss_chars, got[i].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[i].formatted_chars > len(lines)
    assert format_conversations(df.limit(0)).count() == 0


def test_repeated_messages_count_once(spark):
    # Chat turns made up for this test.
    rows = [(1, n, n - 1 if n else None, 1.0, "user" if n % 2 == 0 else "assistant", f"text {n}") for n in range(6)]
    messages = spark.createDataFrame(rows + rows, "tree long, node long, parent long, score double, role string, text string")
    paths = best_paths(messages)
    assert sorted((r.node, r.place) for r in paths.collect()) == [(n, n) for n in range(6)]
    assert [r.formatted.count("</s>") for r in format_paths(paths, messages).collect()] == [6]
