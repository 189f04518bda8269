"""Secret scans on credentials made up for this test."""

import random

from hedonic.llm.secrets import MASK, find_candidates, label_findings, mask_secrets, scan_secrets, with_features


def made_up(rng, kind):
    value = "".join(rng.choices("0123456789abcdef" if kind == "hex" else "ABCDEFGHabcdefghijk0123456789", k=40))
    return value


def test_forest_separates_held_out_findings(spark):
    rng, rows, secret = random.Random(2), [], set()
    for i in range(400):
        value = made_up(rng, rng.choice(["hex", "mixed"]))
        number = "".join(rng.choices("0123456789", k=16))
        line = [f'{rng.choice(["token", "api_key", "SECRET"])} = "{value}"', f"card {number}", f"commit {value} merged",
                f"open example-template-file-{i}-version2 now"][i % 4]
        rows.append((i, f"some words {line} more\nwords", "src"))
        if i % 4 == 0:
            secret.add((i, value))
    rows += [(None, 'password: "' + made_up(rng, "hex") + '"', None), (1000, None, "x"), (1001, "", "x"), (0, rows[0][1], "x"),
             (1002, "word " * 50_000 + 'token="' + made_up(rng, "hex") + '"', "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = scan_secrets(docs).toPandas()
    assert len(found) == 400 + 3
    kept = found[found.is_secret]
    assert {(int(i), c) for i, c in zip(kept.doc_id, kept.candidate) if i < 1000} == secret
    assert kept.doc_id.isna().sum() == 1 and (kept.doc_id == 1002).sum() == 1
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    texts = masked.toPandas()
    assert len(texts) == len(rows)
    assert texts.text.fillna("").str.contains(MASK, regex=False).sum() == 100 + 3
    assert scan_secrets(docs.limit(0)).count() == 0
    assert mask_secrets(docs.where("doc_id > 999")).count() == 3


def test_given_credentials_of_any_length_and_signs(spark):
    # All credentials here are made up for this test.
    given = {1: ('password = "hunter2hunter2" here', "hunter2hunter2"), 2: ("see postgres://app:Xk29fLq8Zw@db1/prod now", "Xk29fLq8Zw"),
             3: ("Server=db1;Password=p$4!x,Z9;User Id=app", "p$4!x,Z9"), 4: ('api_key: "QwErTyUiOpAsDfGhJk"', "QwErTyUiOpAsDfGhJk"),
             5: ("passphrase = 'correct horse\tbattery 9 staple'", "correct horse\tbattery 9 staple"), 6: ("a cat, pwd=a9, a dog", "a9"),
             7: ("my-long-secret-identifier-name = 'k7#Lm2'", "k7#Lm2"), 8: ("<password>t0psy-turvy</password>", "t0psy-turvy"),
             9: ('password: str = "Zu8$kw"', "Zu8$kw"), 10: ("redis://:n0p@ss@cache", "n0p@ss")}
    rng = random.Random(3)
    rows = [(i, text) for i, (text, _) in given.items()]
    rows += [(100 + i, f'token = "{made_up(rng, "hex")}" card {"".join(rng.choices("0123456789", k=16))}') for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = scan_secrets(docs).where("doc_id < 100").toPandas()
    assert {(int(i), c) for i, c in zip(found.doc_id, found.candidate)} == {(i, value) for i, (_, value) in given.items()}
    assert found.is_secret.all(), found
    texts = {r.doc_id: r.text for r in mask_secrets(docs).where("doc_id < 100").collect()}
    assert texts == {i: text.replace(value, MASK) for i, (text, value) in given.items()}


def test_short_values_are_masked_only_where_they_are_given(spark):
    # Made-up passwords that are also common words or numbers.
    docs = spark.createDataFrame([(1, "a cat sat; pwd=cat and password='7' for 7 cats")], "doc_id long, text string")
    found = find_candidates(docs).collect()
    assert {(r.candidate, r.before) for r in found} == {("cat", "cat sat;"), ("7", "pwd=cat and")}
    text = docs.first().text
    for r in found:
        text = text.replace(r.place, r.cover)
    assert text == f"a cat sat; pwd={MASK} and password='{MASK}' for 7 cats"


def test_forest_finds_credentials_that_no_text_names(spark):
    # All credentials here are made up for this test.
    rng = random.Random(5)
    rows, unnamed = [], set()
    for i in range(300):
        value = made_up(rng, "mixed")
        if i % 10:
            rows += [(2 * i, f'see token = "{value}" here'), (2 * i + 1, f"they sent {value} by mail")]
        else:  # held out: clear cases say nothing about this value
            rows.append((2 * i + 1, f"they sent {value} by mail"))
            unnamed.add(value)
        rows.append((10_000 + i, f'they sent {"".join(rng.choices("0123456789", k=16))} by mail or the example-template-file-{i}-version2'))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = label_findings(with_features(find_candidates(docs))).toPandas()
    assert labels[labels.candidate.isin(unnamed)].label.isna().all()
    found = scan_secrets(docs).toPandas()
    assert found[found.candidate.isin(unnamed)].is_secret.mean() > 0.9
    assert not found[found.doc_id >= 10_000].is_secret.any()
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    for r in found.itertuples():
        assert (r.candidate in masked[r.doc_id]) != r.is_secret
