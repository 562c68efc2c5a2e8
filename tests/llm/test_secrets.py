import hashlib
import random

from lakeward.llm.secrets import find_candidates, secrets_in

DOCS = "doc_id long, text string"


def corpus(n=120):
    """Made-up texts with invented tokens, card numbers, commit ids and mail addresses."""
    rng = random.Random(12)
    hexes = lambda k: "".join(rng.choice("0123456789abcdef") for _ in range(k))
    docs, secret, harmless = [], set(), set()
    for i in range(n):
        word = lambda: rng.choice(["river", "garden", "window", "people", "again"])
        text, value = [word() for _ in range(30)], hexes(40)
        if i % 4 == 0:
            text[10:10] = ["token", "=", f'"{value}"']
            secret.add(value)
        elif i % 4 == 1:
            text[10:10] = ["commit", value]
            harmless.add(value)
        elif i % 4 == 2:
            value = "4" + "".join(rng.choice("0123456789") for _ in range(15))
            text.insert(4, value)
            harmless.add(value)
        docs.append((i, " ".join(text)))
    return docs, secret, harmless


def digest(value):
    return hashlib.sha256(value.encode()).hexdigest()


def test_forest_keeps_secrets_and_drops_identifiers(spark):
    docs, secret, harmless = corpus()
    table = spark.createDataFrame([(i, t, 1.0) for i, t in docs], "doc_id long, text string, label double")
    got = {r.value_sha256: r.secret for r in secrets_in(table).collect()}
    assert got == {**{digest(v): True for v in secret}, **{digest(v): False for v in harmless}}


def test_every_value_named_as_a_secret_is_judged(spark):
    # All values are made up.
    named = {
        'password = "hunter2!"': "hunter2!", "db_password: Ab1.c$d@e!f": "Ab1.c$d@e!f", "pwd='x y\tz 9'": "x y\tz 9",
        "API_KEY=kqzvwxjhgfdsapoiuytrewqmnb,": "kqzvwxjhgfdsapoiuytrewqmnb", '{"secret": "a\\"b", "n": 1}': 'a\\"b',
        "Authorization: Bearer ab.cd.ef": "ab.cd.ef", "my-token-2=a1b2c3d4e5f6a7b8c9d0": "a1b2c3d4e5f6a7b8c9d0",
        "token => a1b2c3d4e5f6a7b8c9d0!x": "a1b2c3d4e5f6a7b8c9d0!x", r'"{\"passwd\": \"q7!\"}"': "q7!",
    }
    docs = [(i, f"some  words\n{text} and more") for i, text in enumerate(named)]
    found = find_candidates(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: r.value for r in found} == dict(enumerate(named.values())) and len(found) == len(docs)
    assert all(r.named and r.value.split()[0] in r.word and r.word == docs[r.doc_id][1].split()[r.word_no] for r in found)


def test_forest_keeps_short_passwords(spark):
    docs, _, harmless = corpus()
    short = ["r7!kQ2.x", "Zp4$w@9tLq", "m3Xv8Rb1"]  # made up
    docs += [(1000 + i, f'river garden password = "{v}" window') for i, v in enumerate(short)]
    got = {r.value_sha256: r.secret for r in secrets_in(spark.createDataFrame(docs, DOCS)).collect()}
    assert all(got[digest(v)] for v in short) and not any(got[digest(v)] for v in harmless)


def test_odd_rows(spark):
    value = "a1b2c3d4e5f6a7b8c9d0"  # made up
    rows = [(1, None), (2, ""), (None, f"password: {value}"), (3, f"x {value}"), (3, f"x {value}"), (4, "word " * 20_000 + value)]
    got = secrets_in(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.word_no, r.n_chars, r.score) for r in got) == [(0, 1, 20, 1.0), (3, 1, 20, 1.0), (3, 1, 20, 1.0), (4, 20_000, 20, 1.0)]
    assert secrets_in(spark.createDataFrame([], DOCS)).count() == 0
