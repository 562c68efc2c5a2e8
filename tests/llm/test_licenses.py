import math
import random
import re

from lakeward.llm.licenses import BLOCK_END, PHRASES, license_notices, template_matches, window_words, wrapped_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_match_brute_force(spark):
    rng = random.Random(6)
    parts = ["MIT", "mit", "License", "license,", "gnu", "general", "public", "cc", "BY", "by-nc", "apache", "é", "-", "mitlicense", "accby"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 80))) for _ in range(60)]
    texts += [None, "", "MIT\nLicense mit license", "gnu general public license " * 300]
    df = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    for r in license_notices(df).collect():
        have = WORD.findall((texts[r.doc_id] or "").lower())
        at = [(i, label) for p, label in PHRASES.items() for i in range(len(have)) if have[i : i + len(p.split())] == p.split()]
        assert (r.n_words, list(r.places), list(r.base_labels)) == (len(have), sorted(i for i, _ in at), sorted({x for _, x in at}))
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1 and (r.score == 1 or not at)


def test_template_join_misses_no_block(spark):
    rng = random.Random(7)
    pool = [f"t{i}" for i in range(14)]
    templates = [(f"l{k}", " ".join(rng.sample(pool, k))) for k in (1, 3, 5, 8, 10, 12)]
    texts = ["\n".join(" ".join(rng.choices(pool + ["x", "y"], k=rng.randint(1, 30))) for _ in range(6)) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.block, r.label) for r in template_matches(df, templates, 0.8).collect()}
    want = {
        (i, b, label) for i, t in enumerate(texts) for b, block in enumerate(re.split(BLOCK_END, t)) for label, template in templates
        if len(set(template.split()) & set(WORD.findall(block))) >= math.ceil(0.8 * len(template.split()) - 1e-9)
    }
    assert got == want and want


def test_windows_match_brute_force(spark):
    rng = random.Random(8)
    pool = [f"t{i}" for i in range(14)]
    templates = [(f"l{k}", " ".join(rng.sample(pool, k))) for k in (1, 3, 5, 8, 10, 12)]
    texts = ["\n".join(" ".join(rng.choices(pool + ["x", "y"] * 4, k=rng.randint(1, 6))) for _ in range(9)) for _ in range(60)]
    got = {(r.doc_id, r.label, round(r.containment, 6)) for r in wrapped_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), templates, 0.8).collect()}
    want = set()
    for i, text in enumerate(texts):
        have = WORD.findall(text)
        for label, template in templates:
            size, span = len(template.split()), window_words(template)
            best = max(len(set(template.split()) & set(have[at : at + span])) for at in range(len(have)))
            if best >= math.ceil(0.8 * size - 1e-9):
                want.add((i, label, round(best / size, 6)))
    assert got == want and {label for _, label, _ in want} >= {"l5", "l8"}


def test_wrapped_notices(spark):
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    mpl = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at the address below."""
    docs = [(1, f"Some file\n{bsd}\n"), (2, mpl), (3, bsd.replace("\n", "\r\n")), (4, "Use in source\nor binary forms\nis permitted")]
    got = {r.doc_id: list(r.labels) for r in license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: ["bsd"], 2: ["mpl-2.0"], 3: ["bsd"], 4: []}


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    rows = [(None, "Licensed under CC BY-NC 4.0."), (1, "Released under the MIT Licence."), (1, "x"), (2, None)]
    got = sorted((r.doc_id or 0, r.n_words, ",".join(r.labels), round(r.score, 2)) for r in license_notices(spark.createDataFrame(rows, schema)).collect())
    assert got == [(0, 7, "cc-by,cc-by-nc-4.0", 1.0), (1, 1, "mit", 0.8), (1, 5, "mit", 0.8), (2, 0, "", 0.0)]
    assert license_notices(spark.createDataFrame([], schema)).count() == 0
