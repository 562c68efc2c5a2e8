import random
import re

import numpy as np
import pytest

from lakeward.llm.components import connected_components
from lakeward.llm.near_dedup import estimated_jaccard, near_duplicates, registers


def shingles(text, size):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def components(nodes, links):
    of = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def brute(docs, size=5):
    sets = {i: shingles(t, size) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    of = components(sets, links)
    return {i: (len(sets[i]), of[i], of[i] == i) for i in sets}


def documents():
    rng = random.Random(2)
    say = lambda n: [rng.choice("abcdefghijklmnop") + str(rng.randint(0, 99)) for _ in range(n)]
    docs, base = [], say(150)
    for i in range(60):  # copies with more and more edits: chains of links, and texts just beyond the threshold
        text = list(base)
        for _ in range(rng.randint(0, 7)):
            text[rng.randrange(len(text))] = "edit"
        docs.append(" ".join(text))
    docs += [docs[3].upper(), docs[3].replace(" ", " \n"), " ".join(say(4000)), "one", "ONE ", "one two", "", " \t", None, "a b c d", "a b c d e"]
    docs += [" ".join(say(40)) for _ in range(10)]
    ids = rng.sample(range(1000), len(docs))
    return list(zip(ids, docs))


@pytest.mark.parametrize("size", [4, 5])
def test_components_match_brute_force(spark, size):
    docs = documents()
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(df, words=size).collect()}
    assert got == brute(docs, size)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    got = near_duplicates(spark.createDataFrame([(2, "a b"), (2, "a b"), (None, "a b"), (None, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 1, 2), (2, 1, 2), (2, 1, 2)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_estimates_are_close():
    rng = np.random.default_rng(4)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for common in (0, 1000, 2800):
        a, b = pool[: 1500 + common // 2], pool[1500 - common // 2 :]
        true = len(np.intersect1d(a, b)) / 3000
        row = registers([np.sort(a), np.sort(b)])
        assert abs(estimated_jaccard(row[:1], row[1:], np.array([len(a)]), np.array([len(b)]))[0] - true) < 0.15


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    random.Random(1).shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
