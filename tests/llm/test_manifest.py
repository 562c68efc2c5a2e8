"""Merkle manifest against a plain tree built from the stated rules."""

import hashlib
import random

from pyspark.sql import functions as F

from lakeward.llm.manifest import dataset_manifest, proof_digest

COLUMNS = "doc_id bigint, source string, lang string, n_chars int, text string, node string, at int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(leaves):
    """The root, and each leaf's siblings level by level."""
    level, groups, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        parents, merged = [], []
        for at in range(0, len(level), 3):
            for own in range(at, min(at + 3, len(level))):
                for i in groups[own]:
                    proofs[i] += [n for j, n in enumerate(level[at : at + 3], at) if j != own]
            parents.append(h(*level[at : at + 3]))
            merged.append(sum(groups[at : at + 3], []))
        level, groups = parents, merged
    return level[0], proofs


def expected(rows):
    subs, proofs = {}, {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subs[source], found = tree([leaf(r) for r in own])
        proofs |= {(r[0], leaf(r), source): p for r, p in zip(own, found)}
    root, above = tree(list(subs.values()))
    above = dict(zip(subs, above))
    return {(d, l, subs[s], root, h(*p, *above[s])) for (d, l, s), p in proofs.items()}


def rows_of(result):
    rows = result.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof"))).collect()
    return [tuple(r) for r in rows]


def test_equals_plain_tree(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["web", "web", "web", "Ä", None, "z"]), rng.choice(["en", None]), i % 7 or None, f"line {i}\n" * (i % 4), "x", 1)
            for i in range(100)]
    rows += [(200, "lone", None, None, None, None, None), (None, "web", "en", 1, "", "x", 1), (5, "web", "de", 2, "same id", "x", 1)]
    got = rows_of(dataset_manifest(spark.createDataFrame(rows, COLUMNS)))
    assert len(got) == len(rows) and set(got) == expected(rows)


def test_finds_changed_records(spark):
    rows = [(i, f"s{i % 2}", "en", 3, "a\nb" if i % 3 else "ab", None, None) for i in range(20)]
    result = dataset_manifest(spark.createDataFrame(rows, COLUMNS), F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    checked = {r.doc_id: r for r in result.collect()}
    assert all(r.verified == (r.doc_id % 3 == 0) == (r.folded_root == r.root) for r in checked.values())


def test_one_record_and_none(spark):
    one = dataset_manifest(spark.createDataFrame([(1, "s", "en", 1, "a", None, None)], COLUMNS)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.verified and one.proof == []
    assert dataset_manifest(spark.createDataFrame([], COLUMNS)).count() == 0


def test_equal_rows_each_have_a_proof(spark):
    rows = [(7, "s", "en", 1, "a", None, None)] * 4
    got = dataset_manifest(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == 4 and all(r.verified for r in got)
