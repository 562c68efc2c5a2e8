import hashlib
import re

import numpy as np

from lakeward.llm import exact_dedup
from lakeward.llm.exact_dedup import exact_duplicates
from lakeward.llm.textblocks import content_cuts


def brute(rows):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    out = {}
    for i, t in plain.items():
        same = [j for j, u in plain.items() if u == t]
        out[i] = (min(same), len(same), i == min(same), hashlib.sha256(t.encode()).hexdigest())
    return out


def rows(spark):
    long = " ".join(f"word{i * 7919 % 1013}" for i in range(30_000))
    texts = ["a b", "a \t\n b", None, "", " ", "\n", "a b ", long, long.replace(" ", "\n", 50), long + "x", "é" * 9000, "é" * 9000, "é" * 9001]
    return [(i * 3 % 17, t) for i, t in enumerate(texts)]


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_equal_texts_share_a_group(spark):
    data = rows(spark)
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in data], "doc_id long, text string, recipe string, name int")
    assert found(exact_duplicates(docs)) == brute(data)


def test_names_shared_by_different_chunks_do_not_join_texts(spark, monkeypatch):
    # A constant name for every chunk: the verified contents must tell texts apart.
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda c: exact_dedup.F.length(c).cast("bigint") * 0)
    data = [(1, "one"), (2, "two"), (3, "one"), (4, None)]
    assert found(exact_duplicates(spark.createDataFrame(data, "doc_id long, text string"))) == brute(data)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    got = exact_duplicates(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], schema)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_cuts_follow_content_not_place():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 123, 50_000).astype(np.uint8)
    other = rng.integers(97, 123, 777).astype(np.uint8)
    alone = content_cuts(text, np.array([0, len(text)]), 512, 4096)
    after = content_cuts(np.r_[other, text], np.array([0, len(other), len(other) + len(text)]), 512, 4096)
    assert (after[after >= len(other)] - len(other)).tolist() == alone.tolist()
    assert np.diff(alone).max() <= 4096
