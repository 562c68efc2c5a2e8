import random
import re

import pytest

from lakeward.llm.decontamination import benchmark_passages, with_coverage

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window=13):
    out = {}
    for doc, text in docs:
        have, hit, found = words(text), set(), set()
        for item, passage in items:
            want = words(passage)
            n = min(window, len(want))
            for a in range(len(want) - n + 1) if want else ():
                for b in range(len(have) - n + 1):
                    if have[b : b + n] == want[a : a + n]:
                        hit |= set(range(b, b + n))
                        found.add(str(item))
        out[doc] = (len(have), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(have))
    return out


def cases():
    rng = random.Random(3)
    # Few distinct words, so that passages overlap, repeat and nearly match.
    say = lambda n, k: " ".join(rng.choice("Ab cd é9 f-g".split()[:k]) for _ in range(n))
    items = [(i, say(rng.randint(1, 30), 4)) for i in range(12)] + [(20, None), (21, "?!"), (3, say(15, 3)), (22, "x y")]
    docs = [(i, say(rng.randint(0, 120), 4)) for i in range(30)]
    docs += [(40, None), (41, ""), (42, "X, y! " * 3), (43, "lone " * 500 + items[4][1]), (44, items[5][1])]
    return docs, items


@pytest.mark.parametrize("block_words", [200_000, 60])
def test_passages_match_brute_force(spark, block_words):
    docs, items = cases()
    df = spark.createDataFrame([(d, t, "n") for d, t in docs], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = with_coverage(benchmark_passages(df, bench, block_words=block_words)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in got} == brute(docs, items)


def test_clean_text_drops_only_the_passage(spark):
    item = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, f"Before, {item.upper()}; after."), (2, "clean")], "doc_id long, text string")
    got = benchmark_passages(docs, spark.createDataFrame([("a", item)], "item_id string, text string")).collect()
    assert {r.doc_id: r.clean_text for r in got} == {1: "Before, ; after.", 2: None}


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    none = spark.createDataFrame([], items)
    assert benchmark_passages(spark.createDataFrame([], docs), none).count() == 0
    got = benchmark_passages(spark.createDataFrame([(1, "a b")], docs), none).first()
    assert (got.n_words, got.spans, got["items"]) == (2, [], [])
