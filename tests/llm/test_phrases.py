"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

from lakeward.llm import phrases
from lakeward.llm.phrases import collocations

COLUMNS = "doc_id bigint, lang string, text string, phrase string, n int"


def plain(rows, least, best, share=50):
    seen, total = Counter(), Counter()
    for _, lang, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                seen.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for (lang, *words), a in seen.items():
        if len(words) < 2 or a < least:
            continue
        if any(len(o) == 4 and o[0] == lang and n >= least and 100 * n >= share * a and tuple(words) in (o[1:3], o[2:])
               for o, n in seen.items() if len(words) == 2):
            continue
        cuts = [(seen[(lang, *words[:k])], seen[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    out, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            out.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return out


def random_rows(seed, n=120):
    rng = random.Random(seed)
    words = ["New", "york", "city", "a", "THE", "of", "été", "Émile", "x y", "\x00", "日本", "aa", "a-b"]
    ends = [" ", "  ", "\t", ". ", ",", "\n", " ", " ", " new york city "]
    rows = [(i, rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))), "p", 1) for i in range(n)]
    return rows + [(900, "en", None, None, None), (901, "en", "", None, None), (1, "en", "york city york city", None, 3)] * 2


def test_equals_plain_count(spark):
    for seed, best in ((1, 2000), (2, 5)):
        rows = random_rows(seed)
        got = collocations(spark.createDataFrame(rows, COLUMNS), least=5, best=best).collect()
        assert sorted(map(tuple, got)) == sorted(plain(rows, 5, best))


def test_long_text_is_counted_in_steps(spark, monkeypatch):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": ["a b c a b. a b", "c a b c"]})

    def total():
        found = Counter()
        for b in phrases._stripes(4)(iter([batch])):
            for line in "\n".join(b.column("stripes").to_pylist()).split("\n"):
                prefix, *entries = line.split("\t")
                for word, n in (e.split(" ") for e in entries):
                    found[(*prefix.split(" "), word)] += int(n)
        return found

    whole = total()
    assert whole["a", "b", ""] == 4 and whole["a", "b", "c"] == 2 and whole["", "", ""] == 11 and ("b", "c", "a") in whole
    monkeypatch.setattr(phrases, "STEP", 3)
    assert total() == whole


def test_counts_past_64_bits(spark):
    counts = spark.createDataFrame([("en", "a b", 2, 3_000_000_000), ("en", "a", 1, 4_000_000_000), ("en", "b", 1, 5_000_000_000), ("en", "", 0, 10**10)],
                                   "lang string, phrase string, size int, n bigint")
    original, phrases.phrase_counts = phrases.phrase_counts, lambda docs, least: counts
    try:
        row = collocations(counts).first()
    finally:
        phrases.phrase_counts = original
    assert row.score == 450_000 and (row.l, row.r) == (4_000_000_000, 5_000_000_000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_rows_made_of_a_text_do_not_follow_the_number_of_tasks(spark, monkeypatch):
    asked, stripes, tasks = [], phrases._stripes, spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(phrases, "_stripes", lambda bundles: asked.append(bundles) or stripes(bundles))
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    try:
        for n in (3, 700):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            phrases.phrase_counts(docs, 1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    assert asked[0] == asked[1]
