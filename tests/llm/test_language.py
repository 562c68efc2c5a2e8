import itertools
import random

import numpy as np

from lakeward.llm.language import LanguageField, fit_languages, identify_languages, train

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ber", "ung", "zt"], "cc": ["ción", "que", "ll", "ña"]}


def say(rng, lang, n):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(1)
    field = LanguageField(["a", "b", "c"], np.zeros((1, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([3, 1, 5, 2])
    scores = rng.normal(size=(lengths.sum(), 3))
    got, at = field.chains(scores, lengths), 0
    for n in lengths:
        total = np.zeros((n, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[at + i, s] for i, s in enumerate(path)) + sum(field.steps[a, b] for a, b in zip(path, path[1:])))
            for i, s in enumerate(path):
                total[i, s] += weight
        assert np.allclose(got[at : at + n], total / total.sum(axis=1, keepdims=True))
        at += n


def test_words_of_code_switched_text():
    rng = random.Random(3)
    field = train([(lang, [w.encode() for w in say(rng, lang, 200)]) for lang in SYLLABLES for _ in range(10)])
    text = say(rng, "aa", 20) + say(rng, "cc", 20)
    (found,) = field.posteriors([[w.encode() for w in text]])
    assert np.mean([field.languages[i] for i in found.argmax(axis=1)] == np.array(["aa"] * 20 + ["cc"] * 20)) > 0.9
    assert (np.diag(field.steps) > field.steps.mean()).all()


def test_text_without_spaces_is_judged_by_all_of_it(spark):
    rng = random.Random(5)
    letters = {"aa": "的一是不了人我在", "bb": "のにはをたがでと"}
    # Made-up lines that begin and end alike in both languages.
    docs = [(i, "。，、" + "".join(rng.choices(letters[lang], k=60)) + "。，、", lang) for i in range(120) for lang in [rng.choice(list(letters))]]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(table, fit_languages(table.filter("doc_id >= 60"))).collect()}
    assert np.mean([got[i] == lang for i, _, lang in docs if i < 60]) > 0.95


def test_held_out_documents_and_odd_rows(spark):
    rng = random.Random(4)
    schema = "doc_id long, text string, lang string, score double"
    docs = [(i, " ".join(say(rng, lang, rng.randint(3, 80))), lang, 1.0) for i in range(150) for lang in [rng.choice(list(SYLLABLES))]]
    table = spark.createDataFrame(docs, schema)
    field = fit_languages(table.filter("doc_id >= 50"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(table, field).collect()}
    assert np.mean([got[i][0] == lang for i, _, lang, _ in docs if i < 50]) > 0.95
    odd = spark.createDataFrame([(1, None, None, 0.0), (2, "", "aa", 0.0), (3, "12 !? …", None, 0.0), (None, "KALO mitu", None, 0.0), (5, "12 kalo", None, 0.0)], schema)
    found = {r.doc_id: r.lang_pred for r in identify_languages(odd, field).collect()}
    assert found == {1: "und", 2: "und", 3: "und", None: "aa", 5: "aa"}
    assert identify_languages(odd.limit(0), field).count() == 0
    assert {r.lang_pred for r in identify_languages(odd, fit_languages(odd.limit(0))).collect()} == {"und"}
