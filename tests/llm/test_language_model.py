import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import lakeward.llm.language_model as language_model
from lakeward.llm.language_model import END, MixingModel, PREDICTORS, SLOTS, code_book, distinct_contexts, fit_mixing, score_texts

DOCS = "doc_id long, text string"


def tokens(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [None]


def corpus(n):
    rng = random.Random(9)
    words = ["".join(rng.choices(["ka", "lo", "mi", "é", "Ru"], k=rng.randint(1, 4))) for _ in range(80)]
    return [(i, " ".join(rng.choices(words, k=rng.randint(0, 200)))) for i in range(n)]


@pytest.mark.parametrize("frequent", [5, 100_000])
def test_base_scores_match_brute_force_and_the_model_learns(spark, frequent):
    docs = [*corpus(60), (100, None), (101, "new\x0bwords KALO"), (101, "new\x0bwords KALO")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, c int")
    counts = Counter(t for i, text in docs if i % 3 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(table, table.filter("doc_id % 3 <> 0"), frequent).collect():
        have = tokens(dict(docs)[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(have), sum(counts[t] > 0 for t in have), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in have), rel_tol=1e-9)
        assert r.score < 0 and (r.bits_per_byte < 3 or len(have) < 20)  # an even guess takes eight bits


def test_probabilities_of_all_next_bytes_add_up_to_one():
    rng = np.random.default_rng(0)
    book = code_book(rng.integers(0, 1000, END + 1))
    model = MixingModel(book, rng.normal(size=(PREDICTORS, SLOTS)).astype(np.float32), rng.normal(size=(17, PREDICTORS)).astype(np.float32))
    # P(text ends here) plus P(it goes on) over all first characters of one byte; the rest is left to longer texts.
    ends = 10 ** model.log10_probabilities(pa.array([""]))[0]
    assert 0 < ends < 1
    lengths, nodes, bits = book
    assert math.isclose(sum(2.0 ** -lengths), 1)
    assert len({tuple(bits[s, : lengths[s]]) for s in range(END + 1)}) == END + 1


def test_a_text_scores_the_same_beside_any_other():
    model = MixingModel(code_book(np.ones(END + 1)), np.random.default_rng(1).normal(size=(PREDICTORS, SLOTS)).astype(np.float32), np.full((17, PREDICTORS), 0.3, np.float32))
    alone = model.log10_probabilities(pa.array(["some text " * 500]))[0]
    assert math.isclose(alone, model.log10_probabilities(pa.array(["x", "", "some text " * 500, "y"]))[2], rel_tol=1e-6)


def test_long_texts_are_spelled_in_windows(monkeypatch):
    text = " ".join(t for _, t in corpus(40))[:9000] + "w" * 300 + " é"
    book = code_book(np.arange(END + 1))

    def spelled(size):
        monkeypatch.setattr(language_model, "WINDOW", size)
        parts = [language_model.decisions(*w, book) for w in language_model.windows(pa.array([text]))]
        return len(parts), np.concatenate([np.stack([p.bits, p.gates, *p.slots]) for p in parts], axis=1)

    (one, whole), (many, pieces) = spelled(1 << 20), spelled(500)
    assert one == 1 and many > 15 and np.array_equal(whole, pieces)


@pytest.mark.parametrize("size", [100, 40_000])
def test_weights_are_learned_from_texts_of_any_length(spark, size):
    text = " ".join(t for _, t in corpus(400))
    docs = [(i, text[i * 900 : i * 900 + size]) for i in range(40)]
    weights = fit_mixing(spark.createDataFrame(docs, DOCS)).weights
    assert np.abs(weights - 1 / PREDICTORS).max() > 0.01


def test_weights_are_learned_from_whole_texts(spark):
    plain = " ".join(t for _, t in corpus(80))[:20_000]
    weights = fit_mixing(spark.createDataFrame([(1, plain + "\U0001f600" * 100 + plain)], DOCS)).weights
    emoji, unseen = weights[0xF0 >> 4], weights[0xD0 >> 4]
    assert np.abs(emoji - unseen).max() > 0.01


@pytest.mark.parametrize("together, most", [(100, 10_000), (1 << 20, 100)])
def test_equal_contexts_are_learned_from_at_once_and_none_is_lost(monkeypatch, together, most):
    monkeypatch.setattr(language_model, "COUNTED_TOGETHER", together)
    text = "the same words again " * 500
    batches = [pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in ([text, "", None], [text])]
    times = np.concatenate([t for t, *_ in distinct_contexts(iter(batches))])
    assert times.sum() == 2 * len(text) + 4 and len(times) < most


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert score_texts(none, none).count() == 0
    r = score_texts(spark.createDataFrame([(1, "a b")], DOCS), none).first()
    assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == (3, 0, 0, 0)
