import random

import numpy as np

from lakeward.llm.toxicity import fit_toxicity, label_model, score_toxicity

LABELS = "doc_id long, toxic int"
DOCS = "doc_id long, text string"


def corpus(n=600):
    """Made-up texts; a third hold invented insults, one of them inflected."""
    rng = random.Random(8)
    docs, labels = [], []
    for i in range(n):
        words = ["w" + str(rng.randint(0, 400)) for _ in range(rng.randint(5, 60))]
        toxic = i % 3 == 0
        for _ in range(rng.randint(1, 3) if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(["Blarg", "snorf", "quizzle" + str(rng.randint(0, 10**6))])
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return docs, labels


def test_held_out_documents(spark):
    docs, labels = corpus()
    table = spark.createDataFrame([(i, t, 0.5) for i, t in docs], "doc_id long, text string, score double")
    model = fit_toxicity(table, spark.createDataFrame([(i, y) for i, y in labels if i >= 200], LABELS))
    got = {r.doc_id: r.predicted for r in score_toxicity(table, model).collect()}
    assert np.mean([got[i] == y for i, y in labels if i < 200]) > 0.97


def test_rare_insults_of_a_large_vocabulary_count(spark):
    """200 invented insults, each in about 9 of 1,200 toxic texts, half of which hold two."""
    rng = random.Random(10)
    insults = ["".join(rng.choices("bcdfgklmnprstvz", k=9)) for _ in range(200)]
    say = lambda: ["w" + str(rng.randint(0, 300)) for _ in range(12)]
    docs = [(i, " ".join([*say(), insults[i % 200], *rng.sample(insults, rng.randint(0, 1))])) for i in range(1200)]
    docs += [(i, " ".join(say())) for i in range(1200, 6000)]
    labels = spark.createDataFrame([(i, int(i < 1200)) for i, _ in docs], LABELS)
    model = fit_toxicity(spark.createDataFrame(docs, DOCS), labels)
    alone = spark.createDataFrame([(i, f"w1 {w} w2") for i, w in enumerate(insults)] + [(1000, "w1 w2 w3")], DOCS)
    got = {r.doc_id: r.predicted for r in score_toxicity(alone, model).collect()}
    assert got.pop(1000) == 0 and np.mean(list(got.values())) > 0.95


def test_label_model_corrects_wrong_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.3
    voters = [truth & (rng.random(4000) < 0.6) | (rng.random(4000) < 0.002) for _ in range(5)]
    weak = truth & (rng.random(4000) < 0.5) | (rng.random(4000) < 0.2)  # repeated: it must not outvote the others
    votes = np.stack([*voters, *[weak] * 6], axis=1).astype(float)
    known = truth ^ (rng.random(4000) < 0.1)
    seen = votes[:, :5].any(axis=1)
    assert np.mean((label_model(votes, known) > 0.5)[seen] == truth[seen]) > 0.93


def test_without_labels_and_odd_rows(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (3, "blarg"), (3, "blarg")], DOCS)
    none = fit_toxicity(odd, spark.createDataFrame([], LABELS))
    assert {r.predicted for r in score_toxicity(odd, none).collect()} == {0}
    docs, labels = corpus(200)
    model = fit_toxicity(spark.createDataFrame(docs, DOCS), spark.createDataFrame([*labels, (None, 1), (7, None)], LABELS))
    got = score_toxicity(odd, model).collect()
    assert sorted((r.doc_id or 0, r.predicted) for r in got) == [(0, 0), (1, 0), (2, 0), (3, 1), (3, 1)]
    assert score_toxicity(odd.limit(0), model).count() == 0
