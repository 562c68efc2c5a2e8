"""Toxicity scores from weak supervision: many lexicon voters, a generative label model, a linear classifier."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.decontamination import words_of
from lakeward.llm.storage import stored
from lakeward.llm.textblocks import text_blocks

#: Labelled documents that a model is fitted on.
SAMPLE_DOCS = 20_000
#: Toxic texts that a voter stands in at least, its log odds, and its likelihood ratio (chance gives 15 once in 10,000 words).
LEAST_TEXTS, LEAST_ODDS, LEAST_RATIO = 5, 2.5, 15.0
#: Lengths in bytes of the word beginnings that vote besides whole words.
STEMS = (4, 5, 6, 8)
#: How often a given label is taken to be right.
TRUST = 0.95


def patterns_of(word: bytes) -> list[bytes]:
    """The patterns that a word matches: itself and its beginnings, marked with ``*``."""
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) >= n)]


@dataclass
class Classifier:
    """Linear weights on the presence of patterns; a text without any scores by the bias alone."""

    weights: dict[bytes, float]
    bias: float

    def __post_init__(self) -> None:
        self.starts = {p.rstrip(b"*")[: STEMS[0]] for p in self.weights}

    def hits(self, text: bytes) -> set[bytes]:
        """The patterns that stand in a text."""
        first, starts = STEMS[0], self.starts
        near = {w for w in words_of(text) if w[:first] in starts}
        return {p for w in near for p in patterns_of(w) if p in self.weights}

    def score(self, text: bytes) -> float:
        """Probability that the text is toxic."""
        return float(sigmoid(self.bias + sum(self.weights[p] for p in sorted(self.hits(text)))))


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_model(votes: np.ndarray, known: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability that a text is toxic, given which voters fire.

    A voter that does not fire abstains and says nothing, so lexicons of
    different languages do not speak against each other.  The ``known``
    labels, which may be wrong, are one more voter of fixed accuracy;
    expectation-maximisation estimates how often the others fire in either class.  Voters that go together
    within a class, such as a word and its stem, say the same thing more
    than once: each one's evidence is divided by one plus its strong
    correlations with the others.
    """
    posterior = np.clip(known.astype(float), 1 - TRUST, TRUST)
    given = np.log(posterior / (1 - posterior))
    for _ in range(rounds):
        classes = np.stack([1 - posterior, posterior])
        rates = (classes @ votes + 0.5) / (classes.sum(axis=1, keepdims=True) + 1)
        share = independence(votes - classes.T @ rates)
        prior = np.clip(posterior.mean(), 0.02, 0.5)
        posterior = sigmoid(np.log(prior / (1 - prior)) + given + votes @ (share * np.log(rates[1] / rates[0])))
    return posterior


def independence(rest: np.ndarray) -> np.ndarray:
    """One over one plus each column's correlations above 0.5 with the others."""
    spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
    together = rest.T @ rest / np.outer(spread, spread)
    np.fill_diagonal(together, 0)
    return 1 / (1 + np.where(together > 0.5, together, 0).sum(axis=0))


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 0.1, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Logistic regression of soft labels on votes by Newton steps, halved while they overshoot."""
    x = np.c_[votes, np.ones(len(votes))]
    ridge, w = np.full(x.shape[1], penalty), np.zeros(x.shape[1])
    ridge[-1] = 1e-3

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - target * z).sum() + (ridge * w * w).sum() / 2)

    for _ in range(rounds):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - target) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w - step
    return w[:-1], float(w[-1])


def unrelated(patterns: list[bytes]) -> list[bytes]:
    """The patterns in order, without those that an earlier one begins or continues."""
    kept: list[bytes] = []
    stems: set[bytes] = set()
    starts: set[bytes] = set()
    for p in patterns:
        stem = p.rstrip(b"*")
        own = {stem[:n] for n in range(1, len(stem) + 1)}
        if stem not in starts and not own & stems:
            kept.append(p)
            stems.add(stem)
            starts |= own
    return kept


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> Classifier:
    """Learn a classifier from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    At most ``sample`` labelled documents, chosen by a hash of their id, are
    used.  Of every word that is far commoner in toxic ones than chance
    allows, the best form (whole or a beginning) becomes a voter, however many
    there are; the label model turns their votes into soft labels, and the
    classifier is trained on those.  Without toxic examples or voters, every
    text scores 0.
    """
    rated = labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max("toxic").cast("int").alias("toxic")
    ).dropna()
    chosen = stored(rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "toxicity-sample")
    texts = stored(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")
        .select("toxic", F.coalesce("text", F.lit("")).alias("text")), "toxicity-texts",
    )
    totals = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = texts.mapInArrow(_count_patterns, "pattern binary, toxic bigint, clean bigint").groupBy("pattern").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    odds = F.log((F.col("toxic") + 0.5) * (clean + 1) / ((F.col("clean") + 0.5) * (toxic + 1)))
    seen, share = F.col("toxic") + F.col("clean"), toxic / max(toxic + clean, 1)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (seen * F.lit(expected)))).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    best = counts.filter(F.col("toxic") >= LEAST_TEXTS).withColumn("odds", odds).filter((F.col("odds") > LEAST_ODDS) & (ratio > LEAST_RATIO))
    best = best.orderBy(F.desc(F.col("toxic") * F.col("odds")), F.length("pattern"), "pattern").collect()
    if not best:
        return Classifier({}, -30.0)
    names = unrelated([bytes(r.pattern) for r in best])
    found = texts.mapInArrow(_hits(Classifier(dict.fromkeys(names, 0.0), 0.0)), "toxic int, hits array<binary>").collect()
    at, votes = {p: i for i, p in enumerate(names)}, np.zeros((len(found), len(names)))
    for row, r in zip(votes, found):
        row[[at[bytes(p)] for p in r.hits]] = 1
    weights, bias = fit_linear(votes, label_model(votes, np.array([r.toxic for r in found])))
    return Classifier(dict(zip(names, weights.tolist())), bias)


def score_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """Score whole texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns per input row ``doc_id``, ``score`` (0 to 1) and ``predicted``
    (1 from 0.5 on).  A null text scores as the empty one, which has no
    toxic pattern.  An empty table gives no rows.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            found = [model.score(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return plain.mapInArrow(scores, "doc_id bigint, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def without_toxic(docs: DataFrame, model: Classifier) -> DataFrame:
    """The rows of ``docs``, all columns, whose text the model does not call toxic."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([model.score(t or b"") < 0.5 for t in texts]))

    return docs.mapInArrow(clean, docs.schema)


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        seen = (Counter(), Counter())
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            seen[toxic == 1].update({p for w in set(words_of(text)) for p in patterns_of(w)})
        # A pattern that no toxic text of any block has is dropped after the sum; it costs one row a block.
        names = list(seen[0] | seen[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.binary()), *(pa.array([c[n] for n in names], pa.int64()) for c in seen[::-1])],
            ["pattern", "toxic", "clean"],
        )


def _hits(model: Classifier):
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            found = [sorted(model.hits(t)) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.binary()))], ["toxic", "hits"])

    return hits
