"""Language identification with a linear-chain conditional random field over words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.decontamination import words_of
from lakeward.llm.textblocks import text_blocks

#: Labelled documents that the field is trained on at most, and the words of one training chain.
SAMPLE_DOCS, CHAIN_WORDS, CHAINS = 2_000, 32, 6_000
#: Words of one language in a row in a training chain, at most.
RUN_WORDS = 16
FEATURE_BITS = 18
#: Bytes of a word that are one place in a chain; longer words and unspaced text take several.
PLACE_BYTES, SHARED_BYTES = 30, 3
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")


def chain_places(words: list[bytes]) -> list[bytes]:
    """The words with long ones in parts, each of which shares three bytes with the next, so no n-gram is lost.

    Where a script has no spaces, a whole line is one word.
    """
    step = PLACE_BYTES - SHARED_BYTES
    return [
        part for w in words
        for part in ([w] if len(w) <= PLACE_BYTES else [w[at : at + PLACE_BYTES] for at in range(0, len(w) - SHARED_BYTES, step)])
    ]


def features(words: list[bytes]) -> np.ndarray:
    """Hashed features of each word: the word itself and its n-grams of 2 to 4 bytes.

    A word is taken with a mark at either end, so the outer n-grams are its
    affixes.  There are as many columns as the longest word needs.
    """
    marked = [b"^" + w + b"$" for w in words]
    width = max(16, *map(len, marked)) if marked else 16
    packed = b"".join([m.ljust(width, b"\0") for m in marked])
    chars = np.frombuffer(packed, np.uint8).reshape(-1, width).astype(np.uint32)
    found = [np.array([crc32(w) for w in words], np.uint32)[:, None]]
    gram = chars
    for size in (2, 3, 4):
        gram = gram[:, :-1] * np.uint32(0x01000193) + chars[:, size - 1 :] + np.uint32(size)
        full = chars[:, size - 1 :] > 0
        found.append(np.where(full, gram * np.uint32(0x9E3779B1) | np.uint32(1 << (32 - FEATURE_BITS)), 0))
    return np.concatenate(found, axis=1) >> np.uint32(32 - FEATURE_BITS)


@dataclass
class LanguageField:
    """Weights of the features (one column per language) and of the steps between languages."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray

    def posteriors(self, words: list[list[bytes]]) -> Iterator[np.ndarray]:
        """For each text, every word's probability of each language by forward-backward."""
        index = {w: i for i, w in enumerate(dict.fromkeys(w for text in words for w in text))}
        if not index:
            yield from (np.zeros((0, len(self.languages))) for _ in words)
            return
        own = np.empty((len(index), len(self.languages)))
        short = np.fromiter((len(w) <= 14 for w in index), bool, len(index))
        for some in (short, ~short):  # apart, as one long word makes the features of all wider
            if some.any():
                own[some] = self.weights[features([w for w, here in zip(index, some) if here])].sum(axis=1)
        lengths = np.array([len(text) for text in words])
        codes = np.fromiter((index[w] for text in words for w in text), np.int64, lengths.sum())
        found, ends = self.chains(own[codes], lengths), np.cumsum(lengths)
        yield from (found[end - size : end] for end, size in zip(ends, lengths))

    def chains(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Posteriors of many chains at once, given end to end; step t handles all that are longer than t."""
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        alive = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        base = np.r_[0, np.cumsum(alive)]
        time = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        place = base[time] + np.repeat(rank, lengths)
        local = np.empty_like(scores)
        local[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
        step = np.exp(self.steps - self.steps.max())
        forward, last = local.copy(), None
        for t, n in enumerate(alive):
            now = forward[base[t] : base[t] + n]
            if t:
                now *= last[:n] @ step
            now /= now.sum(axis=1, keepdims=True)
            last = now
        back = np.ones((0, scores.shape[1]))
        for t in range(len(alive) - 1, -1, -1):
            at = slice(base[t], base[t] + alive[t])
            now = np.ones((alive[t], scores.shape[1]))
            now[: len(back)] = back @ step.T
            now /= now.sum(axis=1, keepdims=True)
            forward[at] *= now
            back = now * local[at]
        return (forward / forward.sum(axis=1, keepdims=True))[place]


def train(texts: list[tuple[str, list[bytes]]], rounds: int = 60, rate: float = 0.3, penalty: float = 1e-4) -> LanguageField:
    """Fit the field to words of known language by following the gradient of the likelihood.

    The chains join runs of words from different texts, so the field also
    learns how often code-switched text changes its language.
    """
    languages = sorted({lang for lang, _ in texts})
    runs = [(languages.index(lang), w[i : i + RUN_WORDS]) for lang, w in texts for i in range(0, len(w), RUN_WORDS)]
    rng = np.random.default_rng(23)
    flat = [(label, w) for i in rng.permutation(len(runs))[: CHAINS * CHAIN_WORDS // RUN_WORDS] for label, w in [runs[i]]]
    labels = np.array([label for label, w in flat for _ in w])
    words = [word for _, w in flat for word in w]
    index = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes, used = np.array([index[w] for w in words]), features(list(index))
    lengths = np.diff(np.r_[np.arange(0, len(words), CHAIN_WORDS), len(words)])
    inner = np.ones(len(words), bool)
    inner[::CHAIN_WORDS] = False  # a chain's first word has none before it
    k = len(languages)
    field = LanguageField(languages, np.zeros((1 << FEATURE_BITS, k)), np.zeros((k, k)))
    truth = np.eye(k)[labels]
    pairs = np.flatnonzero(inner)
    wanted = truth[pairs - 1].T @ truth[pairs]
    seen_w, seen_s = np.full_like(field.weights, 1e-6), np.full_like(field.steps, 1e-6)
    for _ in range(rounds):
        found = field.chains(field.weights[used].sum(axis=1)[codes], lengths)
        by_word = np.stack([np.bincount(codes, (truth - found)[:, j], len(index)) for j in range(k)], axis=1)
        slope = np.stack([
            np.bincount(used.ravel(), np.repeat(by_word[:, j], used.shape[1]), 1 << FEATURE_BITS) for j in range(k)
        ], axis=1) / len(words) - penalty * field.weights
        slope[0] = 0  # stands for no n-gram
        change = (wanted - found[pairs - 1].T @ found[pairs]) / len(words) - penalty * field.steps
        seen_w, seen_s = seen_w + slope**2, seen_s + change**2
        field.weights += rate * slope / np.sqrt(seen_w)
        field.steps += rate * change / np.sqrt(seen_s)
    return field


def fit_languages(docs: DataFrame, sample: int = SAMPLE_DOCS) -> LanguageField | None:
    """Train on about ``sample`` documents (``doc_id, text, lang``) chosen by a hash of their id.

    Rows without text or language are left out; without any others there is no model.
    """
    known = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    every = known.count() // sample + 1
    rows = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    # Of a long text some words are enough; they are taken from all over it.
    words = F.filter(F.split(F.lower("text"), r"\s+"), lambda w: w != "")
    apart = F.greatest(F.size("words") / F.lit(20 * RUN_WORDS), F.lit(1)).cast("int")
    rows = rows.select("lang", words.alias("words")).select(
        "lang", F.filter("words", lambda w, i: F.pmod(F.floor(i / RUN_WORDS), apart) == 0).alias("words")
    )
    texts = [(r.lang, chain_places(words_of(" ".join(r.words).encode()))) for r in rows.collect()]
    texts = [(lang, words) for lang, words in texts if words]
    return train(texts) if texts else None


def identify_languages(docs: DataFrame, field: LanguageField | None) -> DataFrame:
    """The language of whole texts: the one that most of their words are likely to be in.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns per input row ``doc_id``, ``lang_pred``, ``score`` (the mean
    probability of its words) and ``n_switches`` (places where neighbouring
    words are likeliest in different languages).  A text that is null or has
    no letter is ``und`` with score 0.  An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_blocks(batches, "text"):
            texts = [t if model and t and _LETTER.search(t) else "" for t in batch.column("text").to_pylist()]
            rows = []
            for found in model.posteriors([chain_places(words_of(t.lower().encode())) for t in texts]) if model else ([] for _ in texts):
                if len(found):
                    share, best = found.mean(axis=0), found.argmax(axis=1)
                    rows.append((model.languages[share.argmax()], min(float(share.max()), 1.0), int((best[1:] != best[:-1]).sum())))
                else:
                    rows.append((UNKNOWN, 0.0, 0))
            names, scores, switches = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(switches, pa.int64())],
                ["doc_id", "lang_pred", "score", "n_switches"],
            )

    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return plain.mapInArrow(identify, "doc_id bigint, lang_pred string, score double, n_switches bigint")
