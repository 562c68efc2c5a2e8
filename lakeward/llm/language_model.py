"""Language-model scores by logistic mixing of hashed-context bit predictors."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.repeated_spans import RollingHash, mix
from lakeward.llm.storage import stored
from lakeward.llm.textblocks import text_blocks, text_bytes

#: Bytes before the next one that each predictor sees; one more sees the word so far.
ORDERS = (1, 2, 3, 5)
PREDICTORS = len(ORDERS) + 1
#: Bit of the number of counters of each predictor; the model's size does not depend on the corpus.
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
#: Decisions after which a text's own weights are refined, and by how much.
REFINE_EVERY, REFINE_RATE = 2048, 0.02
#: Weight of every predictor before the gated weights are fitted, and the Newton steps that fit them, each over all training texts.
FIRST_WEIGHT, WEIGHT_STEPS = 0.3, 1
#: Words whose counts every task holds; the counts of others are joined.
FREQUENT_WORDS = 100_000
END = 256
GATES = END // 16 + 1
_PART = 4096
#: Bytes that are turned into decisions at once, and bytes before them that still matter.
WINDOW, CONTEXT = 1 << 16, 32
#: Symbols whose contexts are counted together.
COUNTED_TOGETHER = 1 << 20
_BREAK = np.isin(np.arange(END + 1), [9, 10, 11, 12, 13, 32, END]).astype(np.uint8)
#: Spreads a context and a node over the counters.
_SPREAD = np.uint32(0xC2B2AE35)
#: Bits of a key that number the symbols counted together.
_PLACE = np.uint64(0xFFFFFF)
#: Decisions whose slopes are summed at once; their evidence fits the processor's nearest cache.
SUMMED_TOGETHER = 4096


def pick(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values[places]``, read-only; Arrow takes narrow indices as they are, which Numpy would widen first."""
    return pc.take(pa.array(values), pa.array(places), boundscheck=False).to_numpy()


def code_book(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Huffman code of the 256 bytes and the end: each one's length, inner nodes and bits.

    A frequent byte takes few binary decisions, so texts take about half of eight a byte.
    """
    heap = [(int(c) + 1, i, i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    parents, node = {}, len(counts)
    while len(heap) > 1:
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        parents[left], parents[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node, node))
        node += 1
    paths = []
    for symbol in range(len(counts)):
        path, at = [], symbol
        while at in parents:
            at, bit = parents[at]
            path.append((at, bit))
        paths.append(path[::-1])
    lengths = np.array([len(p) for p in paths])
    nodes, bits = (np.zeros((len(counts), lengths.max()), np.uint32) for _ in "ab")
    for symbol, path in enumerate(paths):
        nodes[symbol, : len(path)], bits[symbol, : len(path)] = zip(*path)
    return lengths, nodes, bits


@dataclass
class Decisions:
    """The binary decisions that spell some texts: bits, counters of each predictor, gates, and each text's first."""

    bits: np.ndarray
    slots: list[np.ndarray]
    gates: np.ndarray
    edges: np.ndarray


def windows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int, bool]]:
    """The texts in parts of bounded size: bytes, offsets, bytes that only give context, and whether the texts end.

    A long text comes alone, in several windows.
    """
    data, offsets = text_bytes(column)
    if len(data) <= 2 * WINDOW:
        yield data, offsets, 0, True
    elif len(column) > 1:
        for i in range(len(column)):
            yield from windows(column.slice(i, 1))
    else:
        for at in range(0, len(data), WINDOW):
            low, high = max(at - CONTEXT, 0), min(at + WINDOW, len(data))
            yield data[low:high], np.array([0, high - low]), at - low, high == len(data)


@dataclass
class Contexts:
    """The bytes and ends of some texts, each with what the predictors see before it."""

    symbols: np.ndarray
    starts: np.ndarray
    hashed: list[np.ndarray]
    gates: np.ndarray


def contexts(data: np.ndarray, offsets: np.ndarray, ends: bool) -> Contexts:
    """Every symbol of a window with its contexts, none of which reaches into another text."""
    symbols, starts = data.astype(np.uint16), offsets[:-1]
    if ends:
        symbols, starts = np.insert(symbols, offsets[1:], END), starts + np.arange(len(starts))
    place = np.arange(len(symbols))
    inside = place - np.repeat(starts, np.diff(np.r_[starts, len(symbols)]))
    begins = np.r_[0, np.flatnonzero(pick(_BREAK, symbols)) + 1]
    word = np.repeat(begins, np.diff(np.r_[begins, len(symbols)]))  # where the word that a symbol continues began
    np.maximum(word, place - CONTEXT, out=word)
    rolled = RollingHash((symbols & np.uint16(0xFF)).astype(np.intp), 0)
    words = mix((rolled.sums[:-1] - pick(rolled.sums, word)) * pick(rolled.back, word))
    hashed = [(words >> np.uint64(32)).astype(np.uint32)]
    context = np.zeros(len(symbols), np.uint32)
    early = np.flatnonzero(inside < max(ORDERS))
    for back in range(1, max(ORDERS) + 1):
        before = np.full(len(symbols), END, np.uint32)
        before[back:] = symbols[:-back]
        before[early[inside[early] < back]] = END
        if back == 1:
            gates = (before >> np.uint32(4)).astype(np.uint8)
        before += np.uint32(1)
        context = context + before
        context *= np.uint32(0x9E3779B1)
        context ^= context >> np.uint32(15)
        if back in ORDERS:
            hashed.append(context)
    return Contexts(symbols, starts, hashed, gates)


def spell(symbols: np.ndarray, sizes: np.ndarray, book) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The decisions that spell symbols: whose each is, its node's hash and its bit; and each symbol's first."""
    _, nodes, bits = book
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(symbols), dtype=np.uint32), sizes)
    at = pick(symbols * np.int64(nodes.shape[1]) - first, owner) + np.arange(len(owner))
    return owner, pick(nodes.ravel() * np.uint32(0x85EBCA6B) * _SPREAD, at), pick(bits.ravel(), at), first


def counters(hashed: np.ndarray, owner: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The counter of each decision's node in its owner's context."""
    slots = pick(hashed * _SPREAD, owner) + node
    slots >>= np.uint32(32 - SLOT_BITS)
    return slots


def decisions(data: np.ndarray, offsets: np.ndarray, skip: int, ends: bool, book) -> Decisions:
    """Every text of a window, and its end, as binary decisions."""
    seen = contexts(data, offsets, ends)
    sizes = pick(book[0], seen.symbols).copy()
    sizes[:skip] = 0
    owner, node, bits, first = spell(seen.symbols, sizes, book)
    return Decisions(bits, [counters(h, owner, node) for h in seen.hashed], pick(seen.gates, owner), np.r_[first[seen.starts], len(owner)])


def distinct_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Every symbol of all texts: how often it was seen, its gate, itself and its contexts, in parts sorted by gate.

    The same letters follow the same beginnings again and again, so equal ones
    are merged among about a million, and given once that no longer makes room.
    """
    waiting: list[list[np.ndarray]] = []
    for batch in text_blocks(batches, "text", WINDOW):
        for data, offsets, skip, ends in windows(batch.column("text")):
            seen = contexts(data, offsets, ends)
            waiting.append([x[skip:] for x in (np.ones(len(seen.symbols), np.int32), seen.gates, seen.symbols, *seen.hashed)])
            if sum(len(w[0]) for w in waiting) > COUNTED_TOGETHER:
                waiting = [_merged(waiting)]
                if len(waiting[0][0]) > COUNTED_TOGETHER * 0.6:
                    yield from _parts(waiting.pop())
    if waiting:
        yield from _parts(_merged(waiting))


def _merged(waiting: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Columns of counts, gates, symbols and contexts, sorted by gate and with equal rows added up."""
    times, gates, *others = (np.concatenate(c) for c in zip(*waiting))
    keys = np.zeros(len(times), np.uint64)
    for column in others:
        keys += column
        keys *= np.uint64(0x9E3779B97F4A7C15)
    keys = keys >> np.uint64(5) | gates.astype(np.uint64) << np.uint64(59)
    order = np.sort(keys & ~_PLACE | np.arange(len(keys), dtype=np.uint64)) & _PLACE
    keys = pick(keys, order)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return [np.add.reduceat(pick(times, order), first, dtype=np.int32), *(pick(c, order[first]) for c in (gates, *others))]


def _parts(columns: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    for at in range(0, len(columns[0]), WINDOW):
        times, gates, symbols, *hashed = (c[at : at + WINDOW] for c in columns)
        yield times, gates, symbols, hashed


def logits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Each counter's evidence for a one."""
    return np.log((ones + 0.3) / (zeros + 0.3)).astype(np.float32)


@dataclass
class MixingModel:
    """Counters of all predictors as logits, and a set of mixing weights for each gate."""

    book: tuple[np.ndarray, np.ndarray, np.ndarray]
    evidence: np.ndarray
    weights: np.ndarray

    def log10_probabilities(self, column: pa.Array) -> np.ndarray:
        """Log10 probability of each text, its weights refined as it is read."""
        scores: list[float] = []
        for data, offsets, skip, ends in windows(column):
            found = decisions(data, offsets, skip, ends, self.book)
            if not skip:
                own = np.zeros(PREDICTORS, np.float32)
            part, own = self._scores(found, own)
            if skip:
                scores[-1] += part[0]
            else:
                scores.extend(part)
        return np.array(scores)

    def _scores(self, found: Decisions, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of a window's texts, the first of which goes on with the weights ``own``, and the last one's weights."""
        inputs = np.empty((PREDICTORS, len(found.bits)), np.float32)  # evidence against the bits that came
        factors = np.zeros(len(found.bits), np.float32)
        signs = 1 - 2 * found.bits.astype(np.float32)
        for x, evidence, slots, w in zip(inputs, self.evidence, found.slots, np.ascontiguousarray(self.weights.T)):
            np.multiply(pick(evidence, slots), signs, out=x)
            factors += x * pick(w, found.gates)
        for i, (start, end) in enumerate(zip(found.edges[:-1].tolist(), found.edges[1:].tolist())):
            own = own if i == 0 else np.zeros(PREDICTORS, np.float32)
            for at in range(start, end, REFINE_EVERY):
                some = slice(at, min(at + REFINE_EVERY, end))
                x, against = inputs[:, some], factors[some]
                if at > start or i == 0:
                    against += own @ x
                np.minimum(against, 80, out=against)
                odds = np.exp(against)
                np.add(odds, 1, out=against)
                if some.stop < end:
                    own = own - REFINE_RATE * (x @ (odds / against)) / REFINE_EVERY**0.5
        return -_log_sums(factors, found.edges) / math.log(10), own


def _log_sums(factors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of the logarithms of each text's factors, taken of products of up to eight (factors reach exp(80))."""
    groups = -(-np.diff(edges) // 8)
    first = np.cumsum(groups) - groups
    starts = np.repeat(edges[:-1] - 8 * first, groups) + 8 * np.arange(groups.sum())
    return np.add.reduceat(np.log(np.multiply.reduceat(factors.astype(float), starts)), first)


def evidence_of_others(counts: np.ndarray) -> np.ndarray:
    """What a counter says about a decision that it has counted itself, by the decision's bit."""
    zeros, ones = counts[::2], counts[1::2]
    return np.stack([logits(np.maximum(zeros - 1, 0), ones), logits(zeros, np.maximum(ones - 1, 0))], axis=1).ravel()


def _slopes(shared):
    """Slope and curvature of the loss over a task's texts, by each gate's weights."""

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, evidence, weights = shared.value
        total = np.zeros((GATES, PREDICTORS, PREDICTORS + 1))
        for times, gates, symbols, hashed in distinct_contexts(batches):
            owner, node, bits, first = spell(symbols, pick(book[0], symbols), book)
            inputs = np.stack([pick(own, counters(h, owner, node) * np.uint32(2) + bits) for own, h in zip(evidence, hashed)])
            bits, times = bits.astype(np.float32), pick(times.astype(np.float32), owner)
            edges = np.r_[first, len(owner)][np.searchsorted(gates, np.arange(GATES + 1))].tolist()
            for gate, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
                for at in range(start, end, SUMMED_TOGETHER):
                    some = slice(at, min(at + SUMMED_TOGETHER, end))
                    x = inputs[:, some]
                    p = 1 / (1 + np.exp(-(weights[gate] @ x)))
                    total[gate, :, :PREDICTORS] += (x * (p * (1 - p) * times[some])) @ x.T
                    total[gate, :, PREDICTORS] += x @ ((p - bits[some]) * times[some])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    return slopes


def fit_weights(texts: DataFrame, book, counts: np.ndarray) -> np.ndarray:
    """Mixing weights of each gate, by Newton steps over all ``texts``; each decision is taken off its own counters first."""
    weights = np.full((GATES, PREDICTORS), FIRST_WEIGHT, np.float32)
    evidence = np.stack([evidence_of_others(c) for c in counts])
    for _ in range(WEIGHT_STEPS):
        shared = texts.sparkSession.sparkContext.broadcast((book, evidence, weights))
        total = np.zeros((GATES, PREDICTORS, PREDICTORS + 1))
        for r in texts.mapInArrow(_slopes(shared), "sums binary").collect():
            total += np.frombuffer(r.sums).reshape(total.shape)
        shared.unpersist()
        pull = 5 * np.eye(PREDICTORS)
        slope = total[:, :, PREDICTORS] + 5 * (weights - FIRST_WEIGHT)
        steps = np.linalg.solve(total[:, :, :PREDICTORS] + pull, slope[:, :, None])[:, :, 0]
        weights = (weights - np.clip(steps, -0.5, 0.5)).astype(np.float32)
    return weights


def fit_mixing(docs: DataFrame) -> MixingModel:
    """Learn from whole texts (``doc_id, text``): counters and then weights, both from all of them.

    Every task counts its texts into tables of fixed size; their parts are
    added up across tasks, so what is gathered follows the corpus while the
    model stays the same size.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    seen = texts.mapInArrow(_count_bytes, "symbol int, n bigint").groupBy("symbol").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(END + 1)
    counts[[r.symbol for r in seen]] = [r.n for r in seen]
    book = code_book(counts)
    parts = texts.mapInArrow(_count_slots(book), "part int, counts binary").repartition("part")
    total = np.zeros(PREDICTORS * 2 * SLOTS, np.float32)
    for r in parts.mapInArrow(_add_parts, "part int, counts binary").collect():
        total[r.part * _PART : (r.part + 1) * _PART] = np.frombuffer(r.counts, np.float32)
    total = total.reshape(PREDICTORS, 2 * SLOTS)
    weights = fit_weights(texts, book, total)
    return MixingModel(book, np.stack([logits(c[::2], c[1::2]) for c in total]), weights)


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(END + 1, np.int64)
    for batch in text_blocks(batches, "text"):
        total[:END] += np.bincount(text_bytes(batch.column("text"))[0], minlength=END)
        total[END] += batch.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(END + 1, dtype=np.int32)), pa.array(total)], ["symbol", "n"])


def _count_slots(book):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PREDICTORS, 2 * SLOTS), np.int32)
        for times, _, symbols, hashed in distinct_contexts(batches):
            owner, node, bits, _ = spell(symbols, pick(book[0], symbols), book)
            times = pick(times, owner)
            for own, h in zip(total, hashed):
                np.add.at(own, counters(h, owner, node) * np.uint32(2) + bits, times)
        pieces = total.reshape(-1, _PART)
        full = np.flatnonzero(pieces.any(axis=1))
        for at in range(0, len(full), 64):
            some = full[at : at + 64]
            yield pa.RecordBatch.from_arrays(
                [pa.array(some.astype(np.int32)), pa.array([pieces[i].tobytes() for i in some], pa.binary())], ["part", "counts"]
            )

    return count


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            total[part] = total.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([c.astype(np.float32).tobytes() for c in total.values()], pa.binary())], ["part", "counts"]
        )


def score_texts(docs: DataFrame, training: DataFrame, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score whole texts by a model learned from ``training``, beside a smoothed count of their words.

    Both need ``doc_id`` and ``text``; other columns are ignored.  Tokens are
    the words (runs without ASCII white space, A-Z lower-cased) and one end a
    text.  With ``c`` a token's count, ``N`` all and ``V`` the distinct tokens
    in training, ``base_score`` sums ``log10((c + 1) / (N + V + 1))``.

    Returns per input row ``doc_id, n_tokens, n_known`` (tokens with c > 0),
    ``train_tokens`` (N), ``base_score``, ``score`` (log10 probability of the
    text and its end) and ``bits_per_byte``.  A null text is empty and
    consists of its end.  Without training texts the model takes every
    decision to be even.  An empty table gives no rows.
    """
    model = fit_mixing(training)
    counts = training.select("text").mapInArrow(_count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("c"))
    counts = stored(counts, "word-counts")
    ends = training.count()
    sums = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("v")).first()
    all_tokens, distinct = (sums.n or 0) + ends, sums.v + (ends > 0)
    top = {bytes(r.word): r.c for r in counts.orderBy(F.desc("c"), "word").limit(frequent).collect()}
    shared = docs.sparkSession.sparkContext.broadcast((model, top, ends))
    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    scored = stored(plain.mapInArrow(
        _score(shared), "row bigint, doc_id bigint, n_bytes bigint, n_tokens bigint, known bigint, logs double, "
        "score double, rare array<struct<word: binary, n: bigint>>"
    ), "text-scores")
    rare = scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.n").join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more_logs"))
    none = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", none)).alias("n_known"),
        F.lit(all_tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", none) - F.col("n_tokens") * math.log10(all_tokens + distinct + 1)).alias("base_score"),
        "score", (-F.col("score") * math.log2(10) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        seen = Counter(w for t in batch.column("text").cast(pa.binary()).to_pylist() for w in (t or b"").lower().split())
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, top, ends = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in text_blocks(batches, "text", WINDOW):
            rows, rare, rare_counts, edges = [], [], [], [0]
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                seen = Counter((text or b"").lower().split())
                known, logs = int(ends > 0), math.log10(ends + 1)
                for word, n in seen.items():
                    if c := top.get(word):
                        known += n
                        logs += n * math.log10(c + 1)
                    else:
                        rare.append(word)
                        rare_counts.append(n)
                rows.append((row, len(text or b""), seen.total() + 1, known, logs))
                edges.append(len(rare))
                row += 1
            ids, sizes, tokens, known, logs = zip(*rows)
            words = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(rare_counts, pa.int64())], ["word", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array(known, pa.int64()), pa.array(logs, pa.float64()), pa.array(model.log10_probabilities(batch.column("text"))),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), words)],
                ["row", "doc_id", "n_bytes", "n_tokens", "known", "logs", "score", "rare"],
            )

    return score
