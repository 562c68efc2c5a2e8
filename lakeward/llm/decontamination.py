"""Benchmark passages in a corpus, found by a suffix automaton of all test items."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.textblocks import text_blocks

WINDOW = 13
#: Words of benchmark text held in one automaton; larger benchmarks are scanned in several blocks.
BLOCK_WORDS = 200_000

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_TO_SPACES = bytes(b if _WORD.match(bytes([b])) else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and all non-ASCII characters, A-Z lower-cased."""
    return text.lower().translate(_TO_SPACES).split()


class SuffixAutomaton:
    """Generalised suffix automaton over the words of many items.

    ``window`` consecutive words of an item, or the whole of a shorter one,
    are a passage; every passage is kept at the state that stands for it.
    """

    def __init__(self, items: tuple[tuple[str, bytes], ...], window: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        known = self.vocabulary
        coded = [(item, [known.setdefault(w, len(known)) for w in words_of(text)]) for item, text in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._append(last, code)
        self.passages: dict[tuple[int, int], set[str]] = defaultdict(set)
        for item, codes in coded:
            size, state = min(window, len(codes)), 0
            for at, code in enumerate(codes, 1):
                state = self.next[state][code]
                if at >= size:
                    self.passages[self._suffix(state, size), size].add(item)
        self.sizes = sorted({size for _, size in self.passages}, reverse=True)

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        return len(self.link) - 1

    def _append(self, last: int, code: int) -> int:
        """The state of ``last``'s longest string followed by ``code``."""
        target = self.next[last].get(code)
        if target is not None:
            return self._with_length(last, code, target)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._with_length(last, code, self.next[last][code])
        return new

    def _with_length(self, last: int, code: int, target: int) -> int:
        """``target`` itself if its longest string is ``last``'s plus ``code``, else a state split off for that."""
        if self.length[target] == self.length[last] + 1:
            return target
        part = self._state(self.length[last] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while last >= 0 and self.next[last].get(code) == target:
            self.next[last][code] = part
            last = self.link[last]
        return part

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of ``state``'s strings."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """Every passage in ``words`` as (start, end, items), tracking the longest match at each word."""
        if not self.sizes:
            return
        get, shortest = self.vocabulary.get, self.sizes[-1]
        codes = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, codes >= 0, False]))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start < shortest:
                continue
            state = matched = 0
            for at, code in enumerate(codes[start:end].tolist(), start + 1):
                while state and code not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if code in self.next[state]:
                    state, matched = self.next[state][code], matched + 1
                if matched < shortest:
                    continue
                below = state
                for size in self.sizes:
                    if size <= matched:
                        below = self._suffix(below, size)
                        if items := self.passages.get((below, size)):
                            yield at - size, at, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of ``spans`` and what stands between them."""
    at = [m.span() for m in _WORD.finditer(text.lower())]
    kept, last = [], 0
    for start, end in spans:
        kept.append(text[last : at[start][0]])
        last = at[end - 1][1]
    return b"".join([*kept, text[last:]])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FOUND = "doc_id bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>, {} string"


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find passages of benchmark items in whole documents.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and
    ``text``; other columns are ignored.  A passage is ``window`` consecutive
    words of an item, or all words of a shorter one.  The items are taken in
    blocks of about ``block_words`` words; each block becomes one automaton
    that every task builds from a broadcast of the block's texts, so memory
    does not grow with the benchmark.

    Returns per input row ``doc_id``, ``n_words``, ``spans`` (merged word
    ranges that passages cover, end exclusive), ``items`` (sorted ids, as
    text, of the items found) and ``clean_text`` (the text without the
    spans; null where there are none).  A null text has no words; items
    without words or with a null id find nothing; an empty table on either
    side gives no rows or no spans.
    """
    spark = docs.sparkSession
    plain = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    plain = plain.dropna()
    words = plain.agg(F.sum(F.octet_length("text") / F.lit(4.0))).first()[0] or 0
    blocks = int(words // block_words) + 1
    found = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.lit(0).cast("bigint").alias("n_words"),
        F.lit(None).cast("array<struct<start: bigint, end: bigint>>").alias("spans"),
        F.lit(None).cast("array<string>").alias("items"), F.coalesce("text", F.lit("")).alias("text"),
    )
    for block in range(blocks):
        rows = plain.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        texts = spark.sparkContext.broadcast(tuple(sorted((r.item_id, bytes(r.text)) for r in rows)))
        last = block == blocks - 1
        found = found.mapInArrow(_scan(texts, window, last), _FOUND.format("clean_text" if last else "text"))
        if not last:
            found = found.checkpoint()
    return found


def _scan(texts, window: int, last: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(texts.value, window)  # its memory ends with the task
        for batch in text_blocks(batches, "text"):
            counts, spans, items, out = [], [], [], []
            before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            for text, (old_spans, old_items) in zip(batch.column("text").cast(pa.binary()).to_pylist(), before):
                words = words_of(text)
                hits = list(automaton.matches(words))
                ranges = merged([(s, e) for s, e, _ in hits] + [(s["start"], s["end"]) for s in old_spans or ()])
                counts.append(len(words))
                spans.append([{"start": s, "end": e} for s, e in ranges])
                items.append(sorted(set(old_items or ()).union(*(i for _, _, i in hits))))
                out.append((without_spans(text, ranges) if ranges else None) if last else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, _SPANS),
                 pa.array(items, pa.list_(pa.string())), pa.array(out, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "spans", "items", "clean_text" if last else "text"],
            )

    return scan


def with_coverage(found: DataFrame, share: int = 20) -> DataFrame:
    """Add ``n_hit`` (covered words) and ``contaminated`` (at least one word in ``share`` is covered)."""
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
    )
