"""Byte strings that stand more than once in a corpus, removed everywhere but at their first place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.shingles import mix
from lakeward.llm.storage import stored
from lakeward.llm.textblocks import text_blocks, text_bytes

LENGTH = 100
#: Bytes of the anchor that each string is found by.
ANCHOR = 24
#: Groups of the strings around an anchor, by how many of their bytes stand before it.
GROUPS = 4

_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_BYTES = np.random.default_rng(41).integers(1, 2**64, (2, 256), dtype=np.uint64)
_PLACE = np.uint64(0xFFFFFF)


class RollingHash:
    """Hashes of any part of a byte buffer from its running sums."""

    def __init__(self, data: np.ndarray, which: int) -> None:
        steps = np.full(len(data) + 1, _BASES[which])
        steps[0] = 1
        self.back = np.full(len(data) + 1, np.uint64(pow(int(_BASES[which]), -1, 2**64)))
        self.back[0] = 1
        np.cumprod(self.back, out=self.back)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[which][data] * np.cumprod(steps)[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of ``_piece_runs`` in data of any size, taken in pieces that overlap by one byte less than a string."""
    size = int(_PLACE) - length + 2
    parts = []
    for at in range(0, max(len(data) - length + 1, 1), size):
        end = min(at + size + length - 1, len(data))
        text, start, n, place, anchor = _piece_runs(data[at:end], np.clip(offsets - at, 0, end - at), length)
        parts.append((text, start + at, n, place + at, anchor))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _piece_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with a common anchor.

    A string's anchor is the part of 24 bytes with the smallest hash, so
    equal strings have it at the same place in them, wherever they stand.
    Returns each run's text number, first start, number of strings, and its anchor's place and hash.
    Places take 24 bits, so ``data`` may have at most 16 MiB.
    """
    grams = RollingHash(data, 0).of(np.arange(len(data) - ANCHOR + 1), np.arange(ANCHOR, len(data) + 1))
    least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    width, have = length - ANCHOR + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    text = np.searchsorted(offsets, np.arange(len(least)), side="right") - 1
    inside = np.flatnonzero(np.arange(len(least)) + length <= offsets[text + 1])
    anchor, text = (least[inside] & _PLACE).astype(np.int64), text[inside]
    new = np.flatnonzero(np.diff(anchor, prepend=-1) != 0) if len(anchor) else np.zeros(0, np.int64)
    return text[new], inside[new], np.diff(np.r_[new, len(anchor)]), anchor[new], grams[anchor[new]]


def _edges(length: int) -> np.ndarray:
    """Bytes before the anchor at which a string passes from one group to the next."""
    return (length - ANCHOR) * np.arange(GROUPS + 1) // GROUPS


def core_hashes(data: np.ndarray, offsets: np.ndarray, text: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """What all strings of a group have in common around each anchor, as a hash of 16 bits for each group in one number."""
    hashes, packed, edges = RollingHash(data, 1), np.zeros(len(place), np.uint64), _edges(length)
    for before, most in zip(edges[:-1], edges[1:]):
        found = hashes.of(np.maximum(place - before, offsets[text]), np.minimum(place + length - most, offsets[text + 1]))
        packed = packed << np.uint64(16) | found >> np.uint64(48)
    return packed


def likely_starts(start: np.ndarray, n: np.ndarray, place: np.ndarray, met: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings in some runs whose group's core stands elsewhere too: each one's run and start.

    Bit ``i`` of a run's ``met`` says so of its group ``i``.
    """
    run = np.repeat(np.arange(len(n)), n)
    starts = np.arange(len(run)) + (start - np.cumsum(n) + n)[run]
    group = np.searchsorted(_edges(length)[1:-1], place[run] - starts, side="right")
    likely = (met[run] >> group & 1).astype(bool)
    return run[likely], starts[likely]


def seen_before(content: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether the same content also has an earlier place, by document and then start."""
    place = doc.astype(np.int64) << 32 | start
    order = np.lexsort((place, content))
    content, place = content[order], place[order]
    first = np.flatnonzero(np.r_[True, content[1:] != content[:-1]][: len(content)])
    seen = np.zeros(len(content), bool)
    seen[order] = place > np.repeat(place[first], np.diff(np.r_[first, len(content)]))
    return seen


#: What tells two texts apart, also under one id.
_KEY = ["doc_id", "tag"]


def _ranks(batch: pa.RecordBatch) -> np.ndarray:
    """The place of each text of a batch in the order of the corpus; only copies under one id share theirs."""
    keys = np.stack([batch.column(k).to_numpy() for k in _KEY], axis=1)
    return np.unique(keys, axis=0, return_inverse=True)[1].ravel()


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Drop each byte covered by a ``length``-byte string that also starts earlier.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Earlier means in a document of smaller id, or before in the same one;
    strings are judged on the input, may overlap, and never cross documents.

    Neighbouring strings with one anchor form a run.  A run whose whole
    content stands earlier is dropped at once.  Only where an anchor has
    different surroundings, the first run of each content is compared string
    by string, and of its strings only those of which all but a quarter of
    what surrounds the anchor occurs twice.  Tasks settle what repeats among their own
    texts, so of a frequent passage each sends few places to be compared.

    Returns per input row ``doc_id, n_bytes``, ``spans`` (removed byte
    ranges, end exclusive) and ``kept`` (the remaining bytes).  A null text
    is empty.  Rows with a null id are left whole, and so are rows that repeat
    an id and its text where only they repeat each other; different texts
    under one id are documents of their own, in a fixed order.  An empty
    table gives no rows.
    """
    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    plain = plain.withColumn("tag", F.xxhash64("text").bitwiseAND(F.lit(2**31 - 1)))
    runs = plain.filter(F.octet_length("text") >= length).dropna().mapInArrow(
        _runs(length), "doc_id bigint, tag bigint, start bigint, n bigint, place bigint, anchor bigint, content bigint, cores bigint, seen boolean")
    order = [*_KEY, "start"]

    around, equal = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content").orderBy(*order)
    judged = runs.withColumns({"seen": F.col("seen") | (F.rank().over(equal) > 1), "copy": F.row_number().over(equal) > 1}).withColumn(
        "mixed", F.min("content").over(around) < F.max("content").over(around))
    needed = {c: F.when(~F.col("seen"), F.col(c)) for c in ("place", "anchor", "cores")}
    judged = stored(judged.filter("seen OR mixed AND NOT copy").withColumns(needed).drop("content", "copy", "mixed"), "judged-runs")

    core = lambda i: F.shiftrightunsigned("cores", 16 * (GROUPS - 1 - i)).bitwiseAND(F.lit(65535))
    open_runs = judged.filter("NOT seen").repartition("anchor").withColumn("met", F.lit(0))
    for i in range(GROUPS):
        twice = F.count(F.lit(1)).over(Window.partitionBy("anchor", f"core{i}")) > 1
        open_runs = open_runs.withColumn(f"core{i}", core(i)).withColumn("met", F.col("met") + F.when(twice, 1 << i).otherwise(0))
    wanted = open_runs.filter("met > 0").groupBy(*_KEY).agg(F.collect_list(F.struct("start", "n", "place", "met")).alias("runs"))
    strings = plain.join(wanted, _KEY).mapInArrow(_strings(length), "doc_id bigint, tag bigint, start bigint, one bigint, two bigint, seen boolean")
    again = F.col("seen") | (F.rank().over(Window.partitionBy("one", "two").orderBy(*order)) > 1)
    single = stored(strings.withColumn("seen", again).filter("seen").select(*order), "repeated-strings")

    found = judged.filter("seen").select(*order, "n").union(single.withColumn("n", F.lit(1).cast("bigint")))
    ranges = found.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    return plain.join(ranges, _KEY, "left").mapInArrow(
        _removal(length), "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )


def _runs(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", 1 << 20):
            data, offsets = text_bytes(batch.column("text"))
            text, start, n, place, anchor = anchored_runs(data, offsets, length)
            content = RollingHash(data, 1).of(start, start + n + length - 1)
            cores = core_hashes(data, offsets, text, place, length)
            start, place = start - offsets[text], place - offsets[text]
            seen = seen_before(mix(anchor) ^ content, _ranks(batch)[text], start)
            anchor = _spread(anchor, seen)
            for column in (place, content, cores):
                column[seen] = 0
            keys = [batch.column(k).to_numpy()[text] for k in _KEY]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (*keys, start, n, place, *(h.view(np.int64) for h in (anchor, content, cores)), seen)],
                [*_KEY, "start", "n", "place", "anchor", "content", "cores", "seen"],
            )

    return runs


def _spread(keys: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """The keys by which rows meet, with one of its own for each row that needs no other."""
    return np.where(settled, mix(keys + np.arange(1, len(keys) + 1, dtype=np.uint64)), keys)


def _runs_of(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The text that each of the listed runs belongs to, and the runs' fields."""
    return pc.list_parent_indices(column).to_numpy(), [field.to_numpy() for field in pc.list_flatten(column).flatten()]


def _strings(length: int):
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", 1 << 20):
            data, offsets = text_bytes(batch.column("text"))
            owner, runs = _runs_of(batch.column("runs"))
            run, start = likely_starts(*runs, length)
            text = owner[run]
            place = start + offsets[text]
            one, two = (RollingHash(data, i).of(place, place + length) for i in (0, 1))
            seen = seen_before(mix(one) ^ two, _ranks(batch)[text], start)
            keys = [batch.column(k).to_numpy()[text] for k in _KEY]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (*keys, start, _spread(one, seen).view(np.int64), two.view(np.int64), seen)],
                [*_KEY, "start", "one", "two", "seen"])

    return strings


def _removal(length: int):
    def removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            text, runs = _runs_of(batch.column("runs"))
            start, n = runs
            shift = offsets[:-1] + np.arange(batch.num_rows)  # a byte between texts keeps their ranges apart
            start = start + shift[text]
            order = np.argsort(start, kind="stable")
            start, end, text = start[order], np.maximum.accumulate((start + n + length - 1)[order]), text[order]
            new = np.r_[True, start[1:] > end[:-1]][: len(start)]
            first = np.flatnonzero(new)
            text, last = text[first], np.r_[first[1:], len(start)][: len(first)] - 1
            start, end = start[first] - shift[text], end[last] - shift[text]
            change = np.zeros(len(data) + 1, np.int8)
            np.add.at(change, start + offsets[text], 1)
            np.add.at(change, end + offsets[text], -1)
            left = np.cumsum(change[:-1], dtype=np.int8) == 0
            edges = np.r_[0, np.cumsum(left)][offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(edges), pa.py_buffer(data[left])])
            spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), spans, kept], ["doc_id", "n_bytes", "spans", "kept"])

    return removal
