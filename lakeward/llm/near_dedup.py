"""Near duplicates by HyperMinHash: banded registers propose links, full shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.components import connected_components, relabelled
from lakeward.llm.shingles import mix, shingle_sets
from lakeward.llm.storage import stored
from lakeward.llm.textblocks import text_blocks

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Rounds that compare each text with chosen members of its buckets before the remaining pairs are taken.
STAR_ROUNDS = 2
#: Texts of one component, and texts outside it, that are compared at once.
BLOCK_TEXTS = 64
#: Standard errors by which an estimate may fall short of the threshold and still be confirmed on full sets.
MARGIN = 5

_rng = np.random.default_rng(31)
_FACTOR = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """HyperMinHash registers of non-empty sets, one row each.

    Every bucket hashes all members with its own function, so small sets
    leave none empty.  Of the bucket's minimum it keeps the number of
    leading zeros and the ten bits after the first one.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    members, starts = np.concatenate(sets).astype(np.uint32), np.cumsum(sizes) - sizes
    least = np.empty((len(sets), REGISTERS), np.float64)
    for k in range(REGISTERS):
        least[:, k] = np.minimum.reduceat(members * _FACTOR[k] + _SHIFT[k], starts)
    fraction, exponent = np.frexp(least)
    mantissa = np.maximum(fraction * 2 - 1, 0) * 2**MANTISSA_BITS
    return ((32 - exponent) * 2**MANTISSA_BITS + mantissa).astype(np.uint16)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of registers, different for equal registers in different bands."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(rows), BANDS))
    for row in rows.reshape(len(rows), BANDS, ROWS).transpose(2, 0, 1):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def estimated_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Share of equal registers, less those that two disjoint sets of these sizes have in common by chance."""
    ratio = size_a / size_b
    chance = 0.169919487159739 * 4 * ratio / (1 + ratio) ** 2 / 2**MANTISSA_BITS
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their word shingles.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs without ASCII white space, A-Z lower-cased; a text's set holds
    its distinct shingles of ``words`` words, or the whole of a shorter text.
    Texts are linked when ``100 * intersection >= percent * union``.

    Texts with equal sets are one node from the start.  In a bucket of equal
    band keys, each text is first compared with one member, a few rounds
    long, and components are joined; only pairs still in different
    components are then taken one by one.  So a large group of copies costs
    a few comparisons a text, and no candidate pair is given up.

    Returns per input row ``doc_id, n_shingles, component_id, kept``, the
    component being named by its smallest ``doc_id``.  A text without words,
    null included, has an empty set and is linked with nothing.  Rows with a
    null ``doc_id`` take part in groups of equal sets and have no component
    of their own.  An empty table gives no rows.
    """
    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    profiles = stored(plain.mapInArrow(
        _profiles(words), "doc_id bigint, n_shingles bigint, digest binary, registers binary, bands array<bigint>"
    ), "profiles")
    classes = profiles.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = profiles.filter("n_shingles > 0").withColumnRenamed("doc_id", "node").join(classes, ["node", "digest"], "left_semi")
    nodes = nodes.dropDuplicates(["node", "digest"])
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    buckets = stored(buckets.join(shared, "band"), "buckets")

    wanted = buckets.select("node").distinct()
    texts = plain.withColumnRenamed("doc_id", "node").join(wanted, "node", "left_semi")
    sets = stored(texts.mapInArrow(_sets(words), "node bigint, shingles array<bigint>"), "sets")
    sketches = stored(nodes.join(wanted, "node", "left_semi").select("node", "n_shingles", "registers"), "sketches")

    found = wanted.select("node", F.col("node").alias("component"))
    for turn in range(STAR_ROUNDS + 1):
        placed = buckets.join(found, "node")
        if turn < STAR_ROUNDS:
            links = _confirmed(_star_pairs(placed, turn), sketches, sets, percent)
        else:
            rows = _open_rows(placed, sets, percent)
            links = _confirmed(_open_pairs(rows, percent), sketches, sets, percent).union(_block_links(rows, sets, percent))
        at = lambda side: found.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
        links = links.join(at("a"), "a").join(at("b"), "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
        found = stored(relabelled(found, connected_components(links)), "found")

    named = classes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    return profiles.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def _star_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """Each bucket's texts against one of them: the first by id, in later turns by a hash that changes."""
    order = F.xxhash64("node", "band", F.lit(turn)) if turn else F.col("node")
    hub = F.min(F.struct(order.alias("order"), F.col("node").alias("hub"), F.col("component").alias("of_hub")))
    hubs = placed.groupBy("band").agg(hub.alias("h")).select("band", "h.hub", "h.of_hub")
    pairs = placed.join(hubs, "band").filter("component <> of_hub")
    return pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()


def _open_rows(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Texts of buckets with several components that may still be similar enough to one outside their own.

    A text can share with other components only the shingles that some other
    component has.  That bounds its similarity to all of them, and texts with
    many edits of their own drop out before any pair is formed.
    """
    counts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    main = counts.groupBy("band").agg(
        F.max(F.struct("n", F.col("component").alias("main"))).alias("m"), F.count(F.lit(1)).alias("parts")
    ).filter("parts > 1").select("band", "m.main")
    rows = stored(placed.join(main, "band"), "open")

    members = sets.join(rows.select("node", "component").distinct(), "node")
    single = members.select("node", "component", F.explode("shingles").alias("shingle"))
    spread = single.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    shares = single.join(spread.filter("low < high"), "shingle", "left_semi").groupBy("node").agg(
        F.count(F.lit(1)).alias("common")
    )
    bounds = members.select("node", F.size("shingles").alias("size")).join(shares, "node")
    return stored(rows.join(bounds.filter(F.col("common") * 100 >= F.col("size") * percent), "node"), "open")


def _open_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket in different components, none of them the bucket's largest."""
    small = rows.filter("component <> main")
    left = small.select(
        "band", F.col("node").alias("x"), F.col("component").alias("of_x"), F.col("size").alias("size_x"), F.col("common").alias("common_x")
    )
    most = F.least("common", "common_x")
    pairs = left.join(small, "band").filter("of_x <> component AND x < node").filter(
        most * 100 >= (F.col("size") + F.col("size_x") - most) * percent
    )
    return pairs.select(F.col("x").alias("a"), F.col("node").alias("b")).distinct()


def _block_links(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between a bucket's largest component and the texts outside it.

    Both sides are gathered in blocks of about 64 texts, and each pair of
    blocks is one row whose intersections are counted together; only links
    leave the task, so a large group of copies forms no pairs.
    """
    def blocks(texts: DataFrame, name: str) -> DataFrame:
        sizes = texts.groupBy("main").agg(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS).alias("blocks"))
        dealt = texts.join(sizes, "main").join(sets, "node").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        return dealt.groupBy("main", "block").agg(F.collect_list(F.struct("node", "shingles")).alias(name)).drop("block")

    outside = rows.filter("component <> main").select("main", "node").distinct()
    inside = rows.filter("component = main").select("main", "node").distinct()
    return blocks(outside, "outside").join(blocks(inside, "inside"), "main").select("outside", "inside").mapInArrow(
        _matches(percent), "a bigint, b bigint"
    )


def _matches(percent: int):
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                nodes, sizes, texts, shingles = [], [], [], []
                for side in ("outside", "inside"):
                    block = batch.column(side).slice(row, 1).flatten()
                    values = block.field("shingles")
                    sizes.append(values.value_lengths().to_numpy())
                    nodes.append(block.field("node").to_numpy())
                    texts.append(np.repeat(np.arange(len(block)), sizes[-1]))
                    shingles.append(values.flatten().to_numpy())
                both = np.intersect1d(*shingles)
                common = np.zeros((len(nodes[0]), len(nodes[1])), np.float32)
                for at in range(0, len(both), 16_384):
                    some, has = both[at : at + 16_384], []
                    for own, text, size in zip(shingles, texts, sizes):
                        place = np.minimum(np.searchsorted(some, own), len(some) - 1)
                        found = some[place] == own
                        has.append(np.zeros((len(size), len(some)), np.float32))
                        has[-1][text[found], place[found]] = 1
                    common += has[0] @ has[1].T
                near = common * 100 >= (sizes[0][:, None] + sizes[1][None] - common) * percent
                a, b = np.nonzero(near)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[0][a]), pa.array(nodes[1][b])], ["a", "b"])

    return matches


def _confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs similar enough by their registers, then by their full sets."""
    likely = pairs
    for side in "ab":
        likely = likely.join(sketches.toDF(side, f"size_{side}", f"registers_{side}"), side)
    likely = likely.filter(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
    likely = stored(likely.mapInArrow(_likely(percent / 100), "a bigint, b bigint"), "likely")
    for side in "ab":
        likely = likely.join(sets.toDF(side, f"set_{side}"), side)
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return likely.filter(common * 100 >= union * percent).select("a", "b")


def _profiles(words: int):
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", 1 << 20):
            sets = shingle_sets(batch.column("text"), words)
            full = [s for s in sets if len(s)]
            rows = registers(full) if full else np.zeros((0, REGISTERS), np.uint16)
            own, keys = iter([r.tobytes() for r in rows]), iter(band_keys(rows))
            out = [
                (len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), next(own), next(keys)) if len(s) else (0, None, None, None)
                for s in sets
            ]
            sizes, digests, sketches, bands = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "registers", "bands"],
            )

    return profiles


def _sets(words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", 1 << 20):
            shingles = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(shingles, pa.list_(pa.int64()))], ["node", "shingles"]
            )

    return sets


def _likely(threshold: float):
    least = threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(f"registers_{side}").to_pylist()), np.uint16).reshape(-1, REGISTERS)
                for side in "ab"
            )
            near = estimated_jaccard(a, b, *(batch.column(f"size_{side}").to_numpy() for side in "ab")) >= least
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return likely
