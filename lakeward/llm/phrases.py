"""Word pairs and triples that belong together, per language, from counters of what follows each word."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.storage import stored
from lakeward.llm.textblocks import text_blocks, text_bytes

#: Bundles that each language's stripes are dealt to, whatever the number of tasks: a block of texts makes at most so many rows.
BUNDLES = 512
#: Parts in which the phrases of a language are ranked before all of them are.
RANKED_PARTS = 32
#: Words counted at once inside a task.
STEP = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
_APART = _BREAK | np.isin(np.arange(256), list(b" \t"))


def words_of(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Every word as a number, the words behind the numbers, and each word's piece and text."""
    data, offsets = text_bytes(column)
    inside = ~_APART[data]
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    starts = np.flatnonzero(inside & (opens[:-1] | ~np.r_[False, inside[:-1]]))
    edges = np.r_[np.cumsum(inside)[starts] - 1, inside.sum()].astype(np.int32)
    buffers = [None, pa.py_buffer(edges), pa.py_buffer(_LOWER[data[inside]])]
    coded = pa.Array.from_buffers(pa.string(), len(starts), buffers).dictionary_encode()
    text = np.searchsorted(offsets, starts, side="right") - 1
    return coded.indices.to_numpy(), coded.dictionary, np.cumsum(_BREAK[data])[starts] + text, text


def _joined(values: pa.Array, starts: np.ndarray, separator: str) -> pa.Array:
    """Neighbouring texts joined into one for each start."""
    edges = pa.array(np.r_[starts, len(values)].astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(edges, values), separator)


def _stripes(bundles: int):
    """For each one or two words, how often they stand and what follows them, many such stripes in a text.

    A line is a stripe: its words, then tab-separated counts of the words
    that follow, where no word stands for the prefix itself.  The stripe
    without words counts all of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text", 2 << 20):
            ids, words, piece, text = words_of(batch.column("text"))
            none = len(words)
            hashes = np.array([zlib.crc32(w.as_buffer()) for w in words] + [0])
            names = pa.concat_arrays([words, pa.array([""])])
            langs = batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[text]
            for at in range(0, len(ids), STEP):
                own = slice(at, at + STEP)
                firsts, absent = ids[own], np.full(len(ids[own]), none, np.int32)
                follow = []
                for k in (1, 2):
                    after = absent.copy()
                    ahead = np.flatnonzero(piece[at + k :][: len(firsts)] == piece[own][: max(len(ids) - at - k, 0)])
                    after[ahead] = ids[at + k + ahead]
                    follow.append(after)
                pair, triple = follow[0] != none, follow[1] != none
                columns = [
                    np.r_[lang[own], lang[own], lang[own][pair], lang[own][triple]],
                    np.r_[absent, firsts, firsts[pair], firsts[triple]],
                    np.r_[absent, absent, follow[0][pair], follow[0][triple]],
                    np.r_[absent, absent, absent[pair], follow[1][triple]],
                ]
                counted = pa.table(columns, ["lang", "first", "second", "third"]).group_by(
                    ["lang", "first", "second", "third"], use_threads=False
                ).aggregate([([], "count_all")])
                tongue, first, second, third, n = (counted.column(c).to_numpy() for c in ("lang", "first", "second", "third", "count_all"))
                bundle = (31 * hashes[first] + hashes[second]) % bundles
                order = np.lexsort((second, first, bundle, tongue))
                key = np.stack([tongue, bundle, first, second])[:, order]
                changes = key[:, 1:] != key[:, :-1]
                stripe = np.flatnonzero(np.r_[True, changes.any(axis=0)])
                item = pc.binary_join_element_wise(names.take(pa.array(third[order])), pa.array(n[order]).cast(pa.string()), " ")
                prefix = pc.binary_join_element_wise(names.take(pa.array(key[2][stripe])), names.take(pa.array(key[3][stripe])), " ")
                lines = pc.binary_join_element_wise(prefix, _joined(item, stripe, "\t"), "\t")
                new = np.flatnonzero(np.r_[True, changes[:2].any(axis=0)])
                yield pa.RecordBatch.from_arrays([
                    langs.dictionary.take(pa.array(key[0][new])), pa.array(key[1][new], pa.int32()),
                    _joined(lines, np.searchsorted(stripe, new), "\n"),
                ], ["lang", "bundle", "stripes"])

    return count


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Occurrences of words, pairs and triples within pieces, those with ``least`` or more; the empty phrase counts all words.

    Tasks turn their texts into stripes: one or two words with the counts of
    what follows.  Stripes travel in bundles, and those of the same words are
    added up entry by entry where they meet.  Columns: lang, phrase, size
    (its words), n.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    met = texts.mapInArrow(_stripes(BUNDLES), "lang string, bundle int, stripes string").repartition("lang", "bundle")
    stripes = met.select("lang", "bundle", F.explode(F.split("stripes", "\n")).alias("stripe"))
    entries = stripes.select("lang", "bundle", F.split("stripe", "\t").alias("parts")).select(
        "lang", "bundle", F.col("parts")[0].alias("prefix"), F.explode(F.slice("parts", 2, F.size("parts") - 1)).alias("entry"))
    counts = entries.groupBy("lang", "bundle", "prefix", F.substring_index("entry", " ", 1).alias("last")).agg(
        F.sum(F.substring_index("entry", " ", -1).cast("bigint")).alias("n"))
    words = F.filter(F.split(F.concat_ws(" ", "prefix", "last"), " "), lambda w: w != "")
    kept = counts.filter((F.col("n") >= least) | (F.col("prefix") == " "))
    return kept.select("lang", F.array_join(words, " ").alias("phrase"), F.size(words).alias("size"), "n")


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(18,0)")


def collocations(docs: DataFrame, least: int = 10, best: int = 2000, share: int = 50) -> DataFrame:
    """The ``best`` phrases of two or three words in each language whose words attract each other.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``); other columns are
    ignored.  Texts are lower-cased (A-Z) and split at punctuation and line
    breaks into pieces, pieces at blanks and tabs into words.  A phrase that
    occurs ``a >= least`` times is cut into two parts that occur ``l`` and
    ``r`` times; it scores ``floor(1000000 * a * a / (l * r))`` at its lowest
    scoring cut, the earliest of equals.  A pair is left out if a triple that
    contains it occurs at least ``share`` percent as often.

    Returns ``lang, rank, phrase, a, l, r, n`` (all words of the language)
    and ``score``, ranked by score, then ``a``, then the phrase's bytes.
    Null and empty texts have no words; repeated rows count each time; an
    empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, least), "phrase-counts")
    phrases = counts.filter("size > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("cut"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right")))
    known = lambda phrase, n: counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    scored = (
        phrases.select("lang", "phrase", "size", "a", F.inline(cuts))
        .join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
        .withColumns({"top": _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), "under": _exact("l") * _exact("r")})
        .withColumn("score", F.expr("top div under"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("s"))
    )
    inner = F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))
    longer = phrases.filter("size = 3").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = [F.desc("s.score"), F.desc("a"), F.col("phrase")]
    place = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy(*order))
    some = alone.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))  # each part ranks its own first
    ranked = some.withColumn("rank", place("part")).filter(F.col("rank") <= best).withColumn("rank", place()).filter(F.col("rank") <= best)
    totals = counts.filter("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "s.l", "s.r", "n", "s.score")
