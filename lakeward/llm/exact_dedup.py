"""Exact duplicates found by comparing recipes of content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.textblocks import content_cuts, text_blocks, text_bytes

CHUNK_BYTES = 1024
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_blocks(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        edges = content_cuts(data, offsets, CHUNK_BYTES, 8 * CHUNK_BYTES)
        chunks = pa.Array.from_buffers(
            pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)]
        )
        lists = pa.ListArray.from_arrays(np.searchsorted(edges, offsets).astype(np.int32), chunks)
        digests = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(digests, pa.string()), lists], ["doc_id", "text_sha256", "chunks"]
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after joining runs of white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Texts are cut into chunks at content-defined places and each chunk is
    named by a 64-bit hash.  The chunks' bytes are moved once, distinct ones
    only, to verify that a name stands for one content; documents are then
    grouped by their ordered lists of names.  Where a name is shared by
    different contents, the documents that use it are also told apart by
    the digest of their whole text, so the result is exact.

    Returns per input row ``doc_id, keep_id, group_size, kept, text_sha256,
    n_chunks``.  A null text equals the empty one.  Of equal texts the
    smallest ``doc_id`` stays; rows that repeat a ``doc_id`` count each in
    ``group_size`` and stay or go together.  A null ``doc_id`` stays only if
    its group has no other.  An empty table gives no rows.
    """
    plain = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("text"),
    )
    chunked = plain.mapInArrow(_chunk, "doc_id bigint, text_sha256 string, chunks array<binary>")
    recipes = chunked.select(
        "doc_id", "text_sha256", F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe")
    ).checkpoint()

    contents = chunked.select(F.explode("chunks").alias("chunk")).select(F.xxhash64("chunk").alias("name"), "chunk")
    shared_names = contents.distinct().groupBy("name").count().filter("count > 1").select("name")
    unclear = (
        recipes.select("text_sha256", F.explode("recipe").alias("name"))
        .join(shared_names, "name", "left_semi")
        .select("text_sha256", F.col("text_sha256").alias("told_by"))
        .distinct()
    )
    keyed = recipes.join(unclear, "text_sha256", "left").withColumn("told_by", F.coalesce("told_by", F.lit("")))
    groups = keyed.groupBy("recipe", "told_by").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return keyed.join(groups, ["recipe", "told_by"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256", F.size("recipe").alias("n_chunks"),
    )
