"""A Merkle tree over a dataset: one digest for all of it, and a short proof for each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.storage import stored
from lakeward.operators.ordering import positions

FANOUT = 3
#: The fields of a document that its digest covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def record_digest(*fields: Column) -> Column:
    """Digest of a record: each field as its UTF-8 length, a colon and the value, or ``-`` for null."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(F.concat(*parts))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level["before"], node, level["after"])))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def _siblings(fanout: int) -> Column:
    """The other slots of the run that the node at ``at`` stands in, split at its own slot."""
    own = F.col("at") % fanout
    before = [F.when(own > s, F.col(f"slot{s}")) for s in range(fanout - 1)]
    after = [F.when(own < s, F.col(f"slot{s}")) for s in range(1, fanout)]
    return F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _with_proofs(nodes: DataFrame, order: list[str], fanout: int) -> DataFrame:
    """Build a tree over the rows of each ``tree`` and give every row its ``proof`` and its tree's ``top``.

    ``nodes`` has ``tree`` and ``node`` (a digest).  One aggregation a level
    spreads the children of each parent into slot columns.  All slots
    together give the parent's digest; all but a child's own are its
    siblings, which are handed down from the top once the tree stands.
    """
    sizes = nodes.groupBy(F.col("tree").alias("of")).agg(F.count(F.lit(1)).alias("n"))
    placed = positions(nodes, ["tree"], [F.col(c) for c in order], "at").withColumn("at", F.col("at") - 1)
    levels = [stored(placed.join(sizes, F.col("tree").eqNullSafe(F.col("of"))).drop("of"), "tree-leaves")]
    widest = levels[0].agg(F.max("n")).first()[0] or 0
    slots = [F.max(F.when(F.col("at") % fanout == s, F.col("node"))).alias(f"slot{s}") for s in range(fanout)]
    while widest > 1:
        parents = levels[-1].filter("n > 1").groupBy("tree", F.floor(F.col("at") / fanout).alias("up")).agg(
            *slots, F.ceil(F.max("n") / fanout).alias("n")
        ).withColumnRenamed("up", "at")
        levels.append(stored(parents.withColumn("node", digest(F.concat_ws("", *[f"slot{s}" for s in range(fanout)]))), "tree-level"))
        widest = -(-widest // fanout)

    none = F.array().cast("array<struct<before: string, after: string>>")
    known = levels.pop().withColumns({"proof": none, "top": F.col("node")})
    while levels:
        above = known.select(
            F.col("tree").alias("of"), F.col("at").alias("up"), *[f"slot{s}" for s in range(fanout)],
            F.col("proof").alias("rest"), F.col("top").alias("above"),
        )
        children = levels.pop()
        own = [f"slot{s}" for s in range(fanout)] if levels else []
        joined = children.withColumnsRenamed({s: f"own_{s}" for s in own}).join(
            above, F.col("tree").eqNullSafe(F.col("of")) & (F.floor(F.col("at") / fanout) == F.col("up")), "left"
        )
        proof = F.when(F.col("up").isNull(), none).otherwise(F.concat(F.array(_siblings(fanout)), "rest"))
        known = joined.withColumns({"proof": proof, "top": F.coalesce("above", "node")}).drop(
            "of", "up", "rest", "above", *[f"slot{s}" for s in range(fanout)]
        ).withColumnsRenamed({f"own_{s}": s for s in own})
    return known


def dataset_manifest(docs: DataFrame, found: Column | None = None, fanout: int = FANOUT) -> DataFrame:
    """Digest a dataset as a tree of trees and check every record against the root.

    ``docs`` needs the columns of :data:`FIELDS`; others are ignored.  The
    records of a source are the leaves of its tree, by ``doc_id``; the tops
    of these trees, by source, are the leaves of the dataset's.  ``fanout``
    neighbours become one parent until a single node is left.  ``found`` is
    the text that a later reader holds in place of ``text`` (the same by
    default); the record is verified if its digest and proof still lead to
    the root.

    Returns per input row ``doc_id, leaf, subroot, root, proof`` (siblings
    before and after the own slot, from the leaf up), ``folded_root`` and
    ``verified``.  Null fields have a digest of their own; rows with a null
    id or source come first; rows that share an id stand in the order of
    their digests, so the root doesn't depend on how rows arrive.  An empty
    table gives no rows.
    """
    fields = [F.col(f) for f in FIELDS]
    again = record_digest(*fields[:-1], found if found is not None else F.col("text"))
    leaves = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").alias("tree"), record_digest(*fields).alias("node"), again.alias("again")
    )
    inner = _with_proofs(leaves, ["doc_id", "node", "again"], fanout).withColumnsRenamed({"tree": "source", "node": "leaf", "top": "subroot"})
    tops = inner.filter("at = 0").groupBy("source").agg(F.max("subroot").alias("node")).withColumn("tree", F.lit(0))
    outer = _with_proofs(stored(tops, "subroots"), ["source"], fanout).select(
        F.col("source").alias("of"), F.col("proof").alias("rest"), F.col("top").alias("root")
    )
    whole = inner.join(stored(outer, "roots"), F.col("source").eqNullSafe(F.col("of"))).withColumn("proof", F.concat("proof", "rest"))
    return whole.withColumn("folded_root", fold(F.col("again"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
