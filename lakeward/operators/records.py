"""Record-level work: reconciling a copy with its source, and matching and merging party records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators.graph import components


def row_digest(df: DataFrame, columns: list[str]) -> F.Column:
    """SHA-256 over all listed columns, nulls distinct from empty text."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), 256)


def reconcile(source: DataFrame, copy: DataFrame, keys: list[str], group: list[str] | None = None) -> DataFrame:
    """State of every key: missing (source only), extra (copy only), changed or equal.

    Rows are compared through a digest of all columns, so only keys and
    digests are shuffled.  With ``group`` the states are counted per group
    (taken from the source, else the copy).
    """
    cols = [c for c in source.columns]
    group = group or []
    s = source.select(*keys, *[F.col(g).alias(f"__s_{g}") for g in group], row_digest(source, cols).alias("__s"))
    c = copy.select(*keys, *[F.col(g).alias(f"__c_{g}") for g in group], row_digest(copy, cols).alias("__c"))
    both = s.join(c, keys, "full_outer")
    state = (
        F.when(F.col("__c").isNull(), F.lit("missing"))
        .when(F.col("__s").isNull(), F.lit("extra"))
        .when(F.col("__s") == F.col("__c"), F.lit("equal"))
        .otherwise(F.lit("changed"))
    )
    out = both.select(*keys, *[F.coalesce(f"__s_{g}", f"__c_{g}").alias(g) for g in group], state.alias("state"))
    if not group:
        return out
    return out.groupBy(*group, "state").agg(F.count(F.lit(1)).alias("rows"))


# Fields of a party record that merging fills, newest non-null value first.
PARTY_FIELDS = ["legal_name", "display_name", "birth_date", "type_code", "dq_score"]
PARTY_COLUMNS = ["party_id", *PARTY_FIELDS, "modified_ts", "source"]


def party_match_key(legal_name: F.Column, birth_date: F.Column) -> F.Column:
    """Legal name reduced to lower-case letters and digits, with the birth date; null when either is missing.

    Case, spacing and punctuation are ignored, so ``"  ACME, Ltd "``,
    ``"acme ltd"`` and ``"Acme-Ltd"`` match.
    """
    name = F.nullif(F.lower(F.regexp_replace(legal_name, r"[^\p{L}\p{N}]", "")), F.lit(""))
    return F.when(name.isNotNull() & birth_date.isNotNull(), F.concat_ws("|", name, birth_date.cast("string")))


def new_party_id(key: F.Column) -> F.Column:
    """A stable id for a party first seen in the changes, derived from its match key."""
    return F.concat(F.lit("N"), F.substring(F.sha2(key, 256), 1, 20))


def match_merge(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Match, merge or insert changed party records; the newest non-null value of each field wins.

    Both inputs have ``party_id, legal_name, display_name, birth_date,
    type_code, dq_score, modified_ts, source``; a party id listed more than
    once in the master keeps its latest version.  A change joins the master
    party it names by ``party_id``; otherwise the master party with the same
    match key (:func:`party_match_key`, lowest id when the master repeats a
    key).  Ids that the master lacks and the keys of their changes form new
    parties: ids and keys that are linked in any way, also through others,
    belong to one.  If the master has any of its keys, its changes under new
    ids join that master party (the lowest of several).  A change with neither
    id nor key becomes a party of its own.  A new party is named by its lowest
    id, else after its key or record, so a rerun gives the same ids.

    Per party and field the value with the latest ``modified_ts`` among the
    master row and its changes is kept, ignoring nulls (ties go to the
    master row, then to the larger source name).  ``action`` is ``insert``
    (new party), ``merge`` (a field changed), ``match`` (changes changed
    nothing) or ``unchanged`` (no changes).  The merge is one aggregation per
    party with partial results before the shuffle, so a party with very
    many changes does not sit whole in one task.
    """
    latest = F.max(F.struct("modified_ts", *PARTY_FIELDS, "source")).alias("p")
    m = master.groupBy("party_id").agg(latest).select("party_id", *[f"p.{c}" for c in PARTY_COLUMNS[1:]])
    known_ids = m.select(F.col("party_id").alias("__known_id"), F.lit(True).alias("__known"))
    key_owner = (
        m.select(party_match_key(F.col("legal_name"), F.col("birth_date")).alias("__key"), "party_id")
        .filter(F.col("__key").isNotNull())
        .groupBy("__key").agg(F.min("party_id").alias("__key_owner"))
    )
    ch = changes.select(*PARTY_COLUMNS).withColumn("__key", party_match_key(F.col("legal_name"), F.col("birth_date")))
    new = ch.join(known_ids, ch["party_id"] == known_ids["__known_id"], "left_anti")
    name = F.when(F.col("party_id").isNotNull(), F.concat(F.lit("id "), "party_id"))
    links = new.select(name.alias("a"), F.concat(F.lit("key "), "__key").alias("b"))
    group = components(links).withColumn("__key", F.when(F.col("node").startswith("key "), F.substr("node", F.lit(5))))
    group = group.withColumn("__id", F.when(F.col("node").startswith("id "), F.substr("node", F.lit(4)))).join(key_owner, "__key", "left")
    parties = group.groupBy("component").agg(
        F.coalesce(F.min("__key_owner"), F.min("__id"), new_party_id(F.min("__key"))).alias("__party"))
    places = group.join(parties, "component").select("__id", F.col("__key").alias("__linked_key"), "__party").checkpoint()
    by_id = places.filter("__id IS NOT NULL").select("__id", F.col("__party").alias("__id_party"))
    by_key = places.filter("__linked_key IS NOT NULL").select("__linked_key", F.col("__party").alias("__key_party"))
    resolved = (
        ch.join(known_ids, ch["party_id"] == known_ids["__known_id"], "left")
        .join(by_id, ch["party_id"] == by_id["__id"], "left")
        .join(key_owner, "__key", "left")
        .join(by_key, ch["__key"] == by_key["__linked_key"], "left")
        .select(
            F.coalesce(
                F.when(F.col("__known"), F.col("party_id")),
                F.col("__id_party"),
                F.col("__key_owner"),
                F.col("__key_party"),
                new_party_id(F.to_json(F.struct(*[F.col(c) for c in PARTY_COLUMNS[1:]]))),
            ).alias("party_id"),
            *PARTY_FIELDS, "modified_ts", "source", F.lit(False).alias("__is_master"),
        )
    )
    rows = m.withColumn("__is_master", F.lit(True)).unionByName(resolved)
    order = [F.col("modified_ts"), F.col("__is_master"), F.col("source")]
    newest = [F.max(F.when(F.col(f).isNotNull(), F.struct(*order, F.col(f).alias("v")))).getField("v").alias(f)
              for f in PARTY_FIELDS]
    mastered = F.max(F.when(F.col("__is_master"), F.struct(*[F.col(f) for f in PARTY_FIELDS]))).alias("__before")
    merged = rows.groupBy("party_id").agg(
        *newest, mastered,
        F.max("modified_ts").alias("modified_ts"),
        F.count_if(~F.col("__is_master")).alias("changes"),
    )
    after = F.struct(*[F.col(f) for f in PARTY_FIELDS])
    action = (
        F.when(F.col("__before").isNull(), "insert")
        .when(F.col("changes") == 0, "unchanged")
        .when(~F.col("__before").eqNullSafe(after), "merge")
        .otherwise("match")
    )
    return merged.select("party_id", *PARTY_FIELDS, "modified_ts", "changes", action.alias("action"))
