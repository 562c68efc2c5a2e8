"""Sensitivity labelling of lakehouse tables.

The chain is: sensitivity text -> catalog label (:func:`map_labels`) ->
catalog entity (:func:`resolve_entities`) -> outcome per table
(:func:`classification_outcomes`) -> counters per lakehouse
(:func:`classification_summary`), and the new (entity, label) pairs
(:func:`attach_labels`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions import lower_trim

# Sensitivity levels (trimmed, lower-cased) and the label suffix each maps to.
DEFAULT_LEVELS = {
    "public": "Public",
    "general": "General",
    "confidential": "Confidential",
    "highly confidential": "HighlyConfidential",
}
DEFAULT_NAMESPACE = "Sensitivity"

# A GUID anywhere in a qualified name; the look-ahead finds overlapping ones too.
_GUID = r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
_GUID_ANYWHERE = rf"(?=({_GUID}))"
_GUID_ONLY = rf"^{_GUID}$"


def label_for(level: Column, levels: dict[str, str] | None = None, namespace: str = DEFAULT_NAMESPACE) -> Column:
    """``<namespace>.<suffix>`` for a known (trimmed, lower-cased) level, else null."""
    levels = levels or DEFAULT_LEVELS
    mapping = F.create_map(*[F.lit(x) for kv in levels.items() for x in (kv[0].strip().lower(), kv[1])])
    suffix = F.try_element_at(mapping, level)
    return F.when(suffix.isNotNull(), F.concat(F.lit(namespace + "."), suffix))


def map_labels(tables: DataFrame, levels: dict[str, str] | None = None,
               namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Add ``label`` from ``sensitivity``: case and surrounding space never matter."""
    return tables.withColumn("label", label_for(lower_trim(F.col("sensitivity")), levels, namespace))


def table_candidates(assets: DataFrame) -> DataFrame:
    """Catalog entities that can stand for a lakehouse table, one row per guid."""
    return (
        assets.filter((F.col("object_type") == "Tables") & F.col("name").isNotNull())
        .select("account_id", "guid", F.coalesce("id", "guid").alias("asset_id"),
                F.lower("name").alias("lname"), "qualified_name")
        .dropDuplicates(["guid"])
    )


def resolve_entities(tables: DataFrame, assets: DataFrame, strict: bool = False) -> DataFrame:
    """Find each table's catalog entity.

    Candidates share the account and the name (any case) and have object
    type ``Tables``.  One whose qualified name contains the table's
    lakehouse id wins (``same_lakehouse``); else any candidate
    (``other_lakehouse``, off when ``strict``); else none.  Among several
    of a kind the smallest asset id is taken.

    Common names appear in many lakehouses, so a plain join on the name
    would pair every table with every namesake.  Instead the fallback tier
    is reduced to one row per name first, and the preferred tier joins on
    (account, name, lakehouse id) using the GUIDs found in each qualified
    name; only lakehouse ids that are not GUID-shaped take the substring
    test.  Adds: asset_id, match_kind, candidates.
    """
    cands = table_candidates(assets)
    t = tables.withColumn("lname", F.lower("table_name"))

    per_name = cands.groupBy("account_id", "lname").agg(
        F.min("asset_id").alias("any_asset"), F.count_distinct("guid").alias("candidates")
    )

    guid_tables = t.filter(F.col("lakehouse_id").rlike(_GUID_ONLY))
    other_tables = t.filter(~F.col("lakehouse_id").rlike(_GUID_ONLY) | F.col("lakehouse_id").isNull())

    tokens = cands.select(
        "account_id", "lname", "asset_id",
        F.explode(F.array_distinct(F.regexp_extract_all("qualified_name", F.lit(_GUID_ANYWHERE), 1))).alias("lakehouse_id"),
    )
    here_guid = (
        guid_tables.select("account_id", "lname", "lakehouse_id")
        .join(tokens, ["account_id", "lname", "lakehouse_id"])
    )
    here_other = (
        other_tables.select("account_id", "lname", "lakehouse_id")
        .join(cands.select("account_id", "lname", "asset_id", "qualified_name"), ["account_id", "lname"])
        .filter(F.col("qualified_name").contains(F.col("lakehouse_id")))
        .drop("qualified_name")
    )
    here = (
        here_guid.unionByName(here_other)
        .groupBy("account_id", "lname", "lakehouse_id")
        .agg(F.min("asset_id").alias("here_asset"))
    )

    joined = t.join(here, ["account_id", "lname", "lakehouse_id"], "left").join(per_name, ["account_id", "lname"], "left")
    fallback = F.lit(None).cast("string") if strict else F.col("any_asset")
    kind = (
        F.when(F.col("here_asset").isNotNull(), F.lit("same_lakehouse"))
        .when(fallback.isNotNull(), F.lit("other_lakehouse"))
        .otherwise(F.lit("none"))
    )
    return joined.select(
        *[c for c in tables.columns],
        F.coalesce("here_asset", fallback).alias("asset_id"),
        kind.alias("match_kind"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


def classification_outcomes(labelled: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """One outcome per table, tested in order.

    ``labelled`` carries sensitivity, label, asset_id and match_kind.
    No usable level gives skipped_no_property (reason no_property or
    unknown_level); no entity gives skipped_no_entity; a recorded failure
    (``failures``: lakehouse_id, table_name, stage, message) gives errors;
    else classified (matched_here or matched_elsewhere).  Failures are rows,
    so one table never stops the rest.
    """
    df = labelled
    if failures is not None:
        failed = failures.groupBy("lakehouse_id", "table_name").agg(F.min("stage").alias("failed_stage"))
        df = df.join(failed, ["lakehouse_id", "table_name"], "left")
    else:
        df = df.withColumn("failed_stage", F.lit(None).cast("string"))
    outcome = (
        F.when(F.col("label").isNull(), F.lit("skipped_no_property"))
        .when(F.col("match_kind") == "none", F.lit("skipped_no_entity"))
        .when(F.col("failed_stage").isNotNull(), F.lit("errors"))
        .otherwise(F.lit("classified"))
    )
    reason = (
        F.when(F.col("label").isNull() & F.col("sensitivity").isNull(), F.lit("no_property"))
        .when(F.col("label").isNull(), F.lit("unknown_level"))
        .when(F.col("match_kind") == "none", F.lit("no_entity"))
        .when(F.col("failed_stage").isNotNull(), F.concat(F.lit("failed_"), F.col("failed_stage")))
        .when(F.col("match_kind") == "same_lakehouse", F.lit("matched_here"))
        .otherwise(F.lit("matched_elsewhere"))
    )
    return df.withColumn("outcome", outcome).withColumn("reason", reason)


OUTCOMES = ["classified", "skipped_no_property", "skipped_no_entity", "errors"]


def classification_summary(outcomes: DataFrame, lakehouses: DataFrame) -> DataFrame:
    """Per lakehouse: total tables and the four outcome counts (they sum to total).

    ``lakehouses`` (account_id, lakehouse_id) lists every lakehouse, so one
    without tables still gets a row of zeros.
    """
    counts = outcomes.groupBy("lakehouse_id").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES],
    )
    return lakehouses.join(counts, "lakehouse_id", "left").select(
        "account_id", "lakehouse_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["total", *OUTCOMES]],
    )


def attach_labels(outcomes: DataFrame, existing: DataFrame) -> DataFrame:
    """(asset_id, label) pairs to write, with ``is_new`` against the store.

    Existing labels are never removed, so an entity can end with two
    sensitivity labels; a pair already stored is a no-op.
    ``existing`` has asset_id and classification.
    """
    pairs = (
        outcomes.filter(F.col("label").isNotNull() & F.col("asset_id").isNotNull())
        .select("asset_id", "label").distinct()
    )
    have = (
        existing.select("asset_id", F.col("classification").alias("label"))
        .distinct()
        .withColumn("stored", F.lit(True))
    )
    return pairs.join(have, ["asset_id", "label"], "left").select(
        "asset_id", "label", F.lit(True).alias("propagate"), F.col("stored").isNull().alias("is_new")
    )
