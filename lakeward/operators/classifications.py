"""Classification store: derived labels, conflicts, orphans and the merged store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.operators.catalog import distinct_assets

# Detected data types and the sensitivity rank each calls for
# (4 Highly Confidential, 3 Confidential, 2 General).
TYPE_RANKS = {
    "builtin.us_ssn": 4,
    "builtin.credit_card": 4,
    "custom.medical_record_no": 4,
    "builtin.email_address": 3,
    "builtin.phone_number": 3,
    "builtin.person_name": 3,
    "custom.member_id": 3,
    "builtin.ip_address": 2,
}
# Label for each rank, and the order of sensitivity suffixes (weakest first).
RANK_LABELS = {4: "Sensitivity.HighlyConfidential", 3: "Sensitivity.Confidential", 2: "Sensitivity.General"}
LEVEL_ORDER = ["Public", "General", "Confidential", "HighlyConfidential"]


def _lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


def auto_labels(classifications: DataFrame, assets: DataFrame, type_ranks: dict[str, int] | None = None) -> DataFrame:
    """Suggested label per asset from its detected types; the most restrictive wins.

    Only detections on catalogued assets count.  Columns: asset_id, label,
    types (sorted distinct mapped types), rank.
    """
    ranks = type_ranks or TYPE_RANKS
    guids = assets.select(F.col("guid").alias("asset_id")).distinct()
    mapped = (
        classifications.filter(F.col("classification").isin(list(ranks)))
        .select("asset_id", "classification")
        .join(guids, "asset_id", "left_semi")
        .distinct()
        .withColumn("rank", _lookup(ranks, F.col("classification")))
    )
    per_asset = mapped.groupBy("asset_id").agg(
        F.max("rank").alias("rank"), F.sort_array(F.collect_set("classification")).alias("types")
    )
    return per_asset.select("asset_id", _lookup(RANK_LABELS, F.col("rank")).alias("label"), "types", "rank")


def unlabelled_sensitive_assets(classifications: DataFrame, assets: DataFrame) -> DataFrame:
    """Assets whose detections call for a label but that carry no sensitivity label."""
    suggested = auto_labels(classifications, assets)
    labelled = classifications.filter(F.col("classification").startswith("Sensitivity.")).select("asset_id").distinct()
    details = distinct_assets(assets).select(F.col("guid").alias("asset_id"), "account_id", "object_type", "name")
    return (
        suggested.join(labelled, "asset_id", "left_anti")
        .join(details, "asset_id")
        .select("asset_id", "account_id", "object_type", "name", F.col("label").alias("suggested_label"))
    )


def level_rank(label: Column) -> Column:
    """Rank of a ``Sensitivity.<suffix>`` label: Public 1 .. HighlyConfidential 4, unknown 0."""
    suffix = F.substring_index(label, ".", -1)
    return F.coalesce(_lookup({s: i + 1 for i, s in enumerate(LEVEL_ORDER)}, suffix), F.lit(0))


def sensitivity_conflicts(classifications: DataFrame) -> DataFrame:
    """Assets with two or more distinct sensitivity labels, and the strongest one."""
    sens = (
        classifications.filter(F.col("classification").startswith("Sensitivity."))
        .select("asset_id", "classification").distinct()
    )
    grouped = sens.groupBy("asset_id").agg(
        F.sort_array(F.collect_list("classification")).alias("labels"),
        F.max_by("classification", F.struct(level_rank(F.col("classification")), F.col("classification"))).alias("strongest"),
    )
    return grouped.filter(F.array_size("labels") >= 2)


def orphan_rows(classifications: DataFrame, assets: DataFrame) -> DataFrame:
    """Classification rows whose asset_id is neither a guid nor an id in the catalog."""
    keys = (
        assets.select(F.col("guid").alias("asset_id"))
        .unionByName(assets.filter(F.col("id").isNotNull()).select(F.col("id").alias("asset_id")))
        .distinct()
    )
    return classifications.join(keys, "asset_id", "left_anti")


def orphan_classifications(classifications: DataFrame, assets: DataFrame) -> DataFrame:
    """Orphaned (asset_id, classification) pairs and their row counts."""
    return orphan_rows(classifications, assets).groupBy("asset_id", "classification").agg(
        F.count(F.lit(1)).alias("rows")
    )


FEED_COLUMNS = ["asset_id", "account_id", "classification", "propagate", "origin", "created_at"]


def merge_feed_rows(store_rows: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Fold a feed into the row-level store, which holds each distinct row once.

    Merging the same feed again, a subset of it, or its parts in any order
    gives the same rows.
    """
    incoming = feed.select(*FEED_COLUMNS)
    return (incoming if store_rows is None else store_rows.select(*FEED_COLUMNS).unionByName(incoming)).distinct()


def classification_store(store_rows: DataFrame) -> DataFrame:
    """One row per (asset_id, classification) from the row-level store."""
    return store_rows.groupBy("asset_id", "classification").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.bool_or("propagate").alias("propagate"),
        F.sort_array(F.collect_set("origin")).alias("origins"),
        F.count(F.lit(1)).alias("rows"),
    )
