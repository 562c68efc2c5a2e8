"""Catalog inventory and classification-store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import catalog, classifications
from lakeward.session import job_folder, read_table
from lakeward.sources import exports, publish, snapshots


def _ex(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_exports")


def export_items(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every item of every distinct readable exported page, as JSON text.

    Pages that are not one JSON document are appended to the Parquet table at
    ``quarantine`` (a new folder of this run without it).
    """
    unreadable = exports.unreadable_pages(_ex(spark, root))
    unreadable.write.mode("append").parquet(quarantine or job_folder(spark, "unreadable_pages"))
    return exports.export_items_text(_ex(spark, root))


def asset_snapshot_merge(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Upsert the catalog export by guid into the asset table at ``store`` and return it.

    Each run writes the table's next snapshot.  Without ``store`` the table
    is a new folder of this run.
    """
    store = store or job_folder(spark, "assets")
    number, current = snapshots.latest(spark, store)
    return snapshots.write_next(catalog.asset_snapshot(read_table(spark, root, "catalog_assets"), current), store, number)


def asset_facets(spark: SparkSession, root: str) -> DataFrame:
    """Top-100 values per facet of each account's assets."""
    return catalog.asset_facets(read_table(spark, root, "catalog_assets"), read_table(spark, root, "asset_classifications"))


def classification_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Classified assets per account, summed by label and exact."""
    return catalog.classification_coverage(
        read_table(spark, root, "catalog_accounts"), read_table(spark, root, "catalog_assets"),
        read_table(spark, root, "asset_classifications"),
    )


def glossary_usage(spark: SparkSession, root: str) -> DataFrame:
    """Assignments per glossary term with account totals."""
    return catalog.glossary_usage(exports.glossary_terms(_ex(spark, root)))


def lineage_volume(spark: SparkSession, root: str) -> DataFrame:
    """Lineage process entities per account."""
    return catalog.lineage_volume(read_table(spark, root, "catalog_accounts"), read_table(spark, root, "catalog_assets"))


def data_product_stats(spark: SparkSession, root: str) -> DataFrame:
    """Data products ranked by asset count per account."""
    return catalog.data_product_stats(exports.data_products(_ex(spark, root)))


def policy_counts(spark: SparkSession, root: str) -> DataFrame:
    """Policies per account and type, with totals."""
    return catalog.policy_counts(exports.policies(_ex(spark, root)))


def governed_asset_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Governed-asset estimate, price and exact count per account."""
    ex = _ex(spark, root)
    return catalog.governed_asset_estimate(
        read_table(spark, root, "catalog_accounts"), exports.data_products(ex), exports.glossary_terms(ex)
    )


def account_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of every catalog account."""
    return catalog.account_inventory(read_table(spark, root, "catalog_accounts"))


def catalog_growth(spark: SparkSession, root: str) -> DataFrame:
    """Assets added per account and month with the running total."""
    return catalog.catalog_growth(read_table(spark, root, "catalog_assets"))


def auto_sensitivity_label(spark: SparkSession, root: str) -> DataFrame:
    """Suggested sensitivity label per asset from its detected types."""
    out = classifications.auto_labels(read_table(spark, root, "asset_classifications"), read_table(spark, root, "catalog_assets"))
    return out.select("asset_id", "label", "types")


def unlabelled_sensitive_assets(spark: SparkSession, root: str) -> DataFrame:
    """Assets that need a sensitivity label but carry none."""
    return classifications.unlabelled_sensitive_assets(
        read_table(spark, root, "asset_classifications"), read_table(spark, root, "catalog_assets")
    )


def sensitivity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Assets with more than one sensitivity label."""
    return classifications.sensitivity_conflicts(read_table(spark, root, "asset_classifications"))


def orphan_classifications(spark: SparkSession, root: str) -> DataFrame:
    """Classification rows pointing to no asset, counted per pair, and quarantined.

    The orphaned rows are written as Parquet under the checkpoint folder
    before the counts are returned.
    """
    rows = classifications.orphan_rows(read_table(spark, root, "asset_classifications"), read_table(spark, root, "catalog_assets"))
    target = job_folder(spark, "orphan_classifications")
    rows.write.mode("errorifexists").parquet(target)
    quarantined = spark.read.parquet(target)
    return quarantined.groupBy("asset_id", "classification").agg(F.count(F.lit(1)).alias("rows"))


def classification_store_merge(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fold the feed into the classification table at ``store`` and return one row per asset and classification.

    Each run writes the table's next snapshot.  Without ``store`` the table
    is a new folder of this run.
    """
    store = store or job_folder(spark, "classifications")
    number, current = snapshots.latest(spark, store)
    merged = classifications.merge_feed_rows(current, read_table(spark, root, "asset_classifications"))
    return classifications.classification_store(snapshots.write_next(merged, store, number))


def publish_sensitivity_tag(spark: SparkSession, root: str) -> DataFrame:
    """Publish the distinct asset register as ``asset_register`` tagged Confidential."""
    register = read_table(spark, root, "catalog_assets").distinct()
    location = job_folder(spark, "asset_register")
    return publish.publish_tagged_table(spark, register, "asset_register", "Confidential", location)
