"""Catalog inventory: facets, coverage, glossary, products, policies, growth."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions import blank_to_null, round_half_up, utc_date
from lakeward.operators.ordering import positions

# Price of one governed asset per day, and the days in a billing month.
GOVERNED_ASSET_DAILY_PRICE = Decimal("0.0165")
DAYS_PER_MONTH = 30

ASSET_COLUMNS = [
    "guid", "asset_id", "account_id", "name", "qualified_name", "object_type",
    "source_type", "source_name", "created_at",
]


def distinct_assets(assets: DataFrame) -> DataFrame:
    """One row per guid (rows sharing a guid are copies) with ``asset_id = coalesce(id, guid)``."""
    return assets.dropDuplicates(["guid"]).withColumn("asset_id", F.coalesce("id", "guid"))


def upsert_by_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` (one per key) plus rows of ``current`` whose key is absent.

    Merging the same updates again, or its parts in any order when the
    parts agree on each key, gives the same table.
    """
    fresh = updates.dropDuplicates(keys)
    kept = current.join(fresh.select(*keys), keys, "left_anti")
    return fresh.unionByName(kept)


def asset_snapshot(assets: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current asset table, one row per guid, upserted from an export."""
    incoming = distinct_assets(assets).select(*ASSET_COLUMNS)
    if current is None:
        return incoming
    return upsert_by_key(current.select(*ASSET_COLUMNS), incoming, ["guid"])


def _ranked_top(df: DataFrame, part: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.col("count").desc(), F.col("value").asc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def _or_unknown(c: str):
    return F.coalesce(blank_to_null(F.col(c)), F.lit("Unknown"))


def asset_facets(assets: DataFrame, classifications: DataFrame, k: int = 100) -> DataFrame:
    """Per account: total, and counts by object type, source type and classification.

    The single-valued facets come from one pass that emits (facet, value)
    pairs per asset; the classification facet counts each asset once per
    value and ignores rows that point to no asset of the account.  At most
    ``k`` values per facet, largest first, ties by value.
    """
    base = distinct_assets(assets)
    pairs = base.select(
        "account_id",
        F.inline(F.array(
            F.struct(F.lit("total").alias("facet"), F.lit("all").alias("value")),
            F.struct(F.lit("object_type").alias("facet"), _or_unknown("object_type").alias("value")),
            F.struct(F.lit("source_type").alias("facet"), _or_unknown("source_type").alias("value")),
        )),
    )
    single = pairs.groupBy("account_id", "facet", "value").agg(F.count(F.lit(1)).alias("count"))
    labelled = (
        classifications.select("account_id", "asset_id", F.col("classification").alias("value"))
        .join(base.select("account_id", F.col("guid").alias("asset_id")), ["account_id", "asset_id"], "left_semi")
        .distinct()
        .groupBy("account_id", "value")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("facet", F.lit("classification"))
    )
    both = single.unionByName(labelled)
    return _ranked_top(both, ["account_id", "facet"], k).select("account_id", "facet", "value", "count", "rank")


def classification_coverage(accounts: DataFrame, assets: DataFrame, classifications: DataFrame) -> DataFrame:
    """Per account: assets, classified (label pairs summed), unclassified and exact coverage.

    ``classified`` counts (asset, classification) pairs, so an asset with two
    labels counts twice; ``classified_exact`` counts assets with any label.
    """
    base = distinct_assets(assets).select("account_id", "guid")
    pairs = (
        classifications.select(F.col("asset_id").alias("guid"), "classification").distinct()
        .join(base, "guid")
    )
    per_asset = pairs.groupBy("account_id", "guid").agg(F.count(F.lit(1)).alias("labels"))
    covered = per_asset.groupBy("account_id").agg(
        F.sum("labels").alias("classified"), F.count(F.lit(1)).alias("classified_exact")
    )
    totals = base.groupBy("account_id").agg(F.count(F.lit(1)).alias("total"))
    out = accounts.select("account_id").join(totals, "account_id", "left").join(covered, "account_id", "left")
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    classified = F.coalesce("classified", F.lit(0)).cast("bigint")
    return out.select(
        "account_id", total.alias("total"), classified.alias("classified"),
        F.greatest(total - classified, F.lit(0)).cast("bigint").alias("unclassified"),
        F.coalesce("classified_exact", F.lit(0)).cast("bigint").alias("classified_exact"),
    )


def glossary_usage(terms: DataFrame) -> DataFrame:
    """Assignments per term, with the account's terms in use and total assignments."""
    per_term = terms.filter(F.col("guid").isNotNull()).groupBy("account_id", F.col("guid").alias("term_guid")).agg(
        F.min("name").alias("name"),
        F.max(F.coalesce(F.array_size("entity_guids"), F.lit(0))).cast("bigint").alias("assignments"),
    )
    totals = per_term.groupBy("account_id").agg(
        F.count_if(F.col("assignments") > 0).alias("terms_in_use"),
        F.sum("assignments").cast("bigint").alias("total_assignments"),
    )
    return per_term.join(totals, "account_id")


def lineage_volume(accounts: DataFrame, assets: DataFrame) -> DataFrame:
    """Per account: distinct catalog entities of object type ``Process``."""
    procs = (
        assets.filter(F.col("object_type") == "Process")
        .groupBy("account_id").agg(F.count_distinct("guid").alias("process_entities"))
    )
    return accounts.select("account_id").join(procs, "account_id", "left").select(
        "account_id", F.coalesce("process_entities", F.lit(0)).cast("bigint").alias("process_entities")
    )


def data_product_stats(products: DataFrame) -> DataFrame:
    """Products ranked by asset count per account, with account totals.

    Ranks come from :func:`positions`, so an account holding most products
    is still ranked across many tasks.
    """
    one = products.filter(F.col("id").isNotNull()).groupBy("account_id", F.col("id").alias("product_id")).agg(
        F.min(F.struct("name", "asset_count", "status")).alias("p")
    ).select("account_id", "product_id", "p.name", "p.asset_count", "p.status")
    totals = one.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("products"), F.sum("asset_count").cast("bigint").alias("total_assets")
    )
    ranked = positions(one, ["account_id"], [F.col("asset_count").desc(), F.col("product_id").asc()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int")).join(totals, "account_id").select(
        "account_id", "product_id", "name", "asset_count", "status", "rank", "products", "total_assets"
    )


def policy_counts(policies: DataFrame) -> DataFrame:
    """Policies per account and type, plus a total row with a null type."""
    rolled = policies.rollup("account_id", "policy_type").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("g")
    )
    return rolled.filter(F.col("g") < 3).select("account_id", "policy_type", F.col("count").cast("bigint").alias("count"))


def governed_assets(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct ``account_id, asset_id`` of all assets in a data product or under a glossary term."""
    return (
        products.select("account_id", F.explode("asset_ids").alias("asset_id"))
        .unionByName(terms.select("account_id", F.explode("entity_guids").alias("asset_id")))
        .filter(F.col("asset_id").isNotNull()).distinct()
    )


def governed_asset_estimate(accounts: DataFrame, products: DataFrame, terms: DataFrame) -> DataFrame:
    """Estimated governed assets with the overlap guess, priced, beside the exact count.

    ``estimated = p + g - floor(min(p, g) / 2)`` where p sums product asset
    counts and g term assignments; ``exact`` counts distinct ids across all
    products' asset ids and all terms' assigned entities.
    """
    p = products.groupBy("account_id").agg(F.sum("asset_count").alias("product_assets"))
    g = terms.groupBy("account_id").agg(
        F.sum(F.coalesce(F.array_size("entity_guids"), F.lit(0))).alias("term_assignments")
    )
    ids = (
        products.select("account_id", F.explode("asset_ids").alias("member"))
        .unionByName(terms.select("account_id", F.explode("entity_guids").alias("member")))
        .filter(F.col("member").isNotNull())
        .groupBy("account_id").agg(F.count_distinct("member").alias("exact"))
    )
    out = accounts.select("account_id").join(p, "account_id", "left").join(g, "account_id", "left").join(
        ids, "account_id", "left"
    )
    pa = F.coalesce("product_assets", F.lit(0)).cast("bigint")
    ta = F.coalesce("term_assignments", F.lit(0)).cast("bigint")
    est = (pa + ta - F.floor(F.least(pa, ta) / 2)).cast("bigint")
    daily = est.cast("decimal(20,0)") * F.lit(GOVERNED_ASSET_DAILY_PRICE)
    return out.select(
        "account_id", pa.alias("product_assets"), ta.alias("term_assignments"), est.alias("estimated"),
        F.coalesce("exact", F.lit(0)).cast("bigint").alias("exact"),
        round_half_up(daily, 2).alias("daily_cost"),
        round_half_up(daily * F.lit(DAYS_PER_MONTH), 2).alias("monthly_cost"),
    )


def account_inventory(accounts: DataFrame) -> DataFrame:
    """One row per catalog account with its attributes, copied as they are."""
    return accounts.select(
        "account_id",
        F.col("display_name").alias("name"),
        "location",
        F.col("sku_name").alias("sku"),
        "capacity",
        F.col("provisioning_state").alias("state"),
        F.col("public_network_access").alias("network_access"),
        F.col("managed_resource_group").alias("managed_group"),
        "created_at",
        F.col("endpoints.catalog").alias("catalog_endpoint"),
        F.col("endpoints.scan").alias("scan_endpoint"),
    )


def catalog_growth(assets: DataFrame) -> DataFrame:
    """Assets added per account and UTC month, with the running total."""
    monthly = (
        distinct_assets(assets)
        .withColumn("month", F.trunc(utc_date(F.col("created_at")), "month"))
        .groupBy("account_id", "month").agg(F.count(F.lit(1)).alias("added"))
    )
    w = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative", F.sum("added").over(w).cast("bigint"))
