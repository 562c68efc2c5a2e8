"""Exported management-API pages.

Each row of ``api_exports`` is one fetched page whose body is JSON: an
object with a ``value`` or ``values`` array, or a bare array.  Pages
fetched twice count once; unreadable bodies are set aside, never fatal.
Each endpoint has one declared schema, applied once here, so the
operators downstream see typed columns only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions import blank_to_null, is_object, iso_timestamp, one_document
from lakeward.functions.json import array_items, document_items, string_field

PAGE_KEY = ["account_id", "endpoint", "page_no", "body"]


def distinct_pages(exports: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Pages with repeats (same account, endpoint, page number and body) removed."""
    if endpoint is not None:
        exports = exports.filter(F.col("endpoint") == endpoint)
    return exports.select(*PAGE_KEY).dropDuplicates(PAGE_KEY)


def export_items(exports: DataFrame, endpoint: str | None = None) -> DataFrame:
    """One row per item of each distinct readable page.

    Columns: account_id, endpoint, page_no, pos (0-based place in the page)
    and item (VARIANT).
    """
    pages = (
        distinct_pages(exports, endpoint)
        .withColumn("__doc", one_document(F.col("body")))
        .withColumn("items", document_items(F.col("__doc")))
    )
    return pages.select(
        "account_id", "endpoint", "page_no", F.posexplode("items").alias("pos", "item")
    )


def export_items_text(exports: DataFrame) -> DataFrame:
    """:func:`export_items` with the item written back as JSON text."""
    return export_items(exports).select(
        "account_id", "endpoint", "page_no", F.col("pos").cast("int").alias("pos"),
        F.to_json("item").alias("item"),
    )


def unreadable_pages(exports: DataFrame) -> DataFrame:
    """Pages whose body is not one JSON document, kept for quarantine."""
    return (
        distinct_pages(exports)
        .filter(one_document(F.col("body")).isNull())
        .select("account_id", "endpoint", "page_no", "body")
    )


def _s(path: str) -> Column:
    return string_field(F.col("item"), path)


def _prefer_top(field: str) -> Column:
    """Top-level field when present and not blank, else the same under properties."""
    return F.coalesce(blank_to_null(_s(f"$.{field}")), blank_to_null(_s(f"$.properties.{field}")))


def _base(exports: DataFrame, endpoint: str) -> DataFrame:
    return export_items(exports, endpoint)


def sources(exports: DataFrame) -> DataFrame:
    """Registered scan sources: account_id, name, kind, created_at, modified_at, collection."""
    return _base(exports, "sources").select(
        "account_id",
        _s("$.name").alias("name"),
        _s("$.kind").alias("kind"),
        iso_timestamp(_s("$.properties.createdAt")).alias("created_at"),
        iso_timestamp(_s("$.properties.lastModifiedAt")).alias("modified_at"),
        _s("$.properties.collection.referenceName").alias("collection"),
    )


def scans(exports: DataFrame) -> DataFrame:
    """Scan definitions: account_id, source_name, scan_name, scan_type, ruleset_name."""
    return _base(exports, "scans").select(
        "account_id",
        _s("$.dataSourceName").alias("source_name"),
        _s("$.name").alias("scan_name"),
        F.coalesce(blank_to_null(_s("$.properties.scanLevelType")), F.lit("Unknown")).alias("scan_type"),
        _s("$.properties.scanRulesetName").alias("ruleset_name"),
    )


def rulesets(exports: DataFrame) -> DataFrame:
    """Scan rule sets: account_id, name, kind, ruleset_type, rule_count."""
    return _base(exports, "rulesets").select(
        "account_id",
        _s("$.name").alias("name"),
        _s("$.kind").alias("kind"),
        _s("$.scanRulesetType").alias("ruleset_type"),
        F.coalesce(F.array_size(array_items(F.col("item"), "$.properties.ruleNames")), F.lit(0))
        .cast("bigint").alias("rule_count"),
    )


def custom_rules(exports: DataFrame) -> DataFrame:
    """Custom classification rules: account_id, name, kind, status, created_at."""
    return _base(exports, "custom_rules").select(
        "account_id",
        _s("$.name").alias("name"),
        _s("$.kind").alias("kind"),
        _s("$.properties.ruleStatus").alias("status"),
        iso_timestamp(_s("$.properties.createdAt")).alias("created_at"),
    )


def glossary_terms(exports: DataFrame) -> DataFrame:
    """Glossary terms: account_id, guid, name, entity_guids ARRAY<STRING> (null when missing)."""
    entities = array_items(F.col("item"), "$.assignedEntities")
    return _base(exports, "glossary_terms").select(
        "account_id",
        _s("$.guid").alias("guid"),
        _s("$.name").alias("name"),
        F.transform(entities, lambda e: F.try_variant_get(e, "$.guid", "string")).alias("entity_guids"),
    )


def data_products(exports: DataFrame) -> DataFrame:
    """Data products: account_id, id, name, asset_count, status, asset_ids."""
    count = F.coalesce(
        F.try_variant_get(F.col("item"), "$.assetCount", "bigint"),
        F.try_variant_get(F.col("item"), "$.properties.assetCount", "bigint"),
        F.lit(0).cast("bigint"),
    )
    return _base(exports, "data_products").select(
        "account_id",
        _s("$.id").alias("id"),
        _s("$.name").alias("name"),
        count.alias("asset_count"),
        F.coalesce(_prefer_top("status"), F.lit("Unknown")).alias("status"),
        F.try_variant_get(F.col("item"), "$.assetIds", "array<string>").alias("asset_ids"),
    )


def policies(exports: DataFrame) -> DataFrame:
    """Policies: account_id, name, policy_type (Unknown when absent)."""
    return _base(exports, "policies").select(
        "account_id",
        _s("$.name").alias("name"),
        F.coalesce(_prefer_top("policyType"), F.lit("Unknown")).alias("policy_type"),
    )


def quality_rules(exports: DataFrame) -> DataFrame:
    """Data-quality rules: account_id, name, rule_type, sku, status, created_at (raw values)."""
    return _base(exports, "quality_rules").select(
        "account_id",
        _s("$.name").alias("name"),
        _s("$.ruleType").alias("rule_type"),
        _s("$.sku").alias("sku"),
        _s("$.status").alias("status"),
        iso_timestamp(_s("$.createdAt")).alias("created_at"),
    )


def profile_runs(exports: DataFrame) -> DataFrame:
    """Data-quality (profile) runs with units as DECIMAL(18,4) and parsed times."""
    return _base(exports, "profile_runs").select(
        "account_id",
        _s("$.runId").alias("run_id"),
        _s("$.status").alias("status"),
        _s("$.sku").alias("sku"),
        iso_timestamp(_s("$.startTime")).alias("start_time"),
        iso_timestamp(_s("$.endTime")).alias("end_time"),
        F.try_variant_get(F.col("item"), "$.unitsConsumed", "decimal(18,4)").alias("units"),
        F.try_variant_get(F.col("item"), "$.assetsProcessed", "bigint").alias("assets_processed"),
    )


def health_summaries(exports: DataFrame) -> DataFrame:
    """Health summaries: account_id, page_no, item_pos, total_assets, average_score, dimensions."""
    item = F.col("item")
    body = F.when(is_object(F.try_variant_get(item, "$.properties", "variant")), F.try_variant_get(item, "$.properties", "variant")).otherwise(item)
    return (
        _base(exports, "health_summaries")
        .withColumn("body", body)
        .select(
            "account_id",
            "page_no",
            F.col("pos").cast("int").alias("item_pos"),
            F.try_variant_get("body", "$.totalAssets", "bigint").alias("total_assets"),
            F.try_variant_get("body", "$.averageScore", "double").alias("average_score"),
            array_items(F.col("body"), "$.dimensions").alias("dimensions"),
        )
    )


def collections(exports: DataFrame) -> DataFrame:
    """Collection tree: account_id, collection, parent (null at roots)."""
    return _base(exports, "collections").select(
        "account_id",
        _s("$.name").alias("collection"),
        _s("$.parentCollection.referenceName").alias("parent"),
    )


def role_assignments(exports: DataFrame) -> DataFrame:
    """Role grants: account_id, principal, collection, role (raw text)."""
    return _base(exports, "role_assignments").select(
        "account_id",
        _s("$.principalId").alias("principal"),
        _s("$.collection").alias("collection"),
        _s("$.role").alias("role"),
    )


def access_requests(exports: DataFrame) -> DataFrame:
    """Workspace access requests with page_no and pos kept for ordering."""
    return _base(exports, "access_requests").select(
        "account_id",
        "page_no",
        "pos",
        _s("$.requestId").alias("request_id"),
        _s("$.workflowRunId").alias("workflow_run_id"),
        _s("$.taskId").alias("task_id"),
        _s("$.requestorObjectId").alias("requestor_object_id"),
        _s("$.requestorEmail").alias("requestor_email"),
        _s("$.targetWorkspaceId").alias("target_workspace_id"),
        _s("$.requestedRole").alias("requested_role"),
        _s("$.ticketId").alias("ticket_id"),
        _s("$.approvedAt").alias("approved_at"),
    )
