"""Lineage and access jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import access, lineage
from lakeward.session import read_table
from lakeward.sources import exports, snapshots

SEED_LABEL = "Sensitivity.HighlyConfidential"
MAX_HOPS = 10


def _seeds(spark: SparkSession, root: str) -> DataFrame:
    cls = read_table(spark, root, "asset_classifications")
    return cls.filter(F.col("classification") == SEED_LABEL).select(F.col("asset_id").alias("seed")).distinct()


def lineage_impact(spark: SparkSession, root: str) -> DataFrame:
    """Downstream assets of each highly confidential asset within ten hops."""
    return lineage.lineage_impact(read_table(spark, root, "lineage_edges"), _seeds(spark, root), MAX_HOPS)


def lineage_origins(spark: SparkSession, root: str) -> DataFrame:
    """Upstream origins of each highly confidential asset within ten hops."""
    return lineage.lineage_origins(read_table(spark, root, "lineage_edges"), _seeds(spark, root), MAX_HOPS)


def propagate_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sensitivity labels inherited down lineage."""
    return lineage.propagate_labels(read_table(spark, root, "asset_classifications"), read_table(spark, root, "lineage_edges"))


def effective_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role grants inherited down each account's collection tree."""
    ex = read_table(spark, root, "api_exports")
    return access.effective_roles(exports.collections(ex), exports.role_assignments(ex))


def access_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every workspace access request."""
    return access.access_request_outcomes(exports.access_requests(read_table(spark, root, "api_exports")))


def grant_workspace_access(spark: SparkSession, root: str, role_table: str) -> DataFrame:
    """Carry out the granted access requests against the role table and report each request's result.

    ``role_table`` is the folder of the grants that people hold, each of them
    once.  New grants are added to it; a second run finds them there and
    assigns nothing.
    """
    granted = access.requested_grants(exports.access_requests(read_table(spark, root, "api_exports")))
    number, held = snapshots.latest(spark, role_table)
    held = granted.select(*access.GRANT).limit(0) if held is None else held.select(*access.GRANT)
    results = access.assign_roles(granted, held)
    new = results.filter("result = 'assigned'").select(*access.GRANT)
    snapshots.write_next(held.unionByName(new).distinct(), role_table, number)
    return results


def sensitive_access_review(spark: SparkSession, root: str) -> DataFrame:
    """Monthly use of highly confidential assets, and of data derived from them, by each user."""
    labels = read_table(spark, root, "asset_classifications").filter(F.col("classification") == SEED_LABEL)
    assets = lineage.sensitive_assets(labels, read_table(spark, root, "lineage_edges"))
    return access.sensitive_use(read_table(spark, root, "audit_records"), assets)
