"""Data-estate health jobs: pillar ratings per domain, the quality report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import utc_date
from lakeward.operators import health, quality, scans
from lakeward.session import read_table
from lakeward.sources import exports

REFERENCE_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PERIOD_DAYS = 30


def health_controls(spark: SparkSession, root: str) -> DataFrame:
    """Eight governance pillars rated per account and domain over the 30 days before the reference time."""
    assets = read_table(spark, root, "catalog_assets")
    ex = read_table(spark, root, "api_exports")
    runs = scans.scan_durations(scans.distinct_runs(read_table(spark, root, "scan_runs")))
    audit = read_table(spark, root, "audit_records").select("item_id", "creation_time")
    return health.health_controls(
        assets,
        read_table(spark, root, "asset_classifications"),
        runs.select("account_id", "source_name", "status", "start_ts"),
        exports.glossary_terms(ex),
        exports.data_products(ex),
        audit,
        quality.rows_passing(quality.catalog_rules()),
        REFERENCE_TIME,
        PERIOD_DAYS,
    )


# Datasets the quality report covers; a run is one day of each dataset's
# own time column.  Scan runs have no rule set and show as not covered.
QUALITY_DATASETS = ["billing_rows", "audit_records", "catalog_assets", "scan_runs"]


def quality_rule_results(spark: SparkSession, root: str) -> DataFrame:
    """Rule results per dataset and daily run, for the billing export, the audit log and the catalog export."""
    billing = read_table(spark, root, "billing_rows")
    audit = read_table(spark, root, "audit_records")
    assets = read_table(spark, root, "catalog_assets")
    return (
        quality.evaluate_rules_by_run(billing, quality.billing_rules(), F.col("usage_date"), "billing_rows")
        .unionByName(quality.evaluate_rules_by_run(audit, quality.audit_rules(), utc_date(F.col("creation_time")),
                                                   "audit_records"))
        .unionByName(quality.evaluate_rules_by_run(assets, quality.catalog_rules(), utc_date(F.col("created_at")),
                                                   "catalog_assets"))
    )


def health_action_summary(spark: SparkSession, root: str) -> DataFrame:
    """Health actions by status, severity and domain, beside the controls that are failing."""
    return health.health_action_summary(read_table(spark, root, "health_actions"), health_controls(spark, root), REFERENCE_TIME.date())


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Coverage, pass rates, score bands, top failing rules and score trend over daily runs."""
    datasets = spark.createDataFrame([(d,) for d in QUALITY_DATASETS], "dataset string")
    return quality.quality_report(quality_rule_results(spark, root), datasets)
