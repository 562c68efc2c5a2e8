"""Scan history jobs over the exported sources and scan definitions and the run export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators import scans
from lakeward.session import read_table
from lakeward.sources import exports

REFERENCE_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
INCREMENTAL_SINCE = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def _exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_exports")


def scan_source_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Registered scan sources per account with kind, times and count."""
    return scans.source_inventory(exports.sources(_exports(spark, root)))


def scan_run_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per run joined to its source and scan definition."""
    ex = _exports(spark, root)
    return scans.scan_run_history(exports.sources(ex), exports.scans(ex), read_table(spark, root, "scan_runs"))


def scan_durations(spark: SparkSession, root: str) -> DataFrame:
    """Parsed start and end and the duration of every run."""
    timed = scans.scan_durations(scans.distinct_runs(read_table(spark, root, "scan_runs")))
    return timed.select("run_id", "account_id", "start_ts", "end_ts", "duration_us", "duration_state")


def recent_scan_runs(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest runs per account with the count not shown."""
    return scans.recent_scan_runs(read_table(spark, root, "scan_runs"), k=20)


def longest_scans(spark: SparkSession, root: str) -> DataFrame:
    """The five longest runs per account."""
    return scans.longest_scans(read_table(spark, root, "scan_runs"), k=5)


def ruleset_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rule-set and custom-rule counts per account."""
    ex = _exports(spark, root)
    return scans.ruleset_stats(read_table(spark, root, "catalog_accounts"), exports.rulesets(ex), exports.custom_rules(ex))


def scan_success_rates(spark: SparkSession, root: str) -> DataFrame:
    """Succeeded and failed runs per source."""
    return scans.scan_success_rates(read_table(spark, root, "scan_runs"))


def stale_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sources without a successful scan in the 30 days before the reference time."""
    return scans.stale_sources(exports.sources(_exports(spark, root)), read_table(spark, root, "scan_runs"), REFERENCE_TIME)


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Sources never scanned or without curated assets."""
    return scans.coverage_gaps(
        exports.sources(_exports(spark, root)), read_table(spark, root, "scan_runs"), read_table(spark, root, "catalog_assets")
    )


def incremental_scan_scope(spark: SparkSession, root: str) -> DataFrame:
    """Files an incremental scan since 2024-12-01 must visit."""
    return scans.incremental_scan_scope(read_table(spark, root, "lake_files"), INCREMENTAL_SINCE)
