"""Capacity and data-quality usage jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators import star, usage
from lakeward.session import job_folder, read_table
from lakeward.sources import exports, snapshots

REFERENCE_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
PERIOD_DAYS = 30


def _daily(spark: SparkSession, root: str) -> DataFrame:
    return usage.daily_metric_rollup(read_table(spark, root, "capacity_metrics"), REFERENCE_TIME, PERIOD_DAYS)


def daily_metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean and peak of each capacity metric over the last 30 days."""
    return _daily(spark, root)


def capacity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily capacity units, peak and baseline flag per account."""
    return usage.capacity_summary(read_table(spark, root, "catalog_accounts"), _daily(spark, root))


def autoscale_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose capacity peak rose above one unit."""
    return usage.autoscale_days(_daily(spark, root))


def latest_storage(spark: SparkSession, root: str) -> DataFrame:
    """Storage in GiB on each account's latest day."""
    return usage.latest_storage(read_table(spark, root, "catalog_accounts"), _daily(spark, root))


def quality_rule_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality rules by type and plan, with plan rates."""
    return usage.quality_rule_inventory(exports.quality_rules(read_table(spark, root, "api_exports")))


def profile_run_costs(spark: SparkSession, root: str) -> DataFrame:
    """Cost of each data-quality run and account totals."""
    out = usage.profile_run_costs(exports.profile_runs(read_table(spark, root, "api_exports")))
    return out.select("account_id", "run_id", "sku", "units", "rate", "cost", "total_units", "total_cost")


def recent_profile_runs(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest data-quality runs per account."""
    return usage.recent_profile_runs(exports.profile_runs(read_table(spark, root, "api_exports")), k=10)


def health_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Supplied data-health summaries, one row per dimension."""
    return usage.health_dimensions(exports.health_summaries(read_table(spark, root, "api_exports")))


def usage_star_schema(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refine audit and catalog data from raw copies into a star schema at ``store`` and report daily usage from it.

    ``bronze`` holds each load as it came, ``silver`` the distinct rows of
    all loads, ``gold`` the fact and its dimensions.  Loading the same rows
    again adds none.  Without ``store`` the tables are new folders of this run.
    """
    store = store or job_folder(spark, "usage_star")

    sizes = {}

    def write(rows: DataFrame, table: str) -> DataFrame:
        number, _ = snapshots.latest(spark, f"{store}/{table}")
        written, sizes[table] = snapshots.write_counted(rows, f"{store}/{table}", number)
        return written

    silver = {}
    for name in ("audit_records", "catalog_assets", "catalog_accounts"):
        loaded = write(read_table(spark, root, name), f"bronze/{name}")
        count = sizes[f"bronze/{name}"]
        _, known = snapshots.latest(spark, f"{store}/silver/{name}")
        if known is not None:
            loaded, count = known.unionByName(loaded), known.count() + count
        silver[name] = write(star.distinct_rows(loaded, count), f"silver/{name}")
    fact = write(star.usage_fact(silver["audit_records"], sizes["silver/audit_records"]), "gold/usage")
    items = write(star.item_dimension(silver["catalog_assets"]), "gold/items")
    accounts = write(star.account_dimension(silver["catalog_accounts"]), "gold/accounts")
    write(star.date_dimension(fact), "gold/dates")
    return star.daily_usage(fact, items, accounts, sizes["gold/usage"])
