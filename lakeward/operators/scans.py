"""Scan sources, definitions and runs: history, durations, rankings, health."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions import iso_timestamp, lower_trim


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id (rows sharing a run_id are copies of one export line)."""
    return runs.dropDuplicates(["run_id"])


def source_inventory(sources: DataFrame) -> DataFrame:
    """Registered sources per account with kind and times, and the account's count.

    One row per account and source name; the per-account count is an
    aggregate joined back, so no window spans a whole account.
    """
    named = sources.filter(F.col("name").isNotNull())
    one = named.groupBy("account_id", "name").agg(
        F.min(F.struct("kind", "created_at", "modified_at")).alias("s")
    ).select("account_id", "name", "s.kind", "s.created_at", "s.modified_at")
    totals = one.groupBy("account_id").agg(F.count(F.lit(1)).alias("total"))
    return one.join(totals, "account_id")


def scan_durations(runs: DataFrame) -> DataFrame:
    """Parse start and end, and the duration in microseconds.

    duration_state: ``missing`` when either text is null or empty, else
    ``invalid`` when either fails to parse, else ``ok``.  Negative
    durations (end before start) are kept.
    """
    start = iso_timestamp(F.col("start_time"))
    end = iso_timestamp(F.col("end_time"))
    missing = (F.coalesce(F.col("start_time"), F.lit("")) == "") | (F.coalesce(F.col("end_time"), F.lit("")) == "")
    state = (
        F.when(missing, F.lit("missing"))
        .when(start.isNull() | end.isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    return (
        runs.withColumn("start_ts", start)
        .withColumn("end_ts", end)
        .withColumn("duration_state", state)
        .withColumn(
            "duration_us",
            F.when(F.col("duration_state") == "ok", F.unix_micros("end_ts") - F.unix_micros("start_ts")),
        )
    )


def scan_run_history(sources: DataFrame, scans: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run whose source and scan definition are both exported.

    Scan type and rule set come from the definition; sources without scans
    and scans without runs vanish (inner joins).
    """
    src = sources.filter(F.col("name").isNotNull()).groupBy("account_id", F.col("name").alias("source_name")).agg(
        F.min("kind").alias("source_kind")
    )
    defs = scans.groupBy("account_id", "source_name", "scan_name").agg(
        F.min(F.struct("scan_type", "ruleset_name")).alias("d")
    ).select("account_id", "source_name", "scan_name", "d.scan_type", "d.ruleset_name")
    timed = scan_durations(distinct_runs(runs))
    return (
        timed.join(src, ["account_id", "source_name"])
        .join(defs, ["account_id", "source_name", "scan_name"])
        .select(
            "run_id", "account_id", "source_name", "source_kind", "scan_name", "scan_type", "ruleset_name",
            "status", F.col("start_ts").alias("start_time"), F.col("end_ts").alias("end_time"),
        )
    )


def recent_scan_runs(runs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest runs per account, runs without a valid start last.

    The rank filter lets Spark keep only ``k`` rows per account in each task
    before the shuffle; ``remaining`` comes from a per-account count.
    """
    timed = scan_durations(distinct_runs(runs))
    w = Window.partitionBy("account_id").orderBy(F.col("start_ts").desc_nulls_last(), F.col("run_id").asc())
    top = timed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    counts = timed.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    shown = F.least(F.col("n"), F.lit(k))
    return top.join(counts, "account_id").select(
        "account_id", F.col("rank").cast("int").alias("rank"), "run_id", "source_name", "scan_name", "status",
        "start_ts", F.greatest(F.col("n") - shown, F.lit(0)).cast("bigint").alias("remaining"),
    )


def longest_scans(runs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest runs per account by real duration (ties by run id)."""
    timed = scan_durations(distinct_runs(runs)).filter(F.col("duration_state") == "ok")
    w = Window.partitionBy("account_id").orderBy(F.col("duration_us").desc(), F.col("run_id").asc())
    return (
        timed.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("account_id", F.col("rank").cast("int").alias("rank"), "run_id", "source_name", "scan_name", "duration_us")
    )


def ruleset_stats(accounts: DataFrame, rulesets: DataFrame, custom_rules: DataFrame) -> DataFrame:
    """Per account: system and custom rule sets, built-in rules in system sets, custom rules.

    Built-in rules are summed over system sets, so a rule shared by two sets
    counts twice.  Accounts that exported nothing get zeros.
    """
    sets = rulesets.groupBy("account_id").agg(
        F.count_if(F.col("ruleset_type") == "System").alias("system_rulesets"),
        F.count_if(F.col("ruleset_type") == "Custom").alias("custom_rulesets"),
        F.sum(F.when(F.col("ruleset_type") == "System", F.col("rule_count")).otherwise(0)).alias("builtin_rules"),
    )
    rules = custom_rules.groupBy("account_id").agg(F.count(F.lit(1)).alias("custom_rules"))
    cols = ["system_rulesets", "custom_rulesets", "builtin_rules", "custom_rules"]
    return (
        accounts.select("account_id")
        .join(sets, "account_id", "left")
        .join(rules, "account_id", "left")
        .select("account_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
    )


def scan_success_rates(runs: DataFrame) -> DataFrame:
    """Per account and source: runs, succeeded, failed and the success ratio."""
    status = lower_trim(F.col("status"))
    return (
        distinct_runs(runs)
        .groupBy("account_id", "source_name")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(status == "succeeded").alias("succeeded"),
            F.count_if(status == "failed").alias("failed"),
        )
        .withColumn("success_ratio", F.col("succeeded") / F.col("runs"))
    )


def stale_sources(sources: DataFrame, runs: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Sources whose last successful scan started over ``days`` before ``as_of``, or never.

    ``days_since`` is whole days from the last success to ``as_of``.
    """
    as_of_ts = F.lit(as_of).cast("timestamp")
    timed = scan_durations(distinct_runs(runs))
    last = (
        timed.filter((F.lower("status") == "succeeded") & (F.col("start_ts") < as_of_ts))
        .groupBy("account_id", "source_name")
        .agg(F.max("start_ts").alias("last_success"))
    )
    src = sources.filter(F.col("name").isNotNull()).select("account_id", F.col("name").alias("source_name")).distinct()
    joined = src.join(last, ["account_id", "source_name"], "left")
    cutoff = as_of_ts - F.expr(f"INTERVAL {int(days)} DAYS")
    micros_per_day = 86_400_000_000
    days_since = F.floor((F.unix_micros(as_of_ts) - F.unix_micros("last_success")) / micros_per_day).cast("int")
    return joined.filter(F.col("last_success").isNull() | (F.col("last_success") < cutoff)).select(
        "account_id", "source_name", "last_success", days_since.alias("days_since")
    )


def coverage_gaps(sources: DataFrame, runs: DataFrame, assets: DataFrame) -> DataFrame:
    """Sources never scanned (``not_scanned``) or without catalog assets (``not_curated``)."""
    src = sources.filter(F.col("name").isNotNull()).select("account_id", F.col("name").alias("source_name")).distinct()
    scanned = runs.select("account_id", "source_name").distinct()
    curated = assets.filter(F.col("source_name").isNotNull()).select("account_id", "source_name").distinct()
    not_scanned = src.join(scanned, ["account_id", "source_name"], "left_anti").withColumn("gap", F.lit("not_scanned"))
    not_curated = src.join(curated, ["account_id", "source_name"], "left_anti").withColumn("gap", F.lit("not_curated"))
    return not_scanned.unionByName(not_curated)


# File types an incremental scan reads.
SCANNED_EXTENSIONS = ["parquet", "json", "csv"]


def _data_files(listing: DataFrame, extensions: list[str] | None) -> DataFrame:
    """Files of the scanned types outside log folders."""
    exts = "|".join(extensions or SCANNED_EXTENSIONS)
    is_file = F.coalesce(F.lower("is_directory") != "true", F.lit(True))
    return listing.filter(is_file & F.lower("path").rlike(rf"\.({exts})$") & ~F.col("path").rlike(r"(^|/)_delta_log/"))


def incremental_scan_scope(listing: DataFrame, since: dt.datetime,
                           extensions: list[str] | None = None) -> DataFrame:
    """Data files of the scanned types changed at or after ``since``, outside log folders.

    One listing shows no deletions, so every file in scope is ``modified``;
    :func:`listing_changes` compares two.
    """
    return (
        _data_files(listing, extensions).filter(F.col("last_modified") >= F.lit(since).cast("timestamp"))
        .select("lakehouse_id", "path", "content_length", "last_modified", F.lit("modified").alias("change"))
        .dropDuplicates(["lakehouse_id", "path"])
    )


def listing_changes(earlier: DataFrame, current: DataFrame, extensions: list[str] | None = None) -> DataFrame:
    """Data files that were ``added``, ``modified`` or ``deleted`` between two listings.

    A file is modified when its size or time differs.  Of repeated lines the
    latest counts.  ``old_length`` and ``new_length`` are the file's sizes,
    null in a listing that lacks it.
    """
    def files(listing: DataFrame, name: str) -> DataFrame:
        latest = F.max(F.struct("last_modified", "content_length")).alias(name)
        return _data_files(listing, extensions).groupBy("lakehouse_id", "path").agg(latest)

    both = files(earlier, "old").join(files(current, "new"), ["lakehouse_id", "path"], "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "deleted").otherwise("modified")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "lakehouse_id", "path", change.alias("change"),
        F.col("old.content_length").alias("old_length"), F.col("new.content_length").alias("new_length"),
    )
