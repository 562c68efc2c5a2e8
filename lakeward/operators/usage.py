"""Capacity metrics and data-quality run usage."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions import round_half_up, utc_date

CAPACITY_METRIC = "DataMapCapacityUnits"
STORAGE_METRIC = "DataMapStorageSize"
# Capacity units included in the plan; storage (GiB) included before scaling.
CAPACITY_BASELINE = 1.0
STORAGE_BASELINE_GB = 10
BYTES_PER_GIB = 1024 ** 3

# Unit rate of each data-quality plan; unknown plans are charged at Basic.
PLAN_RATES = {"Basic": Decimal("0.105"), "Standard": Decimal("0.21"), "Advanced": Decimal("0.63")}
DEFAULT_PLAN = "Basic"


def _window(ts: Column, as_of: dt.datetime, days: int) -> Column:
    end = F.lit(as_of).cast("timestamp")
    return (ts >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (ts < end)


def daily_metric_rollup(points: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Daily mean and peak per account and metric over ``[as_of - days, as_of)``.

    Exact duplicate rows count once; distinct points in the same hour all
    count.  ``average`` is the mean of non-null averages, ``maximum`` the
    largest non-null maximum.
    """
    return (
        points.filter(_window(F.col("ts"), as_of, days))
        .distinct()
        .groupBy("account_id", "metric", utc_date(F.col("ts")).alias("day"))
        .agg(
            F.avg("average").alias("average"),
            F.max("maximum").alias("maximum"),
            F.count(F.lit(1)).alias("points"),
        )
    )


def capacity_summary(accounts: DataFrame, daily: DataFrame) -> DataFrame:
    """Per account: days, mean daily capacity units (null days as 0), peak, above baseline."""
    cu = daily.filter(F.col("metric") == CAPACITY_METRIC).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.coalesce("average", F.lit(0.0))).alias("mean"),
        F.max("maximum").alias("peak"),
    )
    out = accounts.select("account_id").join(cu, "account_id", "left")
    max_cu = F.coalesce("peak", F.lit(0.0))
    return out.select(
        "account_id",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        round_half_up(F.coalesce("mean", F.lit(0.0)), 2).alias("average_cu"),
        max_cu.alias("max_cu"),
        (max_cu > F.lit(CAPACITY_BASELINE)).alias("above_baseline"),
    )


def autoscale_days(daily: DataFrame, baseline: float = CAPACITY_BASELINE) -> DataFrame:
    """Days whose capacity peak rose strictly above the baseline."""
    return daily.filter((F.col("metric") == CAPACITY_METRIC) & (F.col("maximum") > baseline)).select(
        "account_id", "day", "maximum"
    )


def latest_storage(accounts: DataFrame, daily: DataFrame) -> DataFrame:
    """Storage (GiB) on each account's latest day; a null last value gives 0."""
    st = daily.filter(F.col("metric") == STORAGE_METRIC).groupBy("account_id").agg(
        F.max("day").alias("last_day"), F.max_by("average", "day").alias("last_average")
    )
    gb = round_half_up(F.coalesce(F.col("last_average") / F.lit(BYTES_PER_GIB), F.lit(0.0)), 2)
    return accounts.select("account_id").join(st, "account_id", "left").select(
        "account_id", "last_day", gb.alias("storage_gb"), (gb > F.lit(STORAGE_BASELINE_GB)).alias("above_baseline")
    )


def _rate_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in PLAN_RATES.items() for x in kv])


def quality_rule_inventory(rules: DataFrame) -> DataFrame:
    """Rules per account by rule type and by plan, with each plan's unit rate.

    A missing type is ``Unknown``, a missing plan ``Basic``; a plan without
    a known rate shows rate 0.
    """
    pairs = rules.select(
        "account_id",
        F.inline(F.array(
            F.struct(F.lit("rule_type").alias("facet"), F.coalesce("rule_type", F.lit("Unknown")).alias("value")),
            F.struct(F.lit("sku").alias("facet"), F.coalesce("sku", F.lit(DEFAULT_PLAN)).alias("value")),
        )),
    )
    counts = pairs.groupBy("account_id", "facet", "value").agg(F.count(F.lit(1)).alias("count"))
    rate = F.when(F.col("facet") == "sku", F.coalesce(F.try_element_at(_rate_map(), F.col("value")), F.lit(Decimal("0"))))
    return counts.withColumn("rate", rate.cast("decimal(18,4)"))


def profile_run_costs(runs: DataFrame) -> DataFrame:
    """Cost of each run (units × plan rate, 4 places) and account totals (2 places)."""
    one = runs.filter(F.col("run_id").isNotNull()).groupBy("account_id", "run_id").agg(
        F.min(F.struct("sku", "units")).alias("r")
    ).select("account_id", "run_id", "r.sku", F.coalesce("r.units", F.lit(Decimal("0"))).cast("decimal(18,4)").alias("units"))
    rate = F.coalesce(F.try_element_at(_rate_map(), F.col("sku")), F.lit(PLAN_RATES[DEFAULT_PLAN])).cast("decimal(18,4)")
    costed = one.withColumn("rate", rate).withColumn("cost", round_half_up(F.col("units") * F.col("rate"), 4))
    totals = costed.groupBy("account_id").agg(
        F.sum("units").cast("decimal(18,4)").alias("total_units"),
        round_half_up(F.sum("cost"), 2).alias("total_cost"),
        F.count(F.lit(1)).alias("runs"),
    )
    return costed.join(totals, "account_id")


def recent_profile_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest data-quality runs per account, with the count not shown."""
    one = runs.filter(F.col("run_id").isNotNull()).groupBy("account_id", "run_id").agg(
        F.min(F.struct("status", "sku", "start_time")).alias("r")
    ).select("account_id", "run_id", "r.*")
    w = Window.partitionBy("account_id").orderBy(F.col("start_time").desc_nulls_last(), F.col("run_id").asc())
    top = one.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    counts = one.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    return top.join(counts, "account_id").select(
        "account_id", F.col("rank").cast("int").alias("rank"), "run_id", "status", "sku", "start_time",
        F.greatest(F.col("n") - F.least(F.col("n"), F.lit(k)), F.lit(0)).cast("bigint").alias("remaining"),
    )


def health_dimensions(summaries: DataFrame) -> DataFrame:
    """One row per summary and dimension name; a repeated name keeps its last entry."""
    dims = summaries.select(
        "account_id", "page_no", "item_pos", "total_assets", "average_score",
        F.posexplode("dimensions").alias("dpos", "dim"),
    ).select(
        "account_id", "page_no", "item_pos", "total_assets", "average_score", "dpos",
        F.try_variant_get("dim", "$.name", "string").alias("dimension"),
        F.try_variant_get("dim", "$.score", "double").alias("score"),
        F.try_variant_get("dim", "$.assetCount", "bigint").alias("asset_count"),
    ).filter(F.col("dimension").isNotNull())
    last = dims.groupBy("account_id", "page_no", "item_pos", "dimension").agg(
        F.max_by(F.struct("score", "asset_count", "total_assets", "average_score"), "dpos").alias("d")
    )
    return last.select(
        "account_id", "page_no", "item_pos", "dimension", "d.score", "d.asset_count", "d.total_assets", "d.average_score"
    )


def last_uses(audit: DataFrame, before: dt.datetime) -> DataFrame:
    """Latest successful use of each item before a time: ``asset_id, last_used``."""
    done = audit.filter((F.col("result_status") == "Succeeded") & F.col("item_id").isNotNull() & (F.col("creation_time") < F.lit(before)))
    return done.groupBy(F.col("item_id").alias("asset_id")).agg(F.max("creation_time").alias("last_used"))
