"""Billing roll-ups, cost estimates, top drivers and advice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions import round_half_up, utc_date
from lakeward.operators.catalog import DAYS_PER_MONTH, GOVERNED_ASSET_DAILY_PRICE

# Resource path segment of catalog accounts (compared lower-cased).
CATALOG_RESOURCE = "/providers/governance.catalog/accounts/"
DEFAULT_CURRENCY = "USD"
# Price of one capacity unit above the baseline per month.
CAPACITY_UNIT_MONTHLY_PRICE = Decimal("300")
RECENT_DAYS = 10
BILLING_COLUMNS = [
    "account_id", "subscription_id", "resource_id", "usage_date", "billed_date",
    "meter_category", "meter_name", "quantity", "cost", "currency",
]


def billing_lines(billing: DataFrame) -> DataFrame:
    """Distinct export lines with a null currency read as USD."""
    return billing.select(*BILLING_COLUMNS).distinct().withColumn(
        "currency", F.coalesce("currency", F.lit(DEFAULT_CURRENCY))
    )


def catalog_lines(billing: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Catalog-resource lines with usage in ``[as_of - days, as_of)``."""
    start = as_of - dt.timedelta(days=days)
    window = (F.col("usage_date") >= F.lit(start)) & (F.col("usage_date") < F.lit(as_of))
    return billing_lines(billing.filter(window)).filter(F.lower("resource_id").contains(CATALOG_RESOURCE))


def cost_by_meter(lines: DataFrame) -> DataFrame:
    """Cost per account, currency, category and meter (2 places), with the account total.

    The total adds the already rounded meter costs.
    """
    meters = lines.groupBy(
        "account_id", "currency", F.col("meter_category").alias("category"),
        F.coalesce("meter_name", F.lit("Unknown")).alias("meter"),
    ).agg(round_half_up(F.sum("cost"), 2).alias("cost"))
    totals = meters.groupBy("account_id", "currency").agg(F.sum("cost").cast("decimal(18,2)").alias("total"))
    return meters.join(totals, ["account_id", "currency"])


def daily_cost_trend(lines: DataFrame, recent: int = RECENT_DAYS) -> DataFrame:
    """Cost per account, currency and day (2 places); the latest ``recent`` days are marked."""
    daily = lines.groupBy("account_id", "currency", F.col("usage_date").alias("day")).agg(
        round_half_up(F.sum("cost"), 2).alias("cost")
    )
    w = Window.partitionBy("account_id", "currency").orderBy(F.col("day").desc())
    return daily.withColumn("is_recent", F.row_number().over(w) <= recent)


def cost_projection(accounts: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean and peak daily cost and a 30-day projection from the rounded mean.

    Accounts without any day get one USD row of zeros.
    """
    per = daily.groupBy("account_id", "currency").agg(
        F.count(F.lit(1)).alias("days"),
        round_half_up(F.avg("cost"), 2).alias("average"),
        F.max("cost").cast("decimal(18,2)").alias("maximum"),
    ).withColumn("projected", (F.col("average") * F.lit(DAYS_PER_MONTH)).cast("decimal(18,2)"))
    zero = F.lit(Decimal("0.00")).cast("decimal(18,2)")
    empty = accounts.select("account_id").join(per.select("account_id"), "account_id", "left_anti").select(
        "account_id", F.lit(DEFAULT_CURRENCY).alias("currency"), F.lit(0).cast("bigint").alias("days"),
        zero.alias("average"), zero.alias("maximum"), zero.alias("projected"),
    )
    return per.unionByName(empty)


ESTIMATE_LINES = ["capacity", "governed_assets", "data_quality", "scans", "rules"]


def cost_estimates(accounts: DataFrame, capacity: DataFrame, governed: DataFrame, profile_costs: DataFrame,
                   runs: DataFrame, custom_rules: DataFrame) -> DataFrame:
    """Five monthly cost lines per account; a missing input costs 0.

    capacity ``max(0, average_cu - 1) × 300``; governed assets
    ``estimated × 0.0165 × 30``; data quality the summed run costs; scans and
    rules carry counts at no charge.
    """
    q = profile_costs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("quality_runs"), F.max("total_cost").alias("quality_cost")
    )
    r = runs.groupBy("account_id").agg(F.count_distinct("run_id").alias("scan_runs"))
    c = custom_rules.groupBy("account_id").agg(F.count(F.lit(1)).alias("custom_rules"))
    base = (
        accounts.select("account_id")
        .join(capacity.select("account_id", "average_cu"), "account_id", "left")
        .join(governed.select("account_id", "estimated"), "account_id", "left")
        .join(q, "account_id", "left").join(r, "account_id", "left").join(c, "account_id", "left")
    )
    zero = F.lit(Decimal("0"))
    cap_q = F.greatest(F.coalesce("average_cu", zero) - F.lit(Decimal("1")), zero)
    gov_q = F.coalesce("estimated", F.lit(0)).cast("decimal(20,0)")

    def line(ordinal: int, name: str, qty: Column, cost: Column) -> Column:
        return F.struct(
            F.lit(ordinal).alias("ordinal"), F.lit(name).alias("line"),
            qty.cast("decimal(18,4)").alias("quantity"), cost.cast("decimal(18,2)").alias("cost"),
        )

    lines = F.array(
        line(1, "capacity", cap_q, round_half_up(cap_q * F.lit(CAPACITY_UNIT_MONTHLY_PRICE), 2)),
        line(2, "governed_assets", gov_q,
             round_half_up(gov_q * F.lit(GOVERNED_ASSET_DAILY_PRICE) * F.lit(DAYS_PER_MONTH), 2)),
        line(3, "data_quality", F.coalesce("quality_runs", F.lit(0)), F.coalesce("quality_cost", zero)),
        line(4, "scans", F.coalesce("scan_runs", F.lit(0)), zero),
        line(5, "rules", F.coalesce("custom_rules", F.lit(0)), zero),
    )
    return base.select("account_id", F.inline(lines))


def estimate_vs_actual(accounts: DataFrame, estimates: DataFrame, meters: DataFrame, projection: DataFrame) -> DataFrame:
    """Total estimate beside billed and projected cost, in the price list's currency (USD)."""
    est = estimates.groupBy("account_id").agg(F.sum("cost").alias("estimated"))
    billed = meters.filter(F.col("currency") == DEFAULT_CURRENCY).groupBy("account_id").agg(F.sum("cost").alias("billed"))
    proj = projection.filter(F.col("currency") == DEFAULT_CURRENCY).select("account_id", "projected")
    zero = F.lit(Decimal("0"))
    return (
        accounts.select("account_id").join(est, "account_id", "left").join(billed, "account_id", "left")
        .join(proj, "account_id", "left")
        .select(
            "account_id",
            F.coalesce("estimated", zero).cast("decimal(18,2)").alias("estimated"),
            F.coalesce("billed", zero).cast("decimal(18,2)").alias("billed"),
            F.coalesce("projected", zero).cast("decimal(18,2)").alias("projected"),
        )
    )


def top_cost_drivers(estimates: DataFrame, meters: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest drivers per account among positive estimates and billed USD meters.

    Ties put estimates first in line order, then billed meters by category
    and meter.  The same spend can appear under both origins.
    """
    est = estimates.filter(F.col("cost") > 0).select(
        "account_id", F.col("line").alias("driver"), F.lit("estimate").alias("origin"), "cost",
        F.lit(0).alias("o1"), F.col("ordinal").alias("o2"), F.lit(None).cast("string").alias("cat"),
        F.lit(None).cast("string").alias("met"),
    )
    billed = meters.filter(F.col("currency") == DEFAULT_CURRENCY).select(
        "account_id", F.concat_ws(" / ", "category", "meter").alias("driver"), F.lit("billed").alias("origin"),
        "cost", F.lit(1).alias("o1"), F.lit(0).alias("o2"), F.col("category").alias("cat"), F.col("meter").alias("met"),
    )
    w = Window.partitionBy("account_id").orderBy(
        F.col("cost").desc(), "o1", "o2", F.col("cat").asc_nulls_first(), F.col("met").asc_nulls_first()
    )
    return (
        est.unionByName(billed).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        .select("account_id", F.col("rank").cast("int").alias("rank"), "driver", "origin",
                F.col("cost").cast("decimal(18,2)").alias("cost"))
    )


# Advice thresholds (all comparisons strict).
SCAN_RUNS_LIMIT = 30
CUSTOM_RULES_LIMIT = 10
GOVERNED_ASSETS_LIMIT = 100
QUALITY_COST_LIMIT = Decimal("50")
PRUNE_SAVING_SHARE = Decimal("0.10")


def recommendations(accounts: DataFrame, capacity: DataFrame, history: DataFrame, runs: DataFrame,
                    custom_rules: DataFrame, governed: DataFrame, profile_costs: DataFrame) -> DataFrame:
    """The seven advice rules per account, in fixed order; ``ordinal`` numbers those that fire."""
    r = runs.groupBy("account_id").agg(F.count_distinct("run_id").alias("scan_runs"))
    full = history.filter(F.lower("scan_type") == "full").groupBy("account_id").agg(F.lit(True).alias("has_full"))
    c = custom_rules.groupBy("account_id").agg(F.count(F.lit(1)).alias("custom_rules"))
    q = profile_costs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("quality_runs"), F.max("total_cost").alias("quality_cost")
    )
    base = (
        accounts.select("account_id")
        .join(r, "account_id", "left").join(full, "account_id", "left").join(c, "account_id", "left")
        .join(q, "account_id", "left")
        .join(governed.select("account_id", "estimated", "monthly_cost"), "account_id", "left")
        .join(capacity.select("account_id", "above_baseline", "max_cu"), "account_id", "left")
    )
    n_runs = F.coalesce("scan_runs", F.lit(0))
    n_rules = F.coalesce("custom_rules", F.lit(0))
    n_assets = F.coalesce("estimated", F.lit(0))
    q_runs = F.coalesce("quality_runs", F.lit(0))
    q_cost = F.coalesce("quality_cost", F.lit(Decimal("0")))
    no_saving = F.lit(None).cast("decimal(18,2)")

    def rule(fires: Column, number: int, priority: str, code: str, evidence: Column, saving: Column = no_saving) -> Column:
        item = F.struct(
            F.lit(number).alias("rule"), F.lit(priority).alias("priority"), F.lit(code).alias("code"),
            saving.cast("decimal(18,2)").alias("saving"), evidence.alias("evidence"),
        )
        return F.when(F.coalesce(fires, F.lit(False)), item)

    fired = F.array_compact(F.array(
        rule(n_runs > SCAN_RUNS_LIMIT, 1, "High", "reduce_scan_frequency",
             F.format_string("%d scan runs in the export; scan less often or scope scans by date", n_runs)),
        rule(F.col("has_full"), 2, "Medium", "use_incremental_scans",
             F.lit("full scans found; incremental scans read only changed files")),
        rule(n_rules > CUSTOM_RULES_LIMIT, 3, "Medium", "merge_custom_rules",
             F.format_string("%d custom classification rules; merge overlapping ones", n_rules)),
        rule(n_assets > GOVERNED_ASSETS_LIMIT, 4, "High", "prune_governed_assets",
             F.format_string("%d governed assets; drop low-value assets from governance", n_assets),
             round_half_up(F.coalesce("monthly_cost", F.lit(Decimal("0"))) * F.lit(PRUNE_SAVING_SHARE), 2)),
        rule((q_runs > 0) & (q_cost > QUALITY_COST_LIMIT), 5, "Medium", "cheaper_quality_plan",
             F.format_string("%d data-quality runs costing %s; move routine checks to a cheaper plan",
                             q_runs, q_cost.cast("string"))),
        rule(F.col("above_baseline"), 6, "High", "find_autoscale_trigger",
             F.format_string("capacity peaked at %.2f units; find what triggers scaling", F.col("max_cu"))),
        rule(F.lit(True), 7, "Low", "remove_stale_sources",
             F.lit("review sources without recent successful scans and remove stale ones")),
    ))
    return base.select("account_id", F.posexplode(fired).alias("pos", "r")).select(
        "account_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "r.rule", "r.priority", "r.code",
        "r.saving", "r.evidence",
    )


def domain_chargeback(billing: DataFrame, assets: DataFrame, audit: DataFrame) -> DataFrame:
    """Each account's monthly bill, dealt to its domains by the use of their assets.

    A domain is a collection within an account; assets without one form a
    domain too.  A bill is the sum of distinct billing lines per account,
    month and currency (USD where it is missing).  Use is counted in distinct
    events; an event that names several domains counts in each.  A bill whose
    account used nothing that month stays whole, with no domain, so the rows
    of a bill always add up to it.
    """
    month = lambda day: F.trunc(day, "month").alias("month")
    bills = billing.distinct().groupBy("account_id", month(F.col("usage_date")), F.coalesce("currency", F.lit("USD")).alias("currency")).agg(
        F.sum("cost").cast("double").alias("bill"))
    domains = assets.select(F.col("guid").alias("item_id"), "account_id", F.col("collection").alias("domain")).distinct()
    used = audit.select("item_id", "record_id", month(utc_date(F.col("creation_time")))).join(domains, "item_id")
    use = used.groupBy("account_id", "month", "domain").agg(F.count_distinct("record_id").alias("events"))
    totals = use.groupBy("account_id", "month").agg(F.sum("events").alias("total"))
    share = F.coalesce(F.col("events") / F.col("total"), F.lit(1.0))
    return bills.join(use.join(totals, ["account_id", "month"]), ["account_id", "month"], "left").select(
        "month", "account_id", "currency", "domain", F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        share.alias("share"), (share * F.col("bill")).alias("cost"))


def unneeded_assets(governed: DataFrame, needed: DataFrame, last_uses: DataFrame) -> DataFrame:
    """Governed assets outside ``needed``, with their last use and what each account saves a month without them."""
    idle = governed.join(needed, "asset_id", "left_anti")
    monthly = F.count(F.lit(1)) * F.lit(GOVERNED_ASSET_DAILY_PRICE) * F.lit(DAYS_PER_MONTH)
    savings = idle.groupBy("account_id").agg(round_half_up(monthly, 2).alias("account_saving")).withColumnRenamed("account_id", "account")
    return idle.join(last_uses, "asset_id", "left").join(savings, F.col("account_id").eqNullSafe(F.col("account"))).select(
        "account_id", "asset_id", "last_used", "account_saving")
