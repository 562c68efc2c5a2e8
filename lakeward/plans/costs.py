"""Billing and cost-report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import catalog, costs, lineage, scans, usage
from lakeward.plans.usage import PERIOD_DAYS, REFERENCE_TIME
from lakeward.session import checkpoint_root, job_folder, read_table
from lakeward.sources import billing, exports

REFERENCE_DATE = dt.date(2025, 1, 1)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return costs.catalog_lines(read_table(spark, root, "billing_rows"), REFERENCE_DATE, PERIOD_DAYS)


def billing_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the cost export into the date-partitioned fact table at ``store`` and return its rows.

    Lines that the table has are not added again.  Without ``store`` the
    table is a new folder of this run.
    """
    return billing.load_billing(spark, read_table(spark, root, "billing_rows"), store or job_folder(spark, "billing"))


def cost_by_meter(spark: SparkSession, root: str) -> DataFrame:
    """Catalog cost per meter over the 30 days before the reference date."""
    return costs.cost_by_meter(_lines(spark, root))


def daily_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily catalog cost, latest ten days marked."""
    return costs.daily_cost_trend(_lines(spark, root))


def cost_projection(spark: SparkSession, root: str) -> DataFrame:
    """Mean, peak and 30-day projection of the daily cost."""
    return costs.cost_projection(read_table(spark, root, "catalog_accounts"), costs.daily_cost_trend(_lines(spark, root)))


class _Inputs:
    """The per-account aggregates the cost report and its parts share."""

    def __init__(self, spark: SparkSession, root: str):
        ex = read_table(spark, root, "api_exports")
        self.accounts = read_table(spark, root, "catalog_accounts")
        self.runs = read_table(spark, root, "scan_runs")
        daily = usage.daily_metric_rollup(read_table(spark, root, "capacity_metrics"), REFERENCE_TIME, PERIOD_DAYS)
        self.capacity = usage.capacity_summary(self.accounts, daily)
        self.storage = usage.latest_storage(self.accounts, daily)
        self.products = exports.data_products(ex)
        self.terms = exports.glossary_terms(ex)
        self.governed = catalog.governed_asset_estimate(self.accounts, self.products, self.terms)
        self.profile_costs = usage.profile_run_costs(exports.profile_runs(ex))
        self.custom_rules = exports.custom_rules(ex)
        self.rulesets = exports.rulesets(ex)
        self.history = scans.scan_run_history(exports.sources(ex), exports.scans(ex), self.runs)
        lines = costs.catalog_lines(read_table(spark, root, "billing_rows"), REFERENCE_DATE, PERIOD_DAYS)
        self.meters = costs.cost_by_meter(lines)
        self.daily_cost = costs.daily_cost_trend(lines)
        self.projection = costs.cost_projection(self.accounts, self.daily_cost)

    def estimates(self) -> DataFrame:
        return costs.cost_estimates(self.accounts, self.capacity, self.governed, self.profile_costs, self.runs,
                                    self.custom_rules)


def cost_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Five monthly cost lines per account."""
    return _Inputs(spark, root).estimates()


def estimate_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Estimated monthly cost beside billed and projected cost."""
    i = _Inputs(spark, root)
    return costs.estimate_vs_actual(i.accounts, i.estimates(), i.meters, i.projection)


def top_cost_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Five largest cost drivers per account."""
    i = _Inputs(spark, root)
    return costs.top_cost_drivers(i.estimates(), i.meters, k=5)


def cost_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The seven advice rules applied per account."""
    i = _Inputs(spark, root)
    return costs.recommendations(i.accounts, i.capacity, i.history, i.runs, i.custom_rules, i.governed, i.profile_costs)


def _section(df: DataFrame, name: str) -> DataFrame:
    """Each account's row as one column, checkpointed."""
    return df.select("account_id", F.struct(*[c for c in df.columns if c != "account_id"]).alias(name)).checkpoint()


def _sections(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """Each account's rows as one ordered list, checkpointed."""
    cols = [c for c in df.columns if c not in ("account_id", *order)]
    return df.groupBy("account_id").agg(F.sort_array(F.collect_list(F.struct(*order, *cols))).alias(name)).checkpoint()


def cost_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested report per account, written as JSON and read back.

    Sections: prices, capacity, storage, estimates, estimate beside actual,
    drivers, advice and source summaries.  A missing section is null;
    row-level detail stays in its own tables.  What several sections share
    and each finished section is checkpointed, so no task holds the sorts and
    aggregates of more than one of them.
    """
    checkpoint_root(spark)
    i = _Inputs(spark, root)
    for shared in ("capacity", "governed", "profile_costs", "meters", "projection"):
        setattr(i, shared, getattr(i, shared).checkpoint())
    est = i.estimates().checkpoint()

    summary = _section(
        scans.ruleset_stats(i.accounts, i.rulesets, i.custom_rules).join(
            i.runs.groupBy("account_id").agg(F.count_distinct("run_id").alias("scan_runs")), "account_id", "left"
        ), "sources",
    )
    report = (
        i.accounts.select("account_id", F.col("display_name").alias("name"))
        .withColumn("prices", F.struct(
            F.lit(str(costs.CAPACITY_UNIT_MONTHLY_PRICE)).alias("capacity_unit_month"),
            F.lit(str(catalog.GOVERNED_ASSET_DAILY_PRICE)).alias("governed_asset_day"),
            F.to_json(F.create_map(*[F.lit(x) for kv in usage.PLAN_RATES.items() for x in (kv[0], str(kv[1]))])).alias("quality_unit"),
            F.lit(costs.DEFAULT_CURRENCY).alias("currency"),
        ))
        .join(_section(i.capacity, "capacity"), "account_id", "left")
        .join(_section(i.storage, "storage"), "account_id", "left")
        .join(_section(i.governed, "governed_assets"), "account_id", "left")
        .join(_sections(est, "estimates", ["ordinal"]), "account_id", "left")
        .join(_section(costs.estimate_vs_actual(i.accounts, est, i.meters, i.projection), "totals"), "account_id", "left")
        .join(_sections(costs.top_cost_drivers(est, i.meters), "drivers", ["rank"]), "account_id", "left")
        .join(_sections(costs.recommendations(i.accounts, i.capacity, i.history, i.runs, i.custom_rules, i.governed,
                                         i.profile_costs), "advice", ["ordinal"]), "account_id", "left")
        .join(summary, "account_id", "left")
    )
    target = job_folder(spark, "cost_report")
    report.write.mode("errorifexists").json(target)
    return spark.read.schema(report.schema).json(target)


def domain_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bills charged to data domains by use."""
    return costs.domain_chargeback(
        read_table(spark, root, "billing_rows"), read_table(spark, root, "catalog_assets"), read_table(spark, root, "audit_records"))


def degovern_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Governed assets that nobody used in the last 30 days, neither directly nor through data derived from them."""
    ex = read_table(spark, root, "api_exports")
    checkpoint_root(spark)
    last_uses = usage.last_uses(read_table(spark, root, "audit_records"), REFERENCE_TIME).checkpoint()
    used = last_uses.filter(F.col("last_used") >= F.lit(REFERENCE_TIME - dt.timedelta(days=PERIOD_DAYS))).select("asset_id")
    upstream = read_table(spark, root, "lineage_edges").select(F.col("dst_guid").alias("src_guid"), F.col("src_guid").alias("dst_guid"))
    needed = used.unionByName(lineage.reached(used, upstream))
    return costs.unneeded_assets(catalog.governed_assets(exports.data_products(ex), exports.glossary_terms(ex)), needed, last_uses)
