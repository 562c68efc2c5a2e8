"""Data-estate health: eight pillars rated per domain, and the actions raised on them.

A domain is an asset's collection (``Unassigned`` when it has none).  Each
pillar is the share of a domain's distinct assets that meet one condition:

- ``scanning``: the asset's source had a successful scan in the period;
- ``curation``: the asset has a non-blank description and an owner;
- ``classification``: it carries a detected data type (not a sensitivity label);
- ``terms``: a glossary term is assigned to it;
- ``quality``: its catalog record passes every row rule of the catalog rule set;
- ``policy``: it carries a sensitivity label, which access policies key on;
- ``sharing``: it belongs to a data product;
- ``usage``: the audit log shows it used in the period.

Conditions that come from other tables are gathered as ``(guid, pillar)``
marks, rolled up to one row of flags per guid and joined to the distinct
assets once on ``guid``; every count is an aggregate with partial results
before the shuffle, so a hot asset or a large domain never lands whole in
one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions import blank_to_null, strip_ws

PILLARS = ["scanning", "curation", "classification", "terms", "quality", "policy", "sharing", "usage"]
# A pillar is Good from GOOD_FROM, Warning from WARNING_FROM, else Poor.
GOOD_FROM = 0.8
WARNING_FROM = 0.6
UNASSIGNED_DOMAIN = "Unassigned"
SENSITIVITY_PREFIX = "Sensitivity."
SUCCEEDED = "succeeded"


def _present(c: str) -> Column:
    return blank_to_null(strip_ws(F.col(c)))


def rating(value: Column, good: float = GOOD_FROM, warning: float = WARNING_FROM) -> Column:
    return F.when(value >= good, "Good").when(value >= warning, "Warning").otherwise("Poor")


def _marks(pillar: str, guids: Column, df: DataFrame) -> DataFrame:
    return df.select(guids.alias("guid")).filter(F.col("guid").isNotNull()).select("guid", F.lit(pillar).alias("pillar"))


def health_controls(
    assets: DataFrame,
    classifications: DataFrame,
    runs: DataFrame,
    terms: DataFrame,
    products: DataFrame,
    audit: DataFrame,
    record_ok: Column,
    as_of: dt.datetime,
    days: int = 30,
    good: float = GOOD_FROM,
    warning: float = WARNING_FROM,
) -> DataFrame:
    """Per account, domain and pillar: assets, covered, value, status, and the domain's score and rank.

    ``assets`` are raw catalog rows (copies share a guid); ``runs`` carry
    ``account_id, source_name, status, start_ts``; ``terms`` carry
    ``entity_guids`` and ``products`` ``asset_ids``; ``audit`` carries
    ``item_id`` and ``creation_time``.  ``record_ok`` is a per-row predicate
    over the asset columns for the quality pillar.  The period is
    ``[as_of - days, as_of)``.  ``domain_score`` is the mean pillar value and
    ``domain_rank`` its dense rank within the account, best first.
    """
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {int(days)} DAYS")

    # Rows sharing a guid are copies, so each asset's flags are computed
    # before de-duplicating and only the flags travel through the shuffle.
    flagged = assets.select(
        "guid", "account_id", "source_name",
        F.coalesce(_present("collection"), F.lit(UNASSIGNED_DOMAIN)).alias("domain"),
        (_present("description").isNotNull() & _present("owner").isNotNull()).alias("curation"),
        F.coalesce(record_ok, F.lit(False)).alias("quality"),
    ).dropDuplicates(["guid"])
    scanned = (
        runs.filter((F.lower(F.trim("status")) == SUCCEEDED) & (F.col("start_ts") >= start) & (F.col("start_ts") < end))
        .select("account_id", "source_name").distinct().withColumn("__scanned", F.lit(True))
    )
    own = flagged.join(scanned, ["account_id", "source_name"], "left").select(
        "guid", "account_id", "domain", F.coalesce("__scanned", F.lit(False)).alias("scanning"), "curation", "quality",
    )

    is_label = F.col("classification").startswith(SENSITIVITY_PREFIX)
    used = audit.filter((F.col("creation_time") >= start) & (F.col("creation_time") < end))
    marks = reduce(DataFrame.unionByName, [
        classifications.select(F.col("asset_id").alias("guid"),
                               F.when(is_label, "policy").otherwise("classification").alias("pillar")),
        _marks("terms", F.explode("entity_guids"), terms),
        _marks("sharing", F.explode("asset_ids"), products),
        _marks("usage", F.col("item_id"), used),
    ]).filter(F.col("guid").isNotNull())
    marked = ["classification", "terms", "policy", "sharing", "usage"]
    flags = marks.groupBy("guid").pivot("pillar", marked).agg(F.count(F.lit(1)))

    counts = own.join(flags, "guid", "left").groupBy("account_id", "domain").agg(
        F.count(F.lit(1)).alias("assets"),
        *[F.count_if(p).alias(p) for p in ["scanning", "curation", "quality"]],
        *[F.count_if(F.col(p) > 0).alias(p) for p in marked],
    )
    long = counts.select(
        "account_id", "domain", "assets",
        F.inline(F.array(*[F.struct(F.lit(p).alias("pillar"), F.col(p).cast("bigint").alias("covered")) for p in PILLARS])),
    ).withColumn("value", F.col("covered") / F.col("assets"))

    per_domain = long.groupBy("account_id", "domain").agg(F.avg("value").alias("domain_score"))
    ranked = per_domain.withColumn(
        "domain_rank",
        F.dense_rank().over(Window.partitionBy("account_id").orderBy(F.col("domain_score").desc())).cast("int"),
    )
    return long.join(ranked, ["account_id", "domain"]).select(
        "account_id", "domain", "pillar", "assets", "covered", "value",
        rating(F.col("value"), good, warning).alias("status"), "domain_score", "domain_rank",
    )


ACTION_COLUMNS = ["action_id", "account_id", "domain", "control", "status", "severity", "due_date", "created_at"]
DONE_STATUS = "completed"


def distinct_actions(actions: DataFrame) -> DataFrame:
    """One row per action id: the latest version (by ``created_at``, then the row itself)."""
    order = F.struct("created_at", F.to_json(F.struct(*ACTION_COLUMNS)))
    latest = F.max_by(F.struct(*[c for c in ACTION_COLUMNS if c != "action_id"]), order)
    return actions.groupBy("action_id").agg(latest.alias("a")).select("action_id", "a.*")


def _shown(name: str) -> Column:
    """A word or phrase in one spelling, whatever its case and padding."""
    plain = F.lower(F.trim(name))
    return F.coalesce(F.concat(F.upper(F.substring(plain, 1, 1)), F.substring(plain, 2, 2**31 - 1)), F.lit("Unknown"))


def health_action_summary(actions: DataFrame, controls: DataFrame, as_of: dt.date) -> DataFrame:
    """Action counts by status, severity and domain, and failing controls without an open action.

    Output rows are ``account_id, facet, value, actions, overdue``: facets
    ``status``, ``severity``, ``domain`` and ``all`` count distinct actions,
    ``overdue`` counts those past their due date and not completed.  Facet
    ``unactioned_control`` lists each control rated Warning or Poor that has
    no open action, as ``<domain>/<pillar>`` with zero counts.  Status and
    severity are counted trimmed and case-blind, and shown with one capital
    at the start.
    """
    acts = distinct_actions(actions)
    is_open = F.coalesce(F.lower(F.trim("status")) != DONE_STATUS, F.lit(True))
    overdue = is_open & (F.col("due_date") < F.lit(as_of))
    facets = F.array(
        F.struct(F.lit("status").alias("facet"), _shown("status").alias("value")),
        F.struct(F.lit("severity").alias("facet"), _shown("severity").alias("value")),
        F.struct(F.lit("domain").alias("facet"), F.coalesce("domain", F.lit(UNASSIGNED_DOMAIN)).alias("value")),
        F.struct(F.lit("all").alias("facet"), F.lit("all").alias("value")),
    )
    counts = (
        acts.select("account_id", overdue.alias("__overdue"), F.inline(facets))
        .groupBy("account_id", "facet", "value")
        .agg(F.count(F.lit(1)).alias("actions"), F.count_if("__overdue").alias("overdue"))
    )
    open_keys = acts.filter(is_open).select(
        "account_id", F.coalesce("domain", F.lit(UNASSIGNED_DOMAIN)).alias("domain"), F.col("control").alias("pillar"),
    ).distinct()
    failing = controls.filter(F.col("status").isin("Warning", "Poor")).select("account_id", "domain", "pillar")
    unactioned = failing.join(open_keys, ["account_id", "domain", "pillar"], "left_anti").select(
        "account_id", F.lit("unactioned_control").alias("facet"),
        F.concat_ws("/", "domain", "pillar").alias("value"),
        F.lit(0).cast("bigint").alias("actions"), F.lit(0).cast("bigint").alias("overdue"),
    )
    return counts.unionByName(unactioned)
