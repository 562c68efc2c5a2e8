"""Bursts of audit events wherever they fall in time, merged into incidents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.operators.audit import EXPORT_OPERATIONS, FAILED_SIGN_INS, MASS_EXPORT_ROWS, alert_events

_DAY = 86_400_000_000
_MINUTE = 60_000_000
KEY = ["rule", "user_id", "started_at"]


@dataclass(frozen=True)
class BurstRule:
    """Events of ``operations`` fire when ``value`` adds up to ``least`` within ``minutes`` (at most 480)."""

    name: str
    operations: tuple[str, ...]
    value: str
    least: int
    minutes: int


RULES = (
    BurstRule("failed_sign_in", ("SignInFailed",), "1", FAILED_SIGN_INS, 10),
    BurstRule("mass_export", tuple(EXPORT_OPERATIONS), "exported", MASS_EXPORT_ROWS + 1, 60),
)


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(_DAY))


def rule_events(audit: DataFrame, rules: tuple[BurstRule, ...] = RULES) -> DataFrame:
    """Distinct events that a rule looks at: ``rule, user_id, at`` (microseconds), ``value``, ``exported, item_id, record_id``.

    Events without a time take no part.  An operation belongs to one rule.
    """
    operations = [o for r in rules for o in r.operations]
    events = alert_events(audit, ("item_id",), operations).filter(F.col("operation").isin(operations) & F.col("creation_time").isNotNull())
    rule, value = F.lit(None).cast("string"), F.lit(0)
    for r in rules:
        applies = F.col("operation").isin(list(r.operations))
        rule, value = F.when(applies, r.name).otherwise(rule), F.when(applies, F.expr(r.value)).otherwise(value)
    return events.select(rule.alias("rule"), "user_id", F.unix_micros("creation_time").alias("at"),
                         value.cast("bigint").alias("value"), "exported", "item_id", "record_id")


def _firing_spans(events: DataFrame, rule: BurstRule) -> DataFrame:
    """Spans of the rule's length that end with an event and fire: ``first`` and ``at``, and whether one joins the span before.

    Each user's events are summed per instant and dealt by day.  A day also
    gets the last two lengths of the day before, so every span is whole and
    the firing one before it is known, while a busy account is spread over
    as many tasks as it has days.
    """
    length = rule.minutes * _MINUTE
    instants = events.filter(F.col("rule") == rule.name).groupBy("rule", "user_id", "at").agg(F.sum("value").alias("value"))
    days = F.array_distinct(F.array(_day(F.col("at")), _day(F.col("at") + F.lit(2 * length))))
    dealt = instants.withColumn("day", F.explode(days))
    by_day = Window.partitionBy("rule", "user_id", "day").orderBy("at")
    span = by_day.rangeBetween(1 - length, 0)
    judged = dealt.withColumns({"first": F.min("at").over(span), "fires": F.sum("value").over(span) >= rule.least})
    before = F.max(F.when(F.col("fires"), F.col("at"))).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return judged.withColumn("joins", F.coalesce(F.col("first") <= before, F.lit(False))).filter(
        F.col("fires") & (F.col("day") == _day(F.col("at")))
    ).select("rule", "user_id", "day", "first", "at", "joins")


def burst_incidents(events: DataFrame, rules: tuple[BurstRule, ...] = RULES) -> DataFrame:
    """Firing spans that share events, merged: ``rule, user_id, start, end`` in microseconds.

    Spans are merged within a day first; what is left to merge along a
    user's whole history is one row per incident and day.
    """
    spans = _firing_spans(events, rules[0])
    for rule in rules[1:]:
        spans = spans.unionByName(_firing_spans(events, rule))
    begun = F.when(~F.col("joins"), F.col("first"))
    in_day = Window.partitionBy("rule", "user_id", "day").orderBy("at")
    parts = spans.withColumn("start", F.last(begun, ignorenulls=True).over(in_day)).groupBy("rule", "user_id", "day", "start").agg(
        F.max("at").alias("end"))
    along = Window.partitionBy("rule", "user_id").orderBy("end")
    return parts.withColumn("start", F.last("start", ignorenulls=True).over(along)).groupBy("rule", "user_id", "start").agg(
        F.max("end").alias("end"))


def incident_events(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """The events of each incident, matched by day (an incident ends at least one span after the one before it)."""
    days = incidents.withColumn("day", F.explode(F.sequence(_day(F.col("start")), _day(F.col("end"))))).alias("i")
    dated = events.withColumn("day", _day(F.col("at"))).alias("e")
    same = [F.col(f"i.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ("rule", "user_id", "day")]
    return dated.join(days, [*same, F.col("e.at").between(F.col("i.start"), F.col("i.end"))]).select(
        "e.rule", "e.user_id", F.timestamp_micros("i.start").alias("started_at"), F.timestamp_micros("i.end").alias("ended_at"),
        "e.record_id", "e.item_id", "e.exported")


def summarise_incidents(evidence: DataFrame, confidential: DataFrame) -> DataFrame:
    """One row per incident; ``confidential`` (``asset_id``) are the items whose use is counted apart."""
    marked = evidence.join(confidential.select(F.col("asset_id").alias("item_id"), F.col("asset_id").alias("secret")).distinct(), "item_id", "left")
    return marked.groupBy("rule", "user_id", "started_at", "ended_at").agg(
        F.count(F.lit(1)).alias("events"), F.sum("exported").cast("bigint").alias("exported_rows"),
        F.count_distinct("secret").alias("confidential_items"))


def replace_overlapping(stored: DataFrame | None, found: DataFrame) -> DataFrame:
    """``found`` and those ``stored`` incidents that overlap none of them, so one that has grown replaces its earlier form."""
    if stored is None:
        return found
    new = found.alias("n")
    same = [F.col("s.rule") == F.col("n.rule"), F.col("s.user_id").eqNullSafe(F.col("n.user_id")),
            F.col("s.started_at") <= F.col("n.ended_at"), F.col("s.ended_at") >= F.col("n.started_at")]
    return stored.alias("s").join(new, same, "left_anti").unionByName(found)
