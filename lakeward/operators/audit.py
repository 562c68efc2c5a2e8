"""Audit events: window ingest, usage, alerts, sessions, reach and a restricted view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions import utc_date, utc_hour_of_day

_MICROS_PER_MINUTE = 60_000_000


def nulls_last(*expressions: str) -> Column:
    """A struct that orders by the given SQL expressions with nulls after all values."""
    parts = [part for e in map(F.expr, expressions) for part in (e.isNull(), e)]
    return F.struct(*[part.alias(f"o{i}") for i, part in enumerate(parts)])


def ordered_value(struct: str, expressions: tuple[str, ...], name: str) -> Column:
    """The value of ``name``, one of ``expressions``, in a column ``struct`` that :func:`nulls_last` made of them."""
    return F.col(f"{struct}.o{2 * expressions.index(name) + 1}")


#: Which copy of an event counts: the first arrival, preferring one with the client address.
ARRIVAL = ("content_created_at", "content_uri", "client_ip IS NULL", "client_ip")
#: Which copy a restricted view shows.
SHOWN_COPY = ("content_created_at", "client_ip IS NULL", "creation_time", "operation", "user_id", "client_ip", "item_id")


def distinct_events(audit: DataFrame, columns: list[str] | None = None, order: tuple[str, ...] = ARRIVAL) -> DataFrame:
    """One row per record_id: retried blobs and blobs listed twice count once.

    Copies of an event can differ in small ways (a retried blob may lack
    the client address); the one that comes first by ``order`` is kept.
    ``columns`` limits what is carried through the shuffle to what the
    caller reads (all columns by default), so a large payload only travels
    when it is used.
    """
    cols = [c for c in (columns or audit.columns) if c != "record_id"]
    first = F.min_by(F.struct(*cols), nulls_last(*order))
    return audit.groupBy("record_id").agg(first.alias("e")).select("record_id", "e.*")


def ingest_window(audit: DataFrame, as_of: dt.datetime, minutes: int = 600) -> DataFrame:
    """Events of the blobs listed from ``minutes`` before ``as_of`` up to ``as_of`` itself, skipping blobs without a URI.

    A blob listed twice gives its events once; the same event in two blobs
    gives two rows.  When copies within one blob differ, the smallest (by
    the output columns in order, nulls last) is kept, so every run gives
    the same rows.
    """
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    selected = audit.filter((F.col("content_uri") != "") & F.col("content_created_at").between(start, end))
    kept = ["content_created_at", "creation_time", "operation", "user_id", "item_id"]
    return selected.groupBy("content_uri", "record_id").agg(F.min_by(F.struct(*kept), nulls_last(*kept)).alias("e")).select(
        "content_uri", "record_id", *[f"e.{c}" for c in kept]
    )


def asset_usage(audit: DataFrame) -> DataFrame:
    """Uses, distinct users and last use per catalog item, densely ranked by uses.

    The dense rank is taken over the distinct use counts, not the items:
    since the counts of k distinct values sum to at most the number of
    events N, there are at most sqrt(2N) of them, which bounds the
    broadcast side of the join back.
    """
    events = distinct_events(audit.filter(F.col("item_id").isNotNull()), ["item_id", "user_id", "creation_time"])
    per_item = events.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("user_id").alias("users"),
        F.max("creation_time").alias("last_used"),
    )
    levels = per_item.select("uses").distinct()
    ranked = levels.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("uses").desc())).cast("int"))
    return per_item.join(F.broadcast(ranked), "uses").select("item_id", "uses", "users", "last_used", "rank")


# Alert rules: window length in minutes and threshold (value must reach it,
# except mass export, which must exceed it).
MASS_EXPORT_ROWS = 1_000_000
FAILED_SIGN_INS = 5
OFF_HOURS_EVENTS = 10
INTERNAL_DOMAIN = "corp.example.org"
EXPORT_OPERATIONS = ["ExportReport", "ExportArtifact", "DownloadFile"]
ADMIN_OPERATIONS = ["UpdateWorkspaceAccess", "AddGroupMembers"]
OFF_HOURS = [22, 23, 0, 1, 2, 3, 4, 5]


def _tumbling(ts: Column, minutes: int) -> tuple[Column, Column]:
    size = minutes * _MICROS_PER_MINUTE
    start = F.floor(F.unix_micros(ts) / F.lit(size)) * F.lit(size)
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(size))


def _alert_item(rule: str, minutes: int, ts: Column, value: Column, applies: Column) -> Column:
    start, end = _tumbling(ts, minutes)
    item = F.struct(F.lit(rule).alias("rule"), start.alias("window_start"), end.alias("window_end"),
                    value.cast("bigint").alias("value"))
    return F.when(applies, item)


def alert_facts(events: DataFrame) -> DataFrame:
    """``events`` with the two facts of the payload that alerts need, and without the payload.

    ``exported`` is the number of exported rows (0 where it is missing or no
    whole number), ``shared_domain`` the mail domain an item was shared with.
    """
    shared_with = F.get_json_object("payload", "$.SharedWith")
    return events.withColumns({
        "exported": F.coalesce(F.get_json_object("payload", "$.ExportedRowCount").try_cast("bigint"), F.lit(0)),
        "shared_domain": F.when(shared_with.contains("@"), F.lower(F.substring_index(shared_with, "@", -1))),
    }).drop("payload")


def alert_contributions(events: DataFrame) -> DataFrame:
    """Per event, its contribution to each alert rule's window (one row per rule).

    ``events`` has the columns of :func:`alert_facts`.
    """
    ts = F.col("creation_time")
    op = F.col("operation")
    exported, domain = F.col("exported"), F.col("shared_domain")
    off_hours = utc_hour_of_day(ts).isin(OFF_HOURS) | F.dayofweek(utc_date(ts)).isin(1, 7)
    items = F.array_compact(F.array(
        _alert_item("mass_export", 60, ts, exported, op.isin(EXPORT_OPERATIONS)),
        _alert_item("failed_sign_in", 10, ts, F.lit(1), op == "SignInFailed"),
        _alert_item("off_hours", 1440, ts, F.lit(1), off_hours),
        _alert_item("external_share", 1440, ts, F.lit(1), (op == "ShareItem") & (domain != INTERNAL_DOMAIN)),
        _alert_item("admin_change", 1440, ts, F.lit(1), op.isin(ADMIN_OPERATIONS)),
    ))
    return events.select("user_id", F.inline(items))


def alert_sums(events: DataFrame) -> DataFrame:
    """Per rule, user and window: the summed contributions of ``events`` (no threshold applied)."""
    return alert_contributions(events).groupBy("rule", "user_id", "window_start", "window_end").agg(
        F.sum("value").cast("bigint").alias("value")
    )


def firing(sums: DataFrame) -> DataFrame:
    """The (rule, user, window) sums that reach their rule's threshold."""
    v, r = F.col("value"), F.col("rule")
    fires = (
        ((r == "mass_export") & (v > MASS_EXPORT_ROWS))
        | ((r == "failed_sign_in") & (v >= FAILED_SIGN_INS))
        | ((r == "off_hours") & (v >= OFF_HOURS_EVENTS))
        | (r.isin("external_share", "admin_change") & (v >= 1))
    )
    return sums.filter(fires).select("rule", "user_id", "window_start", "window_end", "value")


def alert_events(audit: DataFrame, columns: tuple[str, ...] = (), read: tuple[str, ...] | list[str] = (*EXPORT_OPERATIONS, "ShareItem")) -> DataFrame:
    """Distinct events with the facts that alerts need and any further ``columns``.

    Of differing copies the earliest arrival counts, then the smallest time,
    operation, user and payload.  Payloads only travel for the operations in
    ``read``, those whose payload can change a result.
    """
    telling = F.when(F.col("operation").isin(list(read)), F.col("payload"))
    facts = alert_facts(audit.withColumn("telling", telling))
    order = ("content_created_at", "creation_time", "operation", "user_id", "telling", *columns)
    return distinct_events(facts, ["user_id", "creation_time", "operation", "exported", "shared_domain", *columns], order)


def audit_alerts(audit: DataFrame) -> DataFrame:
    """Alerts per rule, user and window: mass export, failed sign-ins, off-hours
    activity, external sharing and admin changes.

    Every rule's windows come out of one aggregation with map-side partial
    sums, so a very active account does not concentrate in one task.
    """
    return firing(alert_sums(alert_events(audit)))


SESSION_GAP = "30 minutes"


def user_sessions(audit: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: a gap over ``gap_minutes`` starts a new one.

    Events are first rolled up into cells of one gap's width per user.  A
    cell spans less than the gap, so no gap inside it can end a session and
    every cell lies within one session.  The roll-up is an aggregation with
    map-side partial results, so a very active user is spread over every
    task, and each user keeps at most one cell per gap width of time (48 a
    day for 30 minutes), whatever the number of events.  Sessions are then
    found over a user's cells in time order: a cell starts a session when
    its first event comes more than the gap after the latest event before
    it.  Distinct operations travel as small sets (bounded by the operation
    vocabulary).
    """
    width = int(gap_minutes) * _MICROS_PER_MINUTE
    events = distinct_events(audit, ["user_id", "creation_time", "operation"])
    cells = (
        events.groupBy("user_id", F.floor(F.unix_micros("creation_time") / F.lit(width)).alias("cell"))
        .agg(
            F.min("creation_time").alias("start"), F.max("creation_time").alias("end"),
            F.count(F.lit(1)).alias("events"), F.collect_set("operation").alias("ops"),
        )
    )
    w = Window.partitionBy("user_id").orderBy("cell")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    flagged = cells.withColumn("new", F.when(prev_end.isNull() | (F.col("start") > prev_end + gap), 1).otherwise(0))
    numbered = flagged.withColumn("session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.array_size(F.array_distinct(F.flatten(F.collect_list("ops")))).cast("bigint").alias("operations"),
    ).drop("session")


# log2 of the sketch size: 16384 buckets, about 0.8% relative standard error.
REACH_SKETCH_LG_K = 14


def item_reach_sketches(audit: DataFrame, lg_k: int = REACH_SKETCH_LG_K) -> DataFrame:
    """Mergeable distinct-user sketches per item and UTC day (repeats change nothing)."""
    return audit.filter(F.col("item_id").isNotNull()).groupBy(
        "item_id", utc_date(F.col("creation_time")).alias("day")
    ).agg(F.hll_sketch_agg("user_id", lg_k).alias("users_sketch"))


def item_reach_approx(audit: DataFrame, lg_k: int = REACH_SKETCH_LG_K) -> DataFrame:
    """Approximate distinct users per item and day from the sketches."""
    return item_reach_sketches(audit, lg_k).select(
        "item_id", "day", F.hll_sketch_estimate("users_sketch").cast("double").alias("users_estimate")
    )


# Salt mixed into pseudonymised user ids.
PSEUDONYM_SALT = "gov-salt-1:"
_IPV4 = r"^(\d+)\.(\d+)\.(\d+)\.(\d+)$"


def pseudonym(user: Column, salt: str = PSEUDONYM_SALT) -> Column:
    """A salted hash in place of a user's name."""
    return F.sha2(F.concat(F.lit(salt), user), 256)


def masked_address(ip: Column) -> Column:
    """An IPv4 address with its last part replaced by ``x``; null for anything else."""
    return F.when(ip.rlike(_IPV4), F.concat(F.regexp_extract(ip, r"^(\d+\.\d+\.\d+)\.", 1), F.lit(".x")))


def minimum_necessary_view(audit: DataFrame, workload: str = "Analytics", salt: str = PSEUDONYM_SALT) -> DataFrame:
    """Restricted view: payload dropped, users hashed with a salt, IPs masked, year only."""
    kept = ["creation_time", "operation", "user_id", "client_ip", "item_id"]
    return distinct_events(audit.filter(F.col("workload") == workload), kept, SHOWN_COPY).select(
        "record_id",
        F.year(utc_date(F.col("creation_time"))).alias("event_year"),
        "operation",
        pseudonym(F.col("user_id"), salt).alias("user_hash"),
        masked_address(F.col("client_ip")).alias("client_ip"),
        "item_id",
    )
