"""A star schema of audit activity: usage events with the items, accounts and dates they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import utc_date

FACT = ["event_date", "item_id", "operation", "user_id", "record_id"]
#: Rows that a task holds in memory to find equal ones.
ROWS_PER_TASK = 200_000


def tasks_for(rows: int) -> int:
    return rows // ROWS_PER_TASK + 1


def distinct_rows(rows: DataFrame, count: int | None = None, ranges: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rows, found in as many tasks as keep each one's memory the same at any size.

    Rows are dealt out before any are held, so the size of the files that
    they come from doesn't matter either.  ``count`` is their number, or a
    bound on it, where that is known.  With ``ranges`` each task gets one
    range of these columns' values, so the result is clustered by them.
    """
    tasks = tasks_for(rows.count() if count is None else count)
    dealt = rows.repartitionByRange(tasks, *ranges) if ranges else rows.repartition(tasks, *rows.columns)
    return dealt.distinct()


def usage_fact(audit: DataFrame, count: int | None = None) -> DataFrame:
    """Distinct usage events, clustered by item so that a query for some items reads few files.

    The record id is part of the clustering, so a very busy item is spread
    over several files.  Events without an item or a time are kept.
    ``count`` is the number of rows in ``audit``, where that is known.
    """
    events = audit.withColumn("event_date", utc_date(F.col("creation_time"))).select(*FACT)
    cluster = ("item_id", "record_id")
    return distinct_rows(events, count, cluster).sortWithinPartitions(*cluster)


def item_dimension(assets: DataFrame) -> DataFrame:
    """One row per catalog item: ``item_id, account_id, object_type``."""
    one = F.min(F.struct("account_id", "object_type")).alias("i")
    return assets.filter("guid IS NOT NULL").groupBy(F.col("guid").alias("item_id")).agg(one).select("item_id", "i.*")


def account_dimension(accounts: DataFrame) -> DataFrame:
    """One row per account with its location."""
    return accounts.filter("account_id IS NOT NULL").groupBy("account_id").agg(F.min("location").alias("location"))


def date_dimension(fact: DataFrame) -> DataFrame:
    """The dates of the events with their year, month and day of the week (1 is Sunday)."""
    day = F.col("event_date")
    return fact.select("event_date").dropna().distinct().select(day, F.year(day).alias("year"), F.month(day).alias("month"), F.dayofweek(day).alias("weekday"))


def daily_usage(fact: DataFrame, items: DataFrame, accounts: DataFrame, count: int | None = None) -> DataFrame:
    """Distinct events and users per date, account, kind of item and operation; unknown items have neither account nor kind.

    ``count`` is the number of rows in ``fact``, where that is known.
    """
    group = ["event_date", "account_id", "object_type", "operation"]
    counted = F.inline(F.array(*[F.struct(F.col(c).alias("id"), F.lit(c == "record_id").alias("is_event")) for c in ("record_id", "user_id")]))
    named = distinct_rows(fact.join(items, "item_id", "left").select(*group, counted), 2 * (fact.count() if count is None else count))
    known = named.groupBy(*group).agg(
        F.count(F.when(F.col("is_event"), F.col("id"))).alias("events"), F.count(F.when(~F.col("is_event"), F.col("id"))).alias("users"))
    return known.join(accounts, "account_id", "left").select(
        "event_date", "account_id", "location", "object_type", "operation", "events", "users")
