"""Streaming audit jobs: the event archive, hourly activity counts and security alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import utc_date, utc_hour_start
from lakeward.operators.audit import alert_facts, alert_sums, firing
from lakeward.streaming.runner import first_seen, partials_sink, read_partials, run_all_to_end, run_to_end

def archive_events(stream: DataFrame, archive: str, checkpoint: str) -> None:
    """Add each event once to a JSON archive partitioned by event date.

    An event is its record_id under its UTC event date.  Each micro-batch
    has its own folder within a date, which a replay replaces.
    """
    dated = stream.withColumn("event_date", utc_date(F.col("creation_time")))

    def write(batch: DataFrame, batch_id: int) -> None:
        events = first_seen(batch, batch_id, f"{checkpoint}-seen", ["record_id", "event_date"], F.col("event_date"))
        writer = events.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("event_date", "batch_id").json(archive)

    run_to_end(dated.writeStream.foreachBatch(write), checkpoint)


def archive_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Distinct events per event date in the archive."""
    archived = spark.read.schema("record_id string, event_date date, batch_id bigint").option("basePath", archive).json(archive)
    return archived.groupBy("event_date").agg(F.count_distinct("record_id").alias("events"))


HOURLY_PARTIAL = "operation string, window_start timestamp, n bigint"


def _count_per_hour(batch: DataFrame) -> DataFrame:
    return batch.groupBy("operation", "window_start").agg(F.count(F.lit(1)).alias("n"))


def hourly_activity(stream: DataFrame, partials: str, checkpoint: str) -> None:
    """Stream distinct events and distinct users per operation and event hour.

    Two de-duplications, each against its own stored keys: one on
    (record_id, operation, hour) feeding the event counts and one on
    (user_id, operation, hour) feeding the user counts.  Each micro-batch
    adds only rows never seen before, so per-batch counts simply add up.
    """
    hourly = stream.withColumn("window_start", utc_hour_start(F.col("creation_time")))
    writers = []
    for part, key in (("events", "record_id"), ("users", "user_id")):
        sink = partials_sink(f"{partials}/{part}", _count_per_hour, f"{checkpoint}-seen/{part}",
                             [key, "operation", "window_start"], utc_date(F.col("window_start")))
        writers.append((hourly.writeStream.foreachBatch(sink), f"{checkpoint}/{part}"))
    run_all_to_end(writers)


def hourly_counts(spark: SparkSession, partials: str) -> DataFrame:
    """Events and distinct users per operation and hour from the partials."""
    def total(part: str) -> DataFrame:
        return read_partials(spark, f"{partials}/{part}", HOURLY_PARTIAL).groupBy("operation", "window_start").agg(
            F.sum("n").cast("bigint").alias(part)
        )

    return total("events").join(total("users"), ["operation", "window_start"], "full_outer").select(
        "operation", "window_start",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
    )


ALERT_PARTIAL = "rule string, user_id string, window_start timestamp, window_end timestamp, value bigint"


def alert_stream(stream: DataFrame, partials: str, checkpoint: str) -> None:
    """Stream per-batch alert window sums of events seen for the first time.

    Events are de-duplicated on record_id against all keys seen so far, so
    an event is counted once however late it comes.  Each micro-batch writes
    its partial sums under its batch id.
    """
    sink = partials_sink(partials, alert_sums, f"{checkpoint}-seen", ["record_id"])
    run_to_end(alert_facts(stream).writeStream.foreachBatch(sink), checkpoint)


def alerts(spark: SparkSession, partials: str) -> DataFrame:
    """Alerts that fire once the partial sums of all batches so far are added up."""
    sums = read_partials(spark, partials, ALERT_PARTIAL).groupBy("rule", "user_id", "window_start", "window_end").agg(
        F.sum("value").cast("bigint").alias("value")
    )
    return firing(sums)
