"""Streaming daily rollup of capacity metrics, equal to the batch rollup at the end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions import utc_date
from lakeward.streaming.runner import partials_sink, read_partials, run_to_end

POINT_COLUMNS = ["account_id", "metric", "ts", "average", "maximum", "unit", "ingested_at"]

ROLLUP_PARTIAL = (
    "account_id string, metric string, day date, avg_sum double, avg_n bigint, maximum double, points bigint"
)


def _partial(batch: DataFrame) -> DataFrame:
    return batch.groupBy("account_id", "metric", utc_date(F.col("ts")).alias("day")).agg(
        F.sum("average").alias("avg_sum"), F.count("average").alias("avg_n"),
        F.max("maximum").alias("maximum"), F.count(F.lit(1)).alias("points"),
    )


def daily_rollup_stream(stream: DataFrame, as_of: dt.datetime, days: int, partials: str, checkpoint: str) -> None:
    """Stream per-batch partial daily sums of the points in ``[as_of - days, as_of)``."""
    end = F.lit(as_of).cast("timestamp")
    points = stream.filter((F.col("ts") >= end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("ts") < end))
    sink = partials_sink(partials, _partial, f"{checkpoint}-seen", POINT_COLUMNS, utc_date(F.col("ts")))
    run_to_end(points.writeStream.foreachBatch(sink), checkpoint)


def daily_rollup(spark: SparkSession, partials: str) -> DataFrame:
    """Daily mean, peak and point count from the partials."""
    return read_partials(spark, partials, ROLLUP_PARTIAL).groupBy("account_id", "metric", "day").agg(
        (F.sum("avg_sum") / F.sum("avg_n")).alias("average"),
        F.max("maximum").alias("maximum"),
        F.sum("points").cast("bigint").alias("points"),
    )
