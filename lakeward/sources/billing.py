"""Loading the cost export into a billing fact table partitioned by usage date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.costs import BILLING_COLUMNS, billing_lines
from lakeward.session import is_directory


def touched_days(spark: SparkSession, path: str, lines: DataFrame) -> DataFrame:
    """Rows of the fact table at ``path`` on the usage days present in ``lines``.

    A semi join on the partition column lets Spark prune every other day
    folder (dynamic partition pruning), so a reload reads only those days.
    """
    days = lines.select("usage_date").distinct()
    return spark.read.parquet(path).join(days, "usage_date", "left_semi").select(*BILLING_COLUMNS)


def load_billing(spark: SparkSession, export: DataFrame, path: str) -> DataFrame:
    """Append the export's new lines to the fact table at ``path``.

    Lines are de-duplicated, null currency becomes USD, and a line already
    in the table is not written again (null-safe comparison of every
    column), so reloading an export or one that repeats earlier lines adds
    nothing.  A late line lands in its usage_date partition.  Rows are
    rebalanced on usage_date before the write: adaptive execution keeps a
    day's rows together in few files but splits a day too large for one
    task, so a hot day never funnels into a single writer.  Returns the
    table as read back.
    """
    lines = billing_lines(export)
    if is_directory(spark, path):
        current = touched_days(spark, path, lines)
        cond = [lines[c].eqNullSafe(current[c]) for c in BILLING_COLUMNS]
        lines = lines.join(current, cond, "left_anti")
    lines.hint("rebalance", "usage_date").write.mode("append").partitionBy("usage_date").parquet(path)
    return spark.read.parquet(path).select(*BILLING_COLUMNS)


def billing_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Rows per usage_date partition of the fact table."""
    return spark.read.parquet(path).groupBy("usage_date").agg(F.count(F.lit(1)).alias("rows"))
