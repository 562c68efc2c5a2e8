"""Tables kept as numbered snapshots, so that a job can read its last result and write the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeward.session import is_directory, is_file


def latest(spark: SparkSession, store: str) -> tuple[int, DataFrame | None]:
    """Number of the last snapshot begun under ``store``, and the rows of the last one completed (None before the first).

    A run that dies while writing leaves a folder without Spark's success
    mark.  It is passed over, and the next snapshot gets a number of its own.
    """
    number, complete = 0, None
    while is_directory(spark, f"{store}/snapshot={number + 1}"):
        number += 1
        if is_file(spark, f"{store}/snapshot={number}/_SUCCESS"):
            complete = number
    return number, spark.read.parquet(f"{store}/snapshot={complete}") if complete else None


def write_next(rows: DataFrame, store: str, number: int) -> DataFrame:
    """Write ``rows`` as the snapshot after ``number`` and read them back."""
    path = f"{store}/snapshot={number + 1}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_counted(rows: DataFrame, store: str, number: int) -> tuple[DataFrame, int]:
    """:func:`write_next` and the number of rows, which is taken while they are written, so nothing is read for it."""
    seen = Observation()
    written = write_next(rows.observe(seen, F.count(F.lit(1)).alias("rows")), store, number)
    return written, seen.get["rows"]
