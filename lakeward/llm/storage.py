"""Results between the steps of a job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeward.session import job_folder


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, survives lost executors, and
    gives later joins the true size of the table.
    """
    folder = job_folder(df.sparkSession, f"corpus/{step}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
