"""Physical-plan properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from lakeward.operators import audit
from lakeward.sources import billing


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessions_do_not_read_the_payload(spark, data_dir):
    records = spark.read.parquet(str(data_dir / "sf0.01" / "audit_records.parquet"))
    plan = _plan(audit.user_sessions(records))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and not any("payload" in line for line in scans)


def test_billing_reload_reads_only_touched_days(spark, data_dir, scratch):
    export = spark.read.parquet(str(data_dir / "sf0.01" / "billing_rows.parquet"))
    path = f"{scratch}/billing"
    billing.load_billing(spark, export.filter(F.col("usage_date") < "2024-11-01"), path)
    current = billing.touched_days(spark, path, billing.billing_lines(export.filter(F.col("usage_date") >= "2024-12-20")))
    assert "dynamicpruning" in current._jdf.queryExecution().executedPlan().toString()
