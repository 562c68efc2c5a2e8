"""Data-governance analytics on Spark.

Labels lakehouse tables by sensitivity as scan events arrive, summarises
catalog inventory, scan history, capacity and billing into cost estimates
and advice, archives and analyses audit streams, and adds column
profiling, quality rules, lineage impact and access checks.  Every
operator is a ``DataFrame -> DataFrame`` function over many accounts at
once; the jobs in :mod:`lakeward.plans` read the raw Parquet tables from a
folder and compose them.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
