"""Groups of linked things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``: text) is connected with.

    A link with one null end only names the other.  Every round takes the
    smallest name among a node's neighbours and then the name which that name
    has itself, so names jump ahead and long chains need few rounds.  Rounds
    are checkpointed.  Returns distinct ``node, component``.
    """
    checkpoint_root(links.sparkSession)
    near = links.union(links.select("b", "a")).union(links.select("a", "a")).union(links.select("b", "b")).toDF("node", "near")
    near = near.filter("node IS NOT NULL AND near IS NOT NULL").distinct().checkpoint()
    names = near.groupBy("node").agg(F.min("near").alias("component")).checkpoint()
    while True:
        known = names.toDF("near", "name")
        best = near.join(known, "near").groupBy("node").agg(F.min("name").alias("best"))
        ahead = names.toDF("best", "ahead")
        step = best.join(ahead, "best").join(names, "node").select(
            "node", F.col("ahead").alias("component"), (F.col("ahead") < F.col("component")).alias("moved")).checkpoint()
        names = step.select("node", "component")
        if step.filter("moved").isEmpty():
            return names
