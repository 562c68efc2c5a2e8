"""Connected components of links that may be too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``: bigint) to its component's smallest node.

    Each round gives the nodes a new random order, merges every node into its
    first neighbour and relabels the links.  A share of the nodes left
    vanishes each time, in long chains too, so rounds grow with the logarithm
    of the links.  Returns distinct ``node, component``; no links give no rows.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    found, turn = None, 0
    while not links.isEmpty():
        step, turn = _first_neighbours(links, turn), turn + 1
        found = step if found is None else stored(relabelled(found, step), "components")
        to = step.select(F.col("node").alias("a"), F.col("component").alias("to_a"))
        moved = links.join(to, "a").join(to.toDF("b", "to_b"), "b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")
        )
        links = stored(moved.filter("a <> b").distinct(), "links")
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = found.groupBy("component").agg(F.min("node").alias("name"))
    return found.join(names, "component").select("node", F.col("name").alias("component"))


def _first_neighbours(links: DataFrame, turn: int) -> DataFrame:
    """Each node with the first of its neighbours and itself in this turn's order."""
    near = links.union(links.select("b", "a")).toDF("node", "near")
    near = near.union(near.select("node", "node"))
    first = F.min_by("near", F.xxhash64("near", F.lit(turn)))
    return stored(near.groupBy("node").agg(first.alias("component")), "neighbours")


def relabelled(found: DataFrame, step: DataFrame) -> DataFrame:
    """``found`` with each component moved to where ``step`` maps it."""
    to = step.select(F.col("node").alias("component"), F.col("component").alias("moved"))
    return found.join(to, "component", "left").select("node", F.coalesce("moved", "component").alias("component"))
