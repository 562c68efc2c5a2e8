"""Lineage traversal: downstream impact, upstream origins and label propagation.

Traversals are breadth-first frontier joins: each round joins only the
newest frontier to the edges, drops pairs already visited (so cycles and
diamonds end), and checkpoints the frontier and all that was visited to the
shared checkpoint folder to keep the plan short and recoverable.  Results are
read from the visited pairs as one table: a union of all rounds would repeat
every later join for each of them, inside the same tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import checkpoint_root


def clean_edges(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs without self loops."""
    return (
        edges.select(F.col("src_guid").alias("src"), F.col("dst_guid").alias("dst"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
    )


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def reachable(seeds: DataFrame, edges: DataFrame, max_depth: int | None = None, backward: bool = False) -> DataFrame:
    """Assets reachable from each seed in 1..``max_depth`` steps, with the fewest steps.

    ``seeds`` has a ``seed`` column; ``edges`` has src and dst.  The seed
    itself is never reported, even on a cycle.  ``max_depth=None`` follows
    edges until nothing new is found.
    """
    checkpoint_root(_spark(seeds))
    step = edges.select(
        F.col("dst" if backward else "src").alias("asset_id"), F.col("src" if backward else "dst").alias("next")
    )
    visited = seeds.select("seed", F.col("seed").alias("asset_id")).distinct().withColumn("depth", F.lit(0)).checkpoint()
    frontier = visited
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        nxt = (
            frontier.join(step, "asset_id")
            .select("seed", F.col("next").alias("asset_id"))
            .distinct()
            .join(visited, ["seed", "asset_id"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt).checkpoint()
        frontier = nxt
    return visited.filter("depth > 0")


def reached(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Every asset that at least one of ``seeds`` (``asset_id``) leads to, seeds not included unless on a cycle.

    One set is followed as a whole, so the work grows with the assets and
    edges reached and not with the pairs of seed and asset.
    """
    checkpoint_root(_spark(seeds))
    e = clean_edges(edges).withColumnRenamed("src", "asset_id").checkpoint()
    frontier = seeds.select("asset_id").distinct()
    found = None
    while True:
        nxt = frontier.join(e, "asset_id").select(F.col("dst").alias("asset_id")).distinct()
        if found is not None:
            nxt = nxt.join(found, "asset_id", "left_anti")
        frontier = nxt.checkpoint()
        if found is not None and frontier.isEmpty():
            return found
        found = frontier if found is None else found.unionByName(frontier).checkpoint()


def sensitive_assets(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Assets that carry one of ``labels`` or derive from one whose label propagates.

    Columns: asset_id, and ``derived`` where only lineage makes it sensitive.
    """
    own = labels.select("asset_id").distinct()
    further = reached(labels.filter("propagate"), edges).join(own, "asset_id", "left_anti")
    return own.withColumn("derived", F.lit(False)).unionByName(further.withColumn("derived", F.lit(True)))


def lineage_impact(edges: DataFrame, seeds: DataFrame, max_depth: int = 10) -> DataFrame:
    """Downstream assets of each seed within ``max_depth`` hops, shortest depth."""
    checkpoint_root(_spark(seeds))
    return reachable(seeds, clean_edges(edges).checkpoint(), max_depth)


def lineage_origins(edges: DataFrame, seeds: DataFrame, max_depth: int = 10) -> DataFrame:
    """Upstream assets of each seed within ``max_depth`` hops; roots have no upstream."""
    checkpoint_root(_spark(seeds))
    e = clean_edges(edges).checkpoint()
    up = reachable(seeds, e, max_depth, backward=True)
    fed = e.select(F.col("dst").alias("asset_id")).distinct().withColumn("fed", F.lit(True))
    return up.join(fed, "asset_id", "left").select("seed", "asset_id", "depth", F.col("fed").isNull().alias("is_root"))


def propagate_labels(classifications: DataFrame, edges: DataFrame, prefix: str = "Sensitivity.") -> DataFrame:
    """Labels flagged for propagation flowing down lineage to assets that lack them.

    Origins are (asset, label) pairs with propagate on.  Each round
    advances every label's frontier by one hop; a node reached for the
    first time keeps that depth and the smallest origin among the frontier
    nodes that reached it, which is the smallest origin at that depth.
    Assets already carrying the label (any row) are left out at the end.
    """
    spark = classifications.sparkSession
    checkpoint_root(spark)
    e = clean_edges(edges).checkpoint()
    origins = (
        classifications.filter(F.col("propagate") & F.col("classification").startswith(prefix))
        .select(F.col("classification").alias("label"), "asset_id").distinct()
    )
    visited = origins.select("label", "asset_id", F.col("asset_id").alias("origin"), F.lit(0).alias("depth")).checkpoint()
    frontier = visited
    depth = 0
    while True:
        depth += 1
        nxt = (
            frontier.join(e.withColumnRenamed("src", "asset_id"), "asset_id")
            .groupBy("label", F.col("dst").alias("asset_id")).agg(F.min("origin").alias("origin"))
            .join(visited, ["label", "asset_id"], "left_anti")
            .withColumn("depth", F.lit(depth))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        visited = visited.unionByName(nxt).checkpoint()
        frontier = nxt
    carriers = classifications.select("asset_id", F.col("classification").alias("label")).distinct()
    return visited.filter("depth > 0").join(carriers, ["asset_id", "label"], "left_anti").select("asset_id", "label", "origin", "depth")
