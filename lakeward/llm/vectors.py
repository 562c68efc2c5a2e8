"""Nearest vectors by inner product: vantage-point trees over shards of a table of embeddings."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from lakeward.llm.storage import stored

#: Bytes of vectors that one tree of a shard holds, queries that it answers at once, and points in its leaves.
TREE_BYTES, QUERY_BLOCK, LEAF = 8 << 20, 1024, 1024
#: Bytes of the sample that the shards' borders are fitted on, and sampled points in a shard at least.
SAMPLE_BYTES, SAMPLE_LEAF = 16 << 20, 32
#: Factors to choose from, and the share of true neighbours that sampled queries must find with one.
FACTORS, RECALL, FIT_ROWS = (12, 8, 6, 5, 4, 3, 2.5, 2, 1.5, 1.25), 0.98, 8192


def matrix(column: pa.ChunkedArray | pa.Array, width: int, norm: float | None = None) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones padded with zeros, and one more component.

    With ``norm``, the last component lifts each row to that length, so that
    the row with the largest inner product is also the nearest in space.
    Without it, as for queries, it is zero and leaves inner products alone.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width + 1))
    rows[:, :width][np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    if norm is not None:
        rows[:, width] = np.sqrt(np.maximum(norm**2 - np.einsum("ij,ij->i", rows, rows), 0))
    return rows


class VantageTree:
    """Points of equal length, halved again and again by their distance to one of them."""

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        self.points, self.length = points, float(np.linalg.norm(points[0]))
        self.nodes: list[tuple[np.ndarray, float, int, int]] = []
        self.leaves: list[np.ndarray] = []
        self.root = self._split(np.arange(len(points)), leaf)

    def _split(self, rows: np.ndarray, leaf: int) -> int:
        """Number of the node for these rows; leaves count down from -1."""
        if len(rows) > leaf:
            own = self.points[rows]
            vantage = own[np.argmin(own @ own[0])]
            away = self._distance(own, vantage)
            radius = float(np.median(away))
            inner = away <= radius
            if not inner.all():
                children = self._split(rows[inner], leaf), self._split(rows[~inner], leaf)
                self.nodes.append((vantage, radius, *children))
                return len(self.nodes) - 1
        self.leaves.append(rows)
        return -len(self.leaves)

    def _distance(self, rows: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        return self.reach(rows, rows @ vantage)

    def reach(self, rows: np.ndarray, products: np.ndarray) -> np.ndarray:
        """Distance from each row, stretched to the points' length, to a point with which it has this inner product.

        Stretching a row changes no order among its inner products.
        """
        cosines = products / np.sqrt(np.einsum("ij,ij->i", rows, rows)) / self.length
        return self.length * np.sqrt(np.maximum(2 - 2 * cosines, 0))

    def homes(self, rows: np.ndarray) -> np.ndarray:
        """The leaf on whose side of every border a row lies."""
        found = np.zeros(len(rows), np.int32)
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, who = todo.pop()
            if node < 0:
                found[who] = -node - 1
            else:
                vantage, radius, inner, outer = self.nodes[node]
                near = self._distance(rows[who], vantage) <= radius
                todo += [(inner, who[near]), (outer, who[~near])]
        return found

    def within(self, rows: np.ndarray, reach: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of row and leaf: every leaf that may hold a point within the row's reach."""
        pairs, todo = [], [(self.root, np.arange(len(rows)))]
        while todo:
            node, who = todo.pop()
            if node < 0:
                pairs.append((who, np.full(len(who), -node - 1, np.int32)))
            else:
                vantage, radius, inner, outer = self.nodes[node]
                gap = self._distance(rows[who], vantage) - radius
                close = factor * np.abs(gap) <= reach[who] + 1e-9
                todo += [(inner, who[(gap <= 0) | close]), (outer, who[(gap > 0) | close])]
        return tuple(np.concatenate(side) for side in zip(*pairs))

    def nearest(self, rows: np.ndarray, k: int, least: np.ndarray, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` points with the largest inner products for each row, and these; -1 where there are fewer.

        A border is crossed only if ``factor`` times the distance to it is
        within reach of the worst point kept, or of inner product ``least``.
        Of equally near points the first ones are kept.
        """
        best, found = np.full((len(rows), k), -np.inf), np.full((len(rows), k), -1)

        def visit(node: int, who: np.ndarray) -> None:
            if not len(who):
                return
            if node < 0:
                for at in range(0, len(self.leaves[-node - 1]), LEAF):
                    self._keep(rows, who, self.leaves[-node - 1][at : at + LEAF], best, found)
                return
            vantage, radius, inner, outer = self.nodes[node]
            gap = self._distance(rows[who], vantage) - radius
            near = gap <= 0
            visit(inner, who[near])
            visit(outer, who[~near])
            worst = np.maximum(best[who].min(axis=1), least[who])
            close = factor * np.abs(gap) <= self.reach(rows[who], worst) + 1e-9
            visit(outer, who[near & close])
            visit(inner, who[~near & close])

        visit(self.root, np.arange(len(rows)))
        return found, best

    def _keep(self, rows: np.ndarray, who: np.ndarray, leaf: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        """Put the leaf's points among the best of these rows."""
        k = best.shape[1]
        products = rows[who] @ self.points[leaf].T
        row, column = np.nonzero(products >= best[who].min(axis=1)[:, None])
        if not len(row):
            return
        some, row_of = np.unique(row, return_inverse=True)
        owner = np.r_[np.repeat(np.arange(len(some)), k), row_of]
        scores = np.r_[best[who[some]].ravel(), products[row, column]]
        points = np.r_[found[who[some]].ravel(), leaf[column]]
        order = np.lexsort((points, -scores, owner))
        first = np.searchsorted(owner[order], np.arange(len(some)))
        top = order[first[:, None] + np.arange(k)]
        best[who[some]], found[who[some]] = scores[top], points[top]


def fit_factor(sample: np.ndarray, share: float, k: int, queries: int = 128) -> float:
    """The largest factor with which searches among the sampled points still find nearly all neighbours.

    ``share`` is the part of all points that were sampled; no more than
    ``FIT_ROWS`` of them are compared.  As many neighbours are sought as lie within reach of the ``k`` nearest of all.
    """
    step = math.ceil(len(sample) / FIT_ROWS)
    sample, share = sample[::step], share / step
    tree, near = VantageTree(sample, max(len(sample) // 64, SAMPLE_LEAF)), max(round(k * share), 1) + 1
    rows = sample[:: max(len(sample) // queries, 1)] * np.r_[np.ones(sample.shape[1] - 1), 0]
    rows = rows[rows.any(axis=1)]
    least = np.full(len(rows), -np.inf)
    true, _ = tree.nearest(rows, near, least, 1.0)
    for factor in FACTORS:
        found, _ = tree.nearest(rows, near, least, factor)
        if np.mean([np.isin(t, f).mean() for t, f in zip(true, found)]) >= RECALL:
            return factor
    return 1.0


def usable(vector: Column) -> Column:
    """Whether a vector has a direction and every component is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _first(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest candidates of each query: most similar first, then by id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 20, factor: float | None = None, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``asked`` selects, its own id left out.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    A vantage-point tree over a bounded sample (``SAMPLE_BYTES``) sets the
    borders of the shards that all vectors are dealt to, and each shard has
    trees of its own.  A query first searches the shard that it lies in, and
    then those that may hold something nearer.  Where the triangle inequality
    rules out all that lies beyond a border at distance ``x``, ``factor``
    takes it for ``factor * x``: 1 makes the search exact, more prunes more.
    By default it is the largest that finds nearly all neighbours of points
    in the sample (:func:`fit_factor`).

    Equal vectors are searched as one, so copies don't crowd a shard; a shard
    with more vectors than ``tree_bytes`` holds has several trees, and each
    takes its queries in blocks.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``, nearest first and
    ties by id.  Null ids and vectors that are null, zero or not finite take
    no part.  Shorter vectors count as padded with zeros, repeated rows
    once; of different vectors under one id each can be found, and the
    smallest is searched for.  An empty table gives no rows.
    """
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    vector = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    valid = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector"), asked.alias("asked")).filter(
        F.col("vec_id").isNotNull() & usable(F.col("vector")))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    points = stored(
        valid.withColumn("nth", F.dense_rank().over(copies)).filter(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "distinct-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    whole = points.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width"), F.max(squares).alias("square")).first()
    width, norm = whole.width or 1, math.sqrt(whole.square or 1)
    per_tree = max(tree_bytes // (8 * (width + 1)), 2)

    sample_rows = SAMPLE_BYTES // (8 * (width + 1))
    chosen = points.filter(F.pmod(F.xxhash64("ids"), F.lit(max(whole.n, 1))) < sample_rows).select("vector")
    sample = matrix(chosen.toArrow().column("vector"), width, norm) if whole.n else np.full((1, width + 1), norm)
    factor = factor or fit_factor(sample, len(sample) / max(whole.n, 1), k)
    borders = VantageTree(sample, max(SAMPLE_LEAF, math.ceil(len(sample) * per_tree / max(whole.n, 1))))
    borders.points = borders.points[:1]
    kind = points.schema["vector"].dataType.simpleString()

    def to_homes(lift):
        def deal(batches):
            for batch in batches:
                yield batch.append_column("shard", pa.array(borders.homes(matrix(batch.column("vector"), width, lift))))
        return deal

    def to_others(batches):
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            who, shard = borders.within(rows, borders.reach(rows, batch.column("least").to_numpy()), factor)
            away = shard != batch.column("shard").to_numpy()[who]
            moved = batch.select(["vec_id", "vector", "least"]).take(pa.array(who[away]))
            yield moved.append_column("shard", pa.array(shard[away]))

    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        points = points.take(np.argsort(points.column("first").to_numpy())) if len(points) else points
        ids = np.zeros(0, np.int64)
        owner, score = ids, ids.astype(float)
        if len(points) and len(queries):
            rows, tree = matrix(queries.column("vector"), width), VantageTree(matrix(points.column("vector"), width, norm), LEAF)
            found, _ = tree.nearest(rows, k + 1, queries.column("least").to_numpy(), factor)
            owner, place = np.nonzero(found >= 0)
            hit = found[owner, place]
            score = np.einsum("ij,ij->i", rows[owner], tree.points[hit])
            lists = points.column("ids").combine_chunks().take(pa.array(hit))
            times = lists.value_lengths().to_numpy()
            owner, score, ids = np.repeat(owner, times), np.repeat(score, times), lists.flatten().to_numpy()
            asking = queries.column("vec_id").to_numpy()
            other = ids != asking[owner]
            owner, score, ids = owner[other], score[other], ids[other]
            order = np.lexsort((ids, -score, owner))
            owner, score, ids = owner[order], score[order], ids[order]
            first = np.arange(len(owner)) - np.searchsorted(owner, owner) < k
            owner, score, ids = asking[owner[first]], score[first], ids[first]
        return pa.table([pa.array(owner, pa.int64()), pa.array(ids, pa.int64()), pa.array(score, pa.float64())], ["query_id", "vec_id", "score"])

    sharded = stored(points.mapInArrow(to_homes(norm), f"vector {kind}, ids array<bigint>, shard int"), "sharded-vectors")
    sizes = sharded.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / per_tree).alias("trees"))

    def searched(visits: DataFrame) -> DataFrame:
        load = stored(visits.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("blocks")).join(sizes, "shard"), "shard-load")
        numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
        left = sharded.join(load, "shard").select(
            "shard", F.pmod(F.xxhash64("ids"), "trees").alias("tree"), numbers("blocks").alias("block"), "vector", "ids", F.col("ids")[0].alias("first"))
        right = visits.join(load, "shard").select(
            "shard", numbers("trees").alias("tree"), F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), "vec_id", "vector", "least")
        keys = ["shard", "tree", "block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")

    queries = valid.filter("asked").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = stored(queries.mapInArrow(to_homes(None), f"vec_id bigint, vector {kind}, shard int"), "queries")
    near = stored(_first(searched(queries.withColumn("least", F.lit(-math.inf))), k), "near-home")
    if len(borders.leaves) == 1:
        return near.select("query_id", "rank", "vec_id", "score")
    last = near.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    known = queries.join(last, "vec_id", "left").fillna(-math.inf, ["least"]).select("vec_id", "vector", "shard", "least")
    visits = stored(known.mapInArrow(to_others, f"vec_id bigint, vector {kind}, least double, shard int"), "other-shards")
    return _first(near.drop("rank").unionByName(searched(visits)), k).select("query_id", "rank", "vec_id", "score")
