"""Row positions within groups that do not hold a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts every row
of a group in a single task, so one group holding a large share of the
rows becomes the bottleneck.  :func:`positions` gives the same numbers with
the rows of a group spread over many tasks: the rows are range-partitioned
on ``(g, o)``, so a large group spans several consecutive partitions; each
row's place in its partition is frozen by a reliable checkpoint; and a
group's rows in earlier partitions are counted from a summary with at most
one row per partition and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import checkpoint_root

_PID, _IDX, _FIRST, _N, _BEFORE = "__pid", "__idx", "__first", "__n", "__before"


def positions(df: DataFrame, part: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with ``name``: the 1-based place of each row within its ``part`` group by ``order``.

    ``order`` must be a total order within each group (end it with a unique
    key), as for ``row_number``.  The result is checkpointed to the shared
    checkpoint folder, so its numbers stay fixed on reuse and after lost
    executors.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c) for c in part] + list(order)
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id())
        .checkpoint()
    )
    summary = tagged.groupBy(_PID, *part).agg(F.min(_IDX).alias(_FIRST), F.count(F.lit(1)).alias(_N))
    earlier = Window.partitionBy(*part).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(earlier), F.lit(0))).drop(_N)
    joined = _join_same(tagged, offsets, [_PID, *part], [_FIRST, _BEFORE], "left")
    return joined.withColumn(name, (F.col(_IDX) - F.col(_FIRST) + F.col(_BEFORE) + 1).cast("bigint")).drop(
        _PID, _IDX, _FIRST, _BEFORE
    )


def _join_same(left: DataFrame, right: DataFrame, keys: list[str], take: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with nulls matching nulls, adding the ``take`` columns of ``right``."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *take)
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def with_previous(df: DataFrame, part: list[str], order: list[Column], columns: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """``df`` with the listed columns of the previous row of the same group (null for the first row).

    The same result as ``lag`` over ``PARTITION BY part ORDER BY order``,
    found by joining each row to the row one position before it, so no
    group has to fit in one task.
    """
    placed = positions(df, part, order, "__position")
    prev = placed.select(*part, (F.col("__position") + 1).alias("__position"),
                         *[F.col(c).alias(prefix + c) for c in columns])
    return _join_same(placed, prev, [*part, "__position"], [prefix + c for c in columns], "left").drop("__position")
