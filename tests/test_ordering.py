"""Positions and previous rows within groups equal row_number and lag, with a hot group spread over tasks."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeward.operators.ordering import positions, with_previous


def _rows(n=3000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else (None if i % 50 == 1 else f"g{rnd.randrange(40)}")
        rows.append((g, rnd.randrange(100), f"k{i:05d}"))
    return rows


def test_positions_equal_row_number(spark):
    df = spark.createDataFrame(_rows(), "grp string, score int, key string").repartition(7)
    order = [F.col("score").desc(), F.col("key")]
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    try:
        got = {r.key: r.position for r in positions(df, ["grp"], order).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = {r.key: r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("grp").orderBy(*order))).collect()}
    assert got == want


def test_with_previous_equals_lag(spark):
    df = spark.createDataFrame(_rows(1200, 9), "grp string, score int, key string")
    order = [F.col("key")]
    got = {r.key: r.prev_score for r in with_previous(df, ["grp"], order, ["score"]).collect()}
    want = {r.key: r.p for r in df.withColumn("p", F.lag("score").over(Window.partitionBy("grp").orderBy(*order))).collect()}
    assert got == want
    assert sum(v is None for v in got.values()) == len({r[0] for r in _rows(1200, 9)})


def test_product_ranks_match_brute_force(spark, data_dir):
    from lakeward.plans import catalog
    from lakeward.sources import exports

    for folder in ["sf0.01", "odd"]:
        root = str(data_dir / folder)
        got = catalog.data_product_stats(spark, root).collect()
        items = exports.data_products(spark.read.parquet(f"{root}/api_exports.parquet")).collect()
        best = {}
        for p in items:
            if p.id is None:
                continue
            key = (p.account_id, p.id)
            cand = (p.name, p.asset_count, p.status)
            best[key] = cand if key not in best else min(best[key], cand, key=lambda t: tuple((x is not None, x) for x in t))
        by_account = {}
        for (acct, pid), (name, count, status) in best.items():
            by_account.setdefault(acct, []).append((-count, pid, name, count, status))
        want = set()
        for acct, rows in by_account.items():
            rows.sort()
            total = sum(r[3] for r in rows)
            for i, (_, pid, name, count, status) in enumerate(rows, 1):
                want.add((acct, pid, name, count, status, i, len(rows), total))
        assert {tuple(r) for r in got} == want


def test_positions_hold_for_any_partition_count(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", None]) if i % 4 else "hot", rnd.randrange(5), i) for i in range(400)]
    df = spark.createDataFrame(rows, "grp string, score int, id int")
    order = [F.col("score").asc(), F.col("id").desc()]
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("grp").orderBy(*order))).collect()}
    for parts in ["1", "3", "17"]:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            got = {r.id: r.position for r in positions(df, ["grp"], order).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert got == want, parts
