"""Idempotent stores and streams that resume from their checkpoints."""

import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeward.operators import catalog, classifications
from lakeward.operators.audit import item_reach_approx
from lakeward.sources import billing, publish
from lakeward.streaming import audit_stream


def _split_copy(spark, data_dir, scratch, table, n_parts):
    """Copy a table into a folder as ``n_parts`` times three files in no order of arrival, to stream it in pieces."""
    df = spark.read.parquet(str(data_dir / "odd" / f"{table}.parquet"))
    ranked = df.withColumn("__q", F.ntile(n_parts).over(Window.orderBy(F.xxhash64(*df.columns))))
    parts = [ranked.filter(F.col("__q") == i + 1).drop("__q") for i in range(n_parts)]
    folder = Path(scratch) / "in"
    for i, p in enumerate(parts):
        p.repartition(3).write.parquet(str(folder / f"part{i}"))
    return df, folder


def _stage(folder, target, i):
    for f in (folder / f"part{i}").glob("*.parquet"):
        shutil.copy(f, target / f"p{i}-{f.name}")


def test_archive_is_not_read_to_learn_its_columns(spark, scratch):
    rows = spark.createDataFrame([("a", "2024-12-01", 0), ("a", "2024-12-01", 1), (None, "2024-12-02", 0), ("b", None, 0)], "record_id string, event_date string, batch_id int")
    rows.write.partitionBy("event_date", "batch_id").json(f"{scratch}/archive")
    spark.sparkContext.setJobGroup(scratch, "counts")
    counts = audit_stream.archive_counts(spark, f"{scratch}/archive")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)
    assert set(map(tuple, counts.collect())) == {(dt.date(2024, 12, 1), 1), (dt.date(2024, 12, 2), 0), (None, 1)}


def test_store_merge_is_idempotent_and_order_free(spark, data_dir):
    feed = spark.read.parquet(str(data_dir / "odd" / "asset_classifications.parquet"))
    once = classifications.merge_feed_rows(None, feed)
    h = F.abs(F.hash(*classifications.FEED_COLUMNS)) % 2
    a, b = feed.filter(h == 0), feed.filter(h == 1)
    ab = classifications.merge_feed_rows(classifications.merge_feed_rows(None, a), b)
    ba = classifications.merge_feed_rows(classifications.merge_feed_rows(None, b), a)
    again = classifications.merge_feed_rows(once, feed)
    sub = classifications.merge_feed_rows(once, a)

    def store(rows):
        return sorted(tuple(str(x) for x in r) for r in classifications.classification_store(rows).collect())

    assert store(once) == store(ab) == store(ba) == store(again) == store(sub)


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_snapshot_upsert_is_idempotent(spark, data_dir):
    assets = spark.read.parquet(str(data_dir / "odd" / "catalog_assets.parquet"))
    h = F.abs(F.hash("guid")) % 2
    full = catalog.asset_snapshot(assets)
    halves = catalog.asset_snapshot(assets.filter(h == 1), catalog.asset_snapshot(assets.filter(h == 0)))
    twice = catalog.asset_snapshot(assets, full)
    assert _rows(full) == _rows(halves) == _rows(twice)
    assert full.count() == assets.select("guid").distinct().count()


def test_billing_load_adds_nothing_on_reload(spark, data_dir, scratch):
    export = spark.read.parquet(str(data_dir / "odd" / "billing_rows.parquet"))
    path = f"{scratch}/billing"
    first = billing.load_billing(spark, export, path).count()
    second = billing.load_billing(spark, export.limit(50), path).count()
    assert first == second == export.distinct().count()
    assert {p.name.split("=")[0] for p in Path(path).iterdir() if p.is_dir()} == {"usage_date"}


def test_publish_creates_once_and_tags_each_run(spark, data_dir, scratch):
    df = spark.read.parquet(str(data_dir / "odd" / "catalog_assets.parquet")).distinct()
    name = "register_" + Path(scratch).name.replace("-", "_")
    first = publish.publish_tagged_table(spark, df, name, "Confidential", f"{scratch}/t").first()
    second = publish.publish_tagged_table(spark, df, name, "Highly Confidential", f"{scratch}/t").first()
    assert (first.created, first.row_count, first.level) == (True, df.count(), "Confidential")
    assert (second.created, second.row_count, second.level) == (False, df.count(), "Highly Confidential")


def test_reach_estimate_within_five_percent(spark, data_dir):
    audit = spark.read.parquet(str(data_dir / "sf0.1" / "audit_records.parquet"))
    big = audit.withColumn("user_id", F.concat("user_id", F.lit("-"), F.col("record_id")))
    est = item_reach_approx(big.withColumn("item_id", F.lit("all")))
    exact = big.groupBy(F.to_date("creation_time").alias("day")).agg(F.count_distinct("user_id").alias("n"))
    pairs = est.join(exact, "day").collect()
    assert pairs and all(abs(r.users_estimate - r.n) <= 0.05 * r.n for r in pairs)
    small = item_reach_approx(audit).join(
        audit.filter("item_id is not null").groupBy("item_id", F.to_date("creation_time").alias("day")).agg(
            F.count_distinct("user_id").alias("n")), ["item_id", "day"])
    assert small.filter("n <= 20 and users_estimate != n").count() == 0
