"""Jobs that keep a table: a second run finds what the first wrote and adds nothing."""

from pathlib import Path

import pytest

from pyspark.sql import DataFrame

from lakeward.operators import star
from lakeward.plans import catalog, costs, labelling, usage
from lakeward.sources import snapshots


@pytest.mark.parametrize("job", [catalog.asset_snapshot_merge, catalog.classification_store_merge, costs.billing_load])
def test_second_run_changes_nothing(spark, data_dir, scratch, job):
    root, store = str(data_dir / "odd"), f"{scratch}/store"
    rows = [sorted(map(str, job(spark, root, store).collect())) for _ in range(2)]
    assert rows[0] == rows[1] and rows[0]


def test_labels_are_attached_once(spark, data_dir, scratch):
    root, store = str(data_dir / "odd"), f"{scratch}/store"
    first = labelling.label_attach(spark, root, store).filter("is_new").count()
    assert first == spark.read.parquet(store).count() > 0
    assert labelling.label_attach(spark, root, store).filter("is_new").count() == 0
    assert spark.read.parquet(store).count() == first


def test_unreadable_pages_are_set_aside(spark, data_dir, scratch):
    catalog.export_items(spark, str(data_dir / "odd"), f"{scratch}/bad")
    assert Path(scratch, "bad").is_dir() and spark.read.parquet(f"{scratch}/bad").count() > 0


def test_star_schema_keeps_every_event_and_a_rerun_adds_no_row(spark, data_dir, scratch):
    root, store = str(data_dir / "odd"), f"{scratch}/star"
    runs = [sorted(map(str, usage.usage_star_schema(spark, root, store).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    tables = ["silver/audit_records", "silver/catalog_assets", "gold/usage", "gold/items", "gold/accounts", "gold/dates"]
    for table in tables:
        sizes = [spark.read.parquet(f"{store}/{table}/snapshot={n}").count() for n in (1, 2)]
        assert sizes[0] == sizes[1] > 0, table
    events = spark.read.parquet(f"{root}/audit_records.parquet").select("record_id").dropna().distinct()
    assert events.join(spark.read.parquet(f"{store}/gold/usage/snapshot=2"), "record_id", "left_anti").count() == 0


def test_distinct_rows_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(star, "ROWS_PER_TASK", 100)
    rows = spark.range(1500).selectExpr("id % 1000 AS a", "IF(id % 1000 = 7, NULL, 'x') AS b")
    found = star.distinct_rows(rows)
    assert found.rdd.getNumPartitions() == 16
    assert found.count() == 1000 and max(len(part) for part in found.rdd.glom().collect()) < 200


def test_first_load_of_the_star_schema_reads_no_table_to_count_it(spark, data_dir, scratch, monkeypatch):
    counted = []
    count = DataFrame.count
    monkeypatch.setattr(type(spark.range(1)), "count", lambda rows: counted.append(rows.columns) or count(rows))
    assert usage.usage_star_schema(spark, str(data_dir / "odd"), f"{scratch}/star").collect()
    assert not counted


def test_rows_are_counted_while_they_are_written(spark, scratch):
    for number, size in enumerate((0, 7)):
        rows, found = snapshots.write_counted(spark.range(size), scratch, number)
        assert found == size == rows.count()


def test_usage_fact_is_dealt_out_once_into_ranges_of_items(spark, monkeypatch):
    monkeypatch.setattr(star, "ROWS_PER_TASK", 100)
    rows = spark.range(1200).selectExpr(
        "IF(id % 10 = 0, NULL, concat('item', id % 40)) AS item_id", "IF(id % 50 = 0, NULL, concat('r', id % 600)) AS record_id",
        "'View' AS operation", "concat('u', id % 3) AS user_id", "IF(id % 7 = 0, NULL, timestamp_seconds(id % 600)) AS creation_time")
    fact = star.usage_fact(rows, 1200)
    assert fact._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    expected = rows.selectExpr("CAST(creation_time AS DATE) AS event_date", *star.FACT[1:]).distinct()
    assert sorted(map(str, fact.collect())) == sorted(map(str, expected.collect()))
    parts = [[(r.item_id or "", r.record_id or "") for r in part] for part in fact.rdd.glom().collect() if part]
    assert len(parts) > 5 and [key for part in parts for key in part] == sorted(key for part in parts for key in part)
