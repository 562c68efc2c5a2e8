"""Readable documents, copies of one event or row, linked parties and half-written snapshots, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeward.functions import one_document
from lakeward.operators import audit, classifications, records
from lakeward.sources import snapshots

T = lambda *a: dt.datetime(*a, tzinfo=dt.timezone.utc)
AUDIT = ("record_id string, content_uri string, content_created_at timestamp, creation_time timestamp, workload string, "
         "operation string, user_id string, client_ip string, item_id string, result_status string, payload string")


def event(record="r", uri="u", created=T(2024, 12, 14, 20), at=T(2024, 12, 14, 19), workload="Analytics", operation="ViewReport",
          user="ann", ip=None, item=None, payload="{}"):
    return (record, uri, created, at, workload, operation, user, ip, item, "Succeeded", payload)


@pytest.mark.parametrize("text, whole", [
    ('{"a":1}', True), ("[1,2]", True), ("null", True), ("5", True), ('{"a":1}] torn', False), ("1],[2", False),
    ('{"a":1}, [2', False), ("1,2", False), ('{"a":1} {"b":2}', False), ("", False), (None, False),
])  # damaged texts are made up for the test
def test_one_document(spark, text, whole):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(one_document(F.col("t")).isNotNull()).first()[0] is whole


def test_window_includes_its_end_and_sorts_nulls_last(spark):
    end = T(2024, 12, 15)
    rows = [event("end", created=end), event("late", created=end + dt.timedelta(seconds=1)), event("start", created=end - dt.timedelta(minutes=600)),
            event("tie", item=None), event("tie", item="z"), event("tie", item="b"), event("none", uri="")]
    got = {r.record_id: r.item_id for r in audit.ingest_window(spark.createDataFrame(rows, AUDIT), end).collect()}
    assert got == {"end": None, "start": None, "tie": "b"}


def test_restricted_view_prefers_the_copy_with_an_address(spark):
    rows = [event(uri="a", operation="A"), event(uri="b", operation="B", ip="10.1.2.3"), event(uri="c", operation="C", ip="10.0.0.1"),
            event("early", uri="z", operation="first", created=T(2024, 12, 1)), event("early", uri="a", operation="second", ip="1.1.1.1")]
    got = {r.record_id: (r.operation, r.client_ip) for r in audit.minimum_necessary_view(spark.createDataFrame(rows, AUDIT)).collect()}
    assert got == {"r": ("B", "10.1.2.x"), "early": ("first", None)}


def test_alerts_take_the_smallest_copy(spark):
    rows = [event(uri="a", operation="UpdateWorkspaceAccess", user="zoe"), event(uri="b", operation="AddGroupMembers", user="ann"),
            event("x", uri="a", operation="ExportReport", payload='{"ExportedRowCount": 5}'),
            event("x", uri="b", operation="ExportReport", payload='{"ExportedRowCount": 2000000}')]
    got = [(r.rule, r.user_id, r.value) for r in audit.audit_alerts(spark.createDataFrame(rows, AUDIT)).collect() if r.rule != "off_hours"]
    assert sorted(got) == [("admin_change", "ann", 1), ("mass_export", "ann", 2_000_000)]


def test_equal_labels_count_once_in_any_split(spark):
    schema = "asset_id string, account_id string, classification string, propagate boolean, origin string, created_at timestamp"
    a, b = ("x", "acc", "c", True, None, T(2024, 1, 1)), ("x", "acc", "c", False, "scan", T(2024, 1, 2))
    feed = lambda *rows: spark.createDataFrame(list(rows), schema)
    once = classifications.merge_feed_rows(None, feed(a, a, b))
    halves = classifications.merge_feed_rows(classifications.merge_feed_rows(None, feed(a, b)), feed(a))
    for store in (once, halves):
        assert [(r.rows, r.propagate, r.origins) for r in classifications.classification_store(store).collect()] == [(2, True, ["scan"])]


PARTY = ("party_id string, legal_name string, display_name string, birth_date date, type_code string, dq_score double, "
         "modified_ts timestamp, source string")


def change(party, name, day, born=dt.date(1990, 1, 1)):
    return (party, name, None, born, None, None, T(2024, 1, day), "crm")


def test_linked_ids_and_keys_form_one_party(spark):
    changes = [change("X", "Ann Able", 1), change("X", "Ann Baker", 2), change(None, "ann baker", 3), change("Y", "Ann Baker", 4), change("Y", "Ann Cole", 5),
               change(None, "ANN COLE", 6), change(None, "Someone Else", 7)]
    merged = records.match_merge(spark.createDataFrame([], PARTY), spark.createDataFrame(changes, PARTY)).collect()
    assert sorted((r.changes, r.legal_name) for r in merged) == [(1, "Someone Else"), (6, "ANN COLE")]
    assert "X" in {r.party_id for r in merged}
    master = spark.createDataFrame([change("M", "Ann Cole", 1)], PARTY)
    merged = {r.party_id: r.changes for r in records.match_merge(master, spark.createDataFrame(changes, PARTY)).collect()}
    assert merged.pop("M") == 6 and list(merged.values()) == [1]


def test_half_written_snapshot_is_passed_over(spark, scratch):
    rows = spark.range(3)
    snapshots.write_next(rows, scratch, 0)
    (spark._jvm.java.io.File(f"{scratch}/snapshot=2/_temporary")).mkdirs()  # what a run that died leaves
    number, known = snapshots.latest(spark, scratch)
    assert known.count() == 3
    assert snapshots.write_next(spark.range(5), scratch, number).count() == 5
    assert snapshots.latest(spark, scratch)[1].count() == 5
