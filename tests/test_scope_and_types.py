"""Changes between listings, custom sensitive types, batch gates and alert facts on small made-up rows."""

import datetime as dt
import json

from lakeward.operators import audit, scans

T = dt.datetime


def test_listing_changes(spark):
    schema = "lakehouse_id string, path string, is_directory string, content_length long, last_modified timestamp"
    old = [("l", "a.parquet", "false", 1, T(2024, 1, 1)), ("l", "b.csv", None, 1, T(2024, 1, 1)), ("l", "c.json", "False", 1, T(2024, 1, 1))]
    new = [("l", "a.parquet", "false", 1, T(2024, 1, 1)), ("l", "b.csv", None, 2, T(2024, 2, 1)), ("l", "d.csv", "false", 3, T(2024, 2, 1)),
           ("l", "x/_delta_log/1.json", "false", 3, T(2024, 2, 1)), ("l", "e.csv", "true", 0, T(2024, 2, 1))]
    got = scans.listing_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {(r.path, r.change, r.old_length, r.new_length) for r in got} == {
        ("b.csv", "modified", 1, 2), ("c.json", "deleted", 1, None), ("d.csv", "added", None, 3)}


def test_export_counts_that_are_no_numbers(spark):
    payloads = [(json.dumps({"ExportedRowCount": n, "SharedWith": s}),) for n, s in (("12", "a@B.com"), ("many", None), (None, "b"))]
    got = audit.alert_facts(spark.createDataFrame(payloads, "payload string")).collect()
    assert [(r.exported, r.shared_domain) for r in got] == [(12, "b.com"), (0, None), (0, None)]
