"""Log folders, role grants, sensitive columns, text forms, access reviews, policies and chargeback on small made-up rows."""

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeward.operators import access, costs, lineage
from lakeward.plans.lineage import grant_workspace_access
from test_copies_and_links import AUDIT, T, event


def commit(folder, version, *actions):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{version:020d}.json").write_text("\n".join(a if isinstance(a, str) else json.dumps(a) for a in actions))


def checkpoint(folder, version, files, configuration):
    folder.mkdir(parents=True, exist_ok=True)
    rows = [{"add": {"path": f}} for f in files] + [{"metaData": {"configuration": list(configuration.items())}}]
    schema = pa.schema([("add", pa.struct([("path", pa.string())])), ("metaData", pa.struct([("configuration", pa.map_(pa.string(), pa.string()))]))])
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{version:020d}.checkpoint.parquet")


def add(path):
    return {"add": {"path": path, "size": 1}}


def metadata(**configuration):
    return {"metaData": {"configuration": configuration}}


def test_roles_are_assigned_once(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    first = grant_workspace_access(spark, root, f"{scratch}/roles").collect()
    assert {r.result for r in first} >= {"assigned"}
    grants = {(r.account_id, r.workspace_id, r.principal_id, r.role) for r in first}
    assert sum(r.result == "assigned" for r in first) == len(grants)
    again = grant_workspace_access(spark, root, f"{scratch}/roles").collect()
    assert len(again) == len(first) and {r.result for r in again} == {"already_held"}


def test_rivals_for_one_grant(spark):
    schema = "account_id string, request_id string, workspace_id string, principal_id string, role string, task_id string"
    granted = spark.createDataFrame([("a", "r2", "w", "p", "Viewer", "t2"), ("a", "r10", "w", "p", "Viewer", "t1"), ("a", "r3", "w", "q", "Viewer", "t3"),
                                     ("b", "r1", "w", "p", "Viewer", "t4"), ("a", "r4", "w", "p", "viewer", "t5")], schema)
    held = spark.createDataFrame([("a", "w", "q", "Viewer")] * 2, "account_id string, workspace_id string, principal_id string, role string")
    got = {r.request_id: r.result for r in access.assign_roles(granted, held).collect()}
    assert got == {"r10": "assigned", "r2": "already_held", "r3": "already_held", "r1": "assigned", "r4": "assigned"}


def test_sensitive_assets_and_their_use(spark):
    labels = spark.createDataFrame([("a", True), ("a", False), ("c", False), ("z", False)], "asset_id string, propagate boolean")
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("z", "y"), ("a", "b")], "src_guid string, dst_guid string")
    assets = lineage.sensitive_assets(labels, edges)
    assert {(r.asset_id, r.derived) for r in assets.collect()} == {("a", False), ("c", False), ("z", False), ("b", True), ("d", True)}
    rows = [event("1", item="c"), event("1", item="d"), event("2", item="d", operation="DownloadFile", at=T(2024, 12, 31, 23)), event("3", item="y"),
            event("4", item="a", user="bob", at=T(2024, 11, 30, 23, 59))]
    got = sorted(tuple(r)[:6] for r in access.sensitive_use(spark.createDataFrame(rows, AUDIT), assets).collect())
    assert got == [(dt.date(2024, 11, 1), "bob", 1, 1, 0, 0), (dt.date(2024, 12, 1), "ann", 2, 2, 1, 1)]


def test_policies_are_data(spark):
    rows = [event("1", item="i", ip="10.0.0.1"), event("2", workload="Directory", item="j", ip="::1")]
    policy = "principal string, workload string, hidden array<string>, masked array<string>"

    def views(*policies):
        found = access.restricted_views(spark.createDataFrame(rows, AUDIT), spark.createDataFrame(list(policies), policy))
        return {(r.principal, r.record_id): (r.creation_time.astimezone(dt.timezone.utc).month, r.user_id[:3], r.client_ip, r.item_id) for r in found.collect()}

    all_rows = ("p", None, ["item_id"], None)
    first = views(all_rows, ("q", "Analytics", [], ["client_ip", "creation_time"]))
    assert first == {("p", "1"): (12, "ann", "10.0.0.1", None), ("p", "2"): (12, "ann", "::1", None), ("q", "1"): (1, "ann", "10.0.0.x", "i")}
    second = views(all_rows, ("q", "Directory", [], ["client_ip"]))
    assert second == {k: v for k, v in first.items() if k[0] == "p"} | {("q", "2"): (12, "ann", None, "j")}


def test_few_policies_are_joined_without_shuffling_the_log(spark, monkeypatch):
    rows = [event("1", item=None, ip=None), event("1", item="i", ip="10.0.0.1"), event("1", item="h", ip="10.0.0.1", user="bob"),
            event("2", workload="Directory", item="j", ip="::1"), event("2", workload=None, item="k", ip="::2"), event(None, item="n"), event(None, item="m")]
    policies = spark.createDataFrame(
        [("p", None, [], []), ("q", "Analytics", ["item_id"], ["client_ip"]), ("q", "Directory", [], []), (None, None, [], []), ("r", "analytics", [], [])],
        "principal string, workload string, hidden array<string>, masked array<string>").withColumn("operation", F.lit("further column"))
    audit = spark.createDataFrame(rows, AUDIT)

    def views():
        found = access.restricted_views(audit, policies)
        shuffles = found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
        return shuffles, sorted(((r.principal, r.record_id, r.user_id, r.client_ip, r.item_id) for r in found.collect()), key=str)

    shuffles, few = views()
    monkeypatch.setattr(access, "BROADCAST_POLICIES", 1)
    more, many = views()
    assert shuffles == 1 < more and few == many
    assert few == sorted([
        ("p", "1", "ann", "10.0.0.1", "i"), ("p", "2", "ann", "::1", "j"), ("p", None, "ann", None, "m"),
        ("q", "1", "ann", "10.0.0.x", None), ("q", "1", "ann", "10.0.0.1", "i"), ("q", "2", "ann", None, None), ("q", "2", "ann", "::1", "j"),
        ("q", None, "ann", None, None), ("q", None, "ann", None, "m")], key=str)


def test_charges_add_up_to_the_bill(spark):
    day = dt.date
    bills = [("acc", day(2024, 12, 3), 10.0, "EUR"), ("acc", day(2024, 12, 3), 10.0, "EUR"), ("acc", day(2024, 12, 9), -1.0, "EUR"),
             ("acc", day(2024, 11, 9), 4.0, None), ("idle", day(2024, 12, 9), 7.0, "USD")]
    assets = [("x", "acc", "sales"), ("x", "acc", "sales"), ("y", "acc", None)]
    uses = [event("1", item="x"), event("1", item="x"), event("2", item="y"), event("3", item="x"), event("4", item="unknown")]
    got = costs.domain_chargeback(
        spark.createDataFrame(bills, "account_id string, usage_date date, cost double, currency string"),
        spark.createDataFrame(assets, "guid string, account_id string, collection string"), spark.createDataFrame(uses, AUDIT)).collect()
    assert {(r.account_id, r.month.month, r.currency, r.domain, r.events, round(r.cost, 9)) for r in got} == {
        ("acc", 12, "EUR", "sales", 2, 6.0), ("acc", 12, "EUR", None, 1, 3.0), ("acc", 11, "USD", None, 0, 4.0), ("idle", 12, "USD", None, 0, 7.0)}
