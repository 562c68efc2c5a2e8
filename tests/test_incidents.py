"""Incidents of made-up sign-ins and exports against brute force."""

import datetime as dt
import json
import random

from lakeward.operators.incidents import RULES, burst_incidents, incident_events, replace_overlapping, rule_events, summarise_incidents
from lakeward.plans import audit

START = dt.datetime(2024, 12, 1, 23, 0)
AUDIT = ("record_id string, content_created_at timestamp, creation_time timestamp, operation string, user_id string, "
         "client_ip string, item_id string, payload string, content_uri string")


def event(i, minutes, operation="SignInFailed", user="ann", rows=None, item=None):
    at = START + dt.timedelta(minutes=minutes)
    return (str(i), at, at, operation, user, None, item, json.dumps({"ExportedRowCount": rows}) if rows else None, "blob")


def brute_force(rows):
    """Record ids of each incident, from all spans."""
    out = set()
    for rule in RULES:
        for user in {r[4] for r in rows}:
            mine = sorted((r for r in rows if r[4] == user and r[3] in rule.operations), key=lambda r: r[2])
            groups = []
            for last in mine:
                span = [r for r in mine if last[2] - dt.timedelta(minutes=rule.minutes) < r[2] <= last[2]]
                if sum(1 if rule.value == "1" else json.loads(r[7] or "{}").get("ExportedRowCount", 0) for r in span) >= rule.least:
                    ids = {r[0] for r in span}
                    ids = ids.union(*[g for g in groups if g & ids])
                    groups = [g for g in groups if not g & ids] + [ids]
            out |= {(rule.name, user, frozenset(g)) for g in groups}
    return out


def test_incidents_match_brute_force_across_midnight(spark):
    rng = random.Random(3)
    rows = [event(i, rng.choice([rng.uniform(0, 200), rng.randint(40, 80), rng.uniform(0, 3000)]), user=rng.choice(["ann", "bob", None])) for i in range(260)]
    rows += [event(1000 + i, rng.uniform(0, 2000), rng.choice(["ExportReport", "DownloadFile"]), "cy", rng.choice([None, 300_000, 450_000])) for i in range(120)]
    events = rule_events(spark.createDataFrame(rows + rows[:50], AUDIT))
    found = {}
    for r in incident_events(burst_incidents(events), events).collect():
        found.setdefault((r.rule, r.user_id, r.started_at), set()).add(r.record_id)
    expected = brute_force(rows)
    assert {(rule, user, frozenset(ids)) for (rule, user, _), ids in found.items()} == expected and len(expected) > 10


def test_a_burst_across_the_edge_of_a_day_is_one_incident_and_grows(spark):
    labels = spark.createDataFrame([("x",), ("x",)], "asset_id string")

    def incidents(rows):
        events = rule_events(spark.createDataFrame(rows, AUDIT))
        return summarise_incidents(incident_events(burst_incidents(events), events), labels)

    rows = [event(i, 56 + 2 * i, item="x") for i in range(5)]  # 23:56 to 00:04
    first = incidents(rows)
    assert [(r.events, r.exported_rows, r.confidential_items) for r in first.collect()] == [(5, 0, 1)]
    assert incidents(rows[:4]).count() == 0
    grown = replace_overlapping(first, incidents([*rows, event(9, 65)]))
    assert [r.events for r in grown.collect()] == [6]


def test_a_second_run_stores_nothing_twice(spark, data_dir, scratch):
    runs = [sorted(map(str, audit.breach_incidents(spark, str(data_dir / "sf0.01"), f"{scratch}/store").collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    evidence = [spark.read.parquet(f"{scratch}/store/evidence/snapshot={n}").count() for n in (1, 2)]
    assert evidence[0] == evidence[1]
