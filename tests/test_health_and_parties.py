"""Health pillars, health actions, the quality report and party merging.

Each job is run on small hand-made frames (with nulls, copies and ties) and
compared with a plain-Python computation of the same rule.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeward.operators import health, records

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
T = dt.datetime


# --- health controls ---------------------------------------------------------------------------------------

ASSET_SCHEMA = ("guid string, id string, account_id string, name string, qualified_name string, object_type string, "
                "collection string, description string, owner string, source_name string")


def _assets(spark):
    rows = [
        ("g1", "g1", "a", "t1", "https://x/t1", "Tables", "fin", "d", "o", "s1"),
        ("g1", "g1", "a", "t1", "https://x/t1", "Tables", "fin", "d", "o", "s1"),   # copy of g1
        ("g2", None, "a", "t2", "https://x/t2", "Tables", "fin", " ", "o", "s2"),   # blank description, no id
        ("g3", "g3", "a", None, "https://x/t3", None, "fin", "d", None, None),
        ("g4", "g4", "a", "t4", "nourl", "Files", None, "d", "o", "s1"),            # no collection
        ("g5", "g5", "b", "t5", "https://y/t5", "Tables", "hr", "d", "o", "s9"),
    ]
    return spark.createDataFrame(rows, ASSET_SCHEMA)


def test_health_action_summary_counts_and_unactioned_controls(spark):
    actions = spark.createDataFrame([
        ("x1", "a", "fin", "terms", "Not started", "High", dt.date(2024, 12, 1), T(2024, 11, 1)),
        ("x1", "a", "fin", "terms", "Completed", "High", dt.date(2024, 12, 1), T(2024, 12, 2)),   # newer: done
        ("x2", "a", "fin", "usage", " In progress", "Low", dt.date(2024, 12, 31), T(2024, 12, 1)),
        ("x3", "a", None, "curation", "In progress", None, dt.date(2025, 2, 1), T(2024, 12, 1)),
        ("x3", "a", None, "curation", "In progress", None, dt.date(2025, 2, 1), T(2024, 12, 1)),  # exact copy
    ], "action_id string, account_id string, domain string, control string, status string, severity string, "
       "due_date date, created_at timestamp")
    controls = spark.createDataFrame([
        ("a", "fin", "terms", "Poor"), ("a", "fin", "usage", "Warning"), ("a", "Unassigned", "curation", "Poor"),
        ("a", "fin", "policy", "Good"), ("a", "hr", "quality", "Warning"),
    ], "account_id string, domain string, pillar string, status string")
    got = {(r.facet, r.value): (r.actions, r.overdue)
           for r in health.health_action_summary(actions, controls, dt.date(2025, 1, 1)).collect()}
    assert got == {
        ("all", "all"): (3, 1),
        ("status", "Completed"): (1, 0), ("status", "In progress"): (2, 1),
        ("severity", "High"): (1, 0), ("severity", "Low"): (1, 1), ("severity", "Unknown"): (1, 0),
        ("domain", "fin"): (2, 1), ("domain", "Unassigned"): (1, 0),
        ("unactioned_control", "fin/terms"): (0, 0), ("unactioned_control", "hr/quality"): (0, 0),
    }


# --- quality report ----------------------------------------------------------------------------------------


# --- party match and merge ---------------------------------------------------------------------------------

PARTY = ("party_id string, legal_name string, display_name string, birth_date date, type_code string, "
         "dq_score double, modified_ts timestamp, source string")
D = dt.date


def _norm(name):
    if name is None:
        return None
    n = "".join(ch for ch in name if ch.isalnum()).lower()
    return n or None


def _brute_merge(master, changes):
    fields = records.PARTY_FIELDS
    m = {}
    for r in master:
        order = tuple((r[c] is not None, r[c]) for c in ["modified_ts", *fields, "source"])
        cur = m.get(r["party_id"])
        if cur is None or order > tuple((cur[c] is not None, cur[c]) for c in ["modified_ts", *fields, "source"]):
            m[r["party_id"]] = r
    owner = {}
    for pid, r in m.items():
        n = _norm(r["legal_name"])
        if n and r["birth_date"]:
            k = (n, r["birth_date"])
            owner[k] = min(owner.get(k, pid), pid)
    groups = {pid: [dict(r, master=True)] for pid, r in m.items()}
    for c in changes:
        n = _norm(c["legal_name"])
        key = (n, c["birth_date"]) if n and c["birth_date"] else None
        if c["party_id"] in m:
            pid = c["party_id"]
        elif key in owner:
            pid = owner[key]
        elif key:
            pid = ("new",) + key
        elif c["party_id"] is not None:
            pid = c["party_id"]
        else:
            pid = ("alone", id(c))
        groups.setdefault(pid, []).append(dict(c, master=False))
    out = {}
    for pid, rows in groups.items():
        merged = {}
        for f in fields:
            cands = [r for r in rows if r[f] is not None]
            best = max(cands, key=lambda r: (r["modified_ts"], r["master"], r["source"])) if cands else None
            merged[f] = best[f] if best else None
        before = next((r for r in rows if r["master"]), None)
        n_changes = sum(not r["master"] for r in rows)
        if before is None:
            action = "insert"
        elif n_changes == 0:
            action = "unchanged"
        elif any(before[f] != merged[f] for f in fields):
            action = "merge"
        else:
            action = "match"
        out[pid] = (tuple(merged[f] for f in fields), n_changes, action)
    return out


def test_match_merge_matches_brute_force(spark):
    master = [
        ("P1", "Acme Ltd", "Acme", D(1990, 1, 1), "ORG", 0.5, T(2024, 1, 1), "crm"),
        ("P2", "Bob Stone", None, D(1980, 5, 5), "PERSON", None, T(2024, 1, 1), "crm"),
        ("P3", "bob  stone", "B.", D(1980, 5, 5), "PERSON", 0.9, T(2024, 2, 1), "crm"),   # same key as P2
        ("P4", "Quiet Co", "Quiet", D(2000, 1, 1), "ORG", 0.1, T(2024, 1, 1), "crm"),    # no changes
        ("P4", "Quiet Co", "Quiet Old", D(2000, 1, 1), "ORG", 0.1, T(2023, 1, 1), "crm"),  # older version of P4
        ("P5", None, "Nameless", None, None, None, T(2024, 1, 1), "crm"),
    ]
    changes = [
        (None, "  ACME, LTD ", None, D(1990, 1, 1), "ORG2", None, T(2024, 3, 1), "web"),    # by key
        ("P1", None, "Acme Inc", None, None, 0.7, T(2024, 2, 1), "app"),                  # by id
        ("P1", None, "Acme Old", None, None, None, T(2023, 1, 1), "app"),                 # older than master
        (None, "Bob-Stone", None, D(1980, 5, 5), None, 0.3, T(2024, 4, 1), "web"),         # to P2 (lowest id)
        (None, "New Party", "NP", D(1970, 7, 7), "ORG", None, T(2024, 5, 1), "erp"),      # insert
        (None, "new party", None, D(1970, 7, 7), None, 0.4, T(2024, 6, 1), "erp"),        # same new party
        (None, None, "walk-in", None, "GUEST", None, T(2024, 6, 1), "pos"),               # alone
        ("P4x", "Ghost", None, None, None, None, T(2024, 6, 1), "pos"),                   # unknown id, no key
        ("P5", None, None, None, None, None, T(2024, 6, 1), "app"),                       # changes nothing
        ("P1", None, "Acme Tie", None, None, None, T(2024, 2, 1), "zzz"),                 # ties P1's app row
    ]
    mdf = spark.createDataFrame(master, PARTY)
    cdf = spark.createDataFrame(changes, PARTY)
    got_rows = records.match_merge(mdf, cdf).collect()
    got = {}
    for r in got_rows:
        pid = r.party_id if r.party_id.startswith("P") else r.legal_name or r.display_name
        got[pid] = (tuple(r[f] for f in records.PARTY_FIELDS), r.changes, r.action)
    cols = PARTY.replace(",", "").split()[::2]
    want_raw = _brute_merge([dict(zip(cols, r)) for r in master], [dict(zip(cols, r)) for r in changes])
    want = {}
    for pid, v in want_raw.items():
        key = pid if isinstance(pid, str) else v[0][0] or v[0][1]
        want[key] = v
    assert got == want
    assert got["P1"][0][1] == "Acme Tie" and got["P1"][2] == "merge"
    assert got["P4"][2] == "unchanged" and got["P5"][2] == "match"
    new_ids = [r.party_id for r in got_rows if not r.party_id.startswith("P")]
    assert len(new_ids) == len(set(new_ids)) == 2
    again = {r.party_id for r in records.match_merge(mdf, cdf).collect()}
    assert again == {r.party_id for r in got_rows}


def test_changes_under_a_new_id_form_one_party(spark):
    changes = [
        ("X9", "Nova Ltd", None, D(2001, 1, 1), None, None, T(2024, 1, 1), "crm"),
        ("X9", None, "Nova", None, None, None, T(2024, 2, 1), "app"),
        (None, "nova ltd", None, D(2001, 1, 1), None, 0.5, T(2024, 3, 1), "web"),
    ]
    merged = records.match_merge(spark.createDataFrame([], PARTY), spark.createDataFrame(changes, PARTY)).collect()
    assert [(r.party_id, r.display_name, r.dq_score, r.changes) for r in merged] == [("X9", "Nova", 0.5, 3)]
