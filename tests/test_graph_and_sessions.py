"""Lineage traversals, role inheritance and sessions against brute-force versions."""

import datetime as dt
import random
from collections import deque

from lakeward.operators import access, audit, lineage


def _bfs(adj, seed, max_depth=None):
    seen = {seed: 0}
    q = deque([seed])
    while q:
        n = q.popleft()
        if max_depth is not None and seen[n] >= max_depth:
            continue
        for m in adj.get(n, ()):
            if m not in seen:
                seen[m] = seen[n] + 1
                q.append(m)
    seen.pop(seed)
    return seen


def _graph(spark):
    rnd = random.Random(7)
    nodes = [f"n{i}" for i in range(40)]
    pairs = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    pairs += [("n1", "n2"), ("n2", "n3"), ("n3", "n1"), ("n5", "n5"), ("n1", "n2")]  # cycle, self loop, repeat
    edges = spark.createDataFrame([("acct", s, d) for s, d in pairs], "account_id string, src_guid string, dst_guid string")
    clean = {(s, d) for s, d in pairs if s != d}
    return edges, clean


def test_impact_and_origins_match_bfs(spark):
    edges, clean = _graph(spark)
    fwd, back = {}, {}
    for s, d in clean:
        fwd.setdefault(s, set()).add(d)
        back.setdefault(d, set()).add(s)
    seeds = spark.createDataFrame([("n1",), ("n7",), ("zz",)], "seed string")
    got = {(r.seed, r.asset_id): r.depth for r in lineage.lineage_impact(edges, seeds, 3).collect()}
    want = {(s, a): d for s in ["n1", "n7", "zz"] for a, d in _bfs(fwd, s, 3).items()}
    assert got == want
    up = lineage.lineage_origins(edges, seeds, 10).collect()
    assert {(r.seed, r.asset_id): r.depth for r in up} == {(s, a): d for s in ["n1", "n7", "zz"] for a, d in _bfs(back, s, 10).items()}
    fed = {d for _, d in clean}
    assert all(r.is_root == (r.asset_id not in fed) for r in up)


def test_propagation_matches_bfs(spark):
    edges, clean = _graph(spark)
    fwd = {}
    for s, d in clean:
        fwd.setdefault(s, set()).add(d)
    cls = spark.createDataFrame(
        [("n1", "Sensitivity.Confidential", True), ("n9", "Sensitivity.Confidential", True),
         ("n4", "Sensitivity.Confidential", False), ("n2", "Sensitivity.Public", False)],
        "asset_id string, classification string, propagate boolean",
    )
    got = {(r.asset_id, r.label): (r.depth, r.origin) for r in lineage.propagate_labels(cls, edges).collect()}
    want = {}
    for o in ["n1", "n9"]:
        for a, d in _bfs(fwd, o).items():
            if a in ("n1", "n9", "n4"):
                continue
            key = (a, "Sensitivity.Confidential")
            if key not in want or (d, o) < want[key]:
                want[key] = (d, o)
    assert got == want


def _chain(spark, length):
    return spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(length)], "src_guid string, dst_guid string")


def test_long_lineage_is_joined_once_and_not_once_per_hop(spark):
    labels = spark.createDataFrame([("n0", "Sensitivity.Public", True)], "asset_id string, classification string, propagate boolean")
    inherited = lineage.propagate_labels(labels, _chain(spark, 7))
    assert sorted(r.depth for r in inherited.collect()) == list(range(1, 8))
    assert inherited._jdf.queryExecution().optimizedPlan().toString().count("Join LeftAnti") == 1


def test_assets_reached_over_many_hops_are_one_table(spark):
    found = lineage.reached(spark.createDataFrame([("n0",)], "asset_id string"), _chain(spark, 7))
    assert sorted(r.asset_id for r in found.collect()) == [f"n{i}" for i in range(1, 8)]
    assert "Union" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_roles_inherit_down_the_tree(spark):
    cols = spark.createDataFrame(
        [("a", "root", None), ("a", "mid", "root"), ("a", "leaf", "mid"), ("a", "c1", "c2"), ("a", "c2", "c1")],
        "account_id string, collection string, parent string",
    )
    grants = spark.createDataFrame(
        [("a", "p", "root", " Reader "), ("a", "p", "leaf", "reader"), ("a", "q", "mid", "Admin"), ("a", "r", "c1", "x")],
        "account_id string, principal string, collection string, role string",
    )
    got = {(r.principal, r.collection, r.role): (r.granted_at, r.redundant) for r in access.effective_roles(cols, grants).collect()}
    assert got[("p", "leaf", "reader")] == ("leaf", True)
    assert got[("p", "mid", "reader")] == ("root", False)
    assert got[("q", "leaf", "admin")] == ("mid", False)
    assert ("q", "root", "admin") not in got
    assert got[("r", "c2", "x")] == ("c1", False)


def test_sessions_match_sequential_rule(spark):
    rnd = random.Random(3)
    base = dt.datetime(2024, 10, 1, 23, 0)
    rows, k = [], 0
    for user in ["u1", "u2", "svc"]:
        t = base
        for _ in range(60 if user != "svc" else 300):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 120]))
            k += 1
            rows.append((f"e{k}", user, t, rnd.choice(["View", "Export"]), t, "blob"))
    rows.append((rows[0][0], rows[0][1], rows[0][2], rows[0][3], rows[0][4], "blob-retry"))  # retried copy
    df = spark.createDataFrame(rows, "record_id string, user_id string, creation_time timestamp, operation string, content_created_at timestamp, content_uri string")
    df = df.withColumn("client_ip", df.user_id)
    got = sorted((r.user_id, r.session_start, r.session_end, r.events, r.operations) for r in audit.user_sessions(df).collect())
    want = []
    for user in ["u1", "u2", "svc"]:
        evs = sorted((t, op) for rid, u, t, op, _, uri in rows[:-1] if u == user)
        cur = [evs[0]]
        for e in evs[1:]:
            if e[0] - cur[-1][0] > dt.timedelta(minutes=30):
                want.append((user, cur[0][0], cur[-1][0], len(cur), len({o for _, o in cur})))
                cur = [e]
            else:
                cur.append(e)
        want.append((user, cur[0][0], cur[-1][0], len(cur), len({o for _, o in cur})))
    assert got == sorted(want)
