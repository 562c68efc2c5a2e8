"""Worked cost, capacity and catalog figures on hand-made inputs."""

import datetime as dt
from decimal import Decimal

from lakeward.operators import catalog, costs, scans, usage

D = Decimal


def _accounts(spark, ids=("a",)):
    return spark.createDataFrame([(i,) for i in ids], "account_id string")


def test_capacity_summary_counts_null_days_as_zero(spark):
    daily = spark.createDataFrame(
        [("a", "DataMapCapacityUnits", dt.date(2024, 12, 1), 1.0, 1.0), ("a", "DataMapCapacityUnits", dt.date(2024, 12, 2), None, None),
         ("a", "DataMapCapacityUnits", dt.date(2024, 12, 3), 3.0, 4.0)],
        "account_id string, metric string, day date, average double, maximum double",
    )
    r = usage.capacity_summary(_accounts(spark, ("a", "b")), daily).orderBy("account_id").collect()
    assert (r[0].average_cu, r[0].max_cu, r[0].above_baseline) == (D("1.33"), 4.0, True)
    assert (r[1].days, r[1].average_cu, r[1].max_cu, r[1].above_baseline) == (0, D("0.00"), 0.0, False)


def test_latest_storage_null_last_value_is_zero(spark):
    daily = spark.createDataFrame(
        [("a", "DataMapStorageSize", dt.date(2024, 12, 1), 12.0 * 1024 ** 3), ("a", "DataMapStorageSize", dt.date(2024, 12, 2), None)],
        "account_id string, metric string, day date, average double",
    )
    r = usage.latest_storage(_accounts(spark), daily).first()
    assert (r.last_day, r.storage_gb, r.above_baseline) == (dt.date(2024, 12, 2), D("0.00"), False)


def test_profile_costs_unknown_plan_at_basic_rate(spark):
    runs = spark.createDataFrame(
        [("a", "r1", "Standard", D("10")), ("a", "r2", "Advanced", D("2")), ("a", "r3", "Premium", D("4"))],
        "account_id string, run_id string, sku string, units decimal(18,4)",
    )
    out = usage.profile_run_costs(runs).collect()
    assert {r.run_id: r.cost for r in out} == {"r1": D("2.1000"), "r2": D("1.2600"), "r3": D("0.4200")}
    assert out[0].total_units == D("16.0000") and out[0].total_cost == D("3.78")


def test_meter_total_adds_rounded_meters(spark):
    lines = spark.createDataFrame(
        [("a", "USD", "c", "m1", D("1.004")), ("a", "USD", "c", "m2", D("1.004"))],
        "account_id string, currency string, meter_category string, meter_name string, cost decimal(18,4)",
    )
    out = costs.cost_by_meter(lines).collect()
    assert {r.cost for r in out} == {D("1.00")} and {r.total for r in out} == {D("2.00")}


def test_projection_uses_rounded_average(spark):
    daily = spark.createDataFrame(
        [("a", "USD", dt.date(2024, 12, d), D(c)) for d, c in [(1, "1"), (2, "1"), (3, "2")]],
        "account_id string, currency string, day date, cost decimal(18,2)",
    )
    r = {x.account_id: x for x in costs.cost_projection(_accounts(spark, ("a", "b")), daily).collect()}
    assert (r["a"].average, r["a"].maximum, r["a"].projected) == (D("1.33"), D("2.00"), D("39.90"))
    assert (r["b"].currency, r["b"].days, r["b"].projected) == ("USD", 0, D("0.00"))


def test_governed_estimate_overlap_guess(spark):
    products = spark.createDataFrame([("a", 100, ["x", "y"])], "account_id string, asset_count bigint, asset_ids array<string>")
    terms = spark.createDataFrame([("a", ["y"] + [f"t{i}" for i in range(42)])], "account_id string, entity_guids array<string>")
    r = catalog.governed_asset_estimate(_accounts(spark), products, terms).first()
    assert (r.estimated, r.daily_cost, r.monthly_cost, r.exact) == (122, D("2.01"), D("60.39"), 44)


def test_coverage_counts_labels_and_assets(spark):
    assets = spark.createDataFrame([("a", "g1", None), ("a", "g2", None), ("a", "g3", None)], "account_id string, guid string, id string")
    cls = spark.createDataFrame([("g1", "x"), ("g1", "y"), ("g1", "y")], "asset_id string, classification string")
    r = catalog.classification_coverage(_accounts(spark), assets, cls).first()
    assert (r.total, r.classified, r.unclassified, r.classified_exact) == (3, 2, 1, 1)


def test_capacity_line_and_advice_thresholds(spark):
    acc = _accounts(spark, ("lo", "hi"))
    capacity = spark.createDataFrame(
        [("lo", D("0.80"), 1.0, False), ("hi", D("1.33"), 1.5, True)],
        "account_id string, average_cu decimal(18,2), max_cu double, above_baseline boolean",
    )
    governed = spark.createDataFrame([("lo", 100, D("49.50")), ("hi", 101, D("50.00"))], "account_id string, estimated bigint, monthly_cost decimal(18,2)")
    profile = spark.createDataFrame(
        [("lo", "p", D("50.00"))] + [("hi", f"p{i}", D("50.01")) for i in range(2)],
        "account_id string, run_id string, total_cost decimal(18,2)",
    )
    runs = spark.createDataFrame(
        [("lo", f"r{i}") for i in range(30)] + [("hi", f"s{i}") for i in range(31)], "account_id string, run_id string"
    )
    rules = spark.createDataFrame([("lo", f"c{i}") for i in range(10)] + [("hi", f"d{i}") for i in range(11)], "account_id string, name string")
    history = spark.createDataFrame([("lo", "Incremental"), ("hi", "FULL")], "account_id string, scan_type string")
    est = {(r.account_id, r.line): r.cost for r in costs.cost_estimates(acc, capacity, governed, profile, runs, rules).collect()}
    assert est[("hi", "capacity")] == D("99.00") and est[("lo", "capacity")] == D("0.00")
    advice = costs.recommendations(acc, capacity, history, runs, rules, governed, profile).collect()
    lo = [r.rule for r in advice if r.account_id == "lo"]
    hi = sorted((r.ordinal, r.rule) for r in advice if r.account_id == "hi")
    assert lo == [7]
    assert hi == [(i + 1, i + 1) for i in range(7)]
    assert [r.saving for r in advice if r.account_id == "hi" and r.rule == 4] == [D("5.00")]


def test_longest_scans_order_by_value(spark):
    runs = spark.createDataFrame(
        [("a", f"r{h}", "s", "n", "2024-01-01T00:00:00Z", (dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)).isoformat())
         for h in (9, 10, 24)],
        "account_id string, run_id string, source_name string, scan_name string, start_time string, end_time string",
    )
    assert [r.run_id for r in scans.longest_scans(runs).orderBy("rank").collect()] == ["r24", "r10", "r9"]


def test_duration_states(spark):
    runs = spark.createDataFrame(
        [("1", "a", "2024-01-01T00:00:00.1234567Z", "2024-01-01 00:00:01"), ("2", "a", "", "2024-01-01T00:00:00"),
         ("3", "a", "not-a-date", "2024-01-01T00:00:00"), ("4", "a", "2024-01-02T00:00:00+02:00", "2024-01-01T00:00:00Z")],
        "run_id string, account_id string, start_time string, end_time string",
    )
    got = {r.run_id: (r.duration_state, r.duration_us) for r in scans.scan_durations(runs).collect()}
    assert got == {"1": ("ok", 876_544), "2": ("missing", None), "3": ("invalid", None), "4": ("ok", 2 * 3600 * 1_000_000 - 86_400_000_000 + 0)}


def test_assets_upstream_of_a_used_one_are_needed(spark):
    """A cycle a-b-c leads to the used d; e and f are idle in two accounts, f twice under one product."""
    from lakeward.operators.catalog import governed_assets
    from lakeward.operators.costs import unneeded_assets
    from lakeward.operators.lineage import reached

    products = spark.createDataFrame([("p", ["a", "b", "e", None]), ("q", ["f", "f"]), ("q", None)], "account_id string, asset_ids array<string>")
    terms = spark.createDataFrame([("p", ["c", "d"]), ("q", ["e"])], "account_id string, entity_guids array<string>")
    upstream = spark.createDataFrame([("b", "a"), ("c", "b"), ("a", "c"), ("d", "c"), ("f", "d")], "src_guid string, dst_guid string")
    uses = spark.createDataFrame([("d", 9), ("e", 2)], "asset_id string, last_used int")
    used = uses.filter("last_used > 5").select("asset_id")
    idle = unneeded_assets(governed_assets(products, terms), used.unionByName(reached(used, upstream)), uses).collect()
    assert {(r.account_id, r.asset_id, r.last_used, str(r.account_saving)) for r in idle} == {
        ("p", "e", 2, "0.50"), ("q", "e", 2, "0.99"), ("q", "f", None, "0.99")}


def test_report_sections_are_finished_before_they_are_joined(spark):
    from lakeward.plans.costs import _section, _sections

    rows = spark.createDataFrame([("a", 2, "y"), ("a", 1, "x"), ("b", 1, "z")], "account_id string, rank int, driver string")
    several, one = _sections(rows, "drivers", ["rank"]), _section(rows.filter("account_id = 'b'").distinct(), "top")
    assert {r.account_id: [tuple(d) for d in r.drivers] for r in several.collect()} == {"a": [(1, "x"), (2, "y")], "b": [(1, "z")]}
    assert [(r.account_id, tuple(r.top)) for r in one.collect()] == [("b", (1, "z"))]
    assert not any("Aggregate" in part._jdf.queryExecution().optimizedPlan().toString() for part in (several, one))
