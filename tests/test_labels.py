"""Table listing, sensitivity lookup, entity matching and outcomes on small hand-made frames."""

from pyspark.sql import functions as F

from lakeward.operators import labels
from lakeward.sources import lake

LH = "11111111-2222-3333-4444-555555555555"
OTHER = "99999999-2222-3333-4444-555555555555"


def test_listing_keeps_direct_table_folders(spark):
    rows = [
        ("a", LH, "Tables/appointments", "true"), ("a", LH, "Tables/claims", "True"),
        ("a", LH, "Tables/dbo/patients", "true"), ("a", LH, "Tables/notes.txt", "false"),
        ("a", LH, "Tables", "true"), ("a", LH, "Files/raw", "true"), ("a", LH, "Tables/x", None),
    ]
    df = spark.createDataFrame(rows, "account_id string, lakehouse_id string, path string, is_directory string")
    assert sorted(r.table_name for r in lake.list_tables(df).collect()) == ["appointments", "claims"]
    assert lake.list_tables(df.limit(0)).count() == 0


def test_sensitivity_key_preference(spark):
    df = spark.createDataFrame(
        [({"data-sensitivity": "Confidential"},), ({"data_sensitivity": "Public"},), ({},),
         ({"data-sensitivity": "", "data_sensitivity": "General"},), ({"data-sensitivity": "  "},), (None,)],
        "properties map<string,string>",
    )
    got = [r[0] for r in df.select(lake.sensitivity_of(F.col("properties"))).collect()]
    assert got == ["Confidential", "Public", None, "General", "  ", None]


def test_label_mapping_ignores_case_and_padding(spark):
    df = spark.createDataFrame([("  HIGHLY CONFIDENTIAL ",), ("TopSecret",), ("highly  confidential",), (None,)], "sensitivity string")
    got = [r.label for r in labels.map_labels(df).collect()]
    assert got == ["Sensitivity.HighlyConfidential", None, None, None]


def _assets(spark, rows):
    return spark.createDataFrame(
        rows, "account_id string, guid string, id string, name string, qualified_name string, object_type string"
    )


def test_entity_prefers_same_lakehouse_even_when_listed_second(spark):
    assets = _assets(spark, [
        ("a", "g-other", "g-other", "CLAIMS", f"https://x/lakehouses/{OTHER}/Tables/claims", "Tables"),
        ("a", "g-here", None, "claims", f"https://x/lakehouses/{LH}/Tables/claims", "Tables"),
        ("a", "g-file", "g-file", "claims", f"https://x/lakehouses/{LH}/Files/claims", "Files"),
    ])
    tables = spark.createDataFrame([("a", LH, "claims")], "account_id string, lakehouse_id string, table_name string")
    r = labels.resolve_entities(tables, assets).first()
    assert (r.asset_id, r.match_kind, r.candidates) == ("g-here", "same_lakehouse", 2)


def test_entity_fallback_and_none(spark):
    assets = _assets(spark, [("a", "g1", "id1", "claims", f"https://x/lakehouses/{OTHER}/Tables/claims", "Tables")])
    tables = spark.createDataFrame(
        [("a", LH, "claims"), ("a", LH, "patients"), ("a", "plain-id", "claims")],
        "account_id string, lakehouse_id string, table_name string",
    )
    got = {(r.lakehouse_id, r.table_name): (r.asset_id, r.match_kind) for r in labels.resolve_entities(tables, assets).collect()}
    assert got[(LH, "claims")] == ("id1", "other_lakehouse")
    assert got[(LH, "patients")] == (None, "none")
    assert got[("plain-id", "claims")] == ("id1", "other_lakehouse")
    strict = labels.resolve_entities(tables, assets, strict=True).filter("table_name = 'claims'").collect()
    assert {r.match_kind for r in strict} == {"none"}


def test_non_guid_lakehouse_uses_substring(spark):
    assets = _assets(spark, [("a", "g1", "g1", "t", "https://x/lakehouses/lh-plain/Tables/t", "Tables")])
    tables = spark.createDataFrame([("a", "lh-plain", "t")], "account_id string, lakehouse_id string, table_name string")
    assert labels.resolve_entities(tables, assets).first().match_kind == "same_lakehouse"


def _outcomes(spark, rows, failures=None):
    df = spark.createDataFrame(
        rows, "lakehouse_id string, table_name string, sensitivity string, asset_id string, match_kind string"
    )
    return labels.classification_outcomes(labels.map_labels(df), failures)


def test_outcomes_in_order_and_summary_sums(spark):
    rows = [
        (LH, "a", "Public", "g1", "same_lakehouse"), (LH, "b", "Public", "g2", "other_lakehouse"),
        (LH, "c", None, "g3", "same_lakehouse"), (LH, "d", "TopSecret", None, "none"),
        (LH, "e", "Confidential", None, "none"), (LH, "f", "General", "g4", "same_lakehouse"),
    ]
    failures = spark.createDataFrame([(LH, "f", "write", "boom")], "lakehouse_id string, table_name string, stage string, message string")
    out = {r.table_name: (r.outcome, r.reason) for r in _outcomes(spark, rows, failures).collect()}
    assert out == {
        "a": ("classified", "matched_here"), "b": ("classified", "matched_elsewhere"),
        "c": ("skipped_no_property", "no_property"), "d": ("skipped_no_property", "unknown_level"),
        "e": ("skipped_no_entity", "no_entity"), "f": ("errors", "failed_write"),
    }
    lakehouses = spark.createDataFrame([("acct", LH), ("acct", OTHER)], "account_id string, lakehouse_id string")
    summary = {r.lakehouse_id: r for r in labels.classification_summary(_outcomes(spark, rows, failures), lakehouses).collect()}
    s = summary[LH]
    assert (s.total, s.classified, s.skipped_no_property, s.skipped_no_entity, s.errors) == (6, 2, 2, 1, 1)
    assert summary[OTHER].total == 0


def test_attach_is_idempotent(spark):
    rows = [(LH, "a", "Public", "g1", "same_lakehouse"), (LH, "b", "Confidential", "g1", "same_lakehouse")]
    existing = spark.createDataFrame([("g1", "Sensitivity.Public")], "asset_id string, classification string")
    first = {(r.asset_id, r.label): r.is_new for r in labels.attach_labels(_outcomes(spark, rows), existing).collect()}
    assert first == {("g1", "Sensitivity.Public"): False, ("g1", "Sensitivity.Confidential"): True}
    stored = existing.unionByName(spark.createDataFrame([("g1", "Sensitivity.Confidential")], "asset_id string, classification string"))
    again = labels.attach_labels(_outcomes(spark, rows), stored).filter("is_new").count()
    assert again == 0


def test_minimum_slice_counts_sum(spark, data_dir):
    from lakeward.plans import labelling

    out = labelling.classification_summary(spark, str(data_dir / "sf0.01")).collect()
    assert out and all(r.total == r.classified + r.skipped_no_property + r.skipped_no_entity + r.errors for r in out)
