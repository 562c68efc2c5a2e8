"""Sensitivity labelling jobs: from the lakehouse listing and transaction logs
to catalog labels, outcomes and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import events, labels
from lakeward.session import checkpoint_root, is_directory, job_folder, read_table
from lakeward.sources import lake, messages


def _entries(spark: SparkSession, root: str) -> DataFrame:
    """The listing reduced to lakehouses and tables, read once and checkpointed.

    Every later branch (table list, lakehouse list, entity matching) reads
    this small result instead of scanning the listing again.
    """
    checkpoint_root(spark)
    return lake.lakehouse_entries(read_table(spark, root, "lake_files")).checkpoint()


def _tables(spark: SparkSession, root: str, entries: DataFrame | None = None) -> DataFrame:
    return lake.tables_of(entries if entries is not None else _entries(spark, root))


def _harvest(spark: SparkSession, root: str, entries: DataFrame | None = None) -> DataFrame:
    return lake.harvest_table_properties(_tables(spark, root, entries), read_table(spark, root, "table_commits"))


def _labelled(spark: SparkSession, root: str, entries: DataFrame | None = None) -> DataFrame:
    harvested = labels.map_labels(_harvest(spark, root, entries))
    return labels.resolve_entities(harvested, read_table(spark, root, "catalog_assets"))


def scan_message_parse(spark: SparkSession, root: str) -> DataFrame:
    """Scan records of every broker message, one row per record, JSON as text."""
    recs = messages.parse_messages(read_table(spark, root, "scan_messages"))
    return recs.select("batch_id", "message_id", F.col("pos").cast("int").alias("pos"),
                       F.to_json("record").alias("record"))


def successful_scan_events(spark: SparkSession, root: str) -> DataFrame:
    """Records reporting a successful scan, with the field that said so."""
    recs = messages.parse_messages(read_table(spark, root, "scan_messages"))
    return events.successful_scans(recs).select(
        "batch_id", "message_id", F.col("pos").cast("int").alias("pos"), "status_source"
    )


def scan_batch_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery batch: message, parsed and successful counts and whether to run."""
    return events.batch_gate(read_table(spark, root, "scan_messages"))


def scan_event_details(spark: SparkSession, root: str) -> DataFrame:
    """The first five successful scan records of each batch."""
    recs = messages.parse_messages(read_table(spark, root, "scan_messages"))
    return events.scan_event_details(recs, k=5)


def lake_table_listing(spark: SparkSession, root: str) -> DataFrame:
    """Directories directly under Tables/ of every lakehouse."""
    return _tables(spark, root)


def table_sensitivity_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Current property map and sensitivity text of every listed table."""
    return _harvest(spark, root)


def sensitivity_label_map(spark: SparkSession, root: str) -> DataFrame:
    """Catalog label for each table's sensitivity text."""
    return labels.map_labels(_harvest(spark, root)).select(
        "account_id", "lakehouse_id", "table_name", "sensitivity", "label"
    )


def sensitivity_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Versions at which each table's sensitivity was set, changed or removed."""
    return lake.sensitivity_history(read_table(spark, root, "table_commits"))


def table_entity_match(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entity of each listed table, with how it was matched."""
    matched = labels.resolve_entities(_tables(spark, root), read_table(spark, root, "catalog_assets"))
    return matched.select("account_id", "lakehouse_id", "table_name", "asset_id", "match_kind", "candidates")


def classification_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Labelling outcome and reason for every listed table."""
    out = labels.classification_outcomes(_labelled(spark, root))
    return out.select("account_id", "lakehouse_id", "table_name", "label", "outcome", "reason")


def classification_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per lakehouse: tables and outcome counts, zeros for lakehouses without tables."""
    entries = _entries(spark, root)
    out = labels.classification_outcomes(_labelled(spark, root, entries))
    return labels.classification_summary(out, lake.lakehouses_of(entries))


def label_attach(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """(entity, label) pairs to attach, flagged new unless already stored.

    New pairs are appended to the Parquet table at ``store`` (a new folder
    of this run without it), which later runs compare with as well, so a
    second run adds nothing.
    """
    store = store or job_folder(spark, "labels_attached")
    stored = read_table(spark, root, "asset_classifications").select("asset_id", "classification", "propagate")
    if is_directory(spark, store):
        stored = stored.unionByName(spark.read.parquet(store))
    pairs = labels.attach_labels(labels.classification_outcomes(_labelled(spark, root)), stored).checkpoint()
    new = pairs.filter("is_new").select("asset_id", F.col("label").alias("classification"), "propagate")
    new.write.mode("append").parquet(store)
    return pairs
