"""Audit-log jobs over the activity events listed by the audit feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators import audit, incidents, quality
from lakeward.session import checkpoint_root, job_folder, read_table
from lakeward.sources import snapshots

WINDOW_END = dt.datetime(2024, 12, 15, tzinfo=dt.timezone.utc)
LOOK_BACK_MINUTES = 600
CONFIDENTIAL_LABEL = "Sensitivity.HighlyConfidential"
SCANNED_COLUMNS = ["user_id", "client_ip", "item_id", "payload"]


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audit_records")


def audit_window_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Events of the blobs listed in the 600 minutes before 2024-12-15."""
    return audit.ingest_window(_audit(spark, root), WINDOW_END, LOOK_BACK_MINUTES)


def asset_usage(spark: SparkSession, root: str) -> DataFrame:
    """Uses and distinct users per catalog item, ranked."""
    return audit.asset_usage(_audit(spark, root))


def audit_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Security alerts raised from the audit events."""
    return audit.audit_alerts(_audit(spark, root))


def audit_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """User sessions split by 30 minutes of inactivity."""
    return audit.user_sessions(_audit(spark, root))


def item_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per item and day."""
    return audit.item_reach_approx(_audit(spark, root))


def minimum_necessary_view(spark: SparkSession, root: str) -> DataFrame:
    """Restricted view of analytics audit events."""
    return audit.minimum_necessary_view(_audit(spark, root))


def column_sensitive_types(spark: SparkSession, root: str) -> DataFrame:
    """Sensitive data types found in the audit log's text columns."""
    return quality.sensitive_types(_audit(spark, root), SCANNED_COLUMNS)


def column_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    """Cheap profile of every audit-log column."""
    return quality.column_profile_approx(_audit(spark, root))


def breach_incidents(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bursts of failed sign-ins and of exports, merged into incidents and kept with their evidence.

    ``<store>/incidents`` and ``<store>/evidence`` (the record ids behind each
    incident) hold what all runs found, an incident once; without ``store``
    they are new folders of this run.  Returns all incidents kept.
    """
    store = store or job_folder(spark, "breach_incidents")
    checkpoint_root(spark)
    events = incidents.rule_events(_audit(spark, root)).checkpoint()
    evidence = incidents.incident_events(incidents.burst_incidents(events), events).checkpoint()
    labels = read_table(spark, root, "asset_classifications").filter(f"classification = '{CONFIDENTIAL_LABEL}'")
    number, known = snapshots.latest(spark, f"{store}/incidents")
    found = incidents.summarise_incidents(evidence, labels)
    kept = snapshots.write_next(incidents.replace_overlapping(known, found), f"{store}/incidents", number)
    number, known = snapshots.latest(spark, f"{store}/evidence")
    spans = evidence.select("rule", "user_id", "started_at", "ended_at", "record_id")
    snapshots.write_next(incidents.replace_overlapping(known, spans), f"{store}/evidence", number)
    return kept
