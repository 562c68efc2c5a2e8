"""Lakehouse storage: the folder listing and the tables' transaction logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions import blank_to_null, lower_trim, one_document
from lakeward.operators.ordering import with_previous

_TABLE_PATH = r"^Tables/([^/]+)$"


def lakehouse_entries(listing: DataFrame) -> DataFrame:
    """The listing reduced to one row per lakehouse and table, in one aggregation.

    A table is a directory directly under ``Tables/``; the directory flag is
    compared as lower-cased text, so null and other text are not
    directories.  Every other path of a lakehouse folds into one row with a
    null table_name, so a lakehouse without tables is still listed.  The
    aggregation is partial before the shuffle, so the many files of a
    lakehouse collapse in each task.  Columns: lakehouse_id, table_name,
    account_id (the smallest seen).
    """
    is_table = (F.lower("is_directory") == "true") & F.col("path").rlike(_TABLE_PATH)
    name = F.when(is_table, F.regexp_extract("path", _TABLE_PATH, 1))
    return listing.groupBy("lakehouse_id", name.alias("table_name")).agg(F.min("account_id").alias("account_id"))


def tables_of(entries: DataFrame) -> DataFrame:
    """Tables of :func:`lakehouse_entries`: account_id, lakehouse_id, table_name."""
    return entries.filter(F.col("table_name").isNotNull()).select("account_id", "lakehouse_id", "table_name")


def lakehouses_of(entries: DataFrame) -> DataFrame:
    """Every lakehouse of :func:`lakehouse_entries` with its account: lakehouse_id, account_id."""
    return entries.groupBy("lakehouse_id").agg(F.min("account_id").alias("account_id"))


def list_tables(listing: DataFrame) -> DataFrame:
    """Tables of each lakehouse: directories directly under ``Tables/``.

    Files, nested folders (``Tables/dbo/x``), ``Tables`` itself and paths
    outside it are dropped.  Columns: account_id, lakehouse_id, table_name.
    """
    return tables_of(lakehouse_entries(listing))


def metadata_actions(commits: DataFrame) -> DataFrame:
    """Valid ``metaData`` actions of the logs, one per table and version.

    Torn lines (not one JSON document) are skipped.  Repeated lines count
    once; when one version holds several metaData actions the one with the
    smallest text is kept, so reruns agree.
    Columns: lakehouse_id, table_path, version, commit_ts, properties.
    """
    doc = one_document(F.col("action_json"))
    meta = (
        commits.select("lakehouse_id", "table_path", "version", "commit_ts", "action_json")
        .filter(F.col("action_json").contains("metaData"))
        .withColumn("doc", doc)
        .filter(F.try_variant_get("doc", "$.metaData", "variant").isNotNull())
        .withColumn("properties", F.try_variant_get("doc", "$.metaData.configuration", "map<string,string>"))
    )
    return meta.groupBy("lakehouse_id", "table_path", "version").agg(
        F.min_by(F.struct("commit_ts", "properties"), "action_json").alias("m")
    ).select("lakehouse_id", "table_path", "version", "m.commit_ts", "m.properties")


def sensitivity_of(properties) -> F.Column:
    """``data-sensitivity`` when present and non-empty, else ``data_sensitivity``."""
    return F.coalesce(
        blank_to_null(F.try_element_at(properties, F.lit("data-sensitivity"))),
        F.try_element_at(properties, F.lit("data_sensitivity")),
    )


def current_properties(commits: DataFrame) -> DataFrame:
    """Property map of each table's latest metaData action.

    Columns: lakehouse_id, table_path, version, properties.
    """
    return (
        metadata_actions(commits)
        .groupBy("lakehouse_id", "table_path")
        .agg(F.max_by(F.struct("version", "properties"), "version").alias("m"))
        .select("lakehouse_id", "table_path", "m.version", "m.properties")
    )


def harvest_table_properties(tables: DataFrame, commits: DataFrame) -> DataFrame:
    """Current properties and sensitivity of every listed table.

    A table without a readable log or without metaData gets null; nothing
    fails.  Columns: account_id, lakehouse_id, table_name, properties, sensitivity.
    """
    current = current_properties(commits).withColumnRenamed("table_path", "table_name")
    return (
        tables.join(current, ["lakehouse_id", "table_name"], "left")
        .select("account_id", "lakehouse_id", "table_name", "properties",
                sensitivity_of(F.col("properties")).alias("sensitivity"))
    )


def sensitivity_history(commits: DataFrame) -> DataFrame:
    """Versions at which a table's sensitivity level was set, changed or removed.

    The level is the trimmed, lower-cased sensitivity of each metaData
    version; a row is emitted whenever it differs (null-safe) from the
    previous metaData version of the same table.  The previous version is
    found with :func:`with_previous`, so a table with a very long log does
    not sit in one task.
    """
    meta = metadata_actions(commits).withColumn("level", lower_trim(sensitivity_of(F.col("properties"))))
    prev = with_previous(meta, ["lakehouse_id", "table_path"], [F.col("version")], ["level"]).withColumnRenamed(
        "prev_level", "old_level"
    )
    changed = prev.filter(~F.col("level").eqNullSafe(F.col("old_level")))
    change = (
        F.when(F.col("old_level").isNull(), F.lit("set"))
        .when(F.col("level").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return changed.select(
        "lakehouse_id", "table_path", "version", "commit_ts", "old_level",
        F.col("level").alias("new_level"), change.alias("change"),
    )
