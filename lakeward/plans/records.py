"""Jobs over customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.operators.records import PARTY_COLUMNS, match_merge
from lakeward.session import read_table


def match_merge_parties(spark: SparkSession, root: str, master: DataFrame | None = None) -> DataFrame:
    """Merge the party changes of the source systems into ``master``, which is empty at first.

    A change that was delivered twice counts once.
    """
    changes = read_table(spark, root, "party_changes").select("change_id", *PARTY_COLUMNS).distinct()
    return match_merge(changes.select(*PARTY_COLUMNS).limit(0) if master is None else master, changes)
