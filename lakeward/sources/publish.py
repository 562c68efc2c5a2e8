"""Publishing a governed table and tagging it with a sensitivity level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SENSITIVITY_PROPERTY = "data-sensitivity"


def publish_tagged_table(spark: SparkSession, df: DataFrame, name: str, level: str,
                         location: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as table ``name`` only if absent, tag it, read the tag back.

    The table is created at ``location`` when the catalog does not know it;
    an existing table keeps its rows.  Every run sets the
    ``data-sensitivity`` property.  Returns one row: table_name, created,
    row_count, level.
    """
    created = not spark.catalog.tableExists(name)
    if created:
        df.write.format(fmt).option("path", location).saveAsTable(name)
    escaped = level.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{SENSITIVITY_PROPERTY}' = '{escaped}')")
    read_back = spark.sql(f"SHOW TBLPROPERTIES {name} ('{SENSITIVITY_PROPERTY}')").first()["value"]
    count = spark.table(name).count()
    return spark.createDataFrame(
        [(name, created, count, read_back)], "table_name string, created boolean, row_count bigint, level string"
    )
