"""Session-level helpers: reading the raw tables and finding shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table ``<root>/<name>.parquet``.

    The Parquet footer carries the declared schema, so nothing is inferred
    from the data; filters and projections applied later reach the scan.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and job-owned tables live under it,
    so they survive the loss of any executor.  A local-mode session without
    the setting gets a fresh folder of its own; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="lakeward-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/lakeward/{job}/{uuid.uuid4().hex}"


def _status(spark: SparkSession, path: str):
    """The file system's entry for ``path``, or None; other errors are raised."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; errors of the file system are raised."""
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file; errors of the file system are raised."""
    status = _status(spark, path)
    return status is not None and status.isFile()
