"""Where jobs keep the tables they write, and how they cut lineage.

Intermediate and result tables go under the folder that the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), so a lost
executor costs a recomputation of one stage rather than of the whole job.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Read from the session.  Only a local-mode session without a setting gets a
    fresh private folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="riskweave-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path for a table written by this run."""
    return f"{work_root(spark)}/tables/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table under the work root and read it back.

    Used where a result is read by several later actions, or where a job must
    keep its output: the read-back plan has no lineage to recompute.
    """
    return write_table(df, table_path(df.sparkSession, name))


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read a Parquet table, or return None when nothing was written there yet."""
    from pyspark.errors import AnalysisException

    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
