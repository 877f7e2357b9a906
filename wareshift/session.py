"""Session helpers: where jobs keep their working files, and how tables are read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class WorkFolderNotConfigured(RuntimeError):
    """A cluster session has no shared checkpoint folder for work files."""


def work_root(spark: SparkSession) -> str:
    """Shared folder for job work files, taken from the session's checkpoint dir.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach, so staged exports and lineage cuts survive executor loss; a
    cluster session without one is an error, never a machine-local folder.
    Only a local-mode session (a test) gets a private folder when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir")
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="wareshift-ckpt-"))
        else:
            raise WorkFolderNotConfigured("set spark.checkpoint.dir to a folder shared by all executors")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder under the work root for one job run."""
    return f"{work_root(spark)}/wareshift/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` kept under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the session's checkpoint folder, its lineage cut."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def lower_names(df: DataFrame) -> DataFrame:
    """``df`` with lower-case column names (Spark resolves names without regard to case)."""
    return df.toDF(*[c.lower() for c in df.columns])
