"""Reading tables under their declared schemas, and the shared work folder.

Tables are Parquet files or folders named ``<root>/<name>.parquet``.  Reads
always pass the declared schema, so raw extracts stay text and nothing is
inferred; Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = schema or SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it so that every
    executor can reach them and lost executors never lose committed work.  A
    local-mode session without the setting gets a fresh folder of its own,
    also registered as the session's checkpoint folder; a cluster session
    without it is refused, since a machine-local folder would not be shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="cleanload-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one run below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "cleanload", f"{label}-{uuid.uuid4().hex[:12]}")
