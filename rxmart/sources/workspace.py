"""Where jobs keep the tables they write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
a file system every executor shares. Only when a session has no such
setting (a local session, as in tests) is a private temporary folder made
and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="rxmart-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Used where one job reads the same intermediate in several branches: the
    branches then scan compact columnar files (pruned to the columns each
    needs) instead of recomputing the intermediate, and its lineage is cut,
    so a lost executor costs a re-read rather than a recomputation.
    """
    spark = df.sparkSession
    path = new_job_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
