"""Where jobs keep checkpoints and intermediate tables.

On a cluster the shared folder is the one the session names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a private folder, created here.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return str(spark.conf.get("spark.master", "")).startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The session's shared work folder (``spark.checkpoint.dir``).

    A local session without the setting gets a fresh temporary folder, which is then
    recorded in the session so later calls agree.  A cluster session must name one.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="streamtally-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def save(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared work folder and read back, which cuts its lineage."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
