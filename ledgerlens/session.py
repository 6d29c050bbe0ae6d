"""Where jobs keep the tables and models they write.

Jobs write their outputs under one shared folder. It is taken, in order, from
the session setting ``ledgerlens.warehouse.dir``, from the folder the cluster
names in ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder), and
only on a local master, from a fresh temporary folder that is then also set as
the checkpoint folder. On a cluster with neither setting the job stops with an
error rather than writing to a machine-local path.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "ledgerlens.warehouse.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set to a fresh local one if unset on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder the executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-ckpt-"))
    return sc.getCheckpointDir()


def warehouse(spark: SparkSession) -> str:
    """Root folder for the tables, models and stream checkpoints that jobs write."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/ledgerlens"
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def table_path(spark: SparkSession, name: str) -> str:
    """Location of a named output table inside the warehouse."""
    return f"{warehouse(spark)}/tables/{name}"


def model_dir(spark: SparkSession, name: str) -> str:
    """Location of a saved model or fitted stage inside the warehouse."""
    return f"{warehouse(spark)}/models/{name}"


def stream_dir(spark: SparkSession, name: str) -> str:
    """Location of a stream's checkpoint inside the warehouse."""
    return f"{warehouse(spark)}/streams/{name}"
