"""Writing job outputs to the warehouse and reading them back.

A table is a folder of versions. Every overwrite writes a new version folder
and readers take the newest complete one, so

* a DataFrame already reading an older version keeps working while a later
  job replaces the table;
* a write that fails half-way never damages the version readers see.

Appends go to one ``_append`` folder. Old versions are left for a retention
policy of the warehouse to remove.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import table_path

VERSION_PREFIX = "_v="
APPEND_FOLDER = "_append"


def _fs_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(hpath)]


def _complete(spark: SparkSession, path: str) -> bool:
    return any(name == "_SUCCESS" for name, _ in _fs_children(spark, path))


def latest_version(spark: SparkSession, name: str) -> str | None:
    """Folder of the newest complete version of a table, or None."""
    base = table_path(spark, name)
    versions = sorted(n for n, is_dir in _fs_children(spark, base) if is_dir and n.startswith(VERSION_PREFIX))
    for v in reversed(versions):
        if _complete(spark, f"{base}/{v}"):
            return f"{base}/{v}"
    return None


def new_version_path(spark: SparkSession, name: str) -> str:
    """A fresh version folder for a table, ordered after every earlier one."""
    stamp = f"{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
    return f"{table_path(spark, name)}/{VERSION_PREFIX}{stamp}"


def write_table(spark: SparkSession, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as the named Parquet table and return the table as written.

    Reading the written table back cuts the lineage: later stages start from
    the files, so a lost executor never forces the upstream work to rerun.
    """
    if mode == "append":
        path = f"{table_path(spark, name)}/{APPEND_FOLDER}"
        df.write.mode("append").parquet(path)
        return spark.read.parquet(path)
    path = new_version_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_written(spark: SparkSession, name: str) -> DataFrame:
    """A table written earlier by ``write_table`` (its newest version, or its appended rows)."""
    latest = latest_version(spark, name)
    if latest is not None:
        return spark.read.parquet(latest)
    return spark.read.parquet(f"{table_path(spark, name)}/{APPEND_FOLDER}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """True if the table has a complete version or appended rows."""
    if latest_version(spark, name) is not None:
        return True
    return bool(_fs_children(spark, f"{table_path(spark, name)}/{APPEND_FOLDER}"))
