"""Exactly-once file sinks for ``foreachBatch``.

Each micro-batch is written to its own folder named by the batch id, with
mode ``overwrite``. When a stream restarts, Spark replays the last
uncommitted batch with the same id, so the replay replaces its own earlier,
possibly partial, output: nothing is lost and nothing is written twice.

``append`` sinks are read back as the union of all batch folders. ``update``
sinks hold, per batch, the rows of the keys whose aggregate changed; the
current table keeps, per key, the row of the latest batch. ``compact`` writes
that current table as a base (``<path>__base/upto=<batch>``), after which a
read takes the newest complete base plus only the batches written after it,
so a long-running stream is not re-read from its first batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch"


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch with ``write_batch``."""

    def run(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return run


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by an append sink."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).drop(BATCH_COLUMN)


def _children(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def _latest_base(spark: SparkSession, path: str) -> int | None:
    base_root = f"{path.rstrip('/')}__base"
    done = []
    for name in _children(spark, base_root):
        if name.startswith("upto=") and "_SUCCESS" in _children(spark, f"{base_root}/{name}"):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of an update sink: per key, the row from the latest batch."""
    rows = spark.read.parquet(path)
    upto = _latest_base(spark, path)
    if upto is not None:
        base = spark.read.parquet(f"{path.rstrip('/')}__base/upto={upto}").withColumn(BATCH_COLUMN, F.lit(upto))
        rows = base.unionByName(rows.where(F.col(BATCH_COLUMN) > upto).select(*base.columns))
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> int | None:
    """Write the current rows of an update sink as a base; returns the last batch it covers."""
    last = spark.read.parquet(path).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None or last == _latest_base(spark, path):
        return last
    read_latest(spark, path, keys).write.mode("overwrite").parquet(f"{path.rstrip('/')}__base/upto={last}")
    return last
