"""Shards of near equal size by vector bin packing.

Equal texts form a group. Each group weighs three things at once: bytes, tokens and
rows. A group goes, heaviest first, to the shard where the dot product of its weights
with the free capacity is highest, of those with room for it. Heavy groups, of which
there can only be a few for each shard, are placed one by one on the driver. All others
are first hashed into a fixed number of parcels, whose weights Spark sums up, and the
parcels are placed. Only a group that no shard has room for is spread, by document id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged

PARCELS = 4096
HEAVY = 8  # a group with over 1/8 of a shard's bytes or rows is placed on its own
SLOT_PARTS = 512


def place(weights: np.ndarray, free: np.ndarray, must: bool = True) -> np.ndarray:
    """The shard of each row of ``weights``; ``free`` is each shard's capacity, and shrinks accordingly.

    The first column matters most: where no shard has room in all columns, room in the first one decides,
    and at last the most room in it. Without ``must``, such a row is left out instead, as -1.
    """
    out = np.full(len(weights), -1)
    for i in np.argsort(-weights.max(1, initial=0), kind="stable"):
        room = free >= weights[i]
        fits = room.all(1)
        if not fits.any():
            if not must:
                continue
            fits = room[:, 0] if room[:, 0].any() else free[:, 0] == free[:, 0].max()
        out[i] = np.argmax(np.where(fits, free @ weights[i], -np.inf))
        free[out[i]] -= weights[i]
    return out


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Assign every document to one of ``shards`` shards that are near equal in bytes, tokens and rows.

    ``docs`` has ``doc_id`` and ``text``. Returns doc_id, size (bytes of the text in UTF-8 plus 1),
    text_crc32 (of those bytes; 0 for null and empty texts), shard (from 0) and slot (from 0 without
    gaps within the shard). Documents with equal texts share a shard, unless no shard has room for
    all their bytes, tokens and rows; null and empty texts count as equal.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    ), "document-sizes")
    spark = docs.sparkSession
    weigh = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    totals = np.array([x or 0 for x in narrow.agg(*weigh).first()], float)
    shares = lambda rows: np.array([tuple(r)[1:] for r in rows], float).reshape(-1, 3) / np.maximum(totals, 1)
    free = np.full((shards, 3), 1 / shards)

    least = totals / shards / HEAVY
    heavy = narrow.groupBy("text_hash").agg(*weigh).where(
        (F.col("rows") > 1) & ((F.col("bytes") > least[0]) | (F.col("rows") > least[2]))
    ).orderBy("text_hash").collect()  # at most 2 * HEAVY for each shard
    own = [(r["text_hash"], int(s)) for r, s in zip(heavy, place(shares(heavy), free, must=False))]
    own = spark.createDataFrame(own, "text_hash long, own_shard int")

    # A heavy group that no shard has room for has -1 here, and goes to the parcels by document.
    # Groups placed above are parcels of their own, numbered below 0 by their shard.
    key = F.when(F.col("own_shard") == -1, F.xxhash64("doc_id", "text_hash")).otherwise(F.xxhash64("text_hash"))
    parted = narrow.join(F.broadcast(own), "text_hash", "left").withColumn(
        "parcel", F.when(F.coalesce("own_shard", F.lit(-1)) == -1, F.pmod(key, F.lit(PARCELS))).otherwise(
            -1 - F.col("own_shard")))
    sums = parted.where("parcel >= 0").groupBy("parcel").agg(*weigh).orderBy("parcel").collect()
    placed = [(int(r["parcel"]), int(s)) for r, s in zip(sums, place(shares(sums), free))]
    where = spark.createDataFrame(placed + [(-1 - s, s) for s in range(shards)], "parcel long, shard int")
    sharded = parted.join(F.broadcast(where), "parcel").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_PARTS)))
    # slots: rows before this part of the shard, and then the place within the part
    counts = sharded.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = counts.select("shard", "part", (
        F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_hash")
    return sharded.join(F.broadcast(before), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.row_number().over(order) - 1).alias("slot"))
