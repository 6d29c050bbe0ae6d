"""Turn the raw documents into token ids for training.

Four stages run one after another; each works on all rows that the one before kept:
drop documents of poor quality, keep one document of each group of near-duplicates,
repeat or leave out documents so that sources have their target weights, and encode
the texts. ``run`` writes the result of every stage to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, jobs, mixing, near_documents, quality
from ledgerlens.llm.storage import staged


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``dropped``."""
    ids = dropped.select(F.col("doc_id").alias("dropped_id"))
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on all labels, scores below the threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, quality.quality_scores(docs, labels, jobs.QUALITY_THRESHOLD).where("predicted = 0"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word shingles.

    Of rows that repeat both id and text, one is kept.
    """
    found = near_documents.near_duplicates(docs, shingle_words=5, percent=80)
    dropped = staged(found.where("not kept").select("doc_id"), "dropped")
    ids = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    repeated = staged(ids.select("doc_id"), "repeated")
    again = docs.join(repeated.withColumnRenamed("doc_id", "repeated_id"), F.col("doc_id") == F.col("repeated_id"), "left_semi")
    return _without(docs, dropped.unionByName(repeated)).unionByName(
        _without(again, dropped).dropDuplicates(["doc_id", "text"]))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the mix of its source takes it; others are left out."""
    mix = mixing.mix_with_sources(docs, (5, 2, 1), most_repeats=3).where("copies > 0")
    # documents without an id share one place in the mix of their source
    copies = mix.groupBy(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source")).agg(
        F.max("copies").alias("taken_copies"))
    same_source = docs["source"].cast("string").eqNullSafe(copies["taken_source"])
    return (
        docs.join(copies, docs["doc_id"].eqNullSafe(copies["taken_id"]) & same_source)
        .withColumn("taken_copies", F.explode(F.sequence(F.lit(1).cast("long"), "taken_copies")))
        .select(*(docs[c] for c in docs.columns))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids."""
    return bpe.encode_texts(docs, jobs.tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
