"""From raw documents to the shards of a training corpus.

The stages drop documents of poor quality, near-duplicates and documents that
hold benchmark items, mix the sources to their target weights, and deal what
the mix takes to shards.  Each stage takes (spark, docs, sf_dir) and returns
documents with their columns; the last adds size, shard and slot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.llm.decontamination import mark_leaks
from tenantlens.llm.mixing import cycled_weights, mix_sources
from tenantlens.llm.near_duplicates import drop_near_duplicates
from tenantlens.llm.quality import score_quality, training_labels
from tenantlens.llm.sharding import shard_documents
from tenantlens.llm.tables import read_table
from tenantlens.session import checkpoint_root

#: Documents are rejected only when the classifier holds poor quality for likelier.
REJECTED_BELOW = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = score_quality(docs, training_labels(spark, sf_dir), name="__score")
    return scored.where(F.col("__score") >= REJECTED_BELOW).drop("__score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80% of their five-word shingles."""
    return drop_near_duplicates(docs, length=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    marked = mark_leaks(docs, read_table(spark, sf_dir, "benchmark"), name="__leaks")
    return marked.where(F.size("__leaks") == 0).drop("__leaks")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their weights in a mix of 150% of all words, within two epochs."""
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("__row"))
    mixed = mix_sources(rows, cycled_weights(), budget_share=1.5, max_epochs=2.0).where("copies > 0")
    return mixed.select("__row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("__copy")).select("__row.*")


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard, of 24 with nearly equal bytes, and its slot there.
    The copies that the mix made of a document are spread, so that training meets them far apart."""
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return shard_documents(docs.withColumn("__copy", F.row_number().over(same)), 24, copy="__copy").drop("__copy")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder.  Each stage's result
    is written below the shared checkpoint folder, and the next one reads it."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
