"""Prepares a corpus for training: filters it, removes copies, mixes and shards it.

Each stage takes a session, the documents left so far and the folder of stored tables, and
returns the documents that go on, in the same columns; the last returns their shards.
``run`` writes each stage's result to the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplens.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from croplens.llm.staging import staged
from croplens.sources.tables import read_table

TOXIC = 0.7
SHARDS = 24


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones doesn't call toxic."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < TOXIC)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest doc_id."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a benchmark item."""
    hit = decontamination.contaminated_words(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The texts that a weighted mix of the sources takes from the documents."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs)[1])


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, shard and slot."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mixture", mixed),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
