"""Entry points that apply one corpus operator each to the stored tables.

Each function takes a session and the folder that holds the Parquet tables, reads the
whole table and returns a DataFrame with a row for each document, page or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplens.llm import (decontamination, exact_duplicates, language_model, line_duplicates, mixing, near_duplicates,
                          private_data, sharding, token_alignment, toxicity, warc)
from croplens.session import new_run_folder
from croplens.sources.tables import read_table

#: Documents that score this much or more count as toxic.
TOXIC = 0.7


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data or terms that give it away."""
    found = private_data.find_private_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, out of 24 of nearly equal bytes."""
    rows = sharding.shard_documents(read_table(spark, data_dir, "documents"), 24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third by hash is never trained on."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten words or more of a benchmark item."""
    found = decontamination.contaminated_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages written to WARC archives and read back."""
    path = new_run_folder(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    return warc.archived_pages(warc.read_chunks(spark, path))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    documents, mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    taken = mixed.groupBy(F.col("doc_id").alias("taken_id")).agg(F.sum("n_words").alias("taken"))
    return (documents.join(taken, F.col("doc_id") == F.col("taken_id"), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    found = near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), width=4, percent=80)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_duplicates.without_repeated_lines(read_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document."""
    found = token_alignment.token_alignment(read_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("groups", "groups_sha256")


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is to a model that learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = language_model.score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn")))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
