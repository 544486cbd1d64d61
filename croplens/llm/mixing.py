"""A training mix that draws sources by target weight.

The words of each source form one stream, packed into blocks of fixed length.  A source's
blocks are spread over the shards of the mix by a multinomial draw, and each slot in turn
takes a block by way of a pseudorandom permutation of the source's block numbers, so that
no block comes again before all others of its source have come.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from croplens.llm.staging import staged
from croplens.llm.words import mix

BLOCK_WORDS = 64
#: Blocks of an output shard on average.
SHARD_BLOCKS = 8192
#: Parts of a source whose words are counted up side by side.
STRANDS = 1024
_WORD = r"[^\x20\x09-\x0D]+"


def mixture_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The words that each source of ``sizes`` (source, source_size) gives to the mix.

    Sources take the weights in turn, by code point, NULL last, and divide ``share`` times
    all words by them.  None gives more than ``most`` times its size; what it can't give
    goes to the others by weight.  Returns source, source_size, source_no and target.
    The windows run over one row per source."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    ranked = (sizes.withColumn("source_no", number)
              .withColumn("weight", F.get(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights)))
              .withColumn("most", F.col("source_size") * F.lit(most)))
    # In order of how soon a source is exhausted, all that give their most come first.
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    # The level rises up to the first source that can give its share, and falls after it.
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "source_no", F.least("most", F.col("weight") * F.col("level")).alias("target")))


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Maps each index below its ``size`` to another, one to one for each seed: a Feistel
    network over the next power of four, repeated until the result is in range."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.astype(np.uint64), np.ones(len(index), bool)
    while open_.any():
        x, h, m, s = out[open_], half[open_], mask[open_], seed[open_]
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + s * np.uint64(2 * turn + 1) + np.uint64(turn)) & m)
        out[open_] = (left << h) | right
        open_ = out >= size.astype(np.uint64)
    return out.astype(np.int64)


@F.arrow_udf(LongType())
def _block_of_slot(slot: pa.Array, n_blocks: pa.Array, source_no: pa.Array) -> pa.Array:
    slot, size, source = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (slot, n_blocks, source_no))
    seed = mix(source.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + (slot // size).astype(np.uint64))
    return pa.array(permuted(slot % size, size, seed))


def _slots_of_shards(n_shards: int, seed: int):
    """For each source, its multinomial share of every output shard as a range of slots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_no, n_blocks, n_slots in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                counts = np.random.default_rng([seed, source_no]).multinomial(n_slots, np.full(n_shards, 1 / n_shards))
                used, ends = np.flatnonzero(counts), np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), source_no)), pa.array(np.full(len(used), n_blocks)), pa.array(used), pa.array((ends - counts)[used]), pa.array(ends[used])],
                    ["source_no", "n_blocks", "shard", "first", "stop"])
    return run


#: Slots that one task lays out.
TASK_SLOTS = 100_000


def mix_sources(documents: DataFrame, seed: int = 1, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Draws a mix of ``documents`` (doc_id, source, text) by ``mixture_targets``.

    Returns two tables.  The first has doc_id, size (words between white space), and its
    source's source_size and target for every document.  The second lists the mix: shard,
    place (sorts a shard so that sources alternate), doc_id, pass (how often the source had
    been used up before), first_word and n_words, a piece for each document in a block.
    Equal seeds give equal mixes.  NULL texts have no words; NULL is a source of its own.
    doc_id should be unique; rows that repeat one are told apart in the first table only."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("long")
    sizes = staged(documents.select("doc_id", "source", words.alias("size")), "document-words")
    sources = staged(mixture_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "mixture")
    placed = (sizes.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("strand", F.pmod(F.xxhash64("doc_id"), F.lit(STRANDS))))
    upto = Window.partitionBy("source_no").orderBy("strand").rowsBetween(Window.unboundedPreceding, -1)
    strands = (placed.groupBy("source_no", "strand").agg(F.sum("size").alias("words"))
               .select("source_no", "strand", F.coalesce(F.sum("words").over(upto), F.lit(0)).alias("before")))
    within = Window.partitionBy("source_no", "strand").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    block_start = F.greatest("begin", F.col("block") * block_words)
    pieces = (placed.where("size > 0").join(strands, ["source_no", "strand"]).withColumn("begin", begin).withColumn("stop", F.col("begin") + F.col("size"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("stop") - 1) / block_words))))
              .select("source_no", "block", "doc_id", (block_start - F.col("begin")).alias("first_word"),
                      (F.least("stop", (F.col("block") + 1) * block_words) - block_start).alias("n_words")))
    # The last block of a source may be short, so slots are counted in mean block lengths.
    n_blocks = F.ceil(F.col("source_size") / block_words)
    plan = (sources.where("source_size > 0")
            .select("source_no", n_blocks.alias("n_blocks"), F.round(F.col("target") / F.col("source_size") * n_blocks).cast("long").alias("n_slots"))
            .where("n_slots > 0"))
    all_slots = plan.agg(F.sum("n_slots")).first()[0] or 1
    n_shards = -(-all_slots // SHARD_BLOCKS)
    slots = (plan.mapInArrow(_slots_of_shards(n_shards, seed), "source_no long, n_blocks long, shard long, first long, stop long")
             .repartition(-(-all_slots // TASK_SLOTS), "source_no", "shard")
             .select("source_no", "n_blocks", "shard", F.explode(F.sequence("first", F.col("stop") - 1)).alias("slot"))
             .select("source_no", "shard", "slot", F.floor(F.col("slot") / F.col("n_blocks")).alias("pass"),
                     _block_of_slot("slot", "n_blocks", "source_no").alias("block")))
    # Spark can't foresee how many rows the ranges of slots become, so it is told not to broadcast them.
    mixed = (slots.hint("merge").join(pieces, ["source_no", "block"])
             .select("shard", F.xxhash64("source_no", "slot").alias("place"), "doc_id", "pass", "first_word", "n_words"))
    return placed.select("doc_id", "size", "source_size", "target"), mixed


@F.arrow_udf(StringType())
def _words_between(text: pa.Array, ranges: pa.Array) -> pa.Array:
    """The given ranges of words of each text, a line for each unbroken run."""
    out = []
    for body, parts in zip(text, ranges.to_pylist(), strict=True):
        body = body.as_py()
        places = [(m.start(), m.end()) for m in re.finditer(_WORD, body)]
        runs: list[list[int]] = []
        for part in parts:
            if runs and runs[-1][1] == part["first_word"]:
                runs[-1][1] += part["n_words"]
            else:
                runs.append([part["first_word"], part["first_word"] + part["n_words"]])
        out.append(body if runs == [[0, len(places)]] else "\n".join(body[places[a][0]:places[b - 1][1]] for a, b in runs))
    return pa.array(out, pa.string())


def mixed_documents(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The texts that a mix takes, in the columns of ``documents``.

    A document comes once for each pass over its source that takes words from it, with
    those words as text and their length as n_chars, if there is such a column."""
    taken = mixed.groupBy("doc_id", "pass").agg(F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("ranges"))
    texts = documents.join(taken.select(F.col("doc_id").alias("taken_id"), "ranges"), F.col("doc_id") == F.col("taken_id"))
    text = _words_between(documents["text"], F.col("ranges"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in documents.columns else {})
    return texts.select(*[changed[c].alias(c) if c in changed else documents[c] for c in documents.columns])
