"""The tree of openings that conversations share.

Conversations with the same turns are first collapsed into one weighted sequence.  Only
those sequences are then laid out prefix by prefix, so a dialogue that was stored a million
times costs as much as one.  A node is known by its depth and by 128 bits that sum up its
turns; texts are read once and not carried along.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croplens.llm.staging import staged

NODE = ["depth", "high", "low"]
#: A parent with more than this share of all nodes as children is sent to every executor;
#: there are fewer such parents than its reciprocal.
HOT_SHARE = 1 / 1000
#: Span of ids whose members are written as one piece of a list.
IDS_A_PIECE = 4096


class Trie(NamedTuple):
    """``nodes``: the node's key (depth, high, low), conv_id (its smallest member),
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens.  ``ends``: conv_id and,
    for each conversation, the key of the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, depth, high, low, words) for every node that a conversation passes through,
    the textless root included; ``words`` are those of the node's last text."""
    said = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = said.select("conv_id", F.row_number().over(in_order).cast("long").alias("depth"),
                           F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("said"),
                           F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = [F.bit_xor(F.xxhash64(F.lit(half), "depth", "said")).over(so_far).alias(half) for half in NODE[1:]]
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    root = [F.lit(0).cast("long").alias(c) for c in (*NODE, "words")]
    return numbered.select("conv_id", "depth", *summed, "words").union(ids.where("conv_id IS NOT NULL").distinct().select("conv_id", *root))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds parent_conv_id.  A common opening can have a third of all nodes as children, so
    the few parents with very many are looked up in a broadcast table."""
    known = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    most = HOT_SHARE * nodes.count()
    hot = known.where(F.col("n_children") > most).drop("n_children")
    rest = known.where((F.col("n_children") > 0) & (F.col("n_children") <= most)).drop("n_children")
    looked_up = nodes.join(F.broadcast(hot), "parent", "left")
    found = F.col("parent_conv_id").isNotNull() | (F.col("depth") == 0)
    return looked_up.where(found).unionByName(looked_up.where(~found).drop("parent_conv_id").join(rest, "parent"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The tree of all first turns of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, NULL first, then by role and text, so repeated rows
    are repeated turns.  NULL roles and texts count as empty; rows with a NULL conv_id are
    left out.  ``conversations`` may name further conv_ids, which have no turns and end at
    the root.  A node's ``saved_tokens`` are the words that storing each shared turn once
    would save in its subtree.  Without conversations there are no nodes."""
    paths = staged(_paths(turns, conversations), "conversation-paths")
    last = paths.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last")).select("conv_id", "last.*")
    sequences = staged(last.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "conversation-sequences")
    steps = paths.join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id")
    inner = steps.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    nodes = staged(steps.join(leaves, "conv_id", "left").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.max("words").alias("words")), "conversation-nodes")

    # Each node is counted on the path of its smallest member, and from there at every node above.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saves"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    placed = steps.join(own, ["conv_id", "depth"], "left").select(
        "conv_id", *NODE, F.sum("saves").over(upwards.rowsBetween(Window.unboundedPreceding, 0)).alias("saves"),
        F.lag("saves").over(upwards).isNotNull().cast("long").alias("child"), F.lead(F.struct(*NODE)).over(upwards).alias("parent"))
    placed = staged(placed, "conversation-steps")
    below = placed.groupBy(*NODE).agg(F.coalesce(F.sum("saves"), F.lit(0)).alias("saved_tokens"), F.sum("child").alias("n_children"))
    whole = staged(nodes.join(below, NODE).join(placed.select("conv_id", "depth", "parent"), ["conv_id", "depth"]), "conversation-trie")
    return Trie(_with_parents(whole).select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), last)


def list_digests(rows: DataFrame, keys: list[str], number: str) -> DataFrame:
    """For each value of the ``keys`` (long columns), the SHA-256 (as ``digest``, lower-case
    hex) of its different ``number``s in ascending order, joined by commas.

    Lists are written in pieces and hashed as they pass by, so that none is ever held whole."""
    piece: Column = F.floor(F.col(number) / IDS_A_PIECE)
    pieces = rows.groupBy(*keys, piece.alias("piece")).agg(F.array_join(F.sort_array(F.collect_set(number)), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for *here, ids in zip(*[batch[c].to_pylist() for c in (*keys, "ids")], strict=True):
                if here != key:
                    if sha:
                        done.append((*key, sha.hexdigest()))
                    key, sha = here, hashlib.sha256(ids.encode())
                else:
                    sha.update(f",{ids}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*keys, "digest"])
        if sha:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, sha.hexdigest())], [*keys, "digest"])

    return pieces.repartition(*keys).sortWithinPartitions(*keys, "piece").mapInArrow(digests, ", ".join(f"{k} long" for k in keys) + ", digest string")
