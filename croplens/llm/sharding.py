"""Shards of nearly equal size that keep equal texts together.

Documents fall into ordered groups by a hash of their text.  A binary search over the
group sizes finds the smallest capacity with which the groups, in order, fill the given
number of shards, and the cuts are placed within that capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplens.llm.staging import staged

#: Ordered atomic groups.  Their sizes are all that reaches the driver.
GROUPS = 1 << 17
#: Parts of a shard that are numbered side by side.
STRANDS = 1024


def _reach(sums: list[int], start: int, capacity: int) -> int:
    """The furthest cut so that the groups from ``start`` up to it fit in ``capacity``."""
    return bisect_right(sums, sums[start] + capacity) - 1


def smallest_capacity(sizes: list[int], n_shards: int) -> int:
    """The smallest capacity that lets ``sizes``, in order, fill at most ``n_shards``."""
    sums = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(n_shards):
            at = _reach(sums, at, capacity)
        return at == len(sizes)

    low, high = max([*sizes, -(-sums[-1] // n_shards)]), sums[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def shard_cuts(sizes: list[int], n_shards: int) -> list[int]:
    """The group at which each shard but the first begins.

    No shard exceeds the smallest capacity.  Within it, each cut is as near as the later
    shards allow to an even share of what is left, so that the last shard isn't short."""
    sums, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, n_shards)
    needed = [len(sizes)]  # from the end: the first group that the last k shards can hold
    for _ in range(n_shards - 1):
        needed.append(bisect_left(sums, sums[needed[-1]] - capacity))
    cuts, at = [], 0
    for left in range(n_shards, 1, -1):
        even = sums[at] + (sums[-1] - sums[at]) / left
        near = bisect_left(sums, even)
        if near and even - sums[near - 1] < sums[min(near, len(sizes))] - even:
            near -= 1
        at = min(max(near, needed[left - 1], at), _reach(sums, at, capacity))
        cuts.append(at)
    return cuts


def shard_documents(documents: DataFrame, n_shards: int = 24) -> DataFrame:
    """Assigns every row of ``documents`` (doc_id, text) to a shard from 0.

    Returns doc_id, size (UTF-8 bytes of the text plus 8 for the key), text_crc32, shard
    and slot, which numbers the rows of a shard from 0 without gaps.  Equal texts share a
    shard; NULL counts as the empty text.  Repeated rows each get a slot.  Shards can stay
    empty when there are fewer different texts than shards."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                                   F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group")), "document-sizes")
    sizes = [0] * GROUPS
    for group, size in rows.groupBy("group").agg(F.sum("size")).collect():
        sizes[group] = size
    shard = sum((F.when(F.col("group") >= cut, 1).otherwise(0) for cut in shard_cuts(sizes, n_shards)), F.lit(0))
    rows = rows.withColumn("shard", shard.cast("int")).withColumn("strand", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(STRANDS)))
    before = Window.partitionBy("shard").orderBy("strand").rowsBetween(Window.unboundedPreceding, -1)
    strands = (rows.groupBy("shard", "strand").agg(F.count("*").alias("n"))
               .select("shard", "strand", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("shard", "strand").orderBy("doc_id", "text_crc32", "size")
    # At most n_shards * STRANDS rows, whatever the size of the table.
    return (rows.join(F.broadcast(strands), ["shard", "strand"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.row_number().over(within) - 1).alias("slot")))
