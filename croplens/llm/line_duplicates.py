"""Repeated passages removed line by line.

Every three consecutive lines are one window.  A window that occurs more than once in the
corpus stays where it comes first, by document and line; the lines under its later
occurrences are removed.  A long text of one or two lines is one window as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
#: A text of fewer lines than a window is one itself if it has more words than this.
SHORT_WORDS = 50


def _windows(documents: DataFrame) -> DataFrame:
    """(doc_id, at, length, key_a, key_b): all windows that hold more than white space."""
    whole = (F.size("lines") < WINDOW) & (F.regexp_count("text", F.lit(r"\S+")) > SHORT_WORDS)
    lines = (documents.select("doc_id", "text", F.split("text", "\n").alias("lines"))
             .select("doc_id", "lines", F.when(whole, F.size("lines")).otherwise(WINDOW).alias("length"))
             .select("doc_id", "lines", "length", F.posexplode("lines").alias("at", "line"))
             .where(F.col("at") <= F.size("lines") - F.col("length")))
    window = [F.get("lines", F.col("at") + k) for k in range(WINDOW)]
    # Two hashes with different seeds: 128 bits tell any number of windows apart.
    return (lines.where(F.concat_ws("", *window).rlike(r"\S"))
            .select("doc_id", "at", "length", F.xxhash64(*window).alias("key_a"), F.xxhash64(F.lit(1), *window).alias("key_b")))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) without the lines of passages that came before.

    Returns doc_id, n_lines, n_removed and the remaining text.  Lines end in a line feed.
    Where a passage overlaps its own first occurrence, only what lies beyond that goes.
    A text of one or two lines and over 50 words goes if an earlier text has the same lines
    and no others; shorter ones have no window and stay as they are, as do empty ones.  NULL stays NULL with 0 lines.  doc_id should be unique: rows that repeat one count as
    the same place and lose the same lines."""
    documents = documents.select("doc_id", "text")
    windows = _windows(documents)
    first = (windows.groupBy("key_a", "key_b").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first")).where("n > 1"))
    overlap = F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("first.at") + WINDOW).otherwise(0)
    covered = (windows.join(first, ["key_a", "key_b"])
               .where(F.struct("doc_id", "at") != F.col("first"))
               .select("doc_id", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("line"), overlap.alias("beyond"))
               .where("line >= beyond")
               .groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("removed")))
    lines = F.split("text", "\n")
    joined = documents.join(covered, "doc_id", "left").select("doc_id", "text", "removed", lines.alias("lines"))
    # The lines between one removed line and the next, as slices.
    edges = F.concat(F.array(F.lit(-1)), "removed", F.array(F.size("lines")))
    rest = F.flatten(F.transform(F.sequence(F.lit(0), F.size("removed")), lambda k: F.slice(
        "lines", F.get("edges", k) + 2, F.get("edges", k + 1) - F.get("edges", k) - 1)))
    return (joined.withColumn("edges", edges)
            .select("doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
                    F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text")))
