"""Benchmark passages in documents, found by a prefix-filtered join on shingles.

Benchmark items are cut into windows.  Every shingle of a window must occur wherever the
window does, so it is enough to look for one of them: the one that is rarest in the
documents.  Where it occurs, its place in the window says where the window would have to
begin; if that fits in the document, the words there are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplens.llm.staging import broadcast_if_small, has_few_rows, staged

#: Words of a shingle; windows of fewer words have one shingle of all their words.
SHINGLE = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII characters, in order."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingle_key(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, at + k) for k in range(length)])


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """(item_id, window, length): every run of ``width`` words of each item, or all its
    words if it has fewer; items without words have none."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return (items.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), width).alias("words"))
            .select("item_id", F.array_join("words", " ").alias("window"), F.size("words").alias("length"), "words").distinct())


def _window_shingles(windows: DataFrame) -> DataFrame:
    """(window, length, key, offset): the shingles of each different window."""
    by_length = F.lit(None).cast("long")
    for length in range(1, SHINGLE + 1):
        enough = F.col("length") >= length if length == SHINGLE else F.col("length") == length
        by_length = F.when(enough, _shingle_key(F.col("words"), F.col("offset"), length)).otherwise(by_length)
    offsets = F.sequence(F.lit(0), F.greatest(F.col("length") - SHINGLE, F.lit(0)))
    return (windows.select("window", "length", "words").distinct()
            .select("window", "length", "words", F.explode(offsets).alias("offset"))
            .select("window", "length", "offset", by_length.alias("key")))


def _document_shingles(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, at, key): for each word of each document and shingle length,
    the shingle that begins there.  Rows hold no words, so their size doesn't depend on the text's."""
    placed = (documents.select("doc_id", words_of(F.col("text")).alias("words"))
              .select("doc_id", "words", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word")))
    keys = F.array(*[_shingle_key(F.col("words"), F.col("at"), length) for length in range(1, SHINGLE + 1)])
    return placed.select("doc_id", "n_words", "at", F.explode(keys).alias("key"))


def contaminated_words(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """For each document, how much of it repeats windows of ``width`` benchmark words.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text.  Returns doc_id,
    n_words, n_hit (words inside any occurrence of a window) and items (the sorted ids, as
    text, of items with an occurring window).  NULL texts have no words; items without
    words, or with a NULL id, aren't looked for.  Rows that repeat a doc_id are merged."""
    windows = staged(benchmark_windows(benchmark.where("item_id IS NOT NULL"), width), "windows")
    shingles = staged(_window_shingles(windows), "window-shingles")
    wanted = broadcast_if_small(shingles.select("key").distinct())
    counts = _document_shingles(documents).join(wanted, "key").groupBy("key").agg(F.count("*").alias("n"))
    rarest = (shingles.join(counts, "key", "left").groupBy("window", "length")
              .agg(F.min_by(F.struct("key", "offset"), F.struct(F.coalesce("n", F.lit(0)), "key", "offset")).alias("first"))
              .select("length", "first.key", "first.offset").distinct())
    prefixes = broadcast_if_small(staged(rarest, "rarest-shingles"))
    start = F.col("at") - F.col("offset")
    found = staged(_document_shingles(documents).join(prefixes, "key").where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
                   .select("doc_id", start.alias("start"), "length").distinct(), "window-places")
    # Words are looked up only where a window may be, and only in documents that have such a place.
    places = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    texts = (documents.select("doc_id", "text").join(F.broadcast(places) if has_few_rows(found) else places, "doc_id")
             .select("doc_id", words_of(F.col("text")).alias("words"), "places"))
    there = F.transform("places", lambda p: F.struct(p.start.alias("start"), (p.start + p.length).alias("stop"),
                                                     F.array_join(F.slice("words", p.start + 1, p.length), " ").alias("window")))
    matched = texts.select("doc_id", F.inline(there)).join(windows.select("window", "item_id"), "window")
    merged = F.aggregate(
        "spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda a, s: F.struct((a.hit + F.greatest(F.lit(0), s.stop - F.greatest(s.start, a.upto))).alias("hit"),
                              F.greatest(a.upto, s.stop).alias("upto")))
    hits = (matched.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"),
                                          F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
            .select("doc_id", merged.hit.cast("long").alias("n_hit"), "items"))
    sizes = documents.groupBy("doc_id").agg(F.max(F.size(words_of(F.col("text")))).cast("long").alias("n_words"))
    return (sizes.join(hits, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))
