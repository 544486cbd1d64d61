"""Near-duplicate documents: MinHash candidates confirmed on full shingle sets.

One hash of every shingle fills all bins of a signature (one-permutation hashing);
empty bins borrow from filled ones in an order fixed per bin (optimal densification).
Documents that agree in all bins of a band meet in a bucket.  A bucket gives each
member a link to the bucket's centre and to its next few neighbours in a fixed order, so
the number of pairs grows with the members and not with their square.  Pairs whose
signatures are far apart go; all others are compared on their whole shingle sets.  Once
groups are known, documents of different groups that still share buckets are compared
again, with other neighbours in every bucket.

Neighbours alone miss links in crowded buckets.  So wherever such a bucket still holds
several groups, its documents are looked up by their rarest shingles: of two similar
sets, each has a shared shingle among its first few in any common order.  That finds
every remaining link between groups without pairing all members.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croplens.llm.components import connected_components
from croplens.llm.staging import broadcast_if_small, staged
from croplens.llm.words import hashed_words, mix, shingles

#: With 32 bands of 5 bins, a pair of similarity 0.8 misses every band about 3 times
#: in a million, and one of similarity 0.3 meets in one with 7 %.
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
#: Neighbours in a bucket that a member is compared with besides the centre, and those
#: looked at for other groups the second time, when few documents are left to place.
NEIGHBOURS, NEIGHBOURS_AGAIN = 2, 5
#: Members of a bucket that are ordered together; each bucket parts them differently.
RUN = 10_000

#: Bits of a document's sketch, one of each of the first bins.  Sets smaller than
#: ``SKETCHED`` fill too few bins for a judgement by sketch.
SKETCH_BITS, SKETCHED = 128, 200
#: Further bits of the sketch: whether an odd number of shingles hashes to each.  A
#: shingle that only one of two sets has changes one of them, so as many bits differ at
#: most as there are such shingles.  That tells small sets apart without losing a pair.
PARITY_BITS = 256

#: At first buckets order documents by their id XOR this number, which also gives the id back.
ORDER = 0x2545F4914F6CDD1D

_EMPTY = np.uint64(2**64 - 1)
_BORROW = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_ROW_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit key per band, and the sketch, of each non-empty set of shingle hashes."""
    signature = np.full((len(sets), BINS), _EMPTY)
    values = mix(np.concatenate(sets))
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    np.minimum.at(signature.reshape(-1), owner * BINS + (values % np.uint64(BINS)).astype(np.int64), values // np.uint64(BINS))
    filled = signature != _EMPTY
    row, column = np.nonzero(~filled)
    result = signature.copy()
    for attempt in range(BINS):
        if not len(row):
            break
        source = _BORROW[column, attempt]
        found = filled[row, source]
        result[row[found], column[found]] = signature[row[found], source[found]]
        row, column = row[~found], column[~found]
    bands = result.reshape(len(sets), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(ROWS):
        keys = mix(keys * _ROW_STEP + bands[:, :, k])
    shingles_at = np.bincount(owner * PARITY_BITS + (values % np.uint64(BINS * PARITY_BITS) // np.uint64(BINS)).astype(np.int64),
                              minlength=len(sets) * PARITY_BITS).reshape(len(sets), PARITY_BITS)
    sketch = np.packbits(np.concatenate([result[:, :SKETCH_BITS] & np.uint64(1), shingles_at.astype(np.uint64) & np.uint64(1)], axis=1).astype(bool), axis=1)
    return keys.view(np.int64), sketch.view(np.int64)


def _shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    found = shingles(hashed_words(column), width)
    return [np.unique(found.values[a:b]) for a, b in zip(found.starts[:-1], found.starts[1:], strict=True)]


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = _shingle_sets(part["text"], width)
                some = [s for s in sets if len(s)]
                found = iter(zip(*signatures(some), strict=True) if some else ())
                bands, sketches = zip(*[next(found) if len(s) else (None, None) for s in sets], strict=True)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "set_id", "bands", "sketch"])
    return run


def _similar(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                keep = []
                for a, b in zip(_shingle_sets(part["text_u"], width), _shingle_sets(part["text_v"], width), strict=True):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
                yield part.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return run


def _sketch_limit(percent: int) -> int:
    """Differing sketch bits that similar documents stay below but for one pair in a
    million: a bit differs with half the dissimilarity, taken five deviations up."""
    differs = (1 - percent / 100) / 2
    return ceil(SKETCH_BITS * differs + 5 * sqrt(SKETCH_BITS * differs * (1 - differs))) + 1


def _candidates(sets: DataFrame, again: bool = False) -> DataFrame:
    """Distinct pairs u < v of different groups out of all buckets of ``sets`` (doc_id,
    bands, known).  The second time each bucket has an order of its own and no centre."""
    members = (sets.select("doc_id", "known", F.explode("bands").alias("key"))
               .withColumn("place", F.xxhash64("doc_id", "key") if again else F.col("doc_id").bitwiseXOR(F.lit(ORDER))))
    buckets = members.groupBy("key").agg(F.count("*").alias("n"), F.min("place").alias("first")).where("n > 1")
    runs = F.pmod(F.xxhash64("key", "doc_id"), F.floor(F.col("n") / RUN) + 1)
    order = Window.partitionBy("key", "run").orderBy("place")
    centre = F.col("first").bitwiseXOR(F.lit(ORDER))
    others = [F.lag(F.struct("doc_id", "known"), k).over(order) for k in range(1, (NEIGHBOURS_AGAIN if again else NEIGHBOURS) + 1)]
    if not again:
        others.append(F.struct(centre.alias("doc_id"), centre.alias("known")))
    return (members.join(buckets, "key").withColumn("run", runs)
            .select("doc_id", "known", F.array(*others).alias("others"))
            .select("doc_id", F.explode(F.filter("others", lambda other: other.known != F.col("known"))).alias("other"))
            .select(F.least("doc_id", "other.doc_id").alias("u"), F.greatest("doc_id", "other.doc_id").alias("v")).distinct())


def _crowded(sets: DataFrame) -> DataFrame:
    """(doc_id, known, astray): members of buckets with several groups and more members
    than the second comparison pairs in full; ``astray`` if outside the largest group of
    one.  Each missing link has such a document at one end at least."""
    members = sets.select("doc_id", "known", F.explode("bands").alias("key"))
    buckets = staged(members.groupBy("key", "known").agg(F.count("*").alias("n"))
                     .groupBy("key").agg(F.sum("n").alias("members"), F.count("*").alias("groups"), F.max_by("known", "n").alias("main"))
                     .where((F.col("groups") > 1) & (F.col("members") > NEIGHBOURS_AGAIN + 1)).select("key", "main"), "crowded-buckets")
    return members.join(broadcast_if_small(buckets), "key").groupBy("doc_id", "known").agg(F.max(F.col("known") != F.col("main")).alias("astray"))


def _shingle_lists(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = _shingle_sets(part["text"], width)
                keys = [int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["known"], part["astray"], pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "known", "astray", "set_key", "size", "shingles"])
    return run


def _remaining(texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs u < v of different groups in crowded buckets of ``sets``, with all that are
    similar enough among them.

    Shingles are put in one order: first those that only one group has, which can't be
    shared, then the others from rare to common.  If the first shared one comes late in
    either set, too few are left to be shared."""
    crowded = staged(_crowded(sets), "crowded-documents")
    lists = staged(texts.join(broadcast_if_small(crowded), "doc_id")
                   .mapInArrow(_shingle_lists(width), "doc_id long, known long, astray boolean, set_key long, size long, shingles array<long>"), "shingle-lists")
    shared = (lists.select("known", F.explode("shingles").alias("shingle")).groupBy("shingle")
              .agg(F.count("*").alias("n"), F.min("known").alias("low"), F.max("known").alias("high")).where("low <> high").select("shingle", "n"))
    ordered = (lists.select("set_key", F.explode("shingles").alias("shingle")).join(shared, "shingle")
               .groupBy("set_key").agg(F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("ordered")))
    own = F.col("size") - F.size("ordered")
    reach = F.floor((100 - percent) * F.col("size") / 100) + 1 - own
    first = staged(lists.drop("shingles").distinct().join(ordered, "set_key").where(reach > 0)
                   .select("doc_id", "known", "astray", "size", own.alias("own"), F.posexplode(F.slice("ordered", F.lit(1), reach.cast("int"))).alias("at", "entry"))
                   .select("entry.shingle", "doc_id", "known", "astray", "size", (F.col("size") - F.col("own") - F.col("at")).alias("left")), "first-shingles")
    # The smaller of two sets needs a larger part of its shingles shared.
    small = first.where((100 + percent) * F.col("left") >= 2 * percent * F.col("size"))

    def meeting(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = (side.toDF("shingle", *(f"{name}_{end}" for name in side.columns[1:])) for side, end in ((a, "a"), (b, "b")))
        enough = percent * (F.col("size_a") + F.col("size_b"))
        return (a.join(b, "shingle").where("known_a <> known_b AND size_a <= size_b")
                .where((100 + percent) * F.least("left_a", "left_b") >= enough)
                .select(F.least("doc_id_a", "doc_id_b").alias("u"), F.greatest("doc_id_a", "doc_id_b").alias("v")))

    return meeting(small.where("astray"), first).union(meeting(small.where("NOT astray"), first.where("astray"))).distinct()


def _differing(first_bit: int, bits: int) -> Column:
    """How many of ``bits`` bits differ between sketch_u and sketch_v."""
    words = range(first_bit // 64, (first_bit + bits) // 64)
    return sum((F.bit_count(F.get("sketch_u", F.lit(k)).bitwiseXOR(F.get("sketch_v", F.lit(k)))) for k in words), F.lit(0))


def _links(texts: DataFrame, pairs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` that are similar enough."""
    pairs = (pairs.join(sketches.toDF("u", "size_u", "sketch_u"), "u").join(sketches.toDF("v", "size_v", "sketch_v"), "v")
             .where(f"100 * least(size_u, size_v) >= {percent} * greatest(size_u, size_v)")
             .where((100 + percent) * _differing(SKETCH_BITS, PARITY_BITS) <= (100 - percent) * (F.col("size_u") + F.col("size_v")))
             .where((F.least("size_u", "size_v") < SKETCHED) | (_differing(0, SKETCH_BITS) < _sketch_limit(percent))).select("u", "v"))
    pairs = staged(pairs, "candidate-pairs")
    wanted = pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v")).distinct()
    bodies = texts.join(broadcast_if_small(wanted), "doc_id", "left_semi")
    return staged(pairs.join(bodies.toDF("u", "text_u"), "u").join(bodies.toDF("v", "text_v"), "v")
                  .mapInArrow(_similar(width, percent), "u long, v long"), "similar-pairs")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate ``documents`` (doc_id, text).

    Two documents are linked when the distinct ``width``-word shingles they share are at
    least ``percent`` % of those that either has.  Words lie between white space, A-Z
    count as a-z; a text with fewer words is one shingle.  Returns, per row of the input,
    doc_id, n_shingles and component_id: the smallest doc_id reachable over links.  NULL
    or wordless texts have no shingle and stand alone.  Rows that repeat a doc_id are
    taken as further copies under the same id; other columns are ignored."""
    if percent < 80:
        raise ValueError("the bands are laid out for a similarity of 80 % or more")
    texts = documents.select("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long"))
    sets = staged(texts.mapInArrow(_signatures(width), "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch array<long>"), "shingle-sets")
    # Equal sets are one class; only its smallest id looks for partners.
    classes = staged(sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("head")), "set-classes")
    heads = sets.join(classes.select(F.col("head").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi")
    sketches = staged(heads.select("doc_id", F.col("n_shingles").alias("size"), "sketch"), "sketches")
    links = _links(texts, _candidates(heads.withColumn("known", F.col("doc_id"))), sketches, width, percent)
    groups = connected_components(links)
    for search in (lambda grouped: _candidates(grouped, again=True), lambda grouped: _remaining(texts, grouped, width, percent)):
        grouped = (heads.select("doc_id", "bands").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                   .select("doc_id", "bands", F.coalesce("component", "doc_id").alias("known")))
        more = _links(texts, search(grouped), sketches, width, percent)
        groups = connected_components(groups.select(F.col("id").alias("u"), F.col("component").alias("v")).union(more))
    heads_to_groups = (classes.join(groups.withColumnRenamed("id", "head"), "head", "left")
                       .select("set_id", F.coalesce("component", "head").alias("component")))
    return (sets.join(heads_to_groups, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
