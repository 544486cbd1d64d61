"""Scores texts by a causal self-attention model that is trained on part of them.

Texts are read once, in blocks.  A task keeps each different word of a block once, with its
subwords and how often it occurs, so that counting words over the corpus and taking the counts
back to the texts moves a row per word and block.  The model (see ``attention``) starts from
counts of neighbouring subwords over all texts to learn from, and is then trained on every
window of them: tasks train apart, each on its blocks, and their weights are averaged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from croplens.llm import attention
from croplens.llm.attention import SUBWORDS, Prior, Weights
from croplens.llm.staging import staged

#: Bytes of text whose words are counted together before they are shuffled.
BLOCK_BYTES = 12_000_000
#: Parts of the blocks that are trained on in turn, each from the averaged weights so far.
ROUNDS = 2
#: About as many windows are trained on by one task.
TASK_WINDOWS = 200_000
#: Windows scored at once.
BATCH = 2048

_BLOCK_SCHEMA = ("block long, doc_ids array<long>, learn array<boolean>, n_words binary, words binary, hashes array<long>, times array<int>, "
                 "pieces binary, n_pieces binary, pairs array<long>, pair_times array<int>, lengths binary")
_BLOCK_TYPES = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
_BLOCK_NAMES = [column.split()[0] for column in _BLOCK_SCHEMA.split(", ")]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed: first the low bytes of all, then the next ones."""
    planes = np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _runs(values: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The runs numbered ``wanted`` of ``values``, which is made of runs of given lengths."""
    sizes = lengths[wanted]
    return values[np.repeat((np.cumsum(lengths) - lengths)[wanted] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _subwords(words: np.ndarray, n_words: np.ndarray, pieces: np.ndarray, n_pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subword numbers (0 ends a text) of texts given as places in a list of words, and how
    many each text has."""
    with_ends = np.full(len(words) + len(n_words), len(n_pieces))
    with_ends[np.arange(len(words)) + np.repeat(np.arange(len(n_words)), n_words)] = words
    lengths = np.append(n_pieces, 1).astype(np.int64)
    ends = np.cumsum(lengths[with_ends])[np.cumsum(n_words + 1) - 1]
    return _runs(np.append(pieces, 0).astype(np.int64), lengths, with_ends), np.diff(ends, prepend=0)


def _block(number: int, texts: pa.Table, tokenizer: SentencePieceProcessor) -> pa.RecordBatch:
    """All texts of a block in one row, their words as places in its list of different words."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts["text"].combine_chunks()))
    found = split.flatten().dictionary_encode()
    words, known = found.indices.to_numpy(), found.dictionary.to_numpy(zero_copy_only=False).tolist()
    text = np.repeat(np.arange(len(texts)), split.value_lengths().to_numpy(zero_copy_only=False))
    if "" in known:  # beside outer blanks
        real = words != known.index("")
        words, text = words[real], text[real]
    n_words = np.bincount(text, minlength=len(texts))
    encoded = tokenizer.encode(known, num_threads=1)
    n_pieces = np.fromiter(map(len, encoded), np.int32, len(known))
    pieces = np.fromiter(chain.from_iterable(encoded), np.uint16, n_pieces.sum()) + np.uint16(1)
    learn = texts["learn"].to_numpy()
    taught = words[learn[text]]
    subwords, lengths = _subwords(taught, n_words[learn], pieces, n_pieces)
    pairs, pair_times = np.unique(np.append(0, subwords[:-1])[:len(subwords)] << 16 | subwords, return_counts=True)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known)).view(np.int64)
    row = (number, texts["doc_id"].to_pylist(), learn, _packed(n_words), _packed(words), hashes, np.bincount(taught, minlength=len(known)),
           _packed(pieces), _packed(n_pieces), pairs, pair_times, lengths.astype(np.int32).tobytes())
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _BLOCK_TYPES, strict=True)], _BLOCK_NAMES)


def _in_blocks(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    tokenizer, number = SentencePieceProcessor(model_proto=model), TaskContext.get().partitionId() << 12
    waiting, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            stop = max(int(np.searchsorted(ends, BLOCK_BYTES - size + (ends[at - 1] if at else 0), "right")), at + (not waiting))
            if stop > at:
                waiting.append(batch.slice(at, stop - at))
                size += int(ends[stop - 1] - (ends[at - 1] if at else 0))
            if stop < len(batch):
                yield _block(number, pa.Table.from_batches(waiting), tokenizer)
                number, waiting, size = number + 1, [], 0
            at = stop
    if waiting:
        yield _block(number, pa.Table.from_batches(waiting), tokenizer)


class _Vocabulary:
    """The model's number of each subword: the most frequent have their own, the others share
    the last and are told apart by their frequency alone."""

    def __init__(self, times: dict[int, int], size: int):
        found = np.zeros(size + 1)
        found[list(times)] = list(times.values())
        order = np.argsort(-found[1:], kind="stable")[:SUBWORDS - 2] + 1
        self.number = np.full(size + 2, SUBWORDS - 1)
        self.number[order] = np.arange(1, len(order) + 1)
        self.number[[0, -1]] = 0, -1
        rare = self.number[:-1] == SUBWORDS - 1
        self.odds = np.where(rare, np.log((found + 0.5) / (found[rare].sum() + 0.5 * max(rare.sum(), 1))), 0)


def _follower_counts(blocks: DataFrame, size: int) -> tuple[_Vocabulary, np.ndarray]:
    """How often each of the model's subwords follows each other; at most SUBWORDS squared
    numbers reach the driver."""
    pairs = staged(blocks.select(F.inline(F.arrays_zip("pairs", "pair_times")))
                   .groupBy("pairs").agg(F.sum("pair_times").alias("times")), "subword-pairs")
    times = pairs.groupBy(F.col("pairs").bitwiseAND(0xFFFF).alias("subword")).agg(F.sum("times").alias("times")).collect()
    vocabulary = _Vocabulary({r.subword: r.times for r in times}, size)
    numbers = pa.table([pa.array(np.arange(size + 1, dtype=np.int32)), pa.array(vocabulary.number[:-1])], ["subword", "number"])
    known = F.broadcast(pairs.sparkSession.createDataFrame(numbers))
    merged = (pairs.select(F.shiftright("pairs", 16).cast("int").alias("before"), F.col("pairs").bitwiseAND(0xFFFF).cast("int").alias("subword"), "times")
              .join(known, "subword").select("before", F.col("number").alias("after"), "times")
              .join(known.select(F.col("subword").alias("before"), "number"), "before")
              .groupBy((F.col("number") * SUBWORDS + F.col("after")).alias("pair")).agg(F.sum("times").alias("times")).toArrow())
    counts = np.zeros(SUBWORDS ** 2)
    counts[merged["pair"].to_numpy()] = merged["times"].to_numpy()
    return vocabulary, counts.reshape(SUBWORDS, SUBWORDS)


def _taught(block: pa.RecordBatch) -> np.ndarray:
    """Subword numbers of a block's texts to learn from."""
    n_words, words, pieces, n_pieces = (_unpacked(block[c][0].as_py()) for c in ("n_words", "words", "pieces", "n_pieces"))
    learn = block["learn"][0].values.to_numpy(zero_copy_only=False)
    return _subwords(words[np.repeat(learn, n_words)], n_words[learn], pieces, n_pieces)[0]


def _trained(taught: DataFrame, number: np.ndarray, prior: Prior, weights: Weights) -> Weights:
    """The mean of the weights that tasks reach, each from all windows of its own blocks."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen = weights, 0
        for batch in batches:
            for at in range(len(batch)):
                rows = attention.windows(number[_taught(batch.slice(at, 1))].astype(np.int16), np.frombuffer(batch["lengths"][at].as_py(), np.int32))[0]
                # Windows of one text are much alike, so a step takes some of many texts.
                rows = rows[np.random.default_rng(len(rows)).permutation(len(rows))]
                now, seen = attention.train(rows, prior, now), seen + len(rows)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(now))), pa.array([seen] * len(now)), pa.array([w.tobytes() for w in now])], ["part", "seen", "value"])

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for part, seen, value in zip(*[batch[c].to_pylist() for c in ("part", "seen", "value")], strict=True):
                total = sums.setdefault(part, [0, 0])
                total[0] += seen
                total[1] = total[1] + seen * np.frombuffer(value, np.float32).astype(float)
        for part, (seen, total) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([(total / seen).astype(np.float32).tobytes()])], ["part", "value"])

    found = {r.part: r.value for r in taught.mapInArrow(learn, "part long, seen long, value binary").repartition("part")
             .mapInArrow(averaged, "part long, value binary").collect()}
    return Weights(*[np.frombuffer(found[k], np.float32).reshape(w.shape).copy() for k, w in enumerate(weights)]) if found else weights


def _fit(blocks: DataFrame, size: int) -> tuple[_Vocabulary, Prior, Weights]:
    vocabulary, pairs = _follower_counts(blocks, size)
    prior, weights = attention.bigram_prior(pairs), attention.first_weights(pairs)
    taught = blocks.select("block", "learn", "n_words", "words", "pieces", "n_pieces", "lengths")
    tasks = 1 + int(pairs.sum()) // (ROUNDS * TASK_WINDOWS * attention.SCORED)
    part = F.crc32(F.col("block").cast("string").cast("binary")) % ROUNDS
    for k in range(ROUNDS):
        weights = _trained(taught.where(part == k).repartition(tasks, "block"), vocabulary.number, prior, weights)
    return vocabulary, prior, weights


def score_texts(documents: DataFrame, learn: str = "learn", model: str | None = None) -> DataFrame:
    """The log10 probability of each text of ``documents`` (doc_id, text).

    The model learns from the rows whose boolean column ``learn`` is true.  A text is the row
    of its words, A-Z in lower case, and an end; ``model`` is the path of the sentencepiece
    model that cuts them into subwords, by default one in the folder that TOKENIZER_DIR names.
    Returns for every row doc_id, learn, n_tokens (words and the end), n_known (those that occur
    in the texts learned from), train_tokens (all tokens of these texts), base_score (the log10
    probability by word frequency alone) and score (by the model).  NULL counts as the empty
    text, a NULL in ``learn`` as false; repeated rows are scored and learned from each.  Words
    are told apart by 64-bit hashes."""
    with open(model or os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    size = SentencePieceProcessor(model_proto=content).get_piece_size()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                             F.coalesce("text", F.lit("")).alias("text"))
    blocks = staged(texts.mapInArrow(lambda batches: _in_blocks(batches, content), _BLOCK_SCHEMA), "word-blocks", "zstd")
    # A word has one row per block, so no word has many; block and place share a number.
    listed = (blocks.select("block", F.posexplode(F.arrays_zip("hashes", "times")).alias("place", "word"))
              .select("word.hashes", "word.times", F.shiftleft("block", 31).bitwiseOR(F.col("place").cast("long")).alias("at")))
    same = Window.partitionBy("hashes")
    counts = staged(listed.select("at", F.sum("times").over(same).alias("n"), (F.min("at").over(same) == F.col("at")).alias("first"))
                    .select(F.shiftright("at", 31).alias("of_block"), F.col("at").bitwiseAND(2**31 - 1).cast("int").alias("place"), "n", "first"),
                    "word-counts", "zstd")
    ends = blocks.select(F.explode("learn").alias("learn")).where("learn").count()
    words, kinds = counts.where("first").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, kinds = words + ends, kinds + (ends > 0)
    vocabulary, prior, weights = _fit(blocks, size)

    def scored(block: pa.Table, words: pa.Table) -> pa.Table:
        n = np.full(len(words) + 1, ends)
        n[words["place"].to_numpy()] = words["n"].to_numpy()
        n_words, places, pieces, n_pieces = (_unpacked(block[c][0].as_py()) for c in ("n_words", "words", "pieces", "n_pieces"))
        n_words = n_words.astype(np.int64)
        text = np.repeat(np.arange(len(n_words)), n_words)
        odds = np.log10((n + 0.5) / (tokens + 0.5 * (kinds + 1)))
        base = np.bincount(text, odds[places], len(n_words)) + odds[-1]
        known = np.bincount(text, n[places] > 0, len(n_words)).astype(np.int64) + (ends > 0)
        subwords, lengths = _subwords(places, n_words, pieces, n_pieces)
        score = np.bincount(np.repeat(np.arange(len(n_words)), lengths), vocabulary.odds[subwords], len(n_words))
        rows, text = attention.windows(vocabulary.number[subwords].astype(np.int16), lengths)
        for at in range(0, len(rows), BATCH):
            found = attention.run(rows[at:at + BATCH], prior, weights)[0]
            score += np.bincount(text[at:at + BATCH], found.sum(1, dtype=float), len(n_words))
        columns = (n_words + 1, known, np.full(len(n_words), tokens), base, score / np.log(10))
        return pa.table([block["doc_ids"][0].values, block["learn"][0].values, *map(pa.array, columns)], ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (blocks.select("block", "doc_ids", "learn", "n_words", "words", "pieces", "n_pieces").groupBy("block").cogroup(counts.select("of_block", "place", "n").groupBy("of_block"))
            .applyInArrow(scored, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
