"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers cut the same bytes, so aligning them means merging two rising lists of token
ends.  The merge is cut by a merge path: binary searches on its diagonals find pieces of equal
work, which are put in order independently and then joined at their borders.  Which token pairs
meet in how many documents is counted over the corpus.  A task sums up a block of texts first,
so that the shuffle carries a pair once per block and not once per document.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplens.llm.staging import staged

#: Steps of the merge in one piece.
PIECE_WORK = 2048
#: Characters of text whose pairs are counted together before they are shuffled.
BLOCK_CHARS = 4_000_000
#: Single blanks between other characters.  No token of either kind reaches over one.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizers(NamedTuple):
    byte_level: tiktoken.Encoding
    pieces: sentencepiece.SentencePieceProcessor
    bytes_a: list[bytes]
    bytes_b: list[bytes]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1
    characters stand for themselves, the others follow from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(b if b in plain else next(others)): b for b in range(256)}


@lru_cache(maxsize=2)
def load_tokenizers(vocabulary: bytes, model: bytes) -> Tokenizers:
    """From the contents of a byte-level BPE file (JSON) and a sentencepiece model.  The
    first must number its tokens in the order of their merges."""
    bpe, letters = json.loads(vocabulary)["model"], _byte_letters()
    ranks = {bytes(letters[c] for c in token): number for token, number in bpe["vocab"].items() if letters.keys() >= set(token)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in bpe["merges"]]
    if sorted(numbers := [bpe["vocab"][m] for m in merged]) != numbers:
        raise ValueError("the vocabulary isn't numbered in the order of its merges")
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    written = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in written):
        raise ValueError("the model has pieces of more than one word")
    by_number = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        by_number[number] = token
    return Tokenizers(tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}), pieces, by_number,
                      [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(written)])


def merge_path(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """How many elements of the rising arrays ``a`` and ``b`` come before each cut of their
    merge into pieces of ``work`` elements; of equal elements that of ``a`` is first."""
    cuts = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(cuts - len(b), 0), np.minimum(cuts, len(a))
    while (searching := np.flatnonzero(low < high)).size:
        middle = (low[searching] + high[searching]) // 2
        before = a[middle] <= b[cuts[searching] - 1 - middle]
        low[searching[before]] = middle[before] + 1
        high[searching[~before]] = middle[~before]
    return low, cuts - low


class Alignment(NamedTuple):
    """``link_a`` and ``link_b``: places of the tokens of each overlap, in order.  ``stop_a``
    and ``stop_b``: tokens up to the end of each group."""

    link_a: np.ndarray
    link_b: np.ndarray
    stop_a: np.ndarray
    stop_b: np.ndarray


def align(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> Alignment:
    """Overlaps and smallest common groups of two cuttings of the same bytes, given the
    rising ends of their tokens; the last ends are equal."""
    from_a, from_b = merge_path(a, b, work)
    pieces = len(from_a) - 1
    merged = np.full(pieces * work, np.iinfo(np.int64).max)
    piece = np.repeat(np.arange(pieces), np.diff(from_a))
    merged[piece * work + np.arange(len(a)) - from_a[piece]] = 2 * a
    piece = np.repeat(np.arange(pieces), np.diff(from_b))
    merged[piece * work + from_a[piece + 1] - from_a[piece] + np.arange(len(b)) - from_b[piece]] = 2 * b + 1
    merged = np.sort(merged.reshape(pieces, work), axis=1).ravel()[:len(a) + len(b)]
    # Where both sides end at the same byte, maybe in different pieces, a group closes.
    shared = np.zeros(len(merged), bool)
    shared[1:] = merged[1:] >> 1 == merged[:-1] >> 1
    before_b = np.cumsum(merged & 1) - (merged & 1)
    before_a = np.arange(len(merged)) - before_b
    return Alignment(before_a[~shared], before_b[~shared], before_a[shared], before_b[shared] + 1)


def _tokens(words: list[str], known: Tokenizers) -> tuple[list, list, np.ndarray]:
    """Token numbers of both kinds for each word after a blank, and whether both keep all its
    bytes; tokens of words that lose some are left out."""
    a = [known.byte_level.encode_ordinary(f" {w}") for w in words]
    b = known.pieces.encode(words, num_threads=1)
    kept = np.ones(len(words), bool)
    for k, word in enumerate(words):
        whole = f" {word}".encode()
        if b"".join(map(known.bytes_a.__getitem__, a[k])) != whole or b"".join(map(known.bytes_b.__getitem__, b[k])) != whole:
            a[k], b[k], kept[k] = [], [], False
    return a, b, kept


def _written_groups(a: np.ndarray, b: np.ndarray, found: Alignment, known: Tokenizers) -> list[str]:
    """Each token as text with the sign after it, in the order ``a1,a2|b1;a3|b2;``."""
    signed = np.array([f"{n}{sign}" for sign in ",|;" for n in range(max(len(known.bytes_a), len(known.bytes_b)))], object)
    out = np.empty(len(a) + len(b), object)
    for ids, stops, other, last in ((a, found.stop_a, np.append(0, found.stop_b[:-1]), 1), (b, found.stop_b, found.stop_a, 2)):
        sign = np.zeros(len(ids), np.int64)
        sign[stops - 1] = last
        group = np.repeat(np.arange(len(stops)), np.diff(stops, prepend=0))
        out[np.arange(len(ids)) + other[group]] = signed[ids + sign * (len(signed) // 3)]
    return out.tolist()


def _gathered(values: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The runs numbered ``wanted`` of ``values``, which is made of runs of given lengths."""
    sizes = lengths[wanted]
    return values[np.repeat((np.cumsum(lengths) - lengths)[wanted] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


_BLOCK_COLUMNS = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                  "places array<int>, times array<int>, pairs array<long>, in_documents array<long>")


def _block(number: int, ids: list, texts: list[str], known: Tokenizers) -> pa.RecordBatch:
    """A row for each text, whose ``places`` point into the list of different pairs that the
    block's last row holds.  Words are encoded and aligned once, however often they occur."""
    numbers: dict[str, int] = {}
    said = [[numbers.setdefault(w, len(numbers)) for w in _BETWEEN_WORDS.split(t)] if t else [] for t in texts]
    *tokens, kept = _tokens(list(numbers), known)
    said = [words if kept[words].all() else [] for words in said]
    n_a, n_b = (np.fromiter(map(len, side), np.int64, len(side)) for side in tokens)
    a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in tokens)
    found = align(*[np.cumsum(np.array([len(t) for t in table])[side]) for table, side in ((known.bytes_a, a), (known.bytes_b, b))])
    to_a, to_tokens = np.cumsum(n_a), np.cumsum(n_a + n_b)
    n_groups = np.diff(np.searchsorted(found.stop_a, to_a, "right"), prepend=0)
    n_links = np.diff(np.searchsorted(found.link_a, to_a), prepend=0)
    signed = _written_groups(a, b, found, known)
    written = ["".join(signed[start:stop]) for start, stop in zip(to_tokens - n_a - n_b, to_tokens, strict=True)]
    del signed
    pairs, place = np.unique(a[found.link_a] * len(known.bytes_b) + b[found.link_b], return_inverse=True)

    text = np.repeat(np.arange(len(texts)), [len(words) for words in said])
    word = np.fromiter(chain.from_iterable(said), np.int64, len(text))
    digests = [sha256("".join(map(written.__getitem__, words))[:-1].encode()).hexdigest() if words else "" for words in said]
    sums = [np.bincount(text, n[word], len(texts)).astype(np.int64) for n in (n_a, n_b, n_groups, n_links)]
    key = np.repeat(text, n_links[word]) * max(len(pairs), 1) + _gathered(place, n_links, word)
    different, times = np.unique(key, return_counts=True)
    text, place = np.divmod(different, max(len(pairs), 1))
    starts = np.append(np.searchsorted(text, np.arange(len(texts) + 1)), len(place)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(x.astype(np.int32))) for x in (place, times)]
    last = [pa.array([None] * len(texts) + [x.tolist()], pa.list_(pa.int64())) for x in (pairs, np.bincount(place, minlength=len(pairs)))]
    return pa.RecordBatch.from_arrays(
        [pa.array([number] * (len(texts) + 1)), pa.array([*ids, None], pa.int64()), *[pa.array([*x.tolist(), None], pa.int64()) for x in sums],
         pa.array([*digests, None], pa.string()), *lists, *last], [c.split()[0] for c in _BLOCK_COLUMNS.split(", ")])


def _in_blocks(batches: Iterator[pa.RecordBatch], vocabulary: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    known, number = load_tokenizers(vocabulary, model), TaskContext.get().partitionId() << 32
    ids, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            text = text.as_py() or ""
            if texts and chars + len(text) > BLOCK_CHARS:
                yield _block(number, ids, texts, known)
                number, ids, texts, chars = number + 1, [], [], 0
            ids.append(doc_id)
            texts.append(text)
            chars += len(text)
    if texts:
        yield _block(number, ids, texts, known)


def _with_counts(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums up the corpus-wide counts of a block's pairs over the links of each text."""
    n, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    n[pairs["place"].to_numpy()] = pairs["n"].to_numpy()
    best[pairs["place"].to_numpy()] = pairs["best"].to_numpy()
    places, times = (texts[c].combine_chunks() for c in ("places", "times"))
    text = np.repeat(np.arange(len(texts)), places.value_lengths().to_numpy(zero_copy_only=False))
    places, times = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = []
    for value in (best, n):
        total = np.zeros(len(texts), np.int64)
        np.add.at(total, text, value[places] * times)
        sums.append(pa.array(total))
    return texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]).append_column("n_best", sums[0]).append_column("count_sum", sums[1])


def token_alignment(documents: DataFrame, vocabulary: str | None = None, model: str | None = None) -> DataFrame:
    """Aligns the tokens of each text of ``documents`` (doc_id, text) in two tokenizers.

    ``vocabulary`` is the path of a byte-level BPE file (A), ``model`` that of a sentencepiece
    model (B); they default to files of the folder that TOKENIZER_DIR names.  Both encode the
    text after a blank.  Returns for every row doc_id; n_a and n_b, the tokens; n_groups, the
    parts between places where tokens of both end; groups, a SHA-256 of these parts' token
    numbers; n_links, the pairs of overlapping tokens; count_sum, over these links in how many
    documents the pair of token numbers overlaps; n_best, the links whose pair has the highest
    such count of its A token.  NULL and empty texts, and those that a tokenizer can't give back
    byte by byte, have no tokens.  A repeated row counts as one more document."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    contents = []
    for path in (vocabulary or os.path.join(folder, "byte_bpe_50k.json"), model or os.path.join(folder, "piece_bpe_32k.model")):
        with open(path, "rb") as file:
            contents.append(file.read())
    pieces_b = len(load_tokenizers(*contents).bytes_b)
    blocks = staged(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(lambda batches: _in_blocks(batches, *contents), _BLOCK_COLUMNS), "token-blocks")
    listed = (blocks.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "in_documents")).alias("place", "pair"))
              .select("block", "place", "pair.pairs", "pair.in_documents"))
    counts = listed.groupBy("pairs").agg(F.sum("in_documents").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.floor(F.col("pairs") / pieces_b)))
    counts = counts.select("pairs", "n", (F.col("n") == highest).cast("long").alias("best"))
    scored = listed.join(counts, "pairs").select(F.col("block").alias("of_block"), "place", "n", "best")
    return (blocks.where("pairs IS NULL").drop("pairs", "in_documents").groupBy("block").cogroup(scored.groupBy("of_block"))
            .applyInArrow(_with_counts, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"))
