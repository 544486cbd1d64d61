"""Toxicity scores by logistic regression trained with FTRL-proximal steps.

A document is the set of its hashed words, neighbouring word pairs, pairs with one
word between them, and word stems (leading bytes), which inflected forms share.  FTRL-proximal keeps a step size for every coordinate and an L1
penalty that leaves most weights at exactly zero, so the model that goes to the
executors is a short list of (slot, weight).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from croplens.llm.words import PUNCTUATION, hashed_words, mix

#: Weights are kept for 2**SLOT_BITS hashed features.
SLOT_BITS = 22
#: Leading bytes of a word that count as its stem.
STEM_BYTES = 4
#: Labelled documents that the model is fitted on at most; a fixed choice by hash.
TRAINING_DOCUMENTS = 20_000
#: Texts whose features are in memory at once.
TOGETHER = 256


class Model(NamedTuple):
    """Weights that aren't zero, by slot in ascending order, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and slot of every word, stem, word pair and skip pair."""
    words = hashed_words(column, PUNCTUATION)
    stems = hashed_words(column, PUNCTUATION, STEM_BYTES)
    value, text = words.values, np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    texts, hashes = [text, text], [value, mix(stems.values + np.uint64(1))]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        texts.append(text[gap:][same])
        hashes.append(mix(value[:-gap][same] * np.uint64(2 * gap + 1) + mix(value[gap:][same])))
    return np.concatenate(texts), (np.concatenate(hashes) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _feature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    text, slot = _features(texts)
    order = np.argsort(text, kind="stable")
    for part in np.split(slot[order], np.cumsum(np.bincount(text, minlength=len(texts)))[:-1]):
        yield np.unique(part)


def fit_ftrl(examples: list[tuple[np.ndarray, float]], epochs: int = 6, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 3.0, l2: float = 0.5) -> Model:
    """Fits the model to (slots, label) pairs in the given order."""
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)
    bias, bias_n = 0.0, 0.0

    def weights(zi: np.ndarray, root: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + root) / alpha + l2))

    for _ in range(epochs):
        for slots, label in examples:
            zi, ni = z[slots], n[slots]
            root = np.sqrt(ni)
            w = weights(zi, root)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            ni = ni + gradient * gradient
            z[slots] = zi + gradient - (np.sqrt(ni) - root) / alpha * w
            n[slots] = ni
            bias_n += gradient * gradient
            bias -= alpha / (beta + np.sqrt(bias_n)) * gradient
    used = np.flatnonzero(np.abs(z) > l1)
    return Model(used, weights(z[used], np.sqrt(n[used])), bias)


def train_toxicity(documents: DataFrame, labels: DataFrame,
                   most_documents: int = TRAINING_DOCUMENTS) -> Model:
    """The model fitted to ``labels`` (doc_id, toxic) of ``documents`` (doc_id, text).

    At most ``most_documents`` labelled documents are used, chosen by a hash of their
    id; that bound lets one task hold them.  Labels that are NULL are left out, NULL
    texts count as empty.  Without any label every score is one half."""
    chosen = (labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_documents))

    def as_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                slots = pa.array([x.astype(np.int32) for x in _feature_sets(part["text"])], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["label"], slots], ["doc_id", "label", "slots"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(slots.values.to_numpy(), label) for batch in batches
                    for slots, label in zip(batch["slots"], batch["label"].to_pylist(), strict=True)]
        if examples:
            model = fit_ftrl(examples)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(model.slots, -1)), pa.array(np.append(model.weights, model.bias))], ["slot", "weight"])

    rows = (documents.select("doc_id", "text").join(chosen, "doc_id")
            .mapInArrow(as_slots, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, label double, slots array<int>")
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "label")
            .mapInArrow(fit, "slot long, weight double").collect())
    found = {r.slot: r.weight for r in rows}
    slots = sorted(set(found) - {-1})
    return Model(np.array(slots, np.int64), np.array([found[s] for s in slots]), found.get(-1, 0.0))


def toxicity_score(text: Column, model: Model) -> Column:
    """Probability, from 0 to 1, that a text is toxic; NULL is scored as empty."""
    shared = model

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        dense = np.zeros(1 << SLOT_BITS, np.float32)
        dense[shared.slots] = shared.weights
        total = np.full(len(texts), shared.bias)
        for at in range(0, len(texts), TOGETHER):
            part = texts[at:at + TOGETHER]
            text, slot = _features(part)
            used = dense[slot] != 0
            hits = np.unique(np.stack([text[used], slot[used]]), axis=1)
            total[at:at + len(part)] += np.bincount(hits[0], dense[hits[1]], len(part))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return score(text)
