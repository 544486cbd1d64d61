"""Text scores: word counts against plain Python, the model by its gradient and its gain."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from croplens.llm import attention, language_model
from tests.llm.brute import LOWER


def test_windows_score_every_place_once():
    lengths = np.array([1, 16, 17, 90])
    texts = np.arange(1, lengths.sum() + 1)
    rows, text = attention.windows(texts, lengths)
    scored = rows[:, attention.SCORED + 1:]
    assert sorted(scored[scored >= 0]) == texts.tolist() and len(text) == len(rows) == 1 + 1 + 2 + 6
    assert all(b == a + 1 or a <= 0 or b == -1 for row in rows for a, b in zip(row, row[1:]))
    alone = [attention.windows(part, np.array([len(part)]))[0] for part in np.split(texts, np.cumsum(lengths)[:-1])]
    assert np.array_equal(np.concatenate(alone), rows)


def test_gradient_and_total_probability():
    rng = np.random.default_rng(4)
    pairs = rng.integers(0, 3, (attention.SUBWORDS, attention.SUBWORDS)).astype(float)
    prior = attention.bigram_prior(pairs)
    weights = attention.Weights(*[rng.normal(0, 0.5, w.shape).astype(np.float32) for w in attention.first_weights(pairs)])
    rows, _ = attention.windows(rng.integers(1, 50, 60), np.array([60]))
    whole, slopes = attention.run(rows, prior, weights, learn=True)
    for part, slope in enumerate(slopes):
        step = rng.normal(0, 1, slope.shape).astype(np.float32) * 1e-3
        moved = [attention.run(rows, prior, weights._replace(**{weights._fields[part]: weights[part] + sign * step}))[0].sum(dtype=float) for sign in (1, -1)]
        assert (moved[0] - moved[1]) / 2 == pytest.approx((slope * step).sum(dtype=float), rel=0.05, abs=2e-3)
    last = np.repeat(rows[1:2], attention.SUBWORDS, axis=0)
    last[:, -1] = np.arange(attention.SUBWORDS)
    assert np.exp(attention.run(last, prior, weights)[0][:, -1].astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_word_counts(spark, documents, texts):
    rows = documents.selectExpr("doc_id", "text", "CASE WHEN doc_id <> 4 THEN doc_id % 3 <> 0 END AS learn", "shard", "n_words").union(
        spark.createDataFrame([(900, "\x1cA\x0b b c  É ", True, 0, 0)] * 2, "doc_id long, text string, learn boolean, shard int, n_words int"))
    pairs = [*texts.items(), *[(900, "\x1cA\x0b b c  É ")] * 2]
    words = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None]) for i, t in pairs]
    counts = Counter(w for i, said in words if i % 3 and i != 4 or i == 900 for w in said)
    total = sum(counts.values())
    odds = lambda w: math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1)))
    found = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in language_model.score_texts(rows).collect())
    assert found == sorted((i, len(said), sum(counts[w] > 0 for w in said), total, round(sum(map(odds, said)), 4)) for i, said in words)
    assert not language_model.score_texts(rows.limit(0)).collect()


def test_model_learns_from_the_context(spark):
    # Made up for the test: two languages with words of their own.
    rng = random.Random(8)
    kinds = [[a + b for a in part for b in part] for part in (("the", "ing", "er", "and"), ("que", "lle", "ou", "ment"))]
    text = lambda k: " ".join(rng.choice(kinds[k]) for _ in range(200))
    rows = spark.createDataFrame([(i, text(i % 2), i >= 60) for i in range(2500)], "doc_id long, text string, learn boolean")
    held_out = language_model.score_texts(rows).where("NOT learn").selectExpr("sum(score) AS score", "sum(base_score) AS base").first()
    assert held_out.score > 0.9 * held_out.base


def test_every_window_is_learned_from(spark, monkeypatch):
    # Made up for the test.  Tasks train in processes of their own, so the blocks are looked at.
    rows = spark.createDataFrame([(i, "some words of a text " * (i + 1), i % 4 > 0) for i in range(40)], "doc_id long, text string, learn boolean").coalesce(2)
    taught, trained = [], language_model._trained

    def noted(blocks, *rest):
        taught.extend(np.frombuffer(r.lengths, np.int32) for r in blocks.collect())
        return trained(blocks, *rest)

    monkeypatch.setattr(language_model, "_trained", noted)
    found = language_model.score_texts(rows).where("learn").count()
    lengths = np.concatenate(taught)
    assert len(lengths) == found == 30 and min(lengths) > 1 and lengths.sum() > 5 * sum(i + 1 for i in range(40) if i % 4)


def test_blocks_take_less_room_than_their_texts():
    # Made up for the test.
    rng = random.Random(3)
    said = [" ".join(rng.choices(["a", "few", "short", "words", "that", "come", "again"], k=400)) for _ in range(50)]
    texts = pa.table([range(50), [i % 5 > 0 for i in range(50)], said], ["doc_id", "learn", "text"])
    tokenizer = SentencePieceProcessor(model_file=os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model"))
    block = language_model._block(0, texts, tokenizer)
    assert block.nbytes < sum(map(len, said)) / 2
    learned = [n for i, text in enumerate(said) if i % 5 for n in [*(piece + 1 for word in text.split() for piece in tokenizer.encode(word)), 0]]
    assert language_model._taught(block).tolist() == learned
