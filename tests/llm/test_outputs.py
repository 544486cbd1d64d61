"""Shards, mixes, archives, chats and the whole pipeline."""

from __future__ import annotations

import hashlib
import random
from base64 import b32encode
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from croplens.llm import chat, mixing, sharding, warc


def test_smallest_capacity_by_trying_all_cuts():
    rng = random.Random(1)
    for _ in range(60):
        sizes = [rng.choice([0, 1, 2, 9, 40]) for _ in range(rng.randrange(1, 9))]
        n = rng.randrange(1, 5)
        best = min(max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes)), strict=True))
                   for cuts in combinations([x for x in range(len(sizes) + 1) for _ in range(n)], n - 1))
        cuts = [0, *sharding.shard_cuts(sizes, n), len(sizes)]
        assert sharding.smallest_capacity(sizes, n) == best == max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:]))
        assert cuts == sorted(cuts)


def test_shards(documents, texts):
    rows = sharding.shard_documents(documents.union(documents), 4).collect()
    assert len(rows) == 2 * len(texts)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    of_text = {}
    assert all(of_text.setdefault(texts[r.doc_id] or "", r.shard) == r.shard for r in rows)
    assert all(r["size"] == 8 + len((texts[r.doc_id] or "").encode()) for r in rows)
    assert not sharding.shard_documents(documents.limit(0), 4).collect()


def test_permutations_are_one_to_one():
    for size in (1, 2, 3, 17, 64, 1000):
        out = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 9, np.uint64))
        assert sorted(out) == list(range(size))


def test_mixture_targets_by_sharing_out_again(spark):
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 700, "é": 50, None: 40}
    weights = dict(zip(["a", "b", "c", "d", "é", None], [5, 2, 1, 5, 2, 1], strict=True))
    target, open_, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            break
        target |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    found = mixing.mixture_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(target | share)


def test_mix(documents, texts):
    placed, mixed = mixing.mix_sources(documents)
    size = {r.doc_id: (r["size"], r.target) for r in placed.collect()}
    pieces = mixed.collect()
    assert size[14][0] == 60_000 and size[1][0] == size[3][0] == 0 and len(size) == len(texts)
    taken = {i: sum(p.n_words for p in pieces if p.doc_id == i) for i in size}
    assert all(taken[i] <= 2 * n for i, (n, _) in size.items())
    for target in {t for _, t in size.values()}:
        assert abs(sum(taken[i] for i, (_, t) in size.items() if t == target) - target) <= 2 * mixing.BLOCK_WORDS
    assert sorted(pieces) == sorted(mixing.mix_sources(documents.repartition(3))[1].collect())
    out = mixing.mixed_documents(documents, mixed)
    assert out.columns == documents.columns
    words = {}
    for r in out.collect():
        assert r.n_chars == len(r.text)
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.replace(" ", "_").split())
    assert words == {i: n for i, n in taken.items() if n}
    assert not mixing.mix_sources(documents.limit(0))[1].collect()


def test_archives_round_trip(spark, scratch_dir):
    # Made up: payloads that look like parts of an archive.
    rng = random.Random(2)
    mark = "WARC/1.0\r\n"
    payloads = [None, "", "é" * 5000, "same", "same", mark, f"x\r\n\r\n{mark}WARC-Type: response\r\n\r\n", mark * 50, "WARC/1.0", "\r\n\r\n", "same"]
    payloads += ["".join(rng.choice(["\r\n", mark, "W", "é", "WARC"]) for _ in range(300)) for _ in range(30)]
    pages = spark.createDataFrame([(i, None if i % 7 == 0 else "http://a.example/WARC/1.0\r\nx: y", p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string").selectExpr("*", "1 as key", "2 as first").repartition(3)
    warc.write_archive(pages, f"{scratch_dir}/warc", least_revisit_bytes=1, segment_bytes=64)
    chunks = warc.read_chunks(spark, f"{scratch_dir}/warc")
    assert max(len(r.payload) for r in chunks.collect()) <= 64 + 4
    found = {r.page_id: r for r in warc.archived_pages(chunks).collect()}
    first = {}
    for i, payload in enumerate(payloads):
        content = (payload or "").encode()
        to = first.setdefault(content, i) if content else i
        assert found[i][1:] == (len(content), b32encode(hashlib.sha1(content).digest()).decode(), "response" if to == i else "revisit", None if to == i else to)
    whole = {i: b"".join(r.payload for r in sorted(chunks.collect(), key=lambda r: r.chunk) if r.page_id == i) for i in (2, 6, 7, 20)}
    assert whole == {i: payloads[i].encode() for i in whole}
    warc.write_archive(pages.union(pages.where("page_id IN (2, 7, 8)")), f"{scratch_dir}/repeated", least_revisit_bytes=1, segment_bytes=64)
    again = warc.archived_pages(warc.read_chunks(spark, f"{scratch_dir}/repeated")).collect()
    assert sorted(again) == sorted([*found.values(), *[found[i] for i in (2, 7, 8)]])
    with pytest.raises(Exception, match="first chunk|isn't whole"):
        warc.archived_pages(chunks.where("page_id <> 2 OR chunk <> 2")).collect()


def test_chats_round_trip(spark):
    # Made-up turns that imitate control strings and escapes.
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", "<|im_end|>\\<|im_start|>"), (1, 2, "assistant", "\\\\</s>[INST] <<<SYS>>"),
             (2, 0, "user", None), (2, 1, "user", "twice"), (3, 5, None, "no role"), (4, 1, "assistant", "late"), (4, 0, "user", "early"),
             (5, 0, "us<|im_sep|>er", "$1 \\"), (5, 0, "assistant", ""), (5, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as state", "2 as segments")
    formatted = chat.format_conversations(table)
    valid = {r.conv_id: (r.valid, r.n_accepted) for r in formatted.collect()}
    assert valid == {1: (True, 3), 2: (False, 1), 3: (False, 0), 4: (True, 2), 5: (False, 0)}
    for r in chat.read_conversations(formatted).collect():
        expected = [(role or "", text or "") for _, _, role, text in sorted((t for t in turns if t[0] == r.conv_id), key=lambda t: (t[1], t[2] or ""))]
        assert [tuple(t) for t in r.turns] == expected
        assert r.learned == "".join(text for role, text in expected if role == "assistant")
        assert r.formatted.count("<|im_start|>") == len(expected) and "</s>" not in r.formatted
    assert not chat.read_conversations(chat.format_conversations(table.limit(0))).collect()
    with pytest.raises(ValueError):
        chat.ChatTemplate(closing="\\end")


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns, name
    shards = corpus_pipeline.run(spark, sf001)
    assert 0 < shards.select("doc_id").distinct().count() < docs.count()
    assert shards.select("shard").distinct().count() == corpus_pipeline.SHARDS
