"""Aligned tokens against a byte-by-byte comparison in plain Python."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from croplens.llm import token_alignment as ta


def token_bytes() -> tuple:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = ta._byte_letters()

    def encode(text: str) -> tuple[list, list]:
        a = first.encode(f" {text}", add_special_tokens=False).ids
        b = second.encode(text)
        written = [second.id_to_piece(i) for i in b]
        return ([(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a],
                [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(b, written, strict=True)])

    return encode


def plain_alignment(texts: dict[int, str | None]) -> dict[int, tuple]:
    encode, links, out = token_bytes(), {}, {}
    for doc_id, text in texts.items():
        a, b = encode(text) if text else ([], [])
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            links[doc_id], out[doc_id] = [], (0, 0, 0, 0, "")
            continue
        over = [[n for n, (_, t) in enumerate(side) for _ in t] for side in (a, b)]
        links[doc_id] = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(*over, strict=True)))]
        groups, starts = [([], [])], [{side.index(n) for n in set(side)} if len(side) < 2000 else {k for k in range(len(side)) if not k or side[k] != side[k - 1]} for side in over]
        for k, (i, j) in enumerate(zip(*over, strict=True)):
            if k and k in starts[0] and k in starts[1]:
                groups.append(([], []))
            if k in starts[0]:
                groups[-1][0].append(str(a[i][0]))
            if k in starts[1]:
                groups[-1][1].append(str(b[j][0]))
        written = ";".join("|".join(map(",".join, g)) for g in groups)
        out[doc_id] = len(a), len(b), len(groups), len(links[doc_id]), sha256(written.encode()).hexdigest()
    counts = Counter(pair for found in links.values() for pair in set(found))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return {i: (*out[i], sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found)) for i, found in links.items()}


def test_merge_path_cuts_equal_pieces():
    rng = np.random.default_rng(1)
    for n, m, work in ((1, 1, 1), (40, 7, 5), (0, 9, 4), (300, 500, 64), (5, 500, 1000)):
        a, b = (np.sort(rng.choice(900, k, replace=False)) for k in (n, m))
        from_a, from_b = ta.merge_path(a, b, work)
        order = sorted([(x, 0) for x in a] + [(x, 1) for x in b])
        assert [*zip(from_a, from_b)] == [(sum(s == 0 for _, s in order[:c]), sum(s for _, s in order[:c])) for c in [*range(0, n + m, work), n + m]]


def test_alignment_is_the_same_for_any_piece_size():
    rng = np.random.default_rng(2)
    a, b = (np.append(np.sort(rng.choice(5000, k, replace=False)), 5000) for k in (900, 1300))
    whole = ta.align(a, b, 10_000)
    assert len(whole.link_a) == len({*a, *b}) and len(whole.stop_a) == len({*a} & {*b})
    assert all(np.array_equal(x, y) for work in (1, 2, 7, 64) for x, y in zip(whole, ta.align(a, b, work), strict=True))


def test_documents_against_plain_python(spark, documents, texts):
    # Made up for the test: control strings of tokenizers, lost characters and odd blanks.
    odd = {100: "<|endoftext|> <s> </s> [INST]", 101: "a▁b", 102: "tab\tline\r\nend  ", 103: "a\x00b ﻿", 104: "  Ünïcode — 漢字 🙂 déjà-vu", 105: " "}
    rows = documents.select("doc_id", "text", "part").union(
        spark.createDataFrame([(i, t, 0) for i, t in odd.items()], "doc_id long, text string, part int"))
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in ta.token_alignment(rows).collect()}
    assert found == plain_alignment(texts | odd)
    assert not ta.token_alignment(rows.limit(0)).collect()


def test_words_have_the_tokens_of_the_whole_text():
    folder = os.environ["TOKENIZER_DIR"]
    known = ta.load_tokenizers(*[open(os.path.join(folder, f), "rb").read() for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
    text = "  It's a 'long'\ttext, with  blanks .\n\n And 12 345 ... (numbers) \n x\u00a0 y \u3000z 's " * 5
    a, b, kept = ta._tokens(ta._BETWEEN_WORDS.split(text), known)
    assert sum(a, []) == known.byte_level.encode_ordinary(f" {text}")
    assert sum(b, []) == known.pieces.encode(text) and kept.all()
