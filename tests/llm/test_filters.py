"""Duplicates, benchmark passages, private data, toxicity and repeated lines."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from croplens.llm import (decontamination, exact_duplicates, line_duplicates, near_duplicates, private_data, staging, toxicity, words)
from croplens.llm.components import connected_components
from tests.llm import brute
from tests.llm.conftest import PASSAGE


def rows_by_id(df) -> dict:
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_word_hashes_follow_words_across_pieces(monkeypatch, texts):
    monkeypatch.setattr(words, "PIECE", 50)
    column = pa.array([t and t[:3000] for t in texts.values()])
    found = words.hashed_words(column)
    plain = [brute.shingle_set(t, 1) for t in column.to_pylist()]
    for k, expected in enumerate(plain):
        assert len(set(found.values[found.starts[k]:found.starts[k + 1]].tolist())) == len(expected)


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_match_all_pairs(documents, texts, width):
    found = rows_by_id(near_duplicates.near_duplicates(documents, width))
    assert {i: r.component_id for i, r in found.items()} == brute.near_groups(texts, width, 80)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(brute.shingle_set(t, width)) for i, t in texts.items()}


def test_near_duplicates_of_one_template(spark):
    # Made-up form letters: most differ too much from each other, and only a few plain ones link them.
    rng = np.random.default_rng(11)
    letters = {}
    for n, i in enumerate(rng.choice(2**62, 400, replace=False).tolist()):
        changed = set(rng.choice(200, 1 if n % 60 == 0 else 3 + n % 2, replace=False).tolist())
        letters[i] = " ".join(f"own{i}x{k}" if k in changed else f"t{k}" for k in range(200))
    found = rows_by_id(near_duplicates.near_duplicates(spark.createDataFrame(list(letters.items()), "doc_id long, text string"), 5))
    assert {i: r.component_id for i, r in found.items()} == brute.near_groups(letters, 5, 80)


def _sharing_buckets(spark, documents: int, buckets: int):
    random = np.random.default_rng(2)
    keys = random.integers(-2**63, 2**63, buckets).tolist()
    return spark.createDataFrame([(i, i, keys) for i in random.choice(2**62, documents, replace=False).tolist()], "doc_id long, known long, bands array<long>")


def test_second_comparison_meets_others_in_every_bucket(spark):
    pairs = near_duplicates._candidates(_sharing_buckets(spark, 512, 10), again=True).count()
    assert pairs > 0.8 * 512 * 10 * near_duplicates.NEIGHBOURS_AGAIN


def test_large_buckets_part_different_documents(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "RUN", 20)
    pairs = near_duplicates._candidates(_sharing_buckets(spark, 60, 32), again=True).count()
    assert pairs > 0.9 * 60 * 59 / 2


def test_parity_bits_never_differ_more_than_the_sets():
    random = np.random.default_rng(3)
    for size, own in ((1, 1), (20, 2), (150, 15), (400, 300)):
        shared = random.integers(0, 2**64, size, dtype=np.uint64)
        sets = [np.concatenate([shared, random.integers(0, 2**64, own, dtype=np.uint64)]) for _ in range(2)]
        first, second = near_duplicates.signatures(sets)[1][:, near_duplicates.SKETCH_BITS // 64:].view(np.uint64)
        assert 0 < np.bitwise_count(first ^ second).sum() <= 2 * own


def test_near_duplicates_of_stored_documents(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    found = rows_by_id(near_duplicates.near_duplicates(table, 4))
    assert {i: r.component_id for i, r in found.items()} == brute.near_groups({r.doc_id: r.text for r in table.collect()}, 4, 80)


def test_components_of_a_chain_a_hub_and_a_loop(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_exact_duplicates(documents, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[(t or "").translate(brute.LOWER)].append(i)
    found = rows_by_id(exact_duplicates.exact_duplicates(documents))
    for text, ids in groups.items():
        for i in ids:
            assert found[i][1:] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())


def test_grace_hashing_spills_and_keeps_groups_whole():
    contents = [f"text {i % 700}".encode() * 9 for i in range(5000)]
    records = [(c, hashlib.sha256(c).digest(), (i,)) for i, c in enumerate(contents)]
    groups = {c: sorted(ids) for c, _, ids in exact_duplicates.equal_groups(records, limit=5000)}
    assert len(groups) == 700 and all(ids == list(range(k, 5000, 700)) for k, ids in enumerate(groups[c] for c in contents[:700]))


@pytest.mark.parametrize("items", [
    [(3, PASSAGE), (20, f"again {PASSAGE} again"), (4, "two words"), (5, "É"), (6, None), (7, " , "), (8, "a a a a a a a a a a a"), (None, "w1é")], []])
@pytest.mark.parametrize("broadcast_rows", [500_000, -1])
def test_benchmark_passages(spark, documents, texts, items, broadcast_rows, monkeypatch):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", broadcast_rows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = rows_by_id(decontamination.contaminated_words(documents, benchmark))
    expected = brute.contamination(texts, [x for x in items if x[0]], 10)
    assert {i: (r.n_words, r.n_hit, sorted(r["items"])) for i, r in found.items()} == expected


def test_private_data_by_plain_patterns(spark):
    # Made-up addresses and numbers.
    cases = ["a@b.com_c@d.org", "@@x@y @a.b me@host.example, ME@HOST.EXAMPLE", "1.2.3.4.5.6.7.8 999.1.1.1 0255.0.0.1", "4111 1111-1111 1111 5",
             "4111111111111111", "+1 (017) 555-7713 +12 34", "++1 555 555 5555-", "é 10.0.0.1\n+49 30 1234567", None, "", "1" * 20000, "a" * 20000 + "@"]
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = rows_by_id(private_data.find_private_data(table))
    for i, text in enumerate(cases):
        assert found[i].base_spans == ",".join(f"{private_data.KINDS[k]}:{a}:{b}" for a, k, b in brute.personal_data(text))


def test_terms_that_give_a_person_away_are_found(spark):
    # Made up: the lighthouse keeper's address always stands near the same rare words.
    named = [(i, f"note {i} says the lightkeeper of skerry{i} can be reached at keeper@isle.example for page {i * 7} of it") for i in range(6)]
    plain = [(i, f"note {i} says the ferry of town{i} can be reached at the pier for page {i * 7} of it, light") for i in range(6, 600)]
    found = rows_by_id(private_data.find_private_data(spark.createDataFrame([*named, *plain, (600, "the lightkeeper sleeps")], "doc_id long, text string")))
    assert "term:16:27" in found[0].spans and found[0].base_spans.startswith("email")
    assert found[0].spans.count("term") == 1 and found[600].spans == "term:4:15"
    assert not any(found[i].spans for i in range(6, 600))
    assert private_data.redact("the lightkeeper sleeps", "term:4:15") == "the [term] sleeps"


def test_terms_in_equal_footers_and_far_from_the_value_are_found(spark):
    # Made up: one letter head and one footer around letters of different lengths, and whole copies of a single letter.
    filler = lambda i: " ".join(f"word{i * k % 97}" for k in range(1, 60))
    footer = "kind regards from all of us at the old observatory on the hill above the harbour town, Quillfeather, write to office@hill.example at any time"
    letters = [(i, f"Marrowby {filler(i)} {footer}") for i in range(5)]
    copies = [(i, f"Thistlewick {filler(9)} copy@once.example") for i in range(5, 10)]
    others = [(i, f"{filler(i)} kind regards from all of us at the old observatory on the hill above the harbour town, write to us at any time") for i in range(10, 400)]
    found = rows_by_id(private_data.find_private_data(spark.createDataFrame([*letters, *copies, *others], "doc_id long, text string")))
    for i, text in letters:
        terms = {text[int(a):int(b)] for kind, a, b in (span.split(":") for span in found[i].spans.split(",")) if kind == "term"}
        assert terms == {"Marrowby", "Quillfeather"}
    assert not any("term" in found[i].spans for i in range(5, 400))


def test_toxicity_is_learned_and_scored(spark, sf001):
    # Made up: rude words mark the toxic texts.
    rng = np.random.default_rng(3)
    text = lambda bad: " ".join([*(f"w{i}" for i in rng.integers(0, 500, 60)), *(["nasty", "Vile!"] if bad else [])])
    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None, 0), (1001, "", 0), (1002, "w1 " * 50_000, 0)], table.schema)
    scores = table.union(odd).select("doc_id", "toxic", toxicity.toxicity_score(table["text"], model).alias("score")).collect()
    assert all(0 <= r.score <= 1 and (r.score >= 0.7) == bool(r.toxic) for r in scores if r.doc_id >= 400)
    assert len(model.slots) < 5000
    none = toxicity.train_toxicity(table.limit(0), table.select("doc_id", "toxic"))
    assert {r[0] for r in table.select(toxicity.toxicity_score(table["text"], none)).collect()} == {0.5}


def test_repeated_lines(spark):
    passage = "one\ntwo\nthree\nfour"
    cases = {1: f"start\n{passage}\nend", 2: f"{passage}\nown end", 3: f"own start\n{passage}", 4: passage, 5: "one\ntwo", 6: None, 7: "",
             8: "\n\n\n\n\n", 9: "a\na\na\na\na", 10: "\n\n\n\n\n\n", 11: "three\nfour\nnew"}
    table = spark.createDataFrame(list(cases.items()), "doc_id long, text string").selectExpr("*", "1 as line", "2 as lines")
    found = rows_by_id(line_duplicates.without_repeated_lines(table))
    changed = {2: "own end", 3: "own start", 4: "", 9: "a\na\na"}
    assert {i: r.text for i, r in found.items()} == cases | changed
    assert {i: r.n_removed for i, r in found.items() if r.n_removed} == {2: 4, 3: 4, 4: 4, 9: 2}


def test_long_texts_of_one_or_two_lines_are_repeats(spark):
    long = " ".join(f"w{k}" for k in range(51))
    cases = {1: long, 2: long, 3: f"{long}\nend", 4: f"{long}\nend", 5: "w " * 50, 6: "w " * 50, 7: f"{long}\nother"}
    found = rows_by_id(line_duplicates.without_repeated_lines(spark.createDataFrame(list(cases.items()), "doc_id long, text string")))
    assert {i: r.text for i, r in found.items()} == cases | {2: "", 4: ""}
    assert {i: r.n_removed for i, r in found.items() if r.n_removed} == {2: 1, 4: 2}


def test_empty_tables(documents, spark):
    none = documents.limit(0)
    assert not near_duplicates.near_duplicates(none).collect()
    assert not exact_duplicates.exact_duplicates(none).collect()
    assert not private_data.find_private_data(none).collect()
    assert not line_duplicates.without_repeated_lines(none).collect()
    assert not decontamination.contaminated_words(none, spark.createDataFrame([(1, "a b")], "item_id long, text string")).collect()


def test_repeated_rows_do_not_fail(documents):
    twice = documents.union(documents)
    assert {r.group_size for r in exact_duplicates.exact_duplicates(twice).where("doc_id = 13").collect()} == {2}
    assert near_duplicates.near_duplicates(twice).count() == twice.count()
    assert private_data.find_private_data(twice).count() == twice.count()
    assert line_duplicates.without_repeated_lines(twice).count() == twice.count()
