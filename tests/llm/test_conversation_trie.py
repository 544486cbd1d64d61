"""The tree of shared openings against one built turn by turn in plain Python."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from croplens.llm.conversation_trie import NODE, conversation_trie, list_digests


def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, ends = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}

    def below(node: tuple) -> tuple[int, int]:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        parts = [below(child) for child in children[node]]
        return sum(p[0] for p in parts) or 1, (len(members[node]) - 1) * words + sum(p[1] for p in parts)

    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below(node),
             tuple(sorted(ends.get(node, [])))) for node, m in members.items()}


def compare(spark, conversations: dict[int, list[tuple]], rows: list[tuple]) -> None:
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as depth", "2 as high", "'x' as leaf").repartition(4)
    trie = conversation_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    ends = {}
    for r in trie.ends.collect():
        ends.setdefault(tuple(r)[1:], []).append(r.conv_id)
    found = [(r.conv_id, r.depth, *tuple(r)[4:], tuple(sorted(ends.get(tuple(r)[:3], [])))) for r in trie.nodes.collect()]
    assert set(found) == plain_trie(conversations) and len(found) == len(set(found))
    digests = {tuple(r)[:3]: r.digest for r in list_digests(trie.ends, NODE, "conv_id").collect()}
    assert digests == {k: sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for k, v in ends.items()}


def test_trie_of_random_dialogues(spark):
    rng = random.Random(3)
    # Made up for the test: few different turns, so that openings and whole dialogues repeat.
    said = [("user", "hello  there"), ("user", ""), ("assistant", "a\tb c"), ("", "user")]
    conversations = {c: [rng.choice(said[:2 if c % 3 else 4]) for _ in range(rng.randrange(5))] for c in range(300)}
    conversations |= {9000 + 4096 * c: [said[0]] * 3 for c in range(40)}
    compare(spark, conversations, [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)])


def test_missing_values_and_repeated_turns(spark):
    # Made up for the test.
    rows = [(1, None, "user", "b"), (1, 1, None, "x"), (2, 5, "user", "b"), (2, 5, "user", "b"), (3, 0, "user", None), (None, 0, "user", "b")]
    compare(spark, {1: [("user", "b"), ("", "x")], 2: [("user", "b")] * 2, 3: [("user", "")]}, rows)
    compare(spark, {7: []}, [])
    compare(spark, {1: [("user", "word " * 50_000)] * 40}, [(1, t, "user", "word " * 50_000) for t in range(40)])
    assert not conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).nodes.collect()
