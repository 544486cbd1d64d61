"""Small made-up documents with the odd rows that every operator has to bear."""

from __future__ import annotations

import random

import pytest

PASSAGE = "once upon a time the quick brown fox jumped over twelve lazy dogs near the river bank"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """doc_id to text: NULL, empty, blank, short, copied, nearly copied and very long."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(3000)}é" for _ in range(n)]
    base = words(120)
    out = {1: None, 2: "", 3: " \n\t ", 4: "Two words", 5: "TWO WORDS", 6: "two words", 7: "É", 8: "é",
           9: " ".join(base), 10: " ".join(base), 11: " ".join([*base[:60], "changed", *base[61:]]),
           12: " ".join([*base[:100], *words(20)]), 13: "x" * 300_000, 14: " ".join(words(60_000)),
           15: f"{' '.join(words(30))} {PASSAGE}. {' '.join(words(30))}", 16: PASSAGE.upper(), 17: "a a a a a a a a a a a a"}
    for i in range(20, 60):  # a large group, each one word off
        out[i] = " ".join([*base[:i], "other", *base[i + 1:]])
    return out


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with columns whose names the operators use themselves, over several files' worth of partitions."""
    rows = [(i, t, [None, "b", "a", "ü"][i % 4], None if i % 3 else i, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size string, words int") \
        .selectExpr("*", "1 as at", "2 as key", "3 as shard", "4 as component_id", "5 as n_words", "6 as target", "7 as part").repartition(5).cache()
