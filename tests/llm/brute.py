"""Plain Python versions of the corpus operators, for small tables."""

from __future__ import annotations

import re
from collections import defaultdict

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1))))


def near_groups(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    """The smallest id of each id's component, by comparing all pairs that share a shingle."""
    sets = {i: shingle_set(t, width) for i, t in texts.items()}
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    having = defaultdict(list)
    for i, s in sets.items():
        shared = defaultdict(int)
        for shingle in s:
            for j in having[shingle]:
                shared[j] += 1
            having[shingle].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in sets}


def item_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def contamination(texts: dict[int, str | None], items: list[tuple[int, str | None]], width: int) -> dict[int, tuple[int, int, list[str]]]:
    """Words, hit words and found items of each text."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = item_words(text)
        for i in range(max(len(words) - width + 1, min(len(words), 1))):
            windows[tuple(words[i:i + width])].add(str(item_id))
    lengths = {len(w) for w in windows}
    out = {}
    for doc_id, text in texts.items():
        words, hit, found = item_words(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out[doc_id] = len(words), len(hit), sorted(found)
    return out


def personal_data(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) by the plain patterns."""
    text, out = text or "", []
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(d[::-1])) % 10 == 0
    digits = lambda m: re.sub(r"[^0-9]", "", m)
    for kind, (pattern, good) in enumerate((
            (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
            (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
            (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15))):
        out += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(out)
