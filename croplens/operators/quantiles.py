"""Exact order statistics of large columns without gathering them in one place.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer,
so a global median of a billion distinct doubles lands in a single task.  Here the
k-th smallest value is found by narrowing a bracket instead:

1. ``percentile_approx`` (a bounded sketch, merged map-side) proposes the value at the
   wanted rank of the current bracket, and one on either side of it;
2. exact counts tell whether a proposal has the rank; if none has, the nearest ones on
   either side become the new bracket.

Each step is one scan with partial aggregation.  With the default accuracy a bracket
shrinks about 2,500-fold at a time, and by one proposal at least, so the search always
ends; a trillion rows need about three rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
#: Searches that share a scan.  This bounds the sketches that a task holds, whatever the
#: number of columns.
SEARCHES_AT_ONCE = 60


@dataclass
class _Search:
    """The ``k``-th smallest value of a column.  ``below`` values are ``lo`` or less, and
    ``upto`` are less than ``hi``; the value lies between the two."""

    column: str
    k: int
    upto: int
    below: int = 0
    lo: float | None = None
    hi: float | None = None
    value: float | None = None

    def bracket(self) -> Column:
        x = F.col(f"`{self.column}`")
        if self.lo is not None:
            x = F.when(F.col(f"`{self.column}`") > self.lo, x)
        return x if self.hi is None else F.when(F.col(f"`{self.column}`") < self.hi, x)

    def probabilities(self, accuracy: int) -> list[float]:
        at = (self.k - self.below - 0.5) / (self.upto - self.below)
        return [min(max(at + step / accuracy, 0.0), 1.0) for step in (-2, 0, 2)]

    def learn(self, value: float, less: int, equal: int) -> None:
        """Takes in that ``less`` values are smaller than ``value`` and ``equal`` equal it."""
        if less < self.k <= less + equal:
            self.value = value
        elif self.k <= less:
            if less < self.upto:
                self.hi, self.upto = value, less
        elif less + equal > self.below:
            self.lo, self.below = value, less + equal


def _narrow(df: DataFrame, searches: list[_Search], accuracy: int) -> None:
    """One round for some searches: proposals from sketches, then their exact counts."""
    # Searches of a column that still share a bracket ask one sketch.
    brackets: dict[tuple, list[_Search]] = {}
    for search in searches:
        brackets.setdefault((search.column, search.lo, search.hi), []).append(search)
    sketches = [F.percentile_approx(same[0].bracket(), [p for s in same for p in s.probabilities(accuracy)], accuracy).alias(str(i))
                for i, same in enumerate(brackets.values())]
    proposed = sorted({(column, value) for (column, *_), values in zip(brackets, df.agg(*sketches).first(), strict=True) for value in values})
    counts = []
    for i, (column, value) in enumerate(proposed):
        x = F.col(f"`{column}`")
        counts += [F.count_if(x < value).alias(f"less{i}"), F.count_if(x == value).alias(f"equal{i}")]
    found = df.agg(*counts).first()
    for i, (column, value) in enumerate(proposed):
        for search in searches:
            if search.column == column and search.value is None:
                search.learn(value, found[2 * i], found[2 * i + 1])


def order_statistics(df: DataFrame, ranks: dict[str, list[int]], counts: dict[str, int],
                     accuracy: int = DEFAULT_ACCURACY) -> dict[tuple[str, int], float]:
    """The k-th smallest (1-based) non-NULL value of each column, for each k asked.

    ``df`` holds double columns with missing values as NULL; ``counts`` gives each
    column's non-NULL count (from an earlier aggregate).
    """
    for column, ks in ranks.items():
        if not all(1 <= k <= counts[column] for k in ks):
            raise ValueError(f"ranks {ks} of {column} must lie in 1..{counts[column]}")
    searches = [_Search(column, k, counts[column]) for column, ks in ranks.items() for k in sorted(set(ks))]
    while pending := [s for s in searches if s.value is None]:
        for at in range(0, len(pending), SEARCHES_AT_ONCE):
            _narrow(df, pending[at:at + SEARCHES_AT_ONCE], accuracy)
    return {(s.column, s.k): s.value for s in searches}


def interpolated_quantile_ranks(n: int, p: float) -> tuple[int, int, float]:
    """1-based ranks around ``h = p * (n - 1)`` and the weight of the upper one."""
    h = p * (n - 1)
    lower = math.floor(h)
    return lower + 1, min(lower + 2, n), h - lower


def interpolated_quantiles(
    df: DataFrame, counts: dict[str, int], probabilities=(0.25, 0.5, 0.75), **kwargs
) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles (as pandas computes them) of each column."""
    ranks = {}
    for column, n in counts.items():
        if n > 0:
            ranks[column] = sorted({r for p in probabilities
                                    for r in interpolated_quantile_ranks(n, p)[:2]})
    values = order_statistics(df, ranks, counts, **kwargs) if ranks else {}
    out = {}
    for column, n in counts.items():
        if n == 0:
            out[column] = [None] * len(probabilities)
            continue
        row = []
        for p in probabilities:
            r1, r2, w = interpolated_quantile_ranks(n, p)
            v1, v2 = values[(column, r1)], values[(column, r2)]
            row.append(v1 + w * (v2 - v1) if w else v1)
        out[column] = row
    return out


def lower_median(df: DataFrame, column: str, **kwargs) -> float | None:
    """The smallest observed value v with at least half the non-NULL values <= v."""
    n = df.agg(F.count(F.col(f"`{column}`"))).first()[0]
    if n == 0:
        return None
    k = (n + 1) // 2
    return order_statistics(df.select(column), {column: [k]}, {column: n}, **kwargs)[(column, k)]
