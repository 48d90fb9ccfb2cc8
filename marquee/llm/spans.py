"""Helpers for spans of characters found in texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined(spans: Iterable[tuple[str, int, int]]) -> str:
    """kind:start:end of each span, comma-joined; offsets count characters, the end is exclusive."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def not_within(spans: Iterable[tuple[int, int]], others: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans (start and end) that lie wholly in none of the others."""
    others = sorted(others)
    starts, reach = [a for a, _ in others], list(accumulate((b for _, b in others), max))
    return [(a, b) for a, b in spans if not (k := bisect_right(starts, a)) or reach[k - 1] < b]


class Taken:
    """Spans that further ones may not overlap."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.spans: list[tuple[int, int]] = []  # in order, without overlaps
        for a, b in sorted(spans):
            if self.spans and a < self.spans[-1][1]:
                self.spans[-1] = (self.spans[-1][0], max(b, self.spans[-1][1]))
            else:
                self.spans.append((a, b))

    def take(self, start: int, end: int) -> bool:
        """Add a span if it is free."""
        at = bisect_left(self.spans, (end,))
        free = at == 0 or self.spans[at - 1][1] <= start
        if free:
            self.spans.insert(at, (start, end))
        return free


def joined_column(spans: Column) -> Column:
    """The same text for an array of structs with kind, start and end, in its order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_column(spans: Column, kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
