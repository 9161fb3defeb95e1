"""Spans of text found by the scans: ``kind`` at code points ``start`` up to ``end``, ``base`` if a fixed pattern found it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"

Span = tuple[str, int, int]


def span_rows(kinds: Sequence[str], base: list[Span], added: list[Span]) -> list[dict]:
    """Base and added spans in order of start, then of ``kinds``."""
    rows = [(start, kinds.index(kind), end, flag) for flag, found in ((True, base), (False, added)) for kind, start, end in found]
    return [{"kind": kinds[k], "start": start, "end": end, "base": flag} for start, k, end, flag in sorted(rows)]


def without_overlaps(found: list[Span], taken: list[Span]) -> list[Span]:
    """The spans of ``found`` that touch no span of ``taken`` and no earlier kept one."""
    kept, end, i = [], 0, 0
    taken = sorted((start, stop) for _, start, stop in taken)
    for kind, start, stop in sorted(found, key=lambda s: (s[1], s[2])):
        while i < len(taken) and taken[i][0] < stop:
            end, i = max(end, taken[i][1]), i + 1
        if start >= end:
            kept.append((kind, start, stop))
            end = stop
    return kept


def base_spans(spans: Column) -> Column:
    return F.filter(spans, lambda s: s.base)


def count_kind(spans: Column, kind: str) -> Column:
    """How many base spans have this kind."""
    return F.size(F.filter(spans, lambda s: s.base & (s.kind == kind))).cast("long")


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
