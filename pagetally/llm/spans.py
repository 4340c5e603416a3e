"""Spans found in a text, as ``kind:start:end`` with code points and an exclusive end."""

from __future__ import annotations

from collections.abc import Iterable

Span = tuple[int, int, str]  # start, end, kind


def joined(spans: Iterable[Span], kinds: list[str]) -> str:
    """All spans by start, then by the order of ``kinds``, joined by commas."""
    order = {kind: i for i, kind in enumerate(kinds)}
    ranked = sorted(spans, key=lambda s: (s[0], order[s[2]], s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ranked)


def overlaps(span: Span, others: Iterable[Span]) -> bool:
    return any(span[0] < end and start < span[1] for start, end, _ in others)
