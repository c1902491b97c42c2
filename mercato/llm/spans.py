"""Column helpers for arrays of (kind, start, end) spans in a text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(spans: str, kinds: Sequence[str], by_start: bool) -> Column:
    """``kind:start:end`` of the spans of ``kinds``, comma-joined.

    Ordered by start and then kind as listed, or (``by_start=False``) by kind
    as listed and then start.
    """
    rank = F.array(*[F.lit(k) for k in kinds])
    kept = F.filter(spans, lambda s: s["kind"].isin(*kinds))

    def keyed(s: Column) -> Column:
        place = F.array_position(rank, s["kind"])
        first, second = (s["start"], place) if by_start else (place, s["start"])
        text = F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        return F.struct(first.alias("a"), second.alias("b"), s["end"].alias("c"), text.alias("t"))

    return F.concat_ws(",", F.transform(F.array_sort(F.transform(kept, keyed)), lambda s: s["t"]))


def digest(spans: str, kinds: Sequence[str], by_start: bool) -> Column:
    """SHA-256 in lower-case hex of the joined spans (of the empty string when there are none)."""
    return F.sha2(joined(spans, kinds, by_start), 256)
