"""Utilities for half-open text spans ``[start, end)``."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: long, end: long>>"
SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def total_length(spans: Column | str) -> Column:
    """Sum the lengths of an array of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
