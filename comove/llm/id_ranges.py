"""Splitting documents into consecutive ranges of ``doc_id``.

Spark's own range partitioning samples the rows it is about to move, which
runs everything before it twice.  Here only the ``doc_id`` column is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(docs: DataFrame, documents_per_range: int) -> list[int]:
    """The highest ids of all ranges but the last; each is the id of a document."""
    ranges = -(-docs.count() // documents_per_range)
    if ranges < 2:
        return []
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges), F.max("doc_id")).first()
    return sorted(set(found[0] or []) - {found[1]})


def range_number(bounds: list[int]) -> Column:
    """The number of the range, from 0, in which a row's ``doc_id`` lies; null ids come first."""
    if not bounds:
        return F.lit(0)
    below = F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("doc_id")))
    return F.when(F.col("doc_id").isNull(), 0).otherwise(below)
