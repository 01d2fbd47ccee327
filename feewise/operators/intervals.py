"""Joins of points with the ranges that hold them, when the ranges are too many to broadcast.

A range is put into bins a little longer than itself, so it touches two at
most, and a point looks into one bin of every length that occurs.  Long
ranges therefore cost no more than short ones, and a point meets only ranges
near it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bin(value: Column, size: Column) -> Column:
    return F.floor(value / F.pow(F.lit(2.0), size)).cast("bigint")


def join_ranges(points: DataFrame, ranges: DataFrame, keys: Sequence[str], at: str, start: str, end: str) -> DataFrame:
    """Every point with every range of the same ``keys`` for which ``start <= at <= end``.

    The three are dates or whole numbers.  Points and ranges with a null in
    them or in a key have no partner, nor have ranges that end before they start.
    """

    def number(table: DataFrame, c: str) -> Column:
        return F.unix_date(c) if dict(table.dtypes)[c] == "date" else F.col(c)

    length = number(ranges, end) - number(ranges, start) + 1
    size = F.ceil(F.log2(length.cast("double"))).cast("int")
    sized = ranges.filter(length > 0).withColumn("__size", size)
    sizes = [r[0] for r in sized.select("__size").distinct().collect()]  # 64 at most
    bins = F.array_distinct(F.array(*[_bin(number(ranges, c), F.col("__size")) for c in (start, end)]))
    binned = sized.withColumn("__bin", F.explode(bins))
    looks = F.explode(F.array(*[F.lit(s) for s in sizes]).cast("array<int>"))
    looking = points.withColumn("__size", looks).withColumn("__bin", _bin(number(points, at), F.col("__size")))
    met = looking.join(binned, [*keys, "__size", "__bin"]).filter(F.col(at).between(F.col(start), F.col(end)))
    return met.drop("__size", "__bin")
