"""Data-quality checks that return the offending rows instead of failing a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feewise.functions.text import strip_ws


class ValidationError(RuntimeError):
    """A table failed a check before it was written."""


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def assert_unique(df: DataFrame, keys: Sequence[str], name: str = "table") -> None:
    """Raise ``ValidationError`` when ``keys`` is not unique in ``df``."""
    dup = duplicate_keys(df, keys).limit(5).collect()
    if dup:
        raise ValidationError(f"{name}: key {list(keys)} is not unique, e.g. {[r.asDict() for r in dup]}")


def assert_unique_days(df: DataFrame, key: str, day: str, name: str = "table") -> None:
    """``assert_unique`` of a key and a date, for tables with very many days of each key.

    The days of a key are marked as bits, 64 in a number, so that only a few
    rows per key are shuffled; a day that comes twice leaves fewer bits than rows.
    """
    number = F.unix_date(day)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(63))
    spans = df.groupBy(key, F.shiftright(number, 6)).agg(F.count(F.lit(1)).alias("rows"), F.bit_count(F.bit_or(bit)).alias("days"))
    if not spans.filter(F.col("rows") > F.coalesce("days", F.lit(1))).isEmpty():
        assert_unique(df, [key, day], name)


def missing_parents(child: DataFrame, parent: DataFrame, keys: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Child rows whose non-null key has no parent row; rows with a null key pass."""
    pairs = dict(keys) if isinstance(keys, Mapping) else {k: k for k in keys}
    present = child.dropna(subset=list(pairs))
    p = parent.select(*[F.col(v).alias(k) for k, v in pairs.items()]).distinct()
    return present.join(p, list(pairs), "left_anti")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: Spark type, null count and blank count (string columns only), in one pass."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & (strip_ws(c) == "")).alias(f"b__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b__{f.name}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"`n__{f.name}`").cast("bigint").alias("nulls"),
                F.col(f"`b__{f.name}`").cast("bigint").alias("blanks"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.explode(rows).alias("p")).select(F.lit(table_name).alias("table_name"), "p.*")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, rows)`` for each table; repeated rows all count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
