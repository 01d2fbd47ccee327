"""Order-dependent row operators.

Spark rows have no order, so every operator here takes its order from
explicit position columns (``doc_id``, ``row_no`` and the like) and is
deterministic: the same input gives the same output whatever the
partitioning, and a recomputed task gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewise.session import checkpoint_dir

OrderSpec = Sequence[str | Column]


def _cols(xs: OrderSpec) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def first_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec, n: int = 1) -> DataFrame:
    """Keep the first ``n`` rows of each key in the given order.

    Written as ``row_number() <= n``, which Spark plans with a partial
    group limit before the shuffle: each map task forwards at most ``n`` rows
    per key, so a key holding a large share of all rows does not land whole
    in one reduce task.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    rn = "__rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= n).drop(rn)


def drop_last_rows(df: DataFrame, doc_col: str, pos_col: str, n: int) -> DataFrame:
    """Drop the ``n`` rows with the highest position of every document (sheet footers).

    The footer keys come from a top-``n`` per document (a partial limit
    before the shuffle), and the rows are removed with an anti join, so the
    document's body is never gathered into one task.
    """
    if n <= 0:
        return df
    tail = first_per_key(df.select(doc_col, pos_col), [doc_col], [F.col(pos_col).desc()], n)
    return df.join(tail, [doc_col, pos_col], "left_anti")


def serial_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add gap-free ids 1..n in the order of the partitions and of the rows in them.

    The rows are written to the shared checkpoint folder once, each with its
    place in its partition, so what comes before is computed once and the
    ids stay the same afterwards.  Only the sizes of the partitions, one row
    for each, are summed up in one task.
    """
    checkpoint_dir(df.sparkSession)
    placed = df.withColumn("__place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__place", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    row = F.col("__place").bitwiseAND(2**33 - 1)
    numbered = placed.join(F.broadcast(starts), part == F.col("__part"))
    return numbered.withColumn(id_col, (row + F.col("__start") + 1).cast("bigint")).drop("__place", "__part", "__start")


def number_values(df: DataFrame, value_col: str, order: OrderSpec, id_col: str) -> DataFrame:
    """Number the distinct values of a column 1..k by the first row of each value in ``order``.

    The values are reduced before the shuffle and sorted over all tasks.
    """
    keyed = df.filter(F.col(value_col).isNotNull()).select(value_col, F.struct(*_cols(order)).alias("__first"))
    firsts = keyed.groupBy(value_col).agg(F.min("__first").alias("__first")).orderBy("__first", value_col)
    return serial_ids(firsts, id_col).select(F.col(id_col).cast("int"), value_col)
