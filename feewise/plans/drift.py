"""How far each gateway export departs from the earlier ones.

The distance of two sets of amounts is the largest difference between their
shares of values up to some amount.  It is taken at a value of the new file
or just below one, so only these have to be placed among the earlier values.

All files are compared with everything before them at once.  The files
before one make up a few blocks of 1, 2, 4, ... files; the values are counted
once for each length of block, and a file adds up what its blocks say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewise.functions.parse import parse_amount_or_null
from feewise.operators.rows import number_values

AMOUNTS = ("amount", "txn_charges", "gst_18", "net_amount", "refund_amount")
VALUE = "decimal(38,4)"


def _running(table: DataFrame, keys: list[str], value: str = "value", n: str = "n") -> tuple[Column, Column]:
    """Sums of ``n`` over the values up to each one and below it."""
    upto = F.sum(n).over(Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return upto, upto - F.col(n)


def export_drift(export: DataFrame) -> DataFrame:
    """For each file but the first and each of ``AMOUNTS``: rows, shares of missing values, and the distance.

    Files are ordered by name.  A value that doesn't parse is missing.
    ``distance`` is exact, and null if either side has no values.
    """
    files = number_values(export, "doc_id", ["doc_id"], "file").withColumn("file", F.col("file") - 1)
    cells = [F.struct(F.lit(c).alias("column_name"), parse_amount_or_null(c, VALUE).alias("value")) for c in AMOUNTS]
    values = export.select("doc_id", F.explode(F.array(*cells)).alias("cell")).select("doc_id", "cell.*")
    counts = values.groupBy("doc_id", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(F.broadcast(files), "doc_id").drop("doc_id").checkpoint()

    key = ["column_name", "file"]
    sizes = counts.groupBy(*key).agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled"))
    before = Window.partitionBy("column_name").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumns({"earlier_rows": F.sum("rows").over(before), "earlier_filled": F.sum("filled").over(before)})

    known = counts.filter("value is not null")
    levels = F.explode(F.sequence(F.lit(0), F.lit(31))).alias("level")  # blocks of 2 ** level files
    block = F.expr("shiftright(file, level)")
    used = known.select("*", levels).withColumn("block", block)
    last = sizes.agg(F.max("file").alias("last"))
    held = used.join(F.broadcast(last)).filter("block % 2 = 0 and shiftleft(bigint(1), level) <= last")
    held = held.select("column_name", "level", "block", "value", "n")
    asked = used.filter("block % 2 = 1").withColumn("block", F.col("block") - 1)
    places = ["column_name", "level", "block"]
    both = held.union(asked.select(*places, "value", F.lit(0).cast("bigint"))).groupBy(*places, "value").agg(F.sum("n").alias("n"))
    upto, below = _running(both, places)
    placed = both.select(*places, "value", upto.alias("upto"), below.alias("below"))
    earlier = asked.select(*key, *places[1:], "value").join(placed, [*places, "value"])
    earlier = earlier.groupBy(*key, "value").agg(F.sum("upto").alias("earlier_upto"), F.sum("below").alias("earlier_below"))

    upto, below = _running(known, key)
    own = known.select(*key, "value", upto.alias("upto"), below.alias("below")).join(earlier, [*key, "value"]).join(sizes, key)

    def gap(mine: str, others: str) -> Column:
        return F.abs(F.try_divide(mine, "filled") - F.try_divide(others, "earlier_filled"))

    gaps = own.groupBy(*key).agg(F.max(F.greatest(gap("upto", "earlier_upto"), gap("below", "earlier_below"))).alias("distance"))
    return (
        sizes.filter("file > 0")
        .join(gaps, key, "left")
        .join(F.broadcast(files), "file")
        .select(
            "doc_id",
            "column_name",
            "rows",
            (1 - F.col("filled") / F.col("rows")).alias("missing_share"),
            (1 - F.col("earlier_filled") / F.col("earlier_rows")).alias("earlier_missing_share"),
            F.col("distance").cast("double").alias("distance"),
        )
    )
