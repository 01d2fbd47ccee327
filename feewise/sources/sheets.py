"""Exported sheets: a folder of CSV files, one per sheet, with titles above the header.

Sheets of different years have different columns, in another order and with
other spellings.  So every file brings its own header, and the wanted
columns are looked up in it by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.functions.text import strip_ws

CSV = {"quote": '"', "escape": '"', "multiLine": True}


def _widest(spark: SparkSession, path: str) -> int:
    """As many cells as any line of the files can hold."""
    commas = F.length("value") - F.length(F.replace("value", F.lit(",")))
    return (spark.read.text(path).agg(F.max(commas)).first()[0] or 0) + 1


def read_sheets(spark: SparkSession, path: str, columns: Sequence[str], header_row: int = 3) -> DataFrame:
    """``doc_id`` (the file's name without ``.csv``), ``row_no`` and ``columns`` of all sheets in a folder.

    Columns are found by their name in row ``header_row``; case and outer
    white space don't matter, and of equal names the first counts.  A column
    that a sheet lacks is null, and its other columns are left out.  Rows are
    numbered from 1 at the top of the file, lines without any cell not
    counted.  Cells are text as it stands; empty ones are null.
    """
    cells = [f"_c{i}" for i in range(_widest(spark, path))]
    raw = spark.read.schema(", ".join(f"{c} string" for c in cells)).options(**CSV).csv(path)
    # A file is read from top to bottom in one task, so its rows get consecutive numbers.
    rows = raw.select(
        F.regexp_replace("_metadata.file_name", r"\.csv$", "").alias("doc_id"),
        F.monotonically_increasing_id().alias("at"),
        F.array(*[F.nullif(c, F.lit("")) for c in cells]).alias("cells"),
    )
    tops = rows.groupBy("doc_id").agg(F.min("at").alias("top"))
    rows = rows.join(tops, "doc_id").withColumn("row_no", F.col("at") - F.col("top") + 1)
    names = F.transform("cells", lambda c: F.lower(strip_ws(F.coalesce(c, F.lit("")))))
    place = F.struct(*[(F.array_position(names, c.lower()) - 1).cast("int").alias(c) for c in columns])
    headers = rows.filter(F.col("row_no") == header_row).select("doc_id", place.alias("place"))

    def cell(name: str):
        at = F.col("place")[name]
        return F.when(at >= 0, F.get("cells", at)).alias(name)

    data = rows.filter(F.col("row_no") > header_row).join(headers, "doc_id")
    return data.select("doc_id", "row_no", *[cell(c) for c in columns])
