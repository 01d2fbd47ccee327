"""Fee workbooks to a term-wise report per class section.

A workbook sheet has two title rows, a header on row 3, class labels alone
in the first cell (``I - A`` or ``Class: I - A``) starting each section,
repeated headers, ``Total`` rows, blank rows and a 55-row footer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewise.functions.parse import MONEY, parse_amount
from feewise.functions.terms import allocate_terms
from feewise.functions.text import clean_text, strip_ws
from feewise.operators.rows import drop_last_rows

HEAD_ROWS = 2
FOOTER_ROWS = 55
HEADER_ROW = 3
DEFAULT_SECTION = "LKG - A"


def _label_pattern(label: str) -> str:
    escaped = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in label)
    return r"(^|[^\p{L}\p{N}])" + escaped + r"($|[^\p{L}\p{N}])"


def section_label(first_cell, classes: list[str]):
    """The longest class label found as whole words in the cell, else null."""
    expr = None
    for label in sorted(classes, key=len, reverse=True):
        cond = first_cell.rlike(_label_pattern(label))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def fill_down(rows: DataFrame, source: str, target: str, block_rows: int = 5000) -> DataFrame:
    """Add ``target``: the last non-null ``source`` at or above each row of a workbook.

    Rows are filled within blocks of ``block_rows`` rows.  What a block
    starts with comes from the last label of each block before it, one row
    per block, so a long workbook is spread over many tasks.
    """
    key = ["doc_id", "__block"]
    rows = rows.withColumn("__block", F.floor(F.col("row_no") / block_rows))
    last = F.max(F.when(F.col(source).isNotNull(), F.struct("row_no", source)))[source]
    above = Window.partitionBy("doc_id").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*key).agg(last.alias("__last"))
    starts = ends.select(*key, F.last("__last", True).over(above).alias("__start"))
    within = Window.partitionBy(*key).orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.withColumn(target, F.last(source, True).over(within)).join(starts, key)
    return filled.withColumn(target, F.coalesce(target, "__start")).drop("__block", "__start")


def term_report(grid: DataFrame, class_labels: list[str], surcharge: int = 400) -> DataFrame:
    """Student rows of the workbooks with their section label and four term amounts.

    ``class_labels`` are the class-section labels (a fixed list of a few
    dozen), turned into one ``CASE`` expression evaluated on each row.
    """
    body = grid.filter(F.col("row_no") > HEAD_ROWS)
    body = drop_last_rows(body, "doc_id", "row_no", FOOTER_ROWS)
    header = grid.filter(F.col("row_no") == HEADER_ROW).select("doc_id", F.col("cells").alias("header"))
    body = body.filter(F.col("row_no") != HEADER_ROW)
    first = strip_ws(F.get(F.col("cells"), 0))
    all_empty = ~F.exists("cells", lambda c: strip_ws(c) != "")
    summary = (
        F.coalesce(first.startswith("Total"), F.lit(False))
        | F.coalesce(first == "S.No.", F.lit(False))
        | (F.coalesce(first == "", F.lit(True)) & all_empty)
    )
    body = body.filter(~summary)
    body = body.withColumn("section_start", section_label(first, class_labels))
    body = fill_down(body, "section_start", "class")
    body = body.withColumn("class", F.coalesce("class", F.lit(DEFAULT_SECTION)))
    body = body.join(header, "doc_id")

    def field(name: str):
        pos = F.array_position(F.transform("header", lambda h: strip_ws(h)), name).cast("int")
        return F.when(pos > 0, F.get(F.col("cells"), pos - 1))

    rows = body.select(
        "doc_id",
        "row_no",
        "class",
        clean_text(field("Admin No.")).alias("adm_no"),
        parse_amount(field("Total Fees")).alias("total_fees"),
        parse_amount(field("Paid")).alias("paid"),
        parse_amount(field("Discount")).alias("discount"),
    ).filter(F.col("adm_no").isNotNull())
    terms = allocate_terms("total_fees", "paid", "discount", "class", surcharge=surcharge)
    return rows.select(
        "doc_id",
        "class",
        "adm_no",
        F.col("total_fees").cast(MONEY),
        F.col("paid").cast(MONEY),
        *[t.alias(f"term{i + 1}") for i, t in enumerate(terms)],
    )


def printed_copy(report: DataFrame) -> DataFrame:
    """The report as printed: amounts as text with zeros shown blank."""
    cols = []
    for f in report.schema.fields:
        c = F.col(f.name)
        if f.name in ("total_fees", "paid", "term1", "term2", "term3", "term4"):
            c = F.when(c != 0, c.cast("string")).otherwise(F.lit(""))
        cols.append(c.alias(f.name))
    return report.select(*cols)
