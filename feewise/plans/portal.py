"""Extraction of the portal's saved report pages.

Every report starts the same way: keep the latest fetch of each url, tag
the page's academic year from its url (an unknown year id fails the job),
and parse the page into blocks (``feewise.sources.html``).  The report
specific steps below are plain Spark expressions over those blocks.  Any
window here is partitioned by page, and a page is bounded in size, so none
of them gathers a large share of the data into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewise.functions.parse import MONEY, parse_amount, parse_amount_or_null, parse_date, parse_whole_amount
from feewise.functions.text import clean_text, strip_ws
from feewise.operators.rows import serial_ids
from feewise.sources.pages import blocks_with_year, latest_pages

CANCELLED_MARKER = "CANCELLED RECEIPTS"
ACCOUNT_LABEL = "Account Name:"
MODE_LABEL = "Payment Mode:"
UNKNOWN = "Unknown"
MIN_RECEIPT = 400

# Column positions of a receipts table row.
RECEIPT_FIELDS = (
    "sno",
    "receipt_no",
    "class",
    "adm_no",
    "name",
    "date_added",
    "dash",
    "activity_fee",
    "term_fee_1",
    "term_fee_2",
    "total_received",
)

# Header names of the concession report, in their usual order.
CONCESSION_HEADERS = (
    "Date",
    "Student Number",
    "Student Name",
    "Discount Given",
    "Receipt No",
    "Fee Name",
    "Fee Amount",
    "Total Due Amount",
)


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def _page_blocks(pages: DataFrame, report: str, latest: bool = True) -> DataFrame:
    pg = latest_pages(pages, report) if latest else pages.filter(F.col("report") == report)
    return blocks_with_year(pg)


def _with_table_first_row(rows: DataFrame) -> DataFrame:
    """Add ``first_row`` (smallest row_no) and ``header_width`` (its cell count) per page table."""
    w = Window.partitionBy("page_id", "table_no")
    first = F.min("row_no").over(w)
    width = F.min_by(F.size("cells"), F.col("row_no")).over(w)
    return rows.withColumn("first_row", first).withColumn("header_width", width)


# ---------------------------------------------------------------------------
# Sectioned receipts report
# ---------------------------------------------------------------------------


def _label_value(label_text: Column, next_text: Column, next_is_label: Column) -> Column:
    after = strip_ws(F.substring_index(label_text, ":", -1))
    fallback = F.when(next_text.isNotNull() & ~F.coalesce(next_is_label, F.lit(False)), next_text)
    return F.coalesce(F.when(after != "", after), fallback, F.lit(UNKNOWN))


def receipt_blocks(pages: DataFrame, latest: bool = True) -> DataFrame:
    """Receipts table rows with their section's account name and payment mode.

    Everything from the first ``CANCELLED RECEIPTS`` on is ignored.  Each
    ``Account Name:`` line starts a section; the name is the text after the
    line's last colon, else the next text line (unless that is another
    label), else ``Unknown``.  The payment mode comes from the section's last
    ``Payment Mode:`` line in the same way.
    """
    b = _page_blocks(pages, "receipts", latest)
    page = Window.partitionBy("page_id")
    ordered = Window.partitionBy("page_id").orderBy("block_no")
    content = F.coalesce(F.col("text"), F.array_join(F.col("cells"), " "))
    b = b.withColumn("cut", F.min(F.when(content.contains(CANCELLED_MARKER), F.col("block_no"))).over(page))
    b = b.filter(F.col("cut").isNull() | (F.col("block_no") < F.col("cut")))

    is_text = F.col("kind") == "text"
    is_acct = is_text & F.col("text").contains(ACCOUNT_LABEL)
    is_mode = is_text & F.col("text").contains(MODE_LABEL)
    b = b.withColumn("is_acct", F.coalesce(is_acct, F.lit(False))).withColumn("is_mode", F.coalesce(is_mode, F.lit(False)))
    b = b.withColumn("next_text", F.lead(F.when(is_text, F.col("text"))).over(ordered))
    b = b.withColumn("next_is_label", F.lead(F.col("is_acct") | F.col("is_mode")).over(ordered))
    b = b.withColumn(
        "section", F.sum(F.col("is_acct").cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    value = _label_value(F.col("text"), F.col("next_text"), F.col("next_is_label"))
    section = Window.partitionBy("page_id", "section").orderBy("block_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    b = b.withColumn("account_name", F.coalesce(F.last(F.when(F.col("is_acct"), value), True).over(section), F.lit(UNKNOWN)))
    b = b.withColumn("payment_mode", F.coalesce(F.last(F.when(F.col("is_mode"), value), True).over(section), F.lit(UNKNOWN)))
    rows = b.filter(F.col("kind") == "row")
    return _with_table_first_row(rows)


def _bound_receipts(rows: DataFrame) -> DataFrame:
    return rows.select(
        "page_id",
        "block_no",
        "fetched_at",
        "table_no",
        "row_no",
        "academic_year_id",
        "account_name",
        "payment_mode",
        "cells",
        "header_width",
        *[_cell(i).alias(name) for i, name in enumerate(RECEIPT_FIELDS)],
    )


def receipt_candidates(pages: DataFrame, latest: bool = True) -> DataFrame:
    """Receipt rows after skipping each table's first row, before the filters."""
    rows = receipt_blocks(pages, latest).filter(F.col("row_no") != F.col("first_row"))
    return _bound_receipts(rows)


def receipts_rejects(pages: DataFrame, latest: bool = True) -> DataFrame:
    """Quarantine: receipts rows wider than their table's header row."""
    rows = receipt_candidates(pages, latest)
    return rows.filter(F.size("cells") > F.col("header_width")).select(
        "page_id", "table_no", "row_no", "cells", F.lit("wider_than_header").alias("reason")
    )


def receipts_with_source(pages: DataFrame, min_amount: int = MIN_RECEIPT, latest: bool = True) -> DataFrame:
    """Kept receipts with the page, fetch time and position they came from."""
    rows = receipt_candidates(pages, latest).filter(F.size("cells") <= F.col("header_width"))
    sno = strip_ws("sno")
    date = parse_date("date_added", ("dd-MM-yyyy",))
    amount = parse_amount("total_received")
    keep = ~F.coalesce(sno.isin("Total", "Totals"), F.lit(False)) & clean_text("adm_no").isNotNull() & date.isNotNull()
    rows = rows.filter(keep).withColumn("received_amount", amount).filter(F.col("received_amount") >= min_amount)
    return rows.select(
        clean_text("receipt_no").alias("receipt_no"),
        clean_text("adm_no").alias("adm_no"),
        date.alias("date"),
        F.col("received_amount").cast(MONEY).alias("received_amount"),
        F.col("academic_year_id").cast("int").alias("academic_year_id"),
        "account_name",
        "payment_mode",
        "page_id",
        "fetched_at",
        "block_no",
    )


def receipts_collection(pages: DataFrame, min_amount: int = MIN_RECEIPT) -> DataFrame:
    """The day-wise collection table from the latest fetch of every receipts page."""
    return receipts_with_source(pages, min_amount).drop("page_id", "fetched_at", "block_no")


# ---------------------------------------------------------------------------
# Older single-table receipts report
# ---------------------------------------------------------------------------


def flat_receipts(pages: DataFrame) -> DataFrame:
    """Receipts of the single-table report: rows of 11 or 12 cells, cut at the term summary."""
    b = _page_blocks(pages, "flat_receipts")
    rows = b.filter((F.col("kind") == "row") & ~F.col("is_header"))
    page = Window.partitionBy("page_id")
    rows = rows.withColumn("first_table", F.min("table_no").over(page)).filter(F.col("table_no") == F.col("first_table"))
    rows = rows.withColumn("width", F.min_by(F.size("cells"), F.col("row_no")).over(page))
    rows = rows.withColumn(
        "width",
        F.when(F.col("width").isin(11, 12), F.col("width")).otherwise(
            F.raise_error(F.concat(F.lit("unexpected receipts row width on page "), F.col("page_id")))
        ),
    )
    sno = strip_ws(_cell(0))
    cut = F.min(F.when(sno.contains("TERM"), F.col("row_no"))).over(page)
    rows = rows.withColumn("cut", cut).filter(F.col("cut").isNull() | (F.col("row_no") < F.col("cut")))
    amount = F.when(F.col("width") == 11, _cell(9)).otherwise(_cell(10))
    rows = rows.filter(clean_text(_cell(3)).isNotNull() & clean_text(_cell(1)).isNotNull())
    return rows.select(
        clean_text(_cell(1)).alias("receipt_no"),
        clean_text(_cell(3)).alias("adm_no"),
        F.regexp_replace(strip_ws(_cell(2)), r"\s*/\s*", " - ").alias("class"),
        parse_date(_cell(5), ("dd-MM-yyyy",)).alias("date"),
        parse_amount_or_null(amount).alias("amount"),
        F.col("academic_year_id").cast("int").alias("academic_year_id"),
    )


# ---------------------------------------------------------------------------
# Fee collection report (per-class tables)
# ---------------------------------------------------------------------------

# Column positions by row width: (admissionno, total_fees, total_fee_paid, discount, total_due).
COLLECTION_LAYOUTS = {11: (1, 5, 8, 9, 10), 13: (1, 6, 10, 11, 12)}
# Row width each academic year's report uses.
COLLECTION_WIDTH_BY_YEAR = {1: 11, 2: 13}


def _collection_rows(pages: DataFrame) -> DataFrame:
    b = _page_blocks(pages, "collection")
    has_class = F.array_contains(F.split(F.coalesce(F.col("table_class"), F.lit("")), r"\s+"), "b-t")
    rows = b.filter((F.col("kind") == "row") & ~F.col("is_header") & has_class)
    rows = rows.filter(~F.coalesce(strip_ws(_cell(0)).startswith("Total"), F.lit(False)))
    expected = F.lit(None).cast("int")
    for year, width in COLLECTION_WIDTH_BY_YEAR.items():
        expected = F.when(F.col("academic_year_id") == year, F.lit(width)).otherwise(expected)
    return rows.withColumn("expected_width", expected)


def fee_collection_rejects(pages: DataFrame) -> DataFrame:
    """Quarantine: collection rows whose width does not fit their year's layout."""
    rows = _collection_rows(pages)
    return rows.filter(F.coalesce(F.size("cells") != F.col("expected_width"), F.lit(True))).select(
        "page_id", "table_no", "row_no", "academic_year_id", "cells", F.lit("unexpected_width").alias("reason")
    )


def fee_collection_portal(pages: DataFrame) -> DataFrame:
    """The portal's per-student totals (fees_collection): one row per kept table row, repeats kept."""
    rows = _collection_rows(pages).filter(F.size("cells") == F.col("expected_width"))
    picked = []
    for k, name in enumerate(("admissionno", "total_fees", "total_fee_paid", "discount_concession", "total_due")):
        c = None
        for width, pos in COLLECTION_LAYOUTS.items():
            c = F.when(F.col("expected_width") == width, _cell(pos[k])) if c is None else c.when(
                F.col("expected_width") == width, _cell(pos[k])
            )
        picked.append(c.alias(name))
    bound = rows.select("academic_year_id", *picked)
    return bound.select(
        strip_ws("admissionno").alias("admissionno"),
        F.col("academic_year_id").cast("int").alias("academic_year_id"),
        *[parse_whole_amount(c).alias(c) for c in ("total_fees", "total_fee_paid", "discount_concession", "total_due")],
    )


# ---------------------------------------------------------------------------
# Concession report
# ---------------------------------------------------------------------------


def _header_pos(header: Column, name: str, default: int) -> Column:
    lowered = F.transform(header, lambda h: F.lower(h))
    p = F.array_position(lowered, name.lower()).cast("int")
    return F.when(header.isNotNull() & (p > 0), p - 1).otherwise(F.lit(default))


def concession_rows(pages: DataFrame) -> DataFrame:
    """Kept concession lines with their place on the page; repeats stay."""
    b = _page_blocks(pages, "concessions")
    has_class = F.array_contains(F.split(F.coalesce(F.col("table_class"), F.lit("")), r"\s+"), "table_view")
    rows = b.filter((F.col("kind") == "row") & has_class)
    table = Window.partitionBy("page_id", "table_no")
    rows = rows.withColumn("header", F.min_by(F.when(F.col("is_header"), F.col("cells")), F.when(F.col("is_header"), F.col("row_no"))).over(table))
    rows = rows.filter(~F.col("is_header") & (F.size("cells") >= 8))
    rows = rows.withColumn("cells", F.slice("cells", 1, 8))
    fields = {}
    for default, name in enumerate(CONCESSION_HEADERS):
        fields[name] = F.get(F.col("cells"), _header_pos(F.col("header"), name, default))
    bound = rows.select(
        "page_id",
        "table_no",
        "row_no",
        "academic_year_id",
        fields["Date"].alias("date_raw"),
        fields["Student Number"].alias("student_number"),
        fields["Student Name"].alias("student_name"),
        fields["Discount Given"].alias("discount_raw"),
    )
    date = parse_date("date_raw", ("dd-MM-yyyy", "dd/MM/yyyy", "yyyy-MM-dd"))
    return bound.filter(
        clean_text("student_number").isNotNull() & clean_text("student_name").isNotNull() & date.isNotNull()
    ).select(
        "page_id",
        "table_no",
        "row_no",
        date.alias("date"),
        strip_ws("student_number").alias("student_number"),
        parse_amount("discount_raw").alias("discount_given"),
        F.col("academic_year_id").cast("int").alias("academic_year_id"),
    )


def concession_lines(pages: DataFrame) -> DataFrame:
    """The fee_concession_report table: the concession lines with a gap-free id."""
    with_ids = serial_ids(concession_rows(pages), "id")
    return with_ids.select("id", "date", "student_number", "discount_given", "academic_year_id")


# ---------------------------------------------------------------------------
# Online payments report
# ---------------------------------------------------------------------------


def _nth_position(header: Column, name: str, n: int) -> Column:
    """0-based position of the n-th (1-based) occurrence of ``name`` in ``header``; null if absent."""
    idx = F.filter(
        F.transform(F.sequence(F.lit(0), F.size(header) - 1), lambda i: F.when(F.get(header, i) == name, i)),
        lambda x: x.isNotNull(),
    )
    return F.get(idx, n - 1)


def portal_payments(pages: DataFrame) -> DataFrame:
    """Online payment parts from the payments report; split payments keep one row per part."""
    b = _page_blocks(pages, "payments")
    rows = b.filter(F.col("kind") == "row")
    page = Window.partitionBy("page_id")
    rows = rows.withColumn("first_table", F.min("table_no").over(page)).filter(F.col("table_no") == F.col("first_table"))
    header = F.transform(
        F.min_by(F.when(F.col("is_header"), F.col("cells")), F.when(F.col("is_header"), F.col("row_no"))).over(page),
        lambda h: F.lower(h),
    )
    rows = rows.withColumn("header", header).filter(~F.col("is_header"))

    def field(name: str, n: int = 1) -> Column:
        return F.get(F.col("cells"), _nth_position(F.col("header"), name, n))

    def day(name: str) -> Column:
        d = parse_date(field(name), ("dd/MM/yyyy",))
        return F.when(d != F.lit("1970-01-01").cast("date"), d)

    diff_raw = clean_text(field("difference"))
    diff = parse_amount_or_null(diff_raw)
    return rows.select(
        clean_text(field("payment id")).alias("payment_id"),
        clean_text(field("adm no")).alias("admno"),
        clean_text(field("account")).alias("account"),
        clean_text(field("status")).alias("status"),
        parse_amount_or_null(field("amount", 1)).alias("term_amount"),
        parse_amount_or_null(field("amount", 2)).alias("received_amount"),
        day("created").alias("created"),
        day("settled").alias("settled"),
        day("refund on").alias("refund_on"),
        clean_text(field("receipt no")).alias("receipt_no"),
        day("date added").alias("date_added"),
        diff.alias("difference"),
        (diff_raw.isNotNull() & diff.isNull()).alias("difference_is_text"),
    )
