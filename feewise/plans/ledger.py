"""Fee ledger: the yearly fee sheets turned into the fees table and its
dimensions, plus the ledger's own slices and checks.

Sheet rows arrive as all-string cells with their position
(``doc_id``, ``row_no``).  Cleaning drops each sheet's footer (per sheet,
not only the last one), drops rows without an admission number, tags the
year from the sheet name and types every amount.  The first row per
student and year, in the order classno (nulls last), student name, row,
is the student's ledger row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.functions.codes import DEFAULT_YEAR_LABELS, staff_flag, year_from_label
from feewise.functions.parse import MONEY, parse_amount, parse_date, parse_int
from feewise.functions.terms import allocate_terms
from feewise.functions.text import clean_text
from feewise.operators.rows import drop_last_rows, first_per_key, number_values

FOOTER_ROWS = 7

AMOUNT_COLS = (
    "term1",
    "term2",
    "term3",
    "term4",
    "total_fee_paid",
    "discount_concession",
    "exempted",
    "total_fee_due",
    "fine",
)

KEY = ["adm_no", "academic_year_id"]


def ledger_order() -> list[Column]:
    """The sheet order that defines "first": class number (nulls last), name, row."""
    return [
        F.col("classno").asc_nulls_last(),
        F.col("student_name").asc_nulls_last(),
        F.col("row_no").asc(),
        F.col("doc_id").asc(),
    ]


def cleaned_rows(
    rows: DataFrame,
    footer_rows: int = FOOTER_ROWS,
    year_labels: Mapping[str, int] = DEFAULT_YEAR_LABELS,
) -> DataFrame:
    """All kept sheet rows, typed, before the dedupe."""
    body = drop_last_rows(rows, "doc_id", "row_no", footer_rows)
    adm = clean_text("adm_no")
    body = body.filter(adm.isNotNull())
    return body.select(
        adm.alias("adm_no"),
        year_from_label("doc_id", year_labels).alias("academic_year_id"),
        "doc_id",
        "row_no",
        parse_int("classno").alias("classno"),
        F.col("student_name"),
        clean_text("class").alias("class"),
        *[parse_amount(c).alias(c) for c in AMOUNT_COLS],
        clean_text("payment_status").alias("payment_status"),
        clean_text("staff_name").alias("staff_name"),
        clean_text("permission_upto").alias("permission_upto"),
    )


def rejected_rows(rows: DataFrame, footer_rows: int = FOOTER_ROWS) -> DataFrame:
    """Rows the cleaning drops, with the reason: ``footer`` or ``blank_adm_no``."""
    tail = first_per_key(rows.select("doc_id", "row_no"), ["doc_id"], [F.col("row_no").desc()], footer_rows)
    footer = rows.join(tail, ["doc_id", "row_no"], "left_semi").withColumn("reason", F.lit("footer"))
    body = rows.join(tail, ["doc_id", "row_no"], "left_anti")
    blank = body.filter(clean_text("adm_no").isNull()).withColumn("reason", F.lit("blank_adm_no"))
    return footer.unionByName(blank)


def deduplicated(clean: DataFrame) -> DataFrame:
    """One row per student and year: the first in ledger order."""
    return first_per_key(clean, KEY, ledger_order())


def cleaned_ledger(rows: DataFrame, footer_rows: int = FOOTER_ROWS) -> DataFrame:
    """Typed ledger rows, one per student and year."""
    return deduplicated(cleaned_rows(rows, footer_rows))


def with_total_fees(df: DataFrame) -> DataFrame:
    total = (
        F.col("total_fee_paid") + F.col("discount_concession") + F.col("total_fee_due") + F.col("exempted")
    )
    return df.withColumn("total_fees", total.cast(MONEY))


def payment_status_dim(clean: DataFrame) -> DataFrame:
    """Distinct non-blank statuses of the cleaned rows, numbered in binary string order."""
    return number_values(clean, "payment_status", [F.col("payment_status")], "payment_status_id")


def staff_dim(clean: DataFrame) -> DataFrame:
    """Distinct staff names, numbered by their first row in ledger order (year first)."""
    order = [
        F.col("academic_year_id").isNull(),
        F.col("academic_year_id"),
        F.col("classno").isNull(),
        F.col("classno"),
        F.col("student_name").isNull(),
        F.col("student_name"),
        F.col("row_no"),
        F.col("doc_id"),
    ]
    return number_values(clean, "staff_name", order, "staff_id")


def staff_children(clean: DataFrame) -> DataFrame:
    """The staff dimension with the number of distinct children per staff member."""
    dim = staff_dim(clean)
    kids = clean.filter(F.col("staff_name").isNotNull()).groupBy("staff_name").agg(
        F.count_distinct("adm_no").alias("children")
    )
    return dim.join(kids, "staff_name").select("staff_id", "staff_name", "children")


def fees_table(rows: DataFrame, footer_rows: int = FOOTER_ROWS) -> DataFrame:
    """The fees table: one typed row per student and year with totals, staff and status ids."""
    clean = cleaned_rows(rows, footer_rows)
    statuses = payment_status_dim(clean)
    staff = staff_dim(clean)
    ledger = with_total_fees(deduplicated(clean))
    out = ledger.join(statuses, "payment_status", "left").join(staff.select("staff_name", "staff_id"), "staff_name", "left")
    return out.select(
        "adm_no",
        "academic_year_id",
        "classno",
        "term1",
        "term2",
        "term3",
        "term4",
        "total_fee_paid",
        "discount_concession",
        "exempted",
        "total_fee_due",
        "fine",
        "total_fees",
        staff_flag("staff_name").alias("staff"),
        "staff_id",
        "payment_status_id",
    )


# ---------------------------------------------------------------------------
# Slices and checks over the cleaned ledger
# ---------------------------------------------------------------------------


def ledger_slice(rows: DataFrame, year: int = 1, classno: int = 7, payment_status: str = "Total Paid") -> DataFrame:
    """Report slicer: deduplicated students of one year, class number and payment status."""
    led = cleaned_ledger(rows)
    hit = (F.col("academic_year_id") == year) & (F.col("classno") == classno) & (
        F.col("payment_status") == payment_status
    )
    return led.filter(hit).select("adm_no", "total_fee_paid", "total_fee_due")


def staff_children_fees(rows: DataFrame, year: int = 2) -> DataFrame:
    """Ledger rows of staff members' children in one year."""
    led = cleaned_ledger(rows)
    return led.filter((F.col("academic_year_id") == year) & F.col("staff_name").isNotNull()).select(
        "adm_no", "staff_name", "total_fee_paid", "discount_concession", "total_fee_due"
    )


def class_strength(rows: DataFrame) -> DataFrame:
    """Students per year, class number and class label, largest class number first."""
    led = cleaned_ledger(rows)
    out = led.groupBy("academic_year_id", "classno", "class").agg(F.count(F.lit(1)).alias("students"))
    return out.orderBy(F.col("academic_year_id"), F.col("classno").desc_nulls_last(), F.col("class"))


def duplicate_keys(rows: DataFrame) -> DataFrame:
    """Admission numbers listed more than once in the same year's cleaned sheet."""
    clean = cleaned_rows(rows)
    counts = clean.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1)


def term_allocation(rows: DataFrame, surcharge: int = 400) -> DataFrame:
    """Each student's paid amount spread over four terms, with what the rule leaves unallocated."""
    led = with_total_fees(cleaned_ledger(rows))
    terms = allocate_terms("total_fees", "total_fee_paid", "discount_concession", "class", surcharge=surcharge)
    out = led.select("adm_no", "academic_year_id", "total_fee_paid", *[t.alias(f"term{i + 1}") for i, t in enumerate(terms)])
    unalloc = F.col("total_fee_paid") - (F.col("term1") + F.col("term2") + F.col("term3") + F.col("term4"))
    return out.select(
        "adm_no", "academic_year_id", "term1", "term2", "term3", "term4", unalloc.cast(MONEY).alias("unallocated")
    )


def scheduled_fees(rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Scheduled term amounts beside the ledger's paid term cells, one row per student, year and term."""
    led = cleaned_ledger(rows)
    sched = schedule.select(
        F.col("classno").cast("int").alias("classno"),
        F.col("academic_year_id").cast("int").alias("academic_year_id"),
        *[F.col(f"term{i}").cast(MONEY).alias(f"s{i}") for i in range(1, 5)],
    ).dropDuplicates(["classno", "academic_year_id"])
    joined = led.join(F.broadcast(sched), ["classno", "academic_year_id"], "left")
    terms = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("term"), F.col(f"s{i}").alias("scheduled"), F.col(f"term{i}").alias("paid"))
                for i in range(1, 5)
            ]
        )
    ).alias("t")
    out = joined.select("adm_no", "academic_year_id", "classno", terms)
    return out.select(
        "adm_no",
        "academic_year_id",
        F.col("t.term").cast("int").alias("term"),
        "classno",
        F.col("t.scheduled").alias("scheduled"),
        F.col("t.paid").alias("paid"),
        (F.col("t.scheduled") - F.col("t.paid")).cast(MONEY).alias("gap"),
    )


def permission_updates(ledger: DataFrame, days: int = 30, fine_increase: int = 100) -> DataFrame:
    """The office's updates, one per ledger row with a permission date: the date moved on, a higher fine."""
    return ledger.filter(F.col("permission_upto").isNotNull()).select(
        *KEY,
        F.date_add(parse_date("permission_upto", ("dd-MM-yyyy",)), days).alias("new_permission_upto"),
        (F.col("fine") + F.lit(fine_increase)).cast(MONEY).alias("new_fine"),
    )


def apply_overrides(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite permission date and fine where an update matches (key, year); never insert rows.

    Re-applying the same updates replaces values with the same values, so
    the merge is idempotent.
    """
    u = updates.select(*KEY, "new_permission_upto", "new_fine", F.lit(True).alias("__hit"))
    merged = ledger.join(u, KEY, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    return merged.select(
        *KEY,
        F.when(hit, F.col("new_permission_upto")).otherwise(F.col("permission_upto")).alias("permission_upto"),
        F.when(hit, F.col("new_fine")).otherwise(F.col("fine")).cast(MONEY).alias("fine"),
        hit.alias("updated"),
    )


def ledger_overrides(rows: DataFrame) -> DataFrame:
    """The deduplicated ledger with the office's permission and fine updates applied."""
    led = cleaned_ledger(rows)
    typed = led.select(*KEY, parse_date("permission_upto", ("dd-MM-yyyy",)).alias("permission_upto"), "fine")
    return apply_overrides(typed, permission_updates(led))


def ledger_measures(rows: DataFrame) -> DataFrame:
    """Cleaned, deduplicated ledger with total fees (the input of most reports)."""
    return with_total_fees(cleaned_ledger(rows))

