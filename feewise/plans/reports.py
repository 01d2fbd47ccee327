"""Dashboard and office reports over the built tables.

Each report takes already-built DataFrames (the fees table rows, the
attendance fact, the receipts table, ...) so it can run on stored tables
or directly on the lazy plans that build them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewise.functions.parse import MONEY
from feewise.plans.attendance import ABSENT, PRESENT

BIG = "decimal(22,2)"
KEY = ["adm_no", "academic_year_id"]


# ---------------------------------------------------------------------------
# Attendance reports (input: the attendance fact)
# ---------------------------------------------------------------------------


def _present_absent():
    return [
        F.count_if(F.col("attendancestatusid") == PRESENT).alias("present"),
        F.count_if(F.col("attendancestatusid") == ABSENT).alias("absent"),
    ]


def _rate(num: str, a: str, b: str):
    den = F.col(a) + F.col(b)
    return F.when(den > 0, F.col(num) / den).cast("double")


def daily_headcount(att: DataFrame) -> DataFrame:
    """Fact rows per date with present and absent counts."""
    return att.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), *_present_absent())


def previous_day_absentees(att: DataFrame, as_of: str = "2025-11-04") -> DataFrame:
    """Students absent on the calendar day before ``as_of``, with their class number."""
    day = F.date_sub(F.lit(as_of).cast("date"), 1)
    hit = att.filter((F.col("date") == day) & (F.col("attendancestatusid") == ABSENT))
    return hit.select("adm_no", "classno").distinct().orderBy("classno", "adm_no")


def attendance_trend(att: DataFrame) -> DataFrame:
    """Present, absent and rate per month and class number."""
    g = att.groupBy(F.trunc("date", "month").alias("month"), "classno").agg(*_present_absent())
    return g.withColumn("rate", _rate("present", "present", "absent"))


def chronic_absentees(att: DataFrame, threshold: int = 30) -> DataFrame:
    """Students absent on more than ``threshold`` days in a year, with their absence rate."""
    g = att.groupBy(*KEY).agg(*_present_absent()).filter(F.col("absent") > threshold)
    return g.select(
        "adm_no", "academic_year_id", "absent", "present", _rate("absent", "present", "absent").alias("absence_rate")
    )


def absence_streaks(att: DataFrame) -> DataFrame:
    """Each student-year's longest run of consecutive absent fact rows, with its first date.

    Gaps and islands: within a student-year (bounded by the school days of
    one year) the difference between a row's position among all rows and
    among absent rows is constant along a run of absences.
    """
    w_all = Window.partitionBy(*KEY).orderBy("date")
    is_abs = F.col("attendancestatusid") == ABSENT
    x = att.select(*KEY, "date", is_abs.alias("abs")).withColumn("rn", F.row_number().over(w_all))
    x = x.filter("abs")
    w_abs = Window.partitionBy(*KEY).orderBy("date")
    x = x.withColumn("grp", F.col("rn") - F.row_number().over(w_abs))
    runs = x.groupBy(*KEY, "grp").agg(F.count(F.lit(1)).alias("len"), F.min("date").alias("start"))
    w = Window.partitionBy(*KEY).orderBy(F.col("len").desc(), F.col("start"))
    best = runs.withColumn("r", F.row_number().over(w)).filter("r = 1")
    return best.select(
        "adm_no", "academic_year_id", F.col("len").cast("int").alias("longest_streak"), F.col("start").alias("streak_start")
    )


def class_attendance_ranking(trend: DataFrame) -> DataFrame:
    """Classes ranked by attendance rate within each month (1, 1, 3 on ties); null rates left out."""
    t = trend.filter(F.col("rate").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("rate").desc())
    return t.select("month", "classno", "rate", F.rank().over(w).cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# Fee reports (input: cleaned, deduplicated ledger rows with total_fees)
# ---------------------------------------------------------------------------


def class_attendance_by_day(att: DataFrame, n: int = 5) -> DataFrame:
    """Attendance rate of each class and school day beside the class's rate over its ``n`` school days before.

    Days without a present or absent student, such as holidays, are left out.
    """
    days = att.groupBy("date", "classno", "academic_year_id").agg(*_present_absent())
    days = days.filter((F.col("present") + F.col("absent")) > 0)
    before = Window.partitionBy("classno", "academic_year_id").orderBy("date").rowsBetween(-n, -1)
    present, absent = F.sum("present").over(before), F.sum("absent").over(before)
    return days.select(
        "date",
        "classno",
        "academic_year_id",
        "present",
        "absent",
        (F.col("present") / (F.col("present") + F.col("absent"))).alias("rate"),
        (present / (present + absent)).alias("recent_rate"),
    )


def students_by_payment_status(ledger: DataFrame, classno: int | None = None, payment_status: str | None = None) -> DataFrame:
    """Students and their share per year and payment status; a year's shares add to 1."""
    led = ledger
    if classno is not None:
        led = led.filter(F.col("classno") == classno)
    if payment_status is not None:
        led = led.filter(F.col("payment_status") == payment_status)
    g = led.groupBy("academic_year_id", "payment_status").agg(F.count(F.lit(1)).alias("students"))
    w = Window.partitionBy("academic_year_id")
    return g.withColumn("share", (F.col("students") / F.sum("students").over(w)).cast("double"))


def fee_summary(ledger: DataFrame) -> DataFrame:
    """Per year: students, total fees, collected, pending, concessions and exempted amounts."""
    return ledger.groupBy("academic_year_id").agg(
        F.count_distinct("adm_no").alias("students"),
        F.sum("total_fees").cast(BIG).alias("total_fees"),
        F.sum("total_fee_paid").cast(BIG).alias("collected"),
        F.sum("total_fee_due").cast(BIG).alias("pending"),
        F.sum("discount_concession").cast(BIG).alias("concessions"),
        F.sum("exempted").cast(BIG).alias("exempted"),
    )


def payments_by_branch(ledger: DataFrame, classes: DataFrame) -> DataFrame:
    """Collected and pending per year and branch; unknown classes are branch 0, 'Unknown'."""
    c = classes.select(F.col("classno").cast("int").alias("classno"), "branchid", "branchname")
    j = ledger.join(F.broadcast(c), "classno", "left")
    j = j.select(
        "academic_year_id",
        F.coalesce(F.col("branchid"), F.lit(0)).cast("bigint").alias("branchid"),
        F.coalesce(F.col("branchname"), F.lit("Unknown")).alias("branchname"),
        "total_fee_paid",
        "total_fee_due",
    )
    return j.groupBy("academic_year_id", "branchid", "branchname").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("total_fee_paid").cast(BIG).alias("collected"),
        F.sum("total_fee_due").cast(BIG).alias("pending"),
    )


def collection_vs_schedule(ledger: DataFrame, schedule: DataFrame) -> DataFrame:
    """Scheduled fee total against what was charged and collected, per year and class number."""
    g = ledger.groupBy("academic_year_id", "classno").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum("total_fees").cast(BIG).alias("charged"),
        F.sum("total_fee_paid").cast(BIG).alias("collected"),
    )
    s = schedule.select(
        F.col("academic_year_id").cast("int").alias("academic_year_id"),
        F.col("classno").cast("int").alias("classno"),
        F.col("total_fees").cast(MONEY).alias("sched_fee"),
    ).dropDuplicates(["academic_year_id", "classno"])
    j = g.join(F.broadcast(s), ["academic_year_id", "classno"], "left")
    return j.select(
        "academic_year_id",
        "classno",
        "students",
        "charged",
        "collected",
        (F.col("students").cast("decimal(20,0)") * F.col("sched_fee")).cast(BIG).alias("scheduled"),
        F.when(F.col("charged") != 0, F.col("collected") / F.col("charged")).cast("double").alias("collection_rate"),
    )


def fee_year_over_year(ledger: DataFrame, y1: int = 1, y2: int = 2) -> DataFrame:
    """Fees, paid amounts and concessions of students with a ledger row in both years."""
    a = ledger.filter(F.col("academic_year_id") == y1).select(
        "adm_no", F.col("total_fees").alias("fees_y1"), F.col("total_fee_paid").alias("paid_y1"), F.col("discount_concession").alias("c1")
    )
    b = ledger.filter(F.col("academic_year_id") == y2).select(
        "adm_no", F.col("total_fees").alias("fees_y2"), F.col("total_fee_paid").alias("paid_y2"), F.col("discount_concession").alias("c2")
    )
    j = a.join(b, "adm_no")
    d = "decimal(13,2)"
    return j.select(
        "adm_no",
        "fees_y1",
        "fees_y2",
        "paid_y1",
        "paid_y2",
        (F.col("fees_y2") - F.col("fees_y1")).cast(d).alias("fee_change"),
        (F.col("paid_y2") - F.col("paid_y1")).cast(d).alias("paid_change"),
        (F.col("c2") - F.col("c1")).cast(d).alias("concession_change"),
    )


def paid_quantiles_by_class(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the amount paid per year and class number (Greenwald-Khanna sketch)."""
    q = F.percentile_approx(F.col("total_fee_paid").cast("double"), [0.25, 0.5, 0.75], accuracy)
    g = ledger.groupBy("academic_year_id", "classno").agg(F.count(F.lit(1)).alias("students"), q.alias("q"))
    return g.select(
        "academic_year_id",
        "classno",
        "students",
        F.get("q", 0).cast("double").alias("p25"),
        F.get("q", 1).cast("double").alias("p50"),
        F.get("q", 2).cast("double").alias("p75"),
    )


def defaulters_with_attendance(ledger: DataFrame, att: DataFrame) -> DataFrame:
    """Students with fees due, with their attendance for the same year (null when none)."""
    due = ledger.filter(F.col("total_fee_due") > 0).select(*KEY, "total_fee_due")
    a = att.groupBy(*KEY).agg(*_present_absent())
    j = due.join(a, KEY, "left")
    return j.select(*KEY, "total_fee_due", "present", "absent", _rate("present", "present", "absent").alias("rate"))


def ledger_vs_portal(ledger: DataFrame, collection: DataFrame) -> DataFrame:
    """The ledger against the portal's collection view per student and year."""
    def whole(c):
        return F.col(c).cast("decimal(20,2)").cast("bigint")

    led = ledger.select(
        *KEY,
        whole("total_fees").alias("ledger_total"),
        whole("total_fee_paid").alias("ledger_paid"),
        whole("discount_concession").alias("ledger_discount"),
        (F.col("total_fee_due") + F.col("exempted")).cast("decimal(20,2)").cast("bigint").alias("ledger_due"),
    )
    por = collection.groupBy(F.col("admissionno").alias("adm_no"), "academic_year_id").agg(
        F.sum("total_fees").alias("portal_total"),
        F.sum("total_fee_paid").alias("portal_paid"),
        F.sum("discount_concession").alias("portal_discount"),
        F.sum("total_due").alias("portal_due"),
    ).withColumn("__p", F.lit(True))
    led = led.withColumn("__l", F.lit(True))
    j = led.join(por, KEY, "full")
    same = (
        (F.col("ledger_total") == F.col("portal_total"))
        & (F.col("ledger_paid") == F.col("portal_paid"))
        & (F.col("ledger_discount") == F.col("portal_discount"))
        & (F.col("ledger_due") == F.col("portal_due"))
    )
    outcome = (
        F.when(F.col("__p").isNull(), "ledger_only")
        .when(F.col("__l").isNull(), "portal_only")
        .when(same, "match")
        .otherwise("mismatch")
    )
    return j.select(
        *KEY,
        "ledger_total", "ledger_paid", "ledger_discount", "ledger_due",
        "portal_total", "portal_paid", "portal_discount", "portal_due",
        outcome.alias("outcome"),
    )


# ---------------------------------------------------------------------------
# Receipts reports (input: the receipts table)
# ---------------------------------------------------------------------------


def collections_by_date(receipts: DataFrame, *keys: str) -> DataFrame:
    """Amount collected and receipt count per day, or per day and further ``keys``."""
    return receipts.groupBy(*keys, "date").agg(
        F.sum("received_amount").cast(BIG).alias("amount"), F.count(F.lit(1)).alias("receipts")
    )


def monthly_collection_by_account(receipts: DataFrame) -> DataFrame:
    """Amount and receipts per month, account and payment mode."""
    return receipts.groupBy(F.trunc("date", "month").alias("month"), "account_name", "payment_mode").agg(
        F.sum("received_amount").cast(BIG).alias("amount"), F.count(F.lit(1)).alias("receipts")
    )


def non_cash_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts whose payment mode is anything but exactly ``CASH``."""
    return receipts.filter(F.col("payment_mode") != "CASH").select(
        "receipt_no", "adm_no", "date", "received_amount", "payment_mode"
    )


def latest_receipts(receipts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent receipts (ties: receipt_no, then adm_no, descending), ranked 1..n."""
    order = [F.col("date").desc(), F.col("receipt_no").desc(), F.col("adm_no").desc()]
    top = receipts.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "receipt_no", "adm_no", "date", "received_amount"
    )


def student_payment_history(receipts: DataFrame, names: DataFrame) -> DataFrame:
    """Each receipt with its sequence number and running total within the student's year."""
    w = Window.partitionBy(*KEY).orderBy("date", "receipt_no").rowsBetween(Window.unboundedPreceding, 0)
    h = receipts.select(*KEY, "receipt_no", "date", "received_amount")
    h = h.withColumn("seq", F.row_number().over(Window.partitionBy(*KEY).orderBy("date", "receipt_no")).cast("int"))
    h = h.withColumn("running_total", F.sum("received_amount").over(w).cast(BIG))
    return h.join(names.select(*KEY, "name"), KEY, "left")


def concession_breakdown(concessions: DataFrame, roster_classes: DataFrame, classes: DataFrame) -> DataFrame:
    """Concession lines and amount per student and year, with the roster's class number (0 unknown)."""
    c = concessions.groupBy("student_number", "academic_year_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("discount_given").cast(BIG).alias("amount")
    )
    rc = roster_classes.select(F.col("adm_no").alias("student_number"), "academic_year_id", "class")
    lk = classes.select("class", F.col("classno").cast("int").alias("cno"))
    j = c.join(rc, ["student_number", "academic_year_id"], "left").join(F.broadcast(lk), "class", "left")
    return j.select(
        "student_number", "academic_year_id", F.coalesce("cno", F.lit(0)).cast("int").alias("classno"), "lines", "amount"
    )


def payment_mismatches(portal: DataFrame, gateway: DataFrame) -> DataFrame:
    """Portal payments summed over split parts against gateway transactions per payment id."""
    p = portal.filter(F.col("payment_id").isNotNull()).groupBy("payment_id").agg(
        F.sum(F.coalesce("received_amount", F.lit(0).cast(MONEY))).cast(BIG).alias("portal_amount"),
        F.count(F.lit(1)).alias("parts"),
    )
    g = gateway.select(F.col("gateway_txn_id").alias("payment_id"), F.col("amount").alias("gateway_amount"))
    g = g.withColumn("__g", F.lit(True))
    j = p.join(g, "payment_id", "full")
    outcome = (
        F.when(F.col("__g").isNull(), "portal_only")
        .when(F.col("parts").isNull(), "gateway_only")
        .when(F.col("portal_amount") == F.col("gateway_amount"), "match")
        .otherwise("mismatch")
    )
    return j.select(
        "payment_id", "portal_amount", "gateway_amount", F.coalesce("parts", F.lit(0)).alias("parts"), outcome.alias("outcome")
    )


ONLINE_MODES = ("ONLINE", "UPI", "CARD")


def receipts_vs_gateway(receipts: DataFrame, gateway: DataFrame) -> DataFrame:
    """Online receipts against gateway settlements per student and day; missing sides count as 0."""
    r = receipts.filter(F.col("payment_mode").isin(*ONLINE_MODES)).groupBy("adm_no", "date").agg(
        F.sum("received_amount").cast(BIG).alias("receipts_amount")
    )
    g = gateway.filter(F.col("adm_no").isNotNull() & F.col("txn_time").isNotNull()).groupBy(
        "adm_no", F.to_date("txn_time").alias("date")
    ).agg(F.sum("amount").cast(BIG).alias("gateway_amount"))
    j = r.join(g, ["adm_no", "date"], "full")
    zero = F.lit(0).cast(BIG)
    ra = F.coalesce("receipts_amount", zero)
    ga = F.coalesce("gateway_amount", zero)
    return j.select("adm_no", "date", ra.alias("receipts_amount"), ga.alias("gateway_amount"), (ra - ga).cast(BIG).alias("difference"))


def new_students_first_payment(status: DataFrame, first_marks: DataFrame, receipts: DataFrame, year: int = 2) -> DataFrame:
    """Days from the first attendance mark to the first receipt for the year's new students."""
    new = status.filter((F.col("academic_year_id") == year) & (F.col("status_id") == 3)).select("adm_no")
    fm = first_marks.filter(F.col("academic_year_id") == year).select("adm_no", F.col("first_date").alias("first_mark"))
    fr = receipts.filter(F.col("academic_year_id") == year).groupBy("adm_no").agg(F.min("date").alias("first_receipt"))
    j = new.join(fm, "adm_no", "left").join(fr, "adm_no", "left")
    return j.select("adm_no", "first_mark", "first_receipt", F.datediff("first_receipt", "first_mark").cast("int").alias("days"))


def withdrawn_student_cascade(status: DataFrame, ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Child rows after removing students who are not coming: their fee rows deleted, their receipts unlinked."""
    removed = status.filter(F.col("status_id") == 2).select("adm_no").distinct()
    fees = ledger.join(removed, "adm_no", "left_anti").select(
        F.lit("fees").alias("source"), F.col("adm_no").alias("ref"), "adm_no", "academic_year_id", F.lit("kept").alias("action")
    )
    flagged = receipts.join(removed.withColumn("__gone", F.lit(True)), "adm_no", "left")
    gone = F.coalesce(F.col("__gone"), F.lit(False))
    rec = flagged.select(
        F.lit("receipts").alias("source"),
        F.col("receipt_no").alias("ref"),
        F.when(gone, F.lit(None).cast("string")).otherwise(F.col("adm_no")).alias("adm_no"),
        "academic_year_id",
        F.when(gone, F.lit("unlinked")).otherwise(F.lit("kept")).alias("action"),
    )
    return fees.unionByName(rec)
