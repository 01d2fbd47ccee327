"""The dashboard's figures for every setting of its filters, computed ahead.

Activity is first summed per student and month, then per class, payment
status and month.  Only those few sums are multiplied by the settings with a
filter switched off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.plans.attendance import ABSENT, HOLIDAY, NOT_JOINED, OTHER, PRESENT

KEY = ["adm_no", "academic_year_id"]
STATUSES = {"present": PRESENT, "absent": ABSENT, "holiday": HOLIDAY, "not_joined": NOT_JOINED, "other": OTHER}
MONEY_SUMS = ("total_fees", "paid", "due", "received")
ACTIVITY = ("received", "receipts", *STATUSES)


def monthly_activity(receipts: DataFrame, attendance: DataFrame) -> DataFrame:
    """Receipts and days of each attendance status per student, year and month."""
    month = F.trunc("date", "month").alias("month")
    paid = receipts.groupBy(*KEY, month).agg(F.sum("received_amount").alias("received"), F.count(F.lit(1)).alias("receipts"))
    days = attendance.groupBy(*KEY, month).agg(
        *[F.count_if(F.col("attendancestatusid") == code).alias(name) for name, code in STATUSES.items()]
    )
    return paid.join(days, [*KEY, "month"], "full")


def dashboard_slices(ledger: DataFrame, receipts: DataFrame, attendance: DataFrame) -> DataFrame:
    """Students, fees, receipts and attendance for every setting of the class, payment status and month filters.

    ``all_classes``, ``all_statuses`` and ``all_months`` tell a filter that is
    off from one set to null.  With a month set, only students with activity
    in it count.
    """
    amounts = {"students": F.lit(1), "total_fees": F.col("total_fees"), "paid": F.col("total_fee_paid"), "due": F.col("total_fee_due")}
    students = ledger.select(*KEY, "classno", "payment_status", *[c.alias(name) for name, c in amounts.items()])
    active = students.join(monthly_activity(receipts, attendance), KEY)
    # With the month filter off, a student counts once and the activity of all months adds up.
    once = students.withColumn("all_months", F.lit(True))
    added = active.drop("month", *amounts).withColumn("all_months", F.lit(True))
    rows = active.withColumn("all_months", F.lit(False)).unionByName(once, True).unionByName(added, True)

    measures = [*amounts, *ACTIVITY]
    slices = ["academic_year_id", "classno", "payment_status", "all_months", "month"]
    fine = rows.groupBy(*slices).agg(*[F.sum(m).alias(m) for m in measures])
    either = F.array(F.lit(False), F.lit(True))
    fine = fine.withColumn("all_classes", F.explode(either)).withColumn("all_statuses", F.explode(either))
    fine = fine.withColumn("classno", F.when(~F.col("all_classes"), F.col("classno")))
    fine = fine.withColumn("payment_status", F.when(~F.col("all_statuses"), F.col("payment_status")))

    setting = ["academic_year_id", "all_classes", "classno", "all_statuses", "payment_status", "all_months", "month"]
    total = {m: F.coalesce(F.sum(m), F.lit(0)).cast("decimal(22,2)" if m in MONEY_SUMS else "bigint") for m in measures}
    return fine.groupBy(*setting).agg(*[c.alias(m) for m, c in total.items()])
