"""Numbers of different students between any two days.

A student counts in a range of days if one of their days lies in it, and
then exactly one of them is the first in it: a day in the range whose
previous one lies before it.  So it is enough to know, for every two days,
how many students had one and then the other with nothing in between.  That
table is as large as the calendar squared, whatever the number of students,
and sums over it answer every range exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewise.plans.attendance import ABSENT, PRESENT

KINDS = ("present", "absent", "paying")


def student_days(fact: DataFrame, receipts: DataFrame) -> DataFrame:
    """``kind``, ``adm_no`` and ``date`` of every day on which a student was present, was absent or paid; days may repeat."""
    status = F.when(F.col("attendancestatusid") == PRESENT, "present").when(F.col("attendancestatusid") == ABSENT, "absent")
    marked = fact.select(status.alias("kind"), "adm_no", "date").filter("kind is not null")
    return marked.union(receipts.select(F.lit("paying"), "adm_no", "date"))


def students_in_date_range(fact: DataFrame, receipts: DataFrame) -> DataFrame:
    """Different students present, absent and paying for every two of the fact's days, both included."""
    days = fact.select("date", F.lit(True).alias("is_day")).union(receipts.select("date", F.lit(False)))
    days = days.groupBy("date").agg(F.max("is_day").alias("is_day")).filter("date is not null")
    place = (F.row_number().over(Window.orderBy("date")) - 1).alias("place")  # the calendar is short
    calendar = days.select("date", "is_day", place)

    own = student_days(fact, receipts).join(F.broadcast(calendar.select("date", "place")), "date")
    previous = F.lag("place", 1, -1).over(Window.partitionBy("kind", "adm_no").orderBy("place"))
    # A repeated day has itself as its previous one, and so is never the first in a range.
    gaps = own.select("kind", (previous + 1).alias("a"), F.col("place").alias("b")).filter("a <= b")
    gaps = gaps.groupBy("a", "b").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS])

    last = calendar.agg(F.max("place").alias("last"))
    grid = calendar.select(F.col("place").alias("a")).join(F.broadcast(last)).select("a", F.explode(F.sequence("a", "last")).alias("b"))
    grid = grid.join(gaps, ["a", "b"], "left")
    starts_by = Window.partitionBy("b").orderBy("a").rowsBetween(Window.unboundedPreceding, 0)
    ends_by = Window.partitionBy("a").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    for window in (starts_by, ends_by):
        grid = grid.select("a", "b", *[F.coalesce(F.sum(kind).over(window), F.lit(0)).alias(kind) for kind in KINDS])
    from_, to = (
        calendar.filter("is_day").select(F.col("place").alias(side), F.col("date").alias(name)) for side, name in (("a", "from_date"), ("b", "to_date"))
    )
    return grid.join(F.broadcast(from_), "a").join(F.broadcast(to), "b").select("from_date", "to_date", *KINDS)
