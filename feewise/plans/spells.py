"""What is known of a student over time: spells of enrolment, activities outside them, and versions of the record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.functions.parse import parse_date
from feewise.functions.text import clean_text
from feewise.operators.intervals import join_ranges
from feewise.plans import roster as rosters
from feewise.plans.attendance import PRESENT
from feewise.sources.store import TableStore

DETAILS = ("mother_name", "father_name", "phone_no", "second_lang")
HISTORY = "student_record_history"


def enrolment_spells(roster: DataFrame, tc_list: DataFrame, years: DataFrame) -> DataFrame:
    """``adm_no``, ``start_date`` and ``end_date`` for each year whose roster lists the student.

    A transfer certificate dated within the year ends it on that day, the
    earliest one if there are several.
    """
    calendar = years.select(F.col("academic_year_id").cast("int").alias("academic_year_id"), "start_date", "end_date")
    spells = rosters.year_keys(roster).join(F.broadcast(calendar), "academic_year_id")
    left = tc_list.select(clean_text("adm_no").alias("adm_no"), parse_date("tc_date").alias("left_on")).filter("left_on is not null")
    ended = join_ranges(left, spells, ["adm_no"], "left_on", "start_date", "end_date")
    ended = ended.groupBy("adm_no", "academic_year_id").agg(F.min("left_on").alias("left_on"))
    spells = spells.join(ended, ["adm_no", "academic_year_id"], "left")
    return spells.select("adm_no", "start_date", F.coalesce("left_on", "end_date").alias("end_date"))


def activity_outside_enrolment(spells: DataFrame, receipts: DataFrame, fact: DataFrame) -> DataFrame:
    """Receipts and days present on which the student was not enrolled, with the end of the last spell before.

    Repeated receipts stay separate rows.
    """
    paid = receipts.select(F.lit("receipt").alias("source"), "adm_no", "date", F.col("receipt_no").alias("ref"), F.col("received_amount").alias("amount"))
    present = fact.filter(F.col("attendancestatusid") == PRESENT)
    none = [F.lit(None).cast("string").alias("ref"), F.lit(None).cast("decimal(12,2)").alias("amount")]
    activities = paid.union(present.select(F.lit("attendance").alias("source"), "adm_no", "date", *none))
    # A student has a spell for each year at most, so they fit in one row and every activity meets that row only.
    own = spells.groupBy("adm_no").agg(F.collect_list(F.struct("start_date", "end_date")).alias("spells"))
    met = activities.join(own.hint("shuffle_hash"), "adm_no", "left")
    enrolled = F.exists("spells", lambda s: F.col("date").between(s["start_date"], s["end_date"]))
    outside = met.filter(~F.coalesce(enrolled, F.lit(False)))
    before = F.array_max(F.transform(F.filter("spells", lambda s: s["end_date"] < F.col("date")), lambda s: s["end_date"]))
    return outside.select("source", "adm_no", "date", "ref", "amount", before.alias("enrolled_until"))


def yearly_records(roster: DataFrame) -> DataFrame:
    """The details of each student and year, from the first row of the year's sheets."""
    values = {c: clean_text(c) for c in DETAILS} | {"phone_no": clean_text(rosters.normalized_phone("phone_no"))}
    return rosters.first_row_per_year(roster).select("adm_no", "academic_year_id", *[v.alias(c) for c, v in values.items()])


def append_year(history: DataFrame | None, records: DataFrame, start: Column, last_end: Column) -> DataFrame:
    """The history with one more year's records.

    ``history`` has a version per row; ``latest`` marks those that the year
    before had.  Only these can go on or get an end now.
    """
    new = records.select("adm_no", *[F.col(c).alias(f"new_{c}") for c in DETAILS], F.lit(True).alias("listed"))
    first = [start.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")]
    if history is None:
        return records.select("adm_no", *first, *DETAILS, F.lit(True).alias("latest"))
    same = F.lit(True)
    for c in DETAILS:
        same = same & F.lower(c).eqNullSafe(F.lower(f"new_{c}"))
    met = history.filter("latest").join(new, "adm_no", "left").withColumn("goes_on", F.col("listed").isNotNull() & same)
    ends = F.when(F.col("goes_on"), None).when(F.col("listed"), F.date_sub(start, 1)).otherwise(last_end)
    old = met.select("adm_no", "valid_from", ends.alias("valid_to"), *DETAILS, F.col("goes_on").alias("latest"))
    begun = records.join(met.filter("goes_on").select("adm_no"), "adm_no", "left_anti")
    begun = begun.select("adm_no", *first, *DETAILS, F.lit(True).alias("latest"))
    return history.filter("not latest").unionByName(old).unionByName(begun)


def append_rosters(spark: SparkSession, roster: DataFrame, years: DataFrame, store: TableStore) -> DataFrame:
    """Append every year that the stored history doesn't have yet, the oldest first, and return all versions.

    Which years are in it is stored with each version of the table, so that
    appending one again changes nothing.
    """
    records = yearly_records(roster)
    listed = {r[0] for r in records.select("academic_year_id").distinct().collect()}
    calendar = [r for r in years.orderBy("start_date").collect() if r["academic_year_id"] in listed]
    history = store.read(HISTORY) if store.exists(HISTORY) else None
    done = history.agg(F.max("appended")).first()[0] if history is not None else None
    for before, year in zip([None, *calendar], calendar):
        if done is None or year["start_date"] > done:
            own = records.filter(F.col("academic_year_id") == year["academic_year_id"])
            last_end = F.lit(before["end_date"] if before else None).cast("date")
            versions = append_year(history and history.drop("appended"), own, F.lit(year["start_date"]), last_end)
            store.replace(HISTORY, versions.withColumn("appended", F.lit(year["start_date"])))
            history = store.read(HISTORY)
    return history.drop("appended", "latest")
