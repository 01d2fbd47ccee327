"""Load checks and small dimension jobs over the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.operators.quality import missing_parents, null_profile, row_counts
from feewise.plans import roster as roster_plan
from feewise.sources.tables import INPUT_TABLES, Inputs


def table_row_counts(inputs: Inputs) -> DataFrame:
    """Row counts of every input table."""
    return row_counts({name: inputs.table(name) for name in INPUT_TABLES})


def sheet_null_profile(inputs: Inputs) -> DataFrame:
    """Null and blank counts per column of the roster and fee sheets."""
    return null_profile(inputs.roster_rows, "roster_rows").unionByName(
        null_profile(inputs.fee_ledger_rows, "fee_ledger_rows")
    )


def orphan_class_numbers(ledger: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct non-null class numbers of the ledger that the class table lacks, with their row counts."""
    known = classes.select(F.col("classno").cast("int").alias("classno"))
    orphans = missing_parents(ledger.select("classno"), known, ["classno"])
    return orphans.groupBy("classno").agg(F.count(F.lit(1)).alias("rows"))


def fee_class_fk_check(ledger: DataFrame, roster: DataFrame, classes: DataFrame) -> DataFrame:
    """Ledger rows failing the 'student' (not on that year's roster) or 'class' (unknown class) rule."""
    keys = ["adm_no", "academic_year_id"]
    no_student = missing_parents(ledger.select(*keys), roster_plan.year_keys(roster), keys).withColumn(
        "rule", F.lit("student")
    )
    known = classes.select(F.col("classno").cast("int").alias("classno"))
    no_class = missing_parents(ledger.select(*keys, "classno"), known, ["classno"]).select(
        *keys, F.lit("class").alias("rule")
    )
    return no_student.unionByName(no_class)


def branches_with_many_classes(classes: DataFrame, n: int = 1) -> DataFrame:
    """Branches holding more than ``n`` class sections."""
    g = classes.groupBy("branchid").agg(F.first("branchname").alias("branchname"), F.count(F.lit(1)).alias("sections"))
    return g.filter(F.col("sections") > n).select(
        F.col("branchid").cast("bigint"), "branchname", F.col("sections").cast("bigint")
    )


def date_batches(years: DataFrame, months: int = 1) -> DataFrame:
    """Each academic year cut into inclusive fetch batches ``[s, min(s + 30*months, end)]``.

    The next batch starts the day after; the last one may be a single day.
    Batch ``k`` starts ``(k - 1) * (30*months + 1)`` days after the year's start.
    """
    span = 30 * months
    days = F.datediff("end_date", "start_date")
    n = F.floor(days / F.lit(span + 1)).cast("int") + 1
    y = years.select("academic_year_id", "start_date", "end_date", n.alias("n"))
    b = y.select("academic_year_id", "start_date", "end_date", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"))
    start = F.date_add("start_date", F.col("k") * (span + 1))
    return b.select(
        F.col("academic_year_id").cast("bigint"),
        (F.col("k") + 1).cast("int").alias("batch_no"),
        start.alias("batch_start"),
        F.least(F.date_add(start, span), F.col("end_date")).alias("batch_end"),
    )
