"""Student rosters: enrolment status between years, the students table, the
golden personal record, roster set operations and roster checks.

A roster sheet row's key is its admission number stripped of Unicode white
space (blank rows are dropped); case and inner characters count.  The year
comes from the label in the sheet name.  Years are data: each year is
compared with the next one present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.functions.codes import DEFAULT_YEAR_LABELS, branch_from_grade, year_from_label
from feewise.functions.parse import parse_date, parse_int
from feewise.functions.text import clean_text, clean_upper, strip_float_suffix, strip_ws
from feewise.operators.graph import connected_components
from feewise.operators.rows import first_per_key, serial_ids

KEY = ["adm_no", "academic_year_id"]

# Values accepted in the gender column (after upper-casing).
GENDER_VALUES = ("F", "M", "FEMALE", "MALE")

PERSONAL_COLS = ("name", "mother_name", "father_name", "phone_no", "religion", "caste", "second_lang", "apaar_id")


def keyed_rows(roster: DataFrame, year_labels=DEFAULT_YEAR_LABELS) -> DataFrame:
    """Roster rows with a non-blank key and their year id."""
    adm = clean_text("adm_no")
    return roster.filter(adm.isNotNull()).select(
        adm.alias("adm_no"),
        year_from_label("doc_id", year_labels).alias("academic_year_id"),
        *[c for c in roster.columns if c != "adm_no"],
    )


def year_keys(roster: DataFrame) -> DataFrame:
    """Distinct (adm_no, academic_year_id) pairs."""
    return keyed_rows(roster).select(*KEY).distinct()


def first_row_per_year(roster: DataFrame) -> DataFrame:
    """The sheet row with the smallest row_no per key and year."""
    return first_per_key(keyed_rows(roster), KEY, [F.col("row_no"), F.col("doc_id")])


def enrolment_status(roster: DataFrame, tc_list: DataFrame) -> DataFrame:
    """Status per key and year.

    A year followed by another year: 4 (graduated) when the key leaves while
    in that year's top grade, else 5 when the key is on the TC list (even if
    still enrolled), else 2 when it leaves, else 1.  The last year: 1 when
    the key was enrolled the year before, else 3 (new).
    """
    rows = keyed_rows(roster).select(*KEY, parse_int("grade_id").alias("grade_id"))
    top = rows.groupBy("academic_year_id").agg(F.max("grade_id").alias("top_grade"))
    per_key = (
        rows.join(F.broadcast(top), "academic_year_id", "left")
        .groupBy(*KEY)
        .agg(F.max(F.coalesce(F.col("grade_id") == F.col("top_grade"), F.lit(False))).alias("in_top"))
    )
    years = per_key.select("academic_year_id").distinct()
    year_flags = years.join(
        years.select((F.col("academic_year_id") - 1).alias("academic_year_id"), F.lit(True).alias("has_next")),
        "academic_year_id",
        "left",
    ).join(
        years.select((F.col("academic_year_id") + 1).alias("academic_year_id"), F.lit(True).alias("has_prev")),
        "academic_year_id",
        "left",
    )
    nxt = per_key.select("adm_no", (F.col("academic_year_id") - 1).alias("academic_year_id"), F.lit(True).alias("in_next"))
    prv = per_key.select("adm_no", (F.col("academic_year_id") + 1).alias("academic_year_id"), F.lit(True).alias("in_prev"))
    tc = tc_list.select(clean_text("adm_no").alias("adm_no")).filter(F.col("adm_no").isNotNull()).distinct()
    tc = tc.withColumn("on_tc", F.lit(True))
    j = (
        per_key.join(F.broadcast(year_flags), "academic_year_id", "left")
        .join(nxt, KEY, "left")
        .join(prv, KEY, "left")
        .join(tc, "adm_no", "left")
    )
    has_next = F.coalesce(F.col("has_next"), F.lit(False))
    in_next = F.coalesce(F.col("in_next"), F.lit(False))
    in_prev = F.coalesce(F.col("in_prev"), F.lit(False))
    on_tc = F.coalesce(F.col("on_tc"), F.lit(False))
    status = (
        F.when(has_next & ~in_next & F.col("in_top"), 4)
        .when(has_next & on_tc, 5)
        .when(has_next & ~in_next, 2)
        .when(has_next, 1)
        .when(in_prev, 1)
        .otherwise(3)
    )
    return j.select("adm_no", "academic_year_id", status.cast("int").alias("status_id"))


def student_years(roster: DataFrame, tc_list: DataFrame) -> DataFrame:
    """The students table: one row per key and year with class, grade, branch, status and a gap-free id."""
    first = first_row_per_year(roster).select(
        *KEY,
        parse_int("class_nos").alias("class_nos"),
        parse_int("grade_id").alias("grade_id"),
    )
    out = first.join(enrolment_status(roster, tc_list), KEY).withColumn(
        "branch_id", branch_from_grade("grade_id")
    )
    out = serial_ids(out, "id")
    return out.select("id", "adm_no", "academic_year_id", "class_nos", "grade_id", "branch_id", "status_id")


def student_master(roster: DataFrame) -> DataFrame:
    """One golden personal record per key, preferring rows with parent names."""
    rows = keyed_rows(roster)
    cleaned = rows.select(
        "adm_no",
        "academic_year_id",
        "row_no",
        "doc_id",
        *[clean_text(c).alias(c) for c in PERSONAL_COLS],
        clean_upper("gender").alias("gender"),
        parse_date("dob", ("dd-MM-yyyy",)).alias("dob"),
    )
    order = [
        F.col("mother_name").asc_nulls_last(),
        F.col("father_name").asc_nulls_last(),
        F.col("academic_year_id").asc_nulls_last(),
        F.col("row_no"),
        F.col("doc_id"),
    ]
    best = first_per_key(cleaned, ["adm_no"], order)
    return best.select(
        "adm_no", "name", "gender", "mother_name", "father_name", "dob", "phone_no", "religion", "caste",
        "second_lang", "apaar_id",
    )


def leavers_joiners(roster: DataFrame, prev_year: int = 1, curr_year: int = 2) -> DataFrame:
    """Keys only in the previous year ('left') or only in the current year ('joined')."""
    keys = year_keys(roster).filter(F.col("academic_year_id").isin(prev_year, curr_year))
    per = keys.groupBy("adm_no").agg(
        F.max(F.col("academic_year_id") == prev_year).alias("p"), F.max(F.col("academic_year_id") == curr_year).alias("c")
    )
    return per.filter(F.col("p") != F.col("c")).select(
        "adm_no", F.when(F.col("p"), F.lit("left")).otherwise(F.lit("joined")).alias("change")
    )


def continuing(roster: DataFrame, prev_year: int = 1, curr_year: int = 2) -> DataFrame:
    """Keys enrolled in both years, with their row counts in each sheet."""
    rows = keyed_rows(roster).filter(F.col("academic_year_id").isin(prev_year, curr_year))
    per = rows.groupBy("adm_no").agg(
        F.count_if(F.col("academic_year_id") == prev_year).alias("rows_year1"),
        F.count_if(F.col("academic_year_id") == curr_year).alias("rows_year2"),
    )
    return per.filter((F.col("rows_year1") > 0) & (F.col("rows_year2") > 0))


def top_grade_students(roster: DataFrame) -> DataFrame:
    """Per year, the highest grade and the keys holding it."""
    rows = keyed_rows(roster).select(*KEY, parse_int("grade_id").alias("grade_id")).filter(
        F.col("grade_id").isNotNull()
    )
    top = rows.groupBy("academic_year_id").agg(F.max("grade_id").alias("top_grade"))
    hit = rows.join(F.broadcast(top), "academic_year_id").filter(F.col("grade_id") == F.col("top_grade"))
    return hit.select("academic_year_id", "adm_no", F.col("top_grade").cast("int").alias("top_grade")).distinct()


def invalid_birth_dates(roster: DataFrame) -> DataFrame:
    """Rows whose birth date is missing or not a real dd-MM-yyyy date."""
    s = clean_text("dob")
    reason = F.when(s.isNull(), F.lit("missing")).when(parse_date("dob", ("dd-MM-yyyy",)).isNull(), F.lit("unparsed"))
    return roster.select("doc_id", "row_no", "adm_no", "dob", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def invalid_birth_date_counts(roster: DataFrame) -> DataFrame:
    """Invalid birth dates per sheet and reason."""
    return invalid_birth_dates(roster).groupBy("doc_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


def roster_column_checks(roster: DataFrame, classes: DataFrame) -> DataFrame:
    """Every failed column rule per roster row."""
    labels = classes.select(F.col("class").alias("__label"), F.lit(True).alias("__known"))
    r = roster.join(F.broadcast(labels), strip_ws("class") == F.col("__label"), "left")
    phone = strip_ws("phone_no")
    grade = parse_int("grade_id")
    rules: list[tuple[str, Column]] = [
        ("adm_no_missing", clean_text("adm_no").isNull()),
        ("name_missing", clean_text("name").isNull()),
        ("gender_domain", ~F.coalesce(clean_upper("gender").isin(*GENDER_VALUES), F.lit(False))),
        ("dob_invalid", parse_date("dob", ("dd-MM-yyyy",)).isNull()),
        ("phone_digits", F.coalesce(phone != "", F.lit(False)) & ~phone.rlike(r"^[0-9]{10}$")),
        ("grade_range", ~F.coalesce(grade.between(1, 13), F.lit(False))),
        ("class_unknown", F.col("__known").isNull()),
    ]
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return r.select("doc_id", "row_no", F.explode(failed).alias("rule"))


def normalized_phone(c: str) -> Column:
    """Phone number for matching: stripped, without the trailing ``.0`` of a float export."""
    p = strip_float_suffix(c)
    return F.when(p != "", p)


def sibling_families(spark: SparkSession, roster: DataFrame) -> DataFrame:
    """Families: keys linked, directly or through others, by father id number or phone."""
    rows = keyed_rows(roster)
    nodes = rows.select("adm_no").distinct()
    links = rows.select("adm_no", F.concat(F.lit("f:"), clean_text("father_id_number")).alias("attr")).unionByName(
        rows.select("adm_no", F.concat(F.lit("p:"), normalized_phone("phone_no")).alias("attr"))
    )
    links = links.filter(F.col("attr").isNotNull()).distinct()
    comp = connected_components(spark, nodes, links, "adm_no", "attr")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return comp.join(sizes, "component").select(
        "adm_no", F.col("component").alias("family_id"), "family_size"
    )


def cohort_retention(roster: DataFrame, first_year: int = 1, next_year: int = 2) -> DataFrame:
    """Share of each first-year grade's students who are on the next year's roster."""
    rows = keyed_rows(roster)
    y1 = rows.filter(F.col("academic_year_id") == first_year).select(
        "adm_no", "row_no", "doc_id", parse_int("grade_id").alias("grade_id")
    ).filter(F.col("grade_id").isNotNull())
    y1 = first_per_key(y1, ["adm_no"], [F.col("row_no"), F.col("doc_id")])
    y2 = rows.filter(F.col("academic_year_id") == next_year).select("adm_no").distinct().withColumn("back", F.lit(1))
    j = y1.join(y2, "adm_no", "left")
    out = j.groupBy("grade_id").agg(
        F.count(F.lit(1)).alias("students"), F.count("back").alias("returning")
    )
    return out.select(
        F.col("grade_id").cast("int"),
        "students",
        "returning",
        (F.col("returning") / F.col("students")).cast("double").alias("rate"),
    )


def roster_class_labels(roster: DataFrame) -> DataFrame:
    """Class label of each key's lowest-row_no roster row per year."""
    first = first_row_per_year(roster)
    return first.select(*KEY, clean_text("class").alias("class"), clean_text("name").alias("name"))
