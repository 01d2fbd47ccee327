"""Attendance: wide per-period grids turned into one status per student and
school day, and the reports over that fact.

A grid file holds a header row (row 1: ``Students Number``, ``Name``,
``Class``, one ``dd.MM.yyyy`` column per school day, then summary columns)
and one row per student.  Files overlap, get re-exported with corrections
and carry trial rows (id ``786``) and junk ids.

Plan shape: the header rows become a small per-file list of day columns,
and student rows are joined to their file's list.  For the fact, a row's
marks stay together as an array of numbers, which is merged per student and
year and exploded only at the end, with that year's other school days added
(a join on the year with the bounded calendar of day columns).  Reports that
need single cells explode the rows into one cell per (row, day).
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feewise.functions.text import clean_text, clean_upper, is_all_letters, normalize_class_label, strip_ws
from feewise.plans import roster as roster_plan

# Placeholder id of trial students.
TRIAL_ID = "786"

# Header cells that are expected and are not school days.
KNOWN_HEADERS = ("Students Number", "Name", "Class", "Present Days", "Absent Days", "Toral Working Days",
                 "Total Working Days")

DAY_FORMAT = "dd.MM.yyyy"

# Rows of a file that share one copy of its day list.
SLOT_ROWS = 500

# Grid rows, with all their marks, that one task is to hold at most.
TASK_ROWS = 200_000

# Attendance status ids.
ABSENT, PRESENT, NOT_JOINED, HOLIDAY, OTHER = 1, 2, 3, 4, 0

# A student's mark on a day is kept as one number, the day times MARK_RANGE plus the rank of the mark.
# Of several marks on a day the lowest rank counts: A, P, H, any other.
MARKS = ("A", "P", "H")
# Cells that begin and end with a visible ASCII character have no white space to strip.
UNPADDED = "^[!-~](?:.*[!-~])?$"
MARK_RANGE, OTHER_MARK, NO_MARK_YET = 8, 4, 5


def header_cells(grid: DataFrame) -> DataFrame:
    """``(doc_id, pos, header, date)`` for every header cell; ``date`` is null unless it is a day."""
    hdr = grid.filter(F.col("row_no") == 1).select("doc_id", F.posexplode("cells").alias("pos", "header"))
    return hdr.withColumn("date", F.try_to_date(strip_ws("header"), DAY_FORMAT))


def unparsed_headers(grid: DataFrame) -> DataFrame:
    """Quarantine: header cells that are neither a known column nor a parseable day."""
    hdr = header_cells(grid)
    known = strip_ws("header").isin(*KNOWN_HEADERS)
    return hdr.filter(F.col("date").isNull() & ~F.coalesce(known, F.lit(False))).select(
        "doc_id", "pos", "header", F.lit("unparsed_day_header").alias("reason")
    )


def day_columns(grid: DataFrame, years: DataFrame | None) -> DataFrame:
    """``(doc_id, pos, date, academic_year_id)`` of every day column.

    With ``years`` given, days outside every academic year are dropped; the
    year table is a fixed, tiny dimension and is broadcast.
    """
    days = header_cells(grid).filter(F.col("date").isNotNull()).select("doc_id", "pos", "date")
    if years is None:
        return days.withColumn("academic_year_id", F.lit(None).cast("int"))
    y = years.select(
        F.col("academic_year_id").cast("int").alias("academic_year_id"), "start_date", "end_date"
    )
    joined = days.join(F.broadcast(y), days["date"].between(y["start_date"], y["end_date"]))
    return joined.select("doc_id", "pos", "date", "academic_year_id")


def student_rows(grid: DataFrame, cells: Column | str = "cells") -> DataFrame:
    """Data rows with the stripped id, the grid's class label and ``cells``; rows with a blank id are dropped."""
    rows = grid.filter(F.col("row_no") > 1).select(
        "doc_id",
        "row_no",
        clean_text(F.get(F.col("cells"), 0)).alias("adm_no"),
        F.get(F.col("cells"), 2).alias("grid_class"),
        (F.col(cells) if isinstance(cells, str) else cells).alias("cells"),
    )
    return rows.filter(F.col("adm_no").isNotNull())


def _tasks(grid: DataFrame) -> int:
    """How many tasks share the rows of a grid: the session's number, or more if a task would hold too many."""
    return max(int(grid.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(grid.count() / TASK_ROWS))


def rows_with_days(grid: DataFrame, years: DataFrame | None, cells: Column | str = "cells") -> DataFrame:
    """Student rows joined to their file's day columns: one row per (row, year of its days).

    ``cells`` can replace a row's cells by something smaller at the same positions before the rows are shuffled.
    """
    days = day_columns(grid, years)
    per_doc = days.groupBy("doc_id", "academic_year_id").agg(
        F.collect_list(F.struct("pos", "date")).alias("days")
    )
    # Very many rows share a file, and a sheet is small as stored but has hundreds of cells in a row.  So the rows of
    # a file are dealt out before they are unpivoted, a few hundred together, and its list of days goes to each of
    # these slots.  There are as many lists as the rows need, however many files and tasks there are.
    slot = F.floor(F.col("row_no") / SLOT_ROWS)
    rows = student_rows(grid, cells).withColumn("__slot", slot)
    slots = grid.groupBy("doc_id").agg(F.max(slot).alias("__last"))
    per_slot = per_doc.join(slots, "doc_id").withColumn("__slot", F.explode(F.sequence(F.lit(0).cast("bigint"), "__last"))).drop("__last")
    key = ["doc_id", "__slot"]
    return rows.repartition(_tasks(grid), *key).join(per_slot.hint("shuffle_hash"), key).drop("__slot")


def _mark(cell: Column) -> Column:
    """The stripped, upper-cased mark of a cell; null if blank. Most cells need no cleaning."""
    return F.when(cell.isin(*MARKS), cell).when(cell.rlike(UNPADDED), F.upper(cell)).when(cell != "", clean_upper(cell))


def explode_days(rows: DataFrame, wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """Unpivot rows from ``rows_with_days`` into one row per day cell with the normalized mark.

    ``wanted`` says which dates are needed; the cells of others are never unpivoted.
    """
    picked = F.transform(
        F.filter("days", lambda d: wanted(d["date"])) if wanted else "days",
        lambda d: F.struct(d["date"].alias("date"), F.get(F.col("cells"), d["pos"]).alias("cell")),
    )
    cells = rows.select("doc_id", "row_no", "adm_no", "grid_class", "academic_year_id", F.explode(picked).alias("c"))
    return cells.select(
        "doc_id",
        "row_no",
        "adm_no",
        "grid_class",
        F.col("c.date").alias("date"),
        "academic_year_id",
        _mark(F.col("c.cell")).alias("mark"),
    )


def grid_cells(grid: DataFrame, years: DataFrame | None, keep_rows=None) -> DataFrame:
    """One row per (student row, day column): doc_id, row_no, adm_no, grid_class, date, academic_year_id, mark.

    ``mark`` is the stripped, upper-cased cell; blank or missing is null.
    ``keep_rows``, if given, filters the student rows (tagged with the
    year of their file's days) before they are exploded into cells, so rows
    that are dropped anyway are never unpivoted.
    """
    rows = rows_with_days(grid, years)
    if keep_rows is not None:
        rows = keep_rows(rows)
    return explode_days(rows)


def file_years(grid: DataFrame, years: DataFrame) -> DataFrame:
    """``(doc_id, academic_year_id)`` for files holding a day of that year."""
    return day_columns(grid, years).select("doc_id", "academic_year_id").distinct()


def rows_by_year(grid: DataFrame, years: DataFrame) -> DataFrame:
    """Student rows of files with a day of the year, tagged with that year."""
    return student_rows(grid).join(file_years(grid, years), "doc_id")


def kept_id(c: str = "adm_no"):
    """Ids the attendance job keeps before the roster check: not the trial id, not all letters."""
    return (F.col(c) != TRIAL_ID) & ~is_all_letters(c)


def roster_keys(roster: DataFrame) -> DataFrame:
    return roster_plan.year_keys(roster)


def distinct_counts(grid: DataFrame, roster: DataFrame, years: DataFrame) -> DataFrame:
    """Per year: distinct day columns, distinct ids in the grids, distinct ids kept by the roster filter."""
    days = day_columns(grid, years).groupBy("academic_year_id").agg(F.count_distinct("date").alias("days"))
    ids = rows_by_year(grid, years).select("adm_no", "academic_year_id").distinct()
    kept = ids.filter(kept_id()).join(roster_keys(roster), ["adm_no", "academic_year_id"], "left_semi")
    a = ids.groupBy("academic_year_id").agg(F.count(F.lit(1)).alias("ids_in_grids"))
    b = kept.groupBy("academic_year_id").agg(F.count(F.lit(1)).alias("ids_kept"))
    out = days.join(a, "academic_year_id", "left").join(b, "academic_year_id", "left")
    return out.select(
        F.col("academic_year_id").cast("int"),
        F.col("days").cast("bigint"),
        F.coalesce("ids_in_grids", F.lit(0)).cast("bigint").alias("ids_in_grids"),
        F.coalesce("ids_kept", F.lit(0)).cast("bigint").alias("ids_kept"),
    )


def class_lookup(classes: DataFrame) -> DataFrame:
    return classes.select(
        F.col("class").alias("label"),
        F.col("classno").cast("int").alias("l_classno"),
        F.col("classid").cast("int").alias("l_classid"),
        F.col("branchid").cast("int").alias("l_branchid"),
    )


def _packed_marks(wanted: Callable[[Column], Column] | None) -> Column:
    """The marks of a row from ``rows_with_days`` whose cells are ``_mark_rank``s: one number for each marked day."""
    days = F.filter("days", lambda d: wanted(d["date"])) if wanted else F.col("days")
    return F.array_compact(F.transform(days, lambda d: F.unix_date(d["date"]) * MARK_RANGE + F.get(F.col("cells"), d["pos"])))


def _mark_rank(cell: Column) -> Column:
    """1 for ``A``, 2 for ``P``, 3 for ``H`` and 4 for any other mark; null for a blank cell."""

    def ranked(mark: Column) -> Column:
        return F.when(mark == "P", 2).when(mark == "A", 1).when(mark == "H", 3)

    cleaned = ranked(clean_upper(cell)).when(clean_upper(cell).isNotNull(), OTHER_MARK)
    rank = ranked(cell).when(cell.rlike(UNPADDED), ranked(F.upper(cell)).otherwise(OTHER_MARK)).when(cell != "", cleaned)
    return rank.cast("tinyint")


def _day(packed: Column) -> Column:
    return F.shiftright(packed, 3)


def _dealt(rows: DataFrame, tasks: int) -> DataFrame:
    """Rows dealt out by student and year.

    Marks take many times more memory than their compressed shuffle files
    tell, so the number of tasks is given: by file size, too few would be planned.
    """
    return rows.repartition(tasks, "adm_no", "academic_year_id")


def _students(rows: DataFrame) -> DataFrame:
    """One row per student and year from ``first_row`` and ``marks`` of several; the lowest rank of a day counts."""
    found = rows.groupBy("adm_no", "academic_year_id").agg(
        F.min("first_row").alias("first_row"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("marks")))).alias("marks")
    )
    first_of_day = F.filter("marks", lambda m, i: (i == 0) | (_day(m) != _day(F.get("marks", i - 1))))
    return found.select("adm_no", "academic_year_id", "first_row", first_of_day.alias("marks"))


def attendance_parts(
    grid: DataFrame,
    roster: DataFrame,
    years: DataFrame,
    cutoff_date: str | None = "2024-04-01",
    cutoff_id: int = 17165,
    wanted: Callable[[Column], Column] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The mergeable parts of the attendance fact.

    * ``students``: kept (adm_no, academic_year_id) with ``first_row``, the
      (doc_id, row_no, grid_class) of the student's first grid row, and
      ``marks``, one number per marked day: the day and the rank of its mark;
    * ``days``: the year's day columns.

    Cells dated before ``cutoff_date`` of ids numbered above ``cutoff_id``
    (marks from before the student's admission) are dropped first.  With
    ``wanted``, marks and days are those of the dates that it accepts.
    """
    keys = ["adm_no", "academic_year_id"]
    rows = rows_with_days(grid, years, F.transform("cells", _mark_rank))
    rows = rows.filter(kept_id()).select(
        *keys, F.struct("doc_id", "row_no", "grid_class").alias("first_row"), _packed_marks(wanted).alias("marks")
    )
    if cutoff_date is not None:
        num = F.when(F.col("adm_no").rlike(r"^[0-9]+$"), F.col("adm_no").try_cast("bigint"))
        start = F.unix_date(F.lit(cutoff_date).cast("date"))
        later = F.filter("marks", lambda m: _day(m) >= start)
        rows = rows.withColumn("marks", F.when(num > cutoff_id, later).otherwise(F.col("marks")))
    # The roster's side of a join is hashed, so that the long rows with marks need no sort.  It is dealt out alike,
    # since otherwise the join would take over the roster's number of tasks.
    tasks = _tasks(grid)
    students = _students(_dealt(rows, tasks).join(_dealt(roster_keys(roster), tasks).hint("shuffle_hash"), keys))
    days = day_columns(grid, years).select("academic_year_id", "date").distinct()
    return students, days.filter(wanted(F.col("date"))) if wanted else days


def absentees(grid: DataFrame, roster: DataFrame, classes: DataFrame, years: DataFrame, day: Column) -> DataFrame:
    """The rows of the attendance fact of all students absent on one day; no other day is unpivoted."""
    parts = attendance_parts(grid, roster, years, wanted=lambda date: date == day)
    return assemble_attendance(*parts, roster, classes).filter(F.col("attendancestatusid") == ABSENT)


def merge_parts(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Combine the parts of two sets of grid files (used by the streaming job)."""
    tasks = int(old[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _students(_dealt(old[0].unionByName(new[0]), tasks)), old[1].unionByName(new[1]).distinct()


def assemble_attendance(students: DataFrame, days: DataFrame, roster: DataFrame, classes: DataFrame) -> DataFrame:
    """The attendance fact from its parts: every kept student of a year gets every day of that year.

    Status: any ``A`` is 1 (absent), else ``P`` 2 (present), else ``H`` 4
    (holiday), else any other mark 0; a day without marks is 3 (not joined)
    before the student's first marked day of the year, else 0.

    Plan: a student-year is one row until the end; the year's day list (a
    bounded calendar) is broadcast, and the days without marks are added to
    the row's marks before it is exploded, so no large join is needed.
    """
    keys = ["adm_no", "academic_year_id"]
    year_days = days.groupBy("academic_year_id").agg(F.collect_set(F.unix_date("date")).alias("days"))

    lk = class_lookup(classes)
    roster_cls = roster_plan.roster_class_labels(roster).select(*keys, F.col("class").alias("roster_class"))
    st = students.join(roster_cls.hint("shuffle_hash"), keys, "left")
    by_roster = F.broadcast(lk.select(F.col("label").alias("roster_class"), "l_classno", "l_classid", "l_branchid"))
    st = st.join(by_roster, "roster_class", "left")
    by_grid = F.broadcast(
        lk.select(F.col("label").alias("g_label"), F.col("l_classid").alias("g_classid"), F.col("l_branchid").alias("g_branchid"))
    )
    st = st.join(by_grid, normalize_class_label(F.col("first_row.grid_class")) == F.col("g_label"), "left")
    st = st.select(
        *keys,
        "marks",
        F.coalesce("l_classno", F.lit(0)).cast("int").alias("classno"),
        F.coalesce("l_classid", "g_classid", F.lit(0)).cast("int").alias("classid"),
        F.coalesce("l_branchid", "g_branchid", F.lit(0)).cast("int").alias("branchid"),
    )
    first = _day(F.get("marks", F.lit(0)))
    unmarked = F.transform(
        F.array_except("days", F.transform("marks", _day)),
        lambda day: day * MARK_RANGE + F.when(day < first, NO_MARK_YET).otherwise(OTHER_MARK),
    )
    full = st.join(F.broadcast(year_days), "academic_year_id").select(
        *keys, "classno", "classid", "branchid", F.explode(F.concat("marks", unmarked)).alias("mark")
    )
    rank = F.col("mark").bitwiseAND(MARK_RANGE - 1)
    status = F.when(rank == 1, ABSENT).when(rank == 2, PRESENT).when(rank == 3, HOLIDAY).when(rank == NO_MARK_YET, NOT_JOINED)
    return full.select(
        "adm_no",
        F.date_from_unix_date(_day(F.col("mark"))).alias("date"),
        F.col("academic_year_id").cast("int"),
        "classno",
        "classid",
        "branchid",
        status.otherwise(OTHER).cast("int").alias("attendancestatusid"),
    )


def attendance_daily(
    grid: DataFrame,
    roster: DataFrame,
    classes: DataFrame,
    years: DataFrame,
    cutoff_date: str | None = "2024-04-01",
    cutoff_id: int = 17165,
) -> DataFrame:
    """The attendance fact: one status per rostered student and school day of the year."""
    return assemble_attendance(*attendance_parts(grid, roster, years, cutoff_date, cutoff_id), roster, classes)


def status_counts(fact: DataFrame) -> DataFrame:
    """Per date: present, absent, holiday, not-joined and other counts."""
    s = F.col("attendancestatusid")
    return fact.groupBy("date").agg(
        F.count_if(s == PRESENT).alias("present"),
        F.count_if(s == ABSENT).alias("absent"),
        F.count_if(s == HOLIDAY).alias("holiday"),
        F.count_if(s == NOT_JOINED).alias("not_joined"),
        F.count_if(s == OTHER).alias("other"),
    )


def status_counts_of_parts(students: DataFrame, days: DataFrame) -> DataFrame:
    """``status_counts`` of the fact that ``assemble_attendance`` makes of the parts, without making its rows.

    Marks are counted as they are.  A year's students without a mark on a day
    are those that its marks leave over; of them, the ones whose first mark
    comes later had not joined yet.
    """
    year = "academic_year_id"
    marks = students.select(year, F.explode("marks").alias("mark")).groupBy(year, "mark").agg(F.count(F.lit(1)).alias("n"))
    rank, n = F.col("mark").bitwiseAND(MARK_RANGE - 1), F.col("n")
    ranks = {"absent": 1, "present": 2, "holiday": 3, "other_mark": OTHER_MARK}
    marked = marks.groupBy(year, F.date_from_unix_date(_day(F.col("mark"))).alias("date")).agg(
        F.sum("n").alias("marked"), *[F.sum(F.when(rank == r, n).otherwise(0)).alias(name) for name, r in ranks.items()]
    )
    first = F.date_from_unix_date(_day(F.get("marks", F.lit(0)))).alias("date")
    joined = students.groupBy(year, first).agg(F.count(F.lit(1)).alias("joined"))
    size = joined.groupBy(year).agg(F.sum("joined").alias("students"))
    calendar = days.select(year, "date").distinct().join(marked, [year, "date"], "left")
    calendar = calendar.join(joined.filter("date is not null"), [year, "date"], "left").join(size, year)
    later = Window.partitionBy(year).orderBy("date").rowsBetween(1, Window.unboundedFollowing)  # a year's days are few
    not_joined = F.coalesce(F.sum("joined").over(later), F.lit(0))
    counts = calendar.withColumn("not_joined", not_joined).fillna(0, ["marked", *ranks])
    counts = counts.withColumn("other", F.col("other_mark") + F.col("students") - F.col("marked") - F.col("not_joined"))
    return counts.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("present", "absent", "holiday", "not_joined", "other")])


def _last_cells(rows: DataFrame) -> DataFrame:
    """``(adm_no, doc_id, date, mark)`` of each student's last row in every file, a student's cells in one task.

    A row is moved with its days' marks only, and not once for each of its days.
    """
    from feewise.operators.rows import first_per_key

    dates = F.transform("days", lambda d: d["date"]).alias("dates")
    marks = F.transform("days", lambda d: F.get(F.col("cells"), d["pos"])).alias("marks")
    last = first_per_key(rows.select("adm_no", "doc_id", "row_no", dates, marks), ["adm_no", "doc_id"], [F.col("row_no").desc()])
    # One row per student and file is left, so a student's rows are few.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = last.repartition(tasks, "adm_no").select("adm_no", "doc_id", F.explode(F.arrays_zip("dates", "marks")).alias("c"))
    return cells.select("adm_no", "doc_id", F.col("c.dates").alias("date"), _mark(F.col("c.marks")).alias("mark"))


def last_file_wins(grid: DataFrame) -> DataFrame:
    """Per (id, date): the cell of the latest file (greatest doc_id) having that day and a row for the id;
    within that file the row with the largest row_no."""
    from feewise.operators.rows import first_per_key

    best = first_per_key(_last_cells(rows_with_days(grid, None)), ["adm_no", "date"], [F.col("doc_id").desc()])
    return best.select("adm_no", "date", "mark")


def corrections(grid: DataFrame) -> DataFrame:
    """Marks that a file changed: one row per student, day and file whose mark differs from that of the file before.

    Of a student's rows in one file the last one counts.  Files without the
    day or the student are passed over; a blank mark is a mark of its own.
    """
    files = Window.partitionBy("adm_no", "date").orderBy("doc_id")
    cells = _last_cells(rows_with_days(grid, None).filter(kept_id())).withColumn("before", F.lag(F.struct("mark")).over(files))
    changed = F.col("before").isNotNull() & ~F.col("mark").eqNullSafe(F.col("before.mark"))
    return cells.filter(changed).select(
        "adm_no", "date", "doc_id", F.col("before.mark").alias("old_mark"), F.col("mark").alias("new_mark")
    )


def first_attendance_date(grid: DataFrame, years: DataFrame) -> DataFrame:
    """Per (id, year) present in that year's files: the earliest date with any mark (null if none)."""
    cells = grid_cells(grid, years)
    return cells.groupBy("adm_no", "academic_year_id").agg(
        F.min(F.when(F.col("mark").isNotNull(), F.col("date"))).alias("first_date")
    ).select("adm_no", F.col("academic_year_id").cast("int"), "first_date")


def approx_daily_distinct_students(grid: DataFrame, years: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ids with a mark on each school day (HyperLogLog++, relative error ``rsd``)."""
    cells = grid_cells(grid, years).filter(F.col("mark").isNotNull())
    return cells.groupBy("date").agg(F.approx_count_distinct("adm_no", rsd).cast("double").alias("estimated_students"))


def pre_admission_marks(grid: DataFrame, cutoff_date: str = "2024-04-01", cutoff_id: int = 17165) -> DataFrame:
    """Cells dated before ``cutoff_date`` whose id is a whole number above ``cutoff_id``."""
    num = F.when(F.col("adm_no").rlike(r"^[0-9]+$"), F.col("adm_no").try_cast("decimal(38,0)"))
    rows = rows_with_days(grid, None).filter(num > F.lit(cutoff_id))
    cells = explode_days(rows, lambda date: date < F.lit(cutoff_date).cast("date"))
    return cells.select("doc_id", "row_no", "date", "adm_no", "mark")


def calendar_dim(years: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per day of each academic year, with month, weekday and a holiday flag.

    A day is a holiday when the grids have it as a day column and every mark
    on it is ``H`` or blank, with at least one ``H``.
    """
    y = years.select("academic_year_id", "start_date", "end_date")
    cal = y.select("academic_year_id", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    cells = grid_cells(grid, None)
    marks = cells.groupBy("date").agg(
        F.count_if(F.col("mark") == "H").alias("h"),
        F.count_if(F.col("mark").isNotNull() & (F.col("mark") != "H")).alias("other"),
    )
    cal = cal.join(marks, "date", "left")
    hol = F.when((F.coalesce("h", F.lit(0)) > 0) & (F.coalesce("other", F.lit(0)) == 0), 1).otherwise(0)
    return cal.select(
        "date",
        F.col("academic_year_id").cast("bigint"),
        F.year("date").cast("int").alias("year"),
        F.date_format("date", "MMM").alias("month"),
        F.date_format("date", "EEEE").alias("weekday"),
        hol.cast("int").alias("is_holiday"),
    )


def status_by_month(fact: DataFrame) -> DataFrame:
    """Days of each status per student, year and month, with the student's class."""
    status = F.col("attendancestatusid")
    names = {"present": PRESENT, "absent": ABSENT, "holiday": HOLIDAY, "not_joined": NOT_JOINED, "other": OTHER}
    month = F.trunc("date", "month").alias("month")
    return fact.groupBy("adm_no", "academic_year_id", month, "classno").agg(
        *[F.count_if(status == code).alias(name) for name, code in names.items()]
    )
