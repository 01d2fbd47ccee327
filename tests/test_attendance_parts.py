"""The attendance fact keeps a student's year in one row until its end."""

from datetime import date

from pyspark.sql import functions as F

from feewise.plans import attendance as att


def tables(spark, files):
    """Made-up grid files, with a roster of students 1 to 3 and one academic year."""
    grid = [(doc, row, cells) for doc, rows in files.items() for row, cells in enumerate(rows, 1)]
    roster = [("roster_2024-25", n, str(n), "Pre KG", "x") for n in (1, 2, 3)]
    return (
        spark.createDataFrame(grid, "doc_id string, row_no bigint, cells array<string>"),
        spark.createDataFrame(roster, "doc_id string, row_no bigint, adm_no string, class string, name string"),
        spark.createDataFrame([("Pre KG", 1, 2, 3)], "class string, classno int, classid int, branchid int"),
        spark.createDataFrame([(1, date(2024, 6, 1), date(2025, 3, 31))], "academic_year_id int, start_date date, end_date date"),
    )


HEAD = ["Students Number", "Name", "Class"]
FILES = {
    "a": [[*HEAD, "01.07.2024", "02.07.2024"], ["1", "", "", "P", "H"], ["2", "", "", " ", None], ["9", "", "", "A", "A"]],
    "b": [[*HEAD, "02.07.2024", "x", "03.07.2024"], ["1", "", "", " p ", "A", "A,P"], ["2", "", "", "a", "P", ""], ["3", "", "", "", "A"]],
}


def test_marks_of_several_files_make_one_row_per_student(spark):
    grid, roster, classes, years = tables(spark, FILES)
    students, days = att.attendance_parts(grid, roster, years)
    assert students.count() == 3 and days.count() == 3
    fact = att.assemble_attendance(students, days, roster, classes)
    got = {r["adm_no"]: r["s"] for r in fact.groupBy("adm_no").agg(F.sort_array(F.collect_list(F.struct("date", "attendancestatusid"))).alias("s")).collect()}
    assert {k: [s["attendancestatusid"] for s in v] for k, v in got.items()} == {
        "1": [att.PRESENT, att.PRESENT, att.OTHER],
        "2": [att.NOT_JOINED, att.ABSENT, att.OTHER],
        "3": [att.OTHER, att.OTHER, att.OTHER],
    }


def test_parts_of_single_files_merge_to_the_parts_of_all(spark):
    grid, roster, _, years = tables(spark, FILES)
    one, two = (att.attendance_parts(grid.filter(F.col("doc_id") == d), roster, years) for d in "ab")
    for merged, whole in zip(att.merge_parts(two, one), att.attendance_parts(grid, roster, years)):
        assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))


def test_counts_of_parts_are_those_of_the_fact(spark):
    grid, roster, classes, years = tables(spark, FILES)
    parts = att.attendance_parts(grid, roster, years)
    fact = att.assemble_attendance(*parts, roster, classes)
    columns = ["date", "present", "absent", "holiday", "not_joined", "other"]
    got, whole = (sorted(map(tuple, t.select(columns).collect())) for t in (att.status_counts_of_parts(*parts), att.status_counts(fact)))
    assert got == whole and len(got) == 3 and got[0] == (date(2024, 7, 1), 1, 0, 0, 1, 1)


def test_marks_keep_their_number_of_tasks(spark):
    grid, roster, _, years = tables(spark, FILES)
    students, _ = att.attendance_parts(grid, roster, years)
    assert students.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_larger_grid_gets_more_tasks(spark, monkeypatch):
    grid, roster, _, years = tables(spark, FILES)
    monkeypatch.setattr(att, "TASK_ROWS", 0.5)
    students, _ = att.attendance_parts(grid, roster, years)
    assert students.rdd.getNumPartitions() == 2 * grid.count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert students.count() == 3


def test_marks_are_read_with_and_without_padding(spark):
    cells = ["A", "p", " H\t", "\xa0a", "TC", "A\nB", " x ", "", " \xa0", None]
    df = spark.createDataFrame([(n, c) for n, c in enumerate(cells)], "n int, c string").orderBy("n")
    got = [tuple(r) for r in df.select(att._mark(F.col("c")), att._mark_rank(F.col("c"))).collect()]
    assert got == [("A", 1), ("P", 2), ("H", 3), ("A", 1), ("TC", 4), ("A\nB", 4), ("X", 4), (None, None), (None, None), (None, None)]


def test_a_students_cells_stay_in_one_of_many_tasks(spark):
    grid, *_ = tables(spark, FILES)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = att.last_file_wins(grid)
    assert last.rdd.getNumPartitions() == att.corrections(grid).rdd.getNumPartitions() == tasks
    got = {(r["adm_no"], r["date"].day): r["mark"] for r in last.collect()}
    assert got == {
        ("1", 1): "P", ("1", 2): "P", ("1", 3): "A,P", ("2", 1): None, ("2", 2): "A", ("2", 3): None,
        ("3", 2): None, ("3", 3): None, ("9", 1): "A", ("9", 2): "A",
    }
