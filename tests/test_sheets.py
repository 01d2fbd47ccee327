"""Made-up roster, fee and workbook sheets, with the rows that each job must give written out."""

from datetime import date
from decimal import Decimal as D

from feewise.operators.quality import null_profile
from feewise.plans import checks, ledger, roster, workbook

ROSTER = (
    "sno", "adm_no", "name", "class", "gender", "mother_name", "father_name", "dob", "phone_no", "religion", "caste",
    "second_lang", "class_nos", "grade_id", "father_id_number", "apaar_id",
)
FEES = (
    "sno", "adm_no", "student_name", "class", "gender", "fb_no", "term1", "term2", "term3", "term4", "total_fee_paid",
    "discount_concession", "exempted", "total_fee_due", "permission_upto", "fine", "payment_status", "classno", "acno",
    "concession_type", "staff_name",
)
FOOTER_ROWS = 7


def sheet(spark, columns, doc_id, *rows):
    """A sheet of text cells; cells that a row doesn't name are null."""
    cells = [(doc_id, i, *[row.get(c) for c in columns]) for i, row in enumerate(rows, 2)]
    return spark.createDataFrame(cells, "doc_id string, row_no bigint, " + ", ".join(f"{c} string" for c in columns))


def fee_sheet(spark, year, *rows):
    return sheet(spark, FEES, f"fees_{year}_0", *rows, *[{"adm_no": "total"}] * FOOTER_ROWS)


def test_the_row_with_parents_is_the_golden_record(spark):
    first = sheet(
        spark, ROSTER, "roster_2024-25_0",
        {"adm_no": "7", "name": "Old", "father_name": "F", "phone_no": "1"},
        {"adm_no": " 8 ", "name": " B ", "dob": "31-02-2015", "gender": "f"}, {"adm_no": "8", "name": "Later"},
        {"adm_no": " ", "name": "Nobody"}, {"adm_no": "7a", "mother_name": " "},
    )
    second = sheet(
        spark, ROSTER, "roster_2025-26_0",
        {"adm_no": "7", "name": "New", "mother_name": "M", "dob": "01-02-2015", "gender": " male "}, {"adm_no": "7", "mother_name": "N", "father_name": "A"},
        {"adm_no": "8", "name": "Of the second year"},
    )
    got = {r.adm_no: r for r in roster.student_master(first.unionByName(second)).collect()}
    assert set(got) == {"7", "7a", "8"}
    assert (got["7"].name, got["7"].gender, got["7"].dob, got["7"].father_name, got["7"].phone_no) == ("New", "MALE", date(2015, 2, 1), None, None)
    assert (got["8"].name, got["8"].gender, got["8"].dob) == ("B", "F", None)


def test_every_failed_rule_of_a_roster_row_is_listed(spark):
    good = {"adm_no": "7", "name": "A", "gender": "Female", "dob": "01-02-2015", "phone_no": "0123456789", "grade_id": "13", "class": " I - A "}
    rows = [good, good | {"phone_no": " "}, {}, good | {"phone_no": "123", "grade_id": "14", "gender": "x"}, good | {"class": "i - a", "dob": "2015-02-01"}]
    classes = spark.createDataFrame([("I - A",)], "class string")
    got = sorted((r.row_no, r.rule) for r in roster.roster_column_checks(sheet(spark, ROSTER, "roster_2024-25_0", *rows), classes).collect())
    assert got == [
        (4, "adm_no_missing"), (4, "class_unknown"), (4, "dob_invalid"), (4, "gender_domain"), (4, "grade_range"), (4, "name_missing"),
        (5, "gender_domain"), (5, "grade_range"), (5, "phone_digits"), (6, "class_unknown"), (6, "dob_invalid"),
    ]


def test_nulls_and_blanks_of_every_column(spark):
    rows = [(None, None), ("", 1), ("  ", 2), ("x", 3)]
    got = null_profile(spark.createDataFrame(rows, "a string, `n` bigint"), "t").collect()
    assert sorted(map(tuple, got)) == [("t", "a", "string", 1, 2), ("t", "n", "bigint", 1, 0)]


def test_fee_rows_without_a_student_or_a_class(spark):
    fees = [("7", 1, 5), ("7", 2, 5), ("8", 1, None), ("9", 1, 99)]
    fees = spark.createDataFrame(fees, "adm_no string, academic_year_id int, classno int")
    students = sheet(spark, ROSTER, "roster_2024-25_0", {"adm_no": " 7 "}, {"adm_no": "8"})
    classes = spark.createDataFrame([(5,)], "classno bigint")
    got = sorted(map(tuple, checks.fee_class_fk_check(fees, students, classes).collect()))
    assert got == [("7", 2, "student"), ("9", 1, "class"), ("9", 1, "student")]


def test_scheduled_terms_beside_the_paid_ones(spark):
    fees = fee_sheet(
        spark, "2024-25", {"adm_no": "7", "classno": "5", "term1": "1,000", "term2": "bad", "term4": " 5 "}, {"adm_no": "8", "classno": "6", "term1": "9"},
        {"adm_no": "7", "classno": "9", "term1": "1"},
    )
    terms = ", ".join(f"term{i} decimal(12,2)" for i in range(1, 5))
    schedule = spark.createDataFrame([(5, 1, *[D(900)] * 4), (5, 2, *[D(1)] * 4)], f"classno bigint, academic_year_id bigint, {terms}")
    got = {(r.adm_no, r.term): (r.classno, r.scheduled, r.paid, r.gap) for r in ledger.scheduled_fees(fees, schedule).collect()}
    assert len(got) == 8
    assert [got["7", t] for t in range(1, 5)] == [(5, 900, 1000, -100), (5, 900, 0, 900), (5, 900, 0, 900), (5, 900, 5, 895)]
    assert got["8", 1] == (6, None, 9, None)


def test_class_strength_keeps_unknown_classes_apart(spark):
    rows = [("1", "5", " I - A "), ("2", "5", "I - A"), ("3", "5", "I - B"), ("4", "x", "I - A"), ("4", "5", "I - B"), (" ", "5", "I - A")]
    fees = fee_sheet(spark, "2025-26", *[{"adm_no": a, "classno": n, "class": c} for a, n, c in rows])
    got = sorted(map(tuple, ledger.class_strength(fees).collect()), key=repr)
    assert got == [(2, 5, "I - A", 2), (2, 5, "I - B", 2)]
    unknown = fee_sheet(spark, "2025-26", {"adm_no": "1", "classno": "x", "class": "I - A"})
    assert [tuple(r) for r in ledger.class_strength(unknown).collect()] == [(2, None, "I - A", 1)]


def test_workbook_sections_terms_and_footer(spark):
    head = ["S.No.", " Admin No. ", "Name", "Total Fees", "Paid", "Discount"]
    body = [
        ["1", "7", "before any section", "1,000", "250", ""], ["Class: VIII - A"], head, ["1", " 8 ", "n", "8400", "8300", "100"],
        ["2", " ", "n", "8400", "1", ""], ["Total", "9", "", "8400", "8300", ""], ["", "", ""], ["I - A"], ["1", "10", "n", "8400", "0", ""], ["XI - AB"],
        ["2", "11", "n", "8400", "2100", ""],
    ]
    cells = [["Fees"], ["As on"], head, *body, *[["x", "99", "footer", "1", "1", "1"]] * 55]
    grid = spark.createDataFrame([("w_2024-25", i, c) for i, c in enumerate(cells, 1)], "doc_id string, row_no bigint, cells array<string>")
    report = workbook.term_report(grid, ["I - A", "VIII - A", "LKG - A"])
    got = {r.adm_no: tuple(r)[3:] for r in report.collect()}
    # Without the surcharge of 400, a term is a quarter of the fee; the fourth is less the discount.
    assert got == {
        "7": (1000, 250, 250, 0, 0, 0), "8": (8400, 8300, 2000, 2400, 2000, 1900), "10": (8400, 0, 0, 0, 0, 0), "11": (8400, 2100, 2000, 100, 0, 0),
    }
    assert {r.adm_no: r["class"] for r in report.collect()} == {"7": "LKG - A", "8": "VIII - A", "10": "I - A", "11": "I - A"}
    printed = {r.adm_no: tuple(r)[3:] for r in workbook.printed_copy(report).collect()}
    assert printed["7"] == ("1000.00", "250.00", "250.00", "", "", "")
