"""Made-up ledgers, receipts and marks, with the rows that each report must give written out."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from feewise.plans import attendance, dims, gateway, portal, reports

LEDGER = (
    "adm_no string, academic_year_id int, classno int, total_fees decimal(12,2), total_fee_paid decimal(12,2), "
    "discount_concession decimal(12,2), exempted decimal(12,2), total_fee_due decimal(12,2)"
)
RECEIPTS = (
    "receipt_no string, adm_no string, academic_year_id int, date date, received_amount decimal(12,2), "
    "account_name string, payment_mode string"
)
FACT = "adm_no string, academic_year_id int, date date, classno int, classid int, branchid int, attendancestatusid int"
GRID = "doc_id string, row_no bigint, cells array<string>"
YEARS = "academic_year_id bigint, start_date date, end_date date"
ABSENT, PRESENT, NOT_JOINED, HOLIDAY, OTHER = 1, 2, 3, 4, 0


def tuples(df):
    return [tuple(r) for r in df.collect()]


def found(df):
    return sorted(tuples(df), key=repr)


def ledger(spark, *rows):
    """Rows of student, year, class and the amounts of total, paid, discount, exempted and due."""
    return spark.createDataFrame([(a, y, c, *[D(x) for x in money]) for a, y, c, *money in rows], LEDGER)


def receipts(spark, *rows):
    """Rows of receipt, student, year, date, amount and payment mode."""
    return spark.createDataFrame([(n, a, y, d, D(x), "SCHOOL", mode) for n, a, y, d, x, mode in rows], RECEIPTS)


def fact(spark, *marks):
    """Rows of student, date, class and status, all of year 1."""
    return spark.createDataFrame([(a, 1, d, c, c and 7, c and 2, s) for a, d, c, s in marks], FACT)


@pytest.fixture(scope="module")
def paid(spark):
    return receipts(
        spark,
        ("9", "a", 1, date(2024, 8, 1), 500, "CASH"), ("10", "a", 1, date(2024, 8, 1), 700, "UPI"),
        ("3", "a", 1, date(2024, 7, 31), 400, "Cash"), ("4", "a", 2, date(2025, 8, 1), 900, "CARD"),
        ("5", "b", 2, date(2025, 8, 1), 450, "Unknown"), ("5", "b", 2, date(2025, 8, 1), 450, "Unknown"),
    )


# Attendance


def test_a_streak_goes_on_over_days_without_a_mark_and_the_earliest_longest_counts(spark):
    a = {1: ABSENT, 2: ABSENT, 4: ABSENT, 5: PRESENT, 8: ABSENT, 9: ABSENT, 10: ABSENT}
    marks = [("a", date(2024, 7, d), 5, s) for d, s in a.items()]
    marks += [("b", date(2024, 7, 1), 5, PRESENT), ("c", date(2024, 7, 1), 5, ABSENT), ("c", date(2024, 7, 2), 5, HOLIDAY), ("c", date(2024, 7, 3), 5, ABSENT)]
    got = reports.absence_streaks(fact(spark, *marks))
    assert found(got) == [("a", 1, 3, date(2024, 7, 1)), ("c", 1, 1, date(2024, 7, 1))]


def test_classes_with_one_rate_share_a_rank_and_the_next_is_skipped(spark):
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    rates = [(july, 1, 0.9), (july, 2, 0.9), (july, 3, 0.5), (july, 4, None), (august, 3, 0.1)]
    got = reports.class_attendance_ranking(spark.createDataFrame(rates, "month date, classno int, rate double"))
    assert found(got) == [(july, 1, 0.9, 1), (july, 2, 0.9, 1), (july, 3, 0.5, 3), (august, 3, 0.1, 1)]


def test_the_day_before_the_first_of_a_month(spark):
    last = date(2025, 10, 31)
    marks = fact(spark, ("a", last, 5, ABSENT), ("b", last, 5, PRESENT), ("c", date(2025, 11, 1), 5, ABSENT), ("d", last, 0, ABSENT))
    assert found(reports.previous_day_absentees(marks, "2025-11-01")) == [("a", 5), ("d", 0)]
    assert found(reports.previous_day_absentees(marks, "2025-11-20")) == []


def test_dimensions_hold_the_ids_in_use(spark):
    classes = [(5, "I - A", 7, "I", 2, "Primary"), (6, "I - B", 7, "I", 2, "Primary")]
    classes = spark.createDataFrame(classes, "classno bigint, class string, classid bigint, classname string, branchid bigint, branchname string")
    marks = fact(spark, ("a", date(2024, 7, 1), 5, ABSENT), ("a", date(2024, 7, 2), 5, NOT_JOINED), ("b", date(2024, 7, 1), 0, OTHER))
    assert found(dims.attendance_dimensions(marks, classes)) == [
        ("branch", 0, "Unknown"), ("branch", 2, "Primary"), ("class", 0, "Unknown"), ("class", 5, "I - A"),
        ("grade", 0, "Unknown"), ("grade", 7, "I"), ("status", 0, "Other"), ("status", 1, "Absent"), ("status", 3, "Not Joined"),
    ]


def test_marks_of_students_admitted_later(spark):
    head = ["Students Number", "Name", "Class", "31.03.2024", "01.04.2024", "Present Days"]
    ids = ["17166", " 17170 ", "17165", "17170A", "abc", None]
    grid = [("f", 1, head)] + [("f", i, [a, "n", "c", " p ", "A", "1"]) for i, a in enumerate(ids, 2)] + [("f", 9, ["99999", "n", "c"])]
    got = attendance.pre_admission_marks(spark.createDataFrame(grid, GRID))
    day = date(2024, 3, 31)
    assert found(got) == [("f", 2, day, "17166", "P"), ("f", 3, day, "17170", "P"), ("f", 9, day, "99999", None)]


def test_students_a_day_are_estimated_within_five_hundredths(spark):
    head = ["Students Number", "Name", "Class", "01.07.2024", "02.07.2024", "01.07.2031"]
    rows = [("f", i, [str(i % 2000), "n", "c", "P", "A" if i % 4 == 0 else " ", "P"]) for i in range(2, 4002)]
    years = spark.createDataFrame([(1, date(2024, 6, 1), date(2025, 3, 31))], YEARS)
    got = dict(tuples(attendance.approx_daily_distinct_students(spark.createDataFrame([("f", 1, head), *rows], GRID), years)))
    assert set(got) == {date(2024, 7, 1), date(2024, 7, 2)}
    assert got[date(2024, 7, 1)] == pytest.approx(2000, rel=0.05) and got[date(2024, 7, 2)] == pytest.approx(500, rel=0.05)


# Ledger


def test_ledger_and_portal_agree_in_all_four_amounts_or_not_at_all(spark):
    led = ledger(
        spark, ("a", 1, 5, "1000.90", "600.50", 100, 50, "250.40"), ("b", 1, 5, 1000, 1000, 0, 0, 0), ("c", 2, 5, 10, 10, 0, 0, 0)
    )
    seen = [("a", 1, 1000, 300, 100, 300), ("a", 1, 0, 300, 0, 0), ("b", 1, 1000, 999, 0, 0), ("c", 1, 10, 10, 0, 0)]
    seen = spark.createDataFrame(seen, "admissionno string, academic_year_id int, total_fees bigint, total_fee_paid bigint, discount_concession bigint, total_due bigint")
    got = {(r.adm_no, r.academic_year_id): r for r in reports.ledger_vs_portal(led, seen).collect()}
    assert {k: r.outcome for k, r in got.items()} == {
        ("a", 1): "match", ("b", 1): "mismatch", ("c", 1): "portal_only", ("c", 2): "ledger_only",
    }
    assert tuple(got["a", 1])[2:10] == (1000, 600, 100, 300) * 2
    assert tuple(got["c", 2])[6:10] == (None,) * 4


def test_defaulters_without_marks_keep_null_counts(spark):
    led = ledger(spark, ("a", 1, 5, 9, 4, 0, 0, 5), ("b", 1, 5, 9, 9, 0, 0, 0), ("c", 1, 5, 9, 3, 0, 0, 6), ("a", 2, 5, 9, 8, 0, 0, 1))
    marks = fact(spark, *[("a", date(2024, 7, d), 5, s) for d, s in enumerate([PRESENT, PRESENT, PRESENT, ABSENT, HOLIDAY], 1)])
    assert found(reports.defaulters_with_attendance(led, marks)) == [
        ("a", 1, 5, 3, 1, 0.75), ("a", 2, 1, None, None, None), ("c", 1, 6, None, None, None),
    ]


def test_quartiles_are_amounts_of_the_group_close_to_their_rank(spark):
    rows = [(str(i), 1, 5, 0, i * 10, 0, 0, 0) for i in range(1, 401)] + [("x", 1, None, 0, 77, 0, 0, 0)]
    got = {r.classno: r for r in reports.paid_quantiles_by_class(ledger(spark, *rows)).collect()}
    assert tuple(got[None])[2:] == (1, 77, 77, 77) and got[5].students == 400
    for q, value in ((0.25, got[5].p25), (0.5, got[5].p50), (0.75, got[5].p75)):
        assert value % 10 == 0 and abs(value / 10 - q * 400) <= 4


# Receipts


def test_only_the_exact_mode_cash_is_cash(paid):
    assert sorted(r.receipt_no for r in reports.non_cash_receipts(paid).collect()) == ["10", "3", "4", "5", "5"]


def test_latest_receipts_in_the_order_of_their_text(paid):
    got = [(r["rank"], r.receipt_no, r.adm_no) for r in reports.latest_receipts(paid, 5).collect()]
    assert sorted(got) == [(1, "5", "b"), (2, "5", "b"), (3, "4", "a"), (4, "9", "a"), (5, "10", "a")]
    assert reports.latest_receipts(paid, 10).count() == 6


def test_running_totals_start_anew_each_year(spark, paid):
    names = spark.createDataFrame([("a", 1, "Asha")], "adm_no string, academic_year_id int, name string")
    got = [(r.adm_no, r.academic_year_id, r.seq, r.receipt_no, r.running_total, r.name) for r in reports.student_payment_history(paid, names).collect()]
    assert sorted(got, key=repr) == [
        ("a", 1, 1, "3", 400, "Asha"), ("a", 1, 2, "10", 1100, "Asha"), ("a", 1, 3, "9", 1600, "Asha"),
        ("a", 2, 1, "4", 900, None), ("b", 2, 1, "5", 450, None), ("b", 2, 2, "5", 900, None),
    ]


def test_collection_by_month_account_and_mode(paid):
    got = found(reports.monthly_collection_by_account(paid))
    assert (date(2025, 8, 1), "SCHOOL", "Unknown", 900, 2) in got and (date(2024, 7, 1), "SCHOOL", "Cash", 400, 1) in got
    assert len(got) == 5 and sum(r[3] for r in got) == 3400


def test_receipts_of_removed_students_stay_without_them(spark, paid):
    status = spark.createDataFrame([("a", 1, 2), ("b", 2, 1)], "adm_no string, academic_year_id int, status_id int")
    led = ledger(spark, ("a", 1, 5, 0, 0, 0, 0, 0), ("b", 2, 5, 0, 0, 0, 0, 0), ("z", 2, 5, 0, 0, 0, 0, 0))
    got = found(reports.withdrawn_student_cascade(status, led, paid))
    assert [r for r in got if r[0] == "fees"] == [("fees", "b", "b", 2, "kept"), ("fees", "z", "z", 2, "kept")]
    assert [r for r in got if r[0] == "receipts"] == [
        ("receipts", "10", None, 1, "unlinked"), ("receipts", "3", None, 1, "unlinked"), ("receipts", "4", None, 2, "unlinked"),
        ("receipts", "5", "b", 2, "kept"), ("receipts", "5", "b", 2, "kept"), ("receipts", "9", None, 1, "unlinked"),
    ]


def test_days_from_the_first_mark_to_the_first_receipt(spark, paid):
    status = [("a", 2, 3), ("b", 2, 3), ("c", 2, 3), ("d", 2, 1), ("a", 1, 3)]
    status = spark.createDataFrame(status, "adm_no string, academic_year_id int, status_id int")
    firsts = [("a", 2, date(2025, 8, 11)), ("a", 1, date(2024, 7, 1)), ("c", 2, date(2025, 7, 1))]
    firsts = spark.createDataFrame(firsts, "adm_no string, academic_year_id int, first_date date")
    assert found(reports.new_students_first_payment(status, firsts, paid)) == [
        ("a", date(2025, 8, 11), date(2025, 8, 1), -10), ("b", None, date(2025, 8, 1), None), ("c", date(2025, 7, 1), None, None),
    ]


def test_concessions_of_students_without_a_known_class(spark):
    lines = [("a", 1, D(50)), ("a", 1, D(50)), ("a", 2, D(5)), ("b", 1, D(7))]
    lines = spark.createDataFrame(lines, "student_number string, academic_year_id int, discount_given decimal(12,2)")
    labels = spark.createDataFrame([("a", 1, "I - A"), ("b", 1, "Z - Z")], "adm_no string, academic_year_id int, class string")
    classes = spark.createDataFrame([("I - A", 5)], "class string, classno bigint")
    assert found(reports.concession_breakdown(lines, labels, classes)) == [("a", 1, 5, 2, 100), ("a", 2, 0, 1, 5), ("b", 1, 0, 1, 7)]


# Payments


def test_split_payments_are_added_up_before_they_are_compared(spark):
    parts = [("1", D(300)), ("1", D(200)), ("2", D(300)), ("2", None), ("3", None), (None, D(9))]
    parts = spark.createDataFrame(parts, "payment_id string, received_amount decimal(12,2)")
    settled = spark.createDataFrame([("1", D(500)), ("2", D(500)), ("4", D(1))], "gateway_txn_id string, amount decimal(12,2)")
    assert found(reports.payment_mismatches(parts, settled)) == [
        ("1", 500, 500, 2, "match"), ("2", 300, 500, 2, "mismatch"), ("3", 0, None, 1, "portal_only"), ("4", None, 1, 0, "gateway_only"),
    ]


def test_online_receipts_against_settlements_of_the_day(spark, paid):
    settled = [("a", datetime(2024, 8, 1, 23, 59), D(600)), ("a", datetime(2024, 8, 1, 1), D(50)), ("b", datetime(2025, 8, 1), D(450)), (None, datetime(2025, 8, 1), D(1)), ("b", None, D(1))]
    settled = spark.createDataFrame(settled, "adm_no string, txn_time timestamp, amount decimal(12,2)")
    assert found(reports.receipts_vs_gateway(paid, settled)) == [
        ("a", date(2024, 8, 1), 700, 650, 50), ("a", date(2025, 8, 1), 900, 0, 900), ("b", date(2025, 8, 1), 0, 450, -450),
    ]


def test_frequent_payers_count_successful_rows_only(spark):
    ok, failed = "TRANSACTION IS SUCCESSFUL", "FAILED"
    rows = [("7 ", ok)] * 3 + [("8", ok)] * 2 + [("8", failed)] * 5 + [(" ", ok)] * 9 + [(str(n), ok) for n in range(100, 130)]
    rows = [("f", i, str(i), "5", a, d) for i, (a, d) in enumerate(rows)]
    export = spark.createDataFrame(rows, "doc_id string, row_no bigint, gateway_txn_id string, amount string, udfex5 string, description string")
    got = sorted(tuples(gateway.frequent_payers(export)))
    assert got[:2] == [(1, "7", 3), (2, "8", 2)] and len(got) == 20


# Saved report pages

PAGES = "page_id string, report string, url string, fetched_at timestamp, html string"


def table(*rows, css="", head=()):
    header = "<tr>" + "".join(f"<th>{h}</th>" for h in head) + "</tr>" if head else ""
    return f"<table class='{css}'>{header}" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows) + "</table>"


def pages(spark, report, *given):
    """One page for each pair of the url's year id and the html."""
    url = "https://portal.example/r?academic_years_id={}&page={}"
    return spark.createDataFrame([(f"p{i}", report, url.format(y, i), datetime(2025, 8, 1), h) for i, (y, h) in enumerate(given)], PAGES)


def test_flat_receipts_of_both_widths_end_at_the_term_summary(spark):
    narrow = table(
        (1, "R1", "I / A", " 7 ", "n", "05-08-2024", "", 0, 50, "1,050.50", "x"), (2, "", "I/A", "8", "n", "05-08-2024", "", 0, 5, 5, ""),
        (3, "R3", "I/B", "9", "n", "2024-08-05", "", 0, 5, "free", ""), ("TERM 1", "R4", "I/A", "9", "n", "", "", "", "", 5, ""),
        (5, "R5", "I/A", "9", "n", "", "", "", "", 5, ""),
    )
    wide = table((1, "R6", "II - C", "7", "n", "06-08-2025", "", 0, 50, 60, 110, "x")) + table((1, "R7", "I", "7", "n", "", "", 0, 0, 0, 9, ""))
    got = found(portal.flat_receipts(pages(spark, "flat_receipts", (1, narrow), (7, wide))))
    assert got == [
        ("R1", "7", "I - A", date(2024, 8, 5), D("1050.50"), 1), ("R3", "9", "I - B", None, None, 1),
        ("R6", "7", "II - C", date(2025, 8, 6), D(110), 2),
    ]
    with pytest.raises(Exception, match="unexpected receipts row width"):
        portal.flat_receipts(pages(spark, "flat_receipts", (1, table((1, "R1", "I", "7"))))).collect()


def test_fee_totals_by_the_layout_of_the_year(spark):
    old = (1, " 7 ", "n", "h", 5, "1,000.99", "p", 5, "-3.9", "None", "nan")
    new = (1, "8", "n", "h", 5, 6, 11, "p", 1, 2, 3, 4, 5)
    first = table(old, old, new, ("Total", *old[1:]), css="x b-t") + table(old, css="other")
    got = pages(spark, "collection", (1, first), (7, table(new, old, css="b-t")))
    assert found(portal.fee_collection_portal(got)) == [("7", 1, 1000, -3, 0, 0)] * 2 + [("8", 2, 11, 3, 4, 5)]
    assert sorted(len(r["cells"]) for r in portal.fee_collection_rejects(got).collect()) == [11, 13]


def test_concession_cells_are_bound_by_their_header(spark):
    usual = ("Date", "Student Number", "Student Name", "Discount Given", "Receipt No", "Fee Name", "Fee Amount", "Total Due Amount")
    line = ("05-08-2024", " 7", "n", "1,200", "R", "f", 1, 2)
    first = table(line, line, (*line, "more"), line[:7], ("", *line[1:]), ("05/08/2024", "7", " ", *line[3:]), css="table_view", head=usual)
    turned = table((2, 1, "f", "R", "bad", "m", "9", "2025-08-06"), css="table_view", head=usual[::-1])
    got = tuples(portal.concession_lines(pages(spark, "concessions", (1, first + table(line)), (7, turned))))
    assert sorted(r[0] for r in got) == [1, 2, 3, 4]
    assert sorted(r[1:] for r in got) == [(date(2024, 8, 5), "7", 1200, 1)] * 3 + [(date(2025, 8, 6), "9", 0, 2)]


def test_the_two_amounts_of_an_online_payment(spark):
    head = ("Payment ID", "Adm No", "Account", "Status", "Amount", "Created", "Settled", "Refund On", "Receipt No", "Date Added", "Amount", "Difference")
    rows = [
        ("p1", "7", "SCHOOL", "paid", "1,500", "05/08/2024", "06/08/2024", "01/01/1970", "R1", "bad", "1,400", "100"),
        ("p1", "7", "BUS", "paid", "x", "05/08/2024", "", "", "", "", "", "Missmatch"),
    ]
    got = found(portal.portal_payments(pages(spark, "payments", (1, table(*rows, head=head) + table(rows[0])))))
    first, second = date(2024, 8, 5), date(2024, 8, 6)
    assert got == [
        ("p1", "7", "BUS", "paid", None, None, first, None, None, None, None, None, True),
        ("p1", "7", "SCHOOL", "paid", 1500, 1400, first, second, None, "R1", None, 100, False),
    ]
