"""Made-up students, payments and marks whose expected report rows are written out."""

from datetime import date
from decimal import Decimal as D

from feewise.plans import attendance, dashboard, reports, trails

LEDGER = (
    "adm_no string, academic_year_id int, classno int, payment_status string, total_fees decimal(12,2), "
    "total_fee_paid decimal(12,2), discount_concession decimal(12,2), total_fee_due decimal(12,2)"
)
RECEIPTS = "receipt_no string, adm_no string, academic_year_id int, date date, received_amount decimal(12,2)"
FACT = "adm_no string, academic_year_id int, date date, classno int, attendancestatusid int"


def rows(df, key):
    return {r[key]: r for r in df.collect()}


def receipts(spark, *given):
    return spark.createDataFrame([(n, a, 1, date(2024, 8, d), D(x)) for n, a, d, x in given], RECEIPTS)


def test_ledger_is_proven_by_receipts_and_concessions(spark):
    booked = [("a", 900, 100), ("b", 500, 0), ("c", 0, 50)]
    ledger = spark.createDataFrame([(a, 1, 1, None, D(1000), D(p), D(c), D(0)) for a, p, c in booked], LEDGER)
    paid = receipts(spark, ("1", "a", 1, 450), ("1", "a", 1, 450), ("2", "b", 1, 400), ("3", "x", 1, 700))
    lines = [("a", 1, D(60)), ("a", 1, D(40)), ("y", 1, D(5))]
    lines = spark.createDataFrame(lines, "student_number string, academic_year_id int, discount_given decimal(12,2)")
    got = rows(trails.ledger_vs_receipts(ledger, paid, lines), "adm_no")
    assert {k: (r.paid_gap, r.discount_gap, r.outcome) for k, r in got.items()} == {
        "a": (0, 0, "proven"),
        "b": (100, 0, "open"),
        "c": (0, 50, "open"),
        "x": (-700, 0, "not_in_ledger"),
        "y": (0, -5, "not_in_ledger"),
    }
    assert got["x"].ledger_paid is None and got["c"].receipts == 0


def test_payment_trail_stops_where_the_payment_does(spark):
    parts = [  # payment, receipt, student, term amount, received amount, difference, difference is text
        ("p1", "1", "a", 400, 400, 0, False),
        ("p1", "1", "a", 500, 500, None, True),
        ("p2", "2", "b", 600, None, 7, False),
        ("p3", None, "c", 700, 700, None, False),
        ("p4", "4", "d", 800, 800, None, False),
        (None, "5", "e", 800, 800, None, False),
    ]
    money = [(*p[:3], *[None if x is None else D(x) for x in p[3:6]], p[6]) for p in parts]
    schema = "payment_id string, receipt_no string, admno string, term_amount decimal(12,2), received_amount decimal(12,2)"
    portal = spark.createDataFrame(money, schema + ", difference decimal(12,2), difference_is_text boolean")
    settled = [("p1", D(900)), ("p2", D(600)), ("p3", D(700)), ("p5", D(100))]
    settled = spark.createDataFrame(settled, "gateway_txn_id string, amount decimal(12,2)")
    posted = receipts(spark, ("1", "a", 1, 400), ("1", "a", 1, 500), ("2", "b", 1, 650), ("4", "other", 1, 800))
    got = rows(trails.payment_trail(portal, settled, posted), "payment_id")
    assert {k: tuple(r)[1:4] + (r.outcome,) for k, r in got.items()} == {
        "p1": (2, 0, 1, "complete"),
        "p2": (1, 1, 1, "amount_differs"),
        "p3": (1, 0, 0, "no_receipt"),
        "p4": (1, 0, 0, "not_in_gateway"),
        "p5": (0, 0, 0, "not_in_portal"),
    }


def test_payments_find_their_student_by_name(spark):
    students = [("7", "Asha  Rao "), ("7", "asha rao"), ("8", "Ravi K"), ("9", "ravi k"), ("10", None)]
    roster = spark.createDataFrame(
        [("roster_2024-25_0", i, a, n) for i, (a, n) in enumerate(students)], "doc_id string, row_no bigint, adm_no string, name string"
    )
    paid = [("t1", None, "ASHA RAO"), ("t2", "77", " Ravi K"), ("t3", "", "Nobody"), ("t4", "x", None), ("t5", "8", "Asha Rao")]
    ok = "TRANSACTION IS SUCCESSFUL"
    export = spark.createDataFrame(
        [("f", i, t, "500", a, n, ok) for i, (t, a, n) in enumerate(paid)],
        "doc_id string, row_no bigint, gateway_txn_id string, amount string, udfex5 string, udf1 string, description string",
    )
    got = rows(trails.unattributed_payments(export, roster), "gateway_txn_id")
    assert {k: (r.candidates, r.adm_no, r.outcome) for k, r in got.items()} == {
        "t1": (["7"], "7", "matched"),
        "t2": (["8", "9"], None, "ambiguous"),
        "t3": ([], None, "unknown"),
        "t4": ([], None, "unknown"),
    }


def test_one_reminder_per_phone_number(spark):
    due = {"a": 100, "b": 200, "c": 300, "d": 0, "e": 50}
    ledger = spark.createDataFrame([(a, 2, 5, None, D(1000), D(0), D(0), D(x)) for a, x in due.items()], LEDGER)
    # "a" has its phone number on its second row; "c" has none and "e" is on no roster.
    sheet = [("a", " A ", " "), ("a", "Other", "555.0"), ("b", "", "555"), ("c", "C", None), ("d", "D", "556")]
    roster = spark.createDataFrame(
        [("roster_2025-26_0", i, *r) for i, r in enumerate(sheet)], "doc_id string, row_no bigint, adm_no string, name string, phone_no string"
    )
    children = trails.children_with_fees_due(ledger, roster)
    (reminder,) = trails.fee_reminders(children).collect()
    assert (reminder.phone, reminder.total_due) == ("555", 300)
    assert [(c.adm_no, c.name, c.due) for c in reminder.children] == [("a", "A", 100), ("b", None, 200)]
    assert sorted(r.adm_no for r in children.filter("phone is null").collect()) == ["c", "e"]


def test_corrections_compare_each_file_with_the_one_before(spark):
    head = ["Students Number", "Name", "Class", "01.07.2024", "02.07.2024"]
    one_day = head[:4]
    grid = [
        ("f1", 1, head), ("f1", 2, ["1", "n", "c", "A", "P"]), ("f1", 3, ["1", "n", "c", "p", ""]), ("f1", 4, ["786", "n", "c", "P", "P"]),
        ("f2", 1, one_day), ("f2", 2, ["1", "n", "c", "P"]), ("f2", 3, ["786", "n", "c", "A"]),
        ("f3", 1, head), ("f3", 2, ["1", "n", "c", "A", "H"]), ("f3", 3, ["2", "n", "c", "A", "H"]),
        ("f4", 1, head), ("f4", 2, ["1", "n", "c", "A"]),
    ]
    got = attendance.corrections(spark.createDataFrame(grid, "doc_id string, row_no bigint, cells array<string>"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1", date(2024, 7, 1), "f3", "P", "A"),
        ("1", date(2024, 7, 2), "f3", None, "H"),
        ("1", date(2024, 7, 2), "f4", "H", None),
    ]


def test_class_rate_beside_that_of_the_days_before(spark):
    marks = {1: [2, 2], 2: [4, 4], 3: [2, 1], 4: [1, 1], 5: [2, 0]}
    fact = [(str(i), 1, date(2024, 7, d), 5, s) for d, day in marks.items() for i, s in enumerate(day)]
    got = rows(reports.class_attendance_by_day(spark.createDataFrame(fact, FACT), n=2), "date")
    assert {d.day: (r.rate, r.recent_rate) for d, r in got.items()} == {1: (1, None), 3: (0.5, 1), 4: (0, 0.75), 5: (1, 0.25)}


def test_dashboard_counts_a_student_once_in_every_setting(spark):
    ledger = [("a", 1, 5, "Total Paid"), ("b", 1, 5, None), ("c", 1, None, None)]
    ledger = spark.createDataFrame([(*s, D(100), D(70), D(0), D(30)) for s in ledger], LEDGER)
    paid = receipts(spark, ("1", "a", 1, 400), ("2", "a", 2, 500), ("3", "stranger", 2, 900))
    fact = [("a", 1, date(2024, 8, 1), 5, 2), ("a", 1, date(2024, 9, 1), 5, 1), ("b", 1, date(2024, 9, 1), 5, 4)]
    got = dashboard.dashboard_slices(ledger, paid, spark.createDataFrame(fact, FACT)).collect()
    by = {(r.all_classes, r.classno, r.all_statuses, r.payment_status, r.all_months, r.month and r.month.month): r for r in got}
    assert len(by) == len(got)

    def figures(*setting):
        r = by[setting]
        return r.students, r.total_fees, r.received, r.receipts, r.present, r.absent, r.holiday

    assert figures(True, None, True, None, True, None) == (3, 300, 900, 2, 1, 1, 1)
    assert figures(True, None, True, None, False, 9) == (2, 200, 0, 0, 0, 1, 1)
    assert figures(False, 5, False, "Total Paid", False, 8) == (1, 100, 900, 2, 1, 0, 0)
    assert figures(True, None, False, None, True, None) == (2, 200, 0, 0, 0, 0, 1)
    assert figures(False, None, True, None, True, None) == (1, 100, 0, 0, 0, 0, 0)
