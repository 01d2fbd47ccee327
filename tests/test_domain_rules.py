"""Small made-up inputs for the school's rules: attendance status, enrolment status, gateway dedupe."""

from datetime import date

from feewise.plans import attendance, gateway, roster

YEARS_SCHEMA = "academic_year_id bigint, label string, portal_id bigint, start_date date, end_date date"
CLASSES_SCHEMA = "classno bigint, class string, classid bigint, classname string, branchid bigint, branchname string"
GRID_SCHEMA = "doc_id string, row_no bigint, cells array<string>"
ROSTER_COLS = ["doc_id", "row_no", "adm_no", "class", "grade_id", "name"]


def _years(spark):
    return spark.createDataFrame([(1, "2024-25", 1, date(2024, 7, 1), date(2025, 3, 31))], YEARS_SCHEMA)


def _classes(spark):
    return spark.createDataFrame([(5, "I - A", 4, "I", 2, "Primary")], CLASSES_SCHEMA)


def _roster(spark, ids, doc="roster_2024-25_000"):
    rows = [(doc, 4 + i, a, "I - A", "4", "N") for i, a in enumerate(ids)]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in ROSTER_COLS))


def test_attendance_status_vectors(spark):
    # Made-up grid: four school days; student 2001 has two rows (repeated marks in one file).
    header = ["Students Number", "Name", "Class", "01.07.2024", "02.07.2024", "03.07.2024", "04.07.2024", "Present Days"]
    rows = [
        ("att_a", 1, header),
        ("att_a", 2, ["1001", "n", "I - A", "", "", "P", "A", "1"]),
        ("att_a", 3, ["1002", "n", "I - A", "H", "", "p", "", "1"]),
        ("att_a", 4, ["1003", "n", "I - A", "", "", "", "", "0"]),
        ("att_a", 5, ["2001", "n", "I - A", "P", "P", "H", "TC", "0"]),
        ("att_a", 6, ["2001", "n", "I - A", "A", "H", "TC", "", "0"]),
        ("att_a", 7, ["786", "trial", "I - A", "P", "P", "P", "P", "4"]),
        ("att_a", 8, ["abc", "junk", "I - A", "P", "P", "P", "P", "4"]),
    ]
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    fact = attendance.attendance_daily(grid, _roster(spark, ["1001", "1002", "1003", "2001", "786"]), _classes(spark), _years(spark))
    got = {}
    for r in fact.collect():
        got.setdefault(r["adm_no"], {})[r["date"].day] = r["attendancestatusid"]
        assert r["classno"] == 5 and r["classid"] == 4 and r["branchid"] == 2
    assert got["1001"] == {1: 3, 2: 3, 3: 2, 4: 1}
    assert got["1002"] == {1: 4, 2: 0, 3: 2, 4: 0}
    assert got["1003"] == {1: 0, 2: 0, 3: 0, 4: 0}
    assert got["2001"] == {1: 1, 2: 2, 3: 4, 4: 0}
    assert set(got) == {"1001", "1002", "1003", "2001"}


def test_enrolment_status_vectors(spark):
    y1 = [("k_top_left", "13"), ("k_tc_left", "5"), ("k_left", "5"), ("k_tc_stay", "5"), ("k_stay", "13")]
    y2 = [("k_tc_stay", "6"), ("k_stay", "13"), ("k_new", "1")]
    rows = [("roster_2024-25_000", 4 + i, a, "I - A", g, "N") for i, (a, g) in enumerate(y1)]
    rows += [("roster_2025-26_000", 4 + i, a, "I - A", g, "N") for i, (a, g) in enumerate(y2)]
    rows.append(("roster_2024-25_000", 50, " k_stay ", "I - A", "13", "N"))
    schema = ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in ROSTER_COLS)
    r = spark.createDataFrame(rows, schema)
    tc = spark.createDataFrame([("tc_list_2024-25_000", 2, "k_tc_left"), ("tc_list_2024-25_000", 3, "k_tc_stay ")],
                               "doc_id string, row_no bigint, adm_no string")
    got = {(x["adm_no"], x["academic_year_id"]): x["status_id"] for x in roster.enrolment_status(r, tc).collect()}
    assert got == {
        ("k_top_left", 1): 4, ("k_tc_left", 1): 5, ("k_left", 1): 2, ("k_tc_stay", 1): 5, ("k_stay", 1): 1,
        ("k_tc_stay", 2): 1, ("k_stay", 2): 1, ("k_new", 2): 3,
    }


def _export(spark, rows):
    cols = ["doc_id", "row_no", "gateway_txn_id", "amount", "description", "udfex5", "txn_date", "merchant_txn_id",
            "product", "txn_type", "bank_name", "recon_status", "bank_ref_no", "settlement_date", "txn_charges",
            "gst_18", "net_amount"]
    full = [r + (None,) * (len(cols) - len(r)) for r in rows]
    schema = ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in cols)
    return spark.createDataFrame(full, schema)


def test_gateway_split_payment_and_hidden_success(spark):
    ok = "TRANSACTION IS SUCCESSFUL"
    rows = [
        ("g_1", 2, "T1", "800", ok, "10001", "01-Aug-2024 10:00:00"),
        ("g_1", 3, "T1", "900", ok, "10001", "01-Aug-2024 10:00:00"),
        ("g_1", 4, "T1", "100", ok, "10001", "01-Aug-2024 10:00:00"),
        ("g_1", 5, "T2", "900", "TRANSACTION FAILED", "10002", "02-Aug-2024 10:00:00"),
        ("g_1", 6, "T2", "800", ok, "10002", "02-Aug-2024 10:00:00"),
        ("g_2", 2, "T3", "1,200.00", ok, " 10003 ", "bad date"),
        ("g_2", 3, None, "5000", ok, "10004", "02-Aug-2024 10:00:00"),
    ]
    got = {r["gateway_txn_id"]: r for r in gateway.gateway_transactions(_export(spark, rows)).collect()}
    assert set(got) == {"T1", "T3"}
    assert int(got["T1"]["amount"]) == 900
    assert got["T3"]["adm_no"] == "10003" and got["T3"]["txn_time"] is None
