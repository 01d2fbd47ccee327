"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

The input tables are registered as views under their own names.  The SQL
restates each job's rules independently of the Spark code, and the tests
compare both results row for row.  Shared pieces (stripping Unicode white
space, the cleaned ledger, roster keys, grid cells) are written once as SQL
fragments and spliced into the statements.
"""

from __future__ import annotations

from feewise.functions.text import WS_CLASS


def _strip(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def _clean(x: str) -> str:
    return f"NULLIF({_strip(x)}, '')"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({_strip(x)}, '[+-]?[0-9]+') THEN TRY_CAST({_strip(x)} AS INTEGER) END"


def _money(x: str) -> str:
    return f"COALESCE(TRY_CAST(replace({_strip(x)}, ',', '') AS DECIMAL(12,2)), CAST(0 AS DECIMAL(12,2)))"


def _money_or_null(x: str) -> str:
    return f"TRY_CAST(replace({_strip(x)}, ',', '') AS DECIMAL(12,2))"


_YEAR = (
    "CASE regexp_extract(doc_id, '([0-9]{4}-[0-9]{2})', 1) WHEN '2024-25' THEN 1 WHEN '2025-26' THEN 2 END"
)

_AMOUNTS = ("term1", "term2", "term3", "term4", "total_fee_paid", "discount_concession", "exempted", "total_fee_due", "fine")

# Cleaned ledger rows before the dedupe.
LEDGER_ROWS_SQL = f"""
SELECT {_clean('adm_no')} AS adm_no, CAST({_YEAR} AS INTEGER) AS academic_year_id, doc_id, row_no,
       {_int('classno')} AS classno, student_name, {_clean('class')} AS class,
       {', '.join(f"{_money(c)} AS {c}" for c in _AMOUNTS)},
       {_clean('payment_status')} AS payment_status, {_clean('staff_name')} AS staff_name,
       {_clean('permission_upto')} AS permission_upto
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY row_no DESC) AS from_end FROM fee_ledger_rows)
WHERE from_end > 7 AND {_clean('adm_no')} IS NOT NULL
"""

# One ledger row per student and year, with total fees.
LEDGER_SQL = f"""
SELECT *, CAST(total_fee_paid + discount_concession + total_fee_due + exempted AS DECIMAL(12,2)) AS total_fees
FROM ({LEDGER_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY adm_no, academic_year_id
                           ORDER BY classno NULLS LAST, student_name NULLS LAST, row_no, doc_id) = 1
"""

PAYMENT_STATUS_DIM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY payment_status) AS INTEGER) AS payment_status_id, payment_status
FROM (SELECT DISTINCT payment_status FROM ({LEDGER_ROWS_SQL}) WHERE payment_status IS NOT NULL)
"""

_STAFF_FIRST = f"""
SELECT staff_name, min(struct_pack(y := academic_year_id IS NULL, yv := academic_year_id, c := classno IS NULL,
                       cv := classno, n := student_name IS NULL, nv := student_name, r := row_no, d := doc_id)) AS f
FROM ({LEDGER_ROWS_SQL}) WHERE staff_name IS NOT NULL GROUP BY staff_name
"""

STAFF_DIM_SQL = f"""
WITH firsts AS ({_STAFF_FIRST}),
kids AS (SELECT staff_name, count(DISTINCT adm_no) AS children FROM ({LEDGER_ROWS_SQL})
         WHERE staff_name IS NOT NULL GROUP BY staff_name)
SELECT CAST(row_number() OVER (ORDER BY f, staff_name) AS INTEGER) AS staff_id, staff_name, children
FROM firsts JOIN kids USING (staff_name)
"""

FEE_LEDGER_SQL = f"""
WITH led AS ({LEDGER_SQL}), ps AS ({PAYMENT_STATUS_DIM_SQL}),
st AS (SELECT CAST(row_number() OVER (ORDER BY f, staff_name) AS INTEGER) AS staff_id, staff_name FROM ({_STAFF_FIRST}))
SELECT adm_no, academic_year_id, classno, term1, term2, term3, term4, total_fee_paid, discount_concession,
       exempted, total_fee_due, fine, total_fees,
       CAST(CASE WHEN led.staff_name IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS staff, st.staff_id,
       ps.payment_status_id
FROM led LEFT JOIN ps USING (payment_status) LEFT JOIN st USING (staff_name)
"""

CLASS_STRENGTH_SQL = f"""
SELECT academic_year_id, classno, class, count(*) AS students FROM ({LEDGER_SQL})
GROUP BY academic_year_id, classno, class
"""

LEDGER_UNIQUE_CHECK_SQL = f"""
SELECT adm_no, academic_year_id, count(*) AS rows FROM ({LEDGER_ROWS_SQL})
GROUP BY adm_no, academic_year_id HAVING count(*) > 1
"""

FEE_LEDGER_SLICE_SQL = f"""
SELECT adm_no, total_fee_paid, total_fee_due FROM ({LEDGER_SQL})
WHERE academic_year_id = 1 AND classno = 7 AND payment_status = 'Total Paid'
"""

STAFF_CHILDREN_FEES_SQL = f"""
SELECT adm_no, staff_name, total_fee_paid, discount_concession, total_fee_due FROM ({LEDGER_SQL})
WHERE academic_year_id = 2 AND staff_name IS NOT NULL
"""

FEE_SUMMARY_SQL = f"""
SELECT academic_year_id, count(DISTINCT adm_no) AS students,
       CAST(sum(total_fees) AS DECIMAL(22,2)) AS total_fees, CAST(sum(total_fee_paid) AS DECIMAL(22,2)) AS collected,
       CAST(sum(total_fee_due) AS DECIMAL(22,2)) AS pending, CAST(sum(discount_concession) AS DECIMAL(22,2)) AS concessions,
       CAST(sum(exempted) AS DECIMAL(22,2)) AS exempted
FROM ({LEDGER_SQL}) GROUP BY academic_year_id
"""

STUDENTS_BY_PAYMENT_STATUS_SQL = f"""
SELECT academic_year_id, payment_status, count(*) AS students,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY academic_year_id) AS share
FROM ({LEDGER_SQL}) GROUP BY academic_year_id, payment_status
"""

PAYMENTS_BY_BRANCH_SQL = f"""
SELECT academic_year_id, CAST(COALESCE(c.branchid, 0) AS BIGINT) AS branchid, COALESCE(c.branchname, 'Unknown') AS branchname,
       count(*) AS students, CAST(sum(total_fee_paid) AS DECIMAL(22,2)) AS collected,
       CAST(sum(total_fee_due) AS DECIMAL(22,2)) AS pending
FROM ({LEDGER_SQL}) l LEFT JOIN class_sections c ON l.classno = c.classno
GROUP BY 1, 2, 3
"""

FEE_YEAR_OVER_YEAR_SQL = f"""
WITH l AS ({LEDGER_SQL})
SELECT a.adm_no, a.total_fees AS fees_y1, b.total_fees AS fees_y2, a.total_fee_paid AS paid_y1, b.total_fee_paid AS paid_y2,
       CAST(b.total_fees - a.total_fees AS DECIMAL(13,2)) AS fee_change,
       CAST(b.total_fee_paid - a.total_fee_paid AS DECIMAL(13,2)) AS paid_change,
       CAST(b.discount_concession - a.discount_concession AS DECIMAL(13,2)) AS concession_change
FROM l a JOIN l b ON a.adm_no = b.adm_no AND a.academic_year_id = 1 AND b.academic_year_id = 2
"""

COLLECTION_VS_SCHEDULE_SQL = f"""
WITH g AS (SELECT academic_year_id, classno, count(*) AS students, CAST(sum(total_fees) AS DECIMAL(22,2)) AS charged,
                  CAST(sum(total_fee_paid) AS DECIMAL(22,2)) AS collected FROM ({LEDGER_SQL}) GROUP BY 1, 2),
s AS (SELECT DISTINCT ON (academic_year_id, classno) CAST(academic_year_id AS INTEGER) AS academic_year_id,
             CAST(classno AS INTEGER) AS classno, CAST(total_fees AS DECIMAL(12,2)) AS fee FROM fee_schedule)
SELECT g.academic_year_id, g.classno, students, charged, collected,
       CAST(students * s.fee AS DECIMAL(22,2)) AS scheduled,
       CASE WHEN charged <> 0 THEN CAST(collected AS DOUBLE) / CAST(charged AS DOUBLE) END AS collection_rate
FROM g LEFT JOIN s ON g.academic_year_id = s.academic_year_id AND g.classno = s.classno
"""

ORPHAN_CLASS_NUMBERS_SQL = f"""
SELECT classno, count(*) AS rows FROM ({LEDGER_SQL})
WHERE classno IS NOT NULL AND classno NOT IN (SELECT classno FROM class_sections) GROUP BY classno
"""

_TERMS = """
       CASE WHEN P >= q THEN q ELSE 0 END AS t1,
       CASE WHEN P > q THEN CASE WHEN P >= 2*q + s THEN q + s ELSE P - q END ELSE 0 END AS t2,
       CASE WHEN P > 2*q + s THEN CASE WHEN P >= 3*q + s THEN q ELSE P - 2*q - s END ELSE 0 END AS t3,
       CASE WHEN P > 3*q + s THEN q - D ELSE 0 END AS t4
"""

TERM_ALLOCATION_SQL = f"""
WITH b AS (SELECT adm_no, academic_year_id, CAST(total_fee_paid AS DECIMAL(18,4)) AS P,
                  CAST(discount_concession AS DECIMAL(18,4)) AS D,
                  CAST(CASE WHEN starts_with(class, 'LKG - ') OR starts_with(class, 'UKG - ') OR starts_with(class, 'X - ')
                       THEN 0 ELSE 400 END AS DECIMAL(18,4)) AS s,
                  CAST(total_fees AS DECIMAL(18,4)) AS F
           FROM ({LEDGER_SQL})),
q AS (SELECT *, (F - s) / 4 AS q FROM b),
t AS (SELECT adm_no, academic_year_id, P, {_TERMS} FROM q)
SELECT adm_no, academic_year_id,
       CAST(trunc(t1) AS DECIMAL(12,2)) AS term1, CAST(trunc(t2) AS DECIMAL(12,2)) AS term2,
       CAST(trunc(t3) AS DECIMAL(12,2)) AS term3, CAST(trunc(t4) AS DECIMAL(12,2)) AS term4,
       CAST(P - trunc(t1) - trunc(t2) - trunc(t3) - trunc(t4) AS DECIMAL(12,2)) AS unallocated
FROM t
"""

# ---------------------------------------------------------------------------
# Rosters
# ---------------------------------------------------------------------------

ROSTER_ROWS_SQL = f"""
SELECT {_clean('adm_no')} AS adm_no, CAST({_YEAR} AS INTEGER) AS academic_year_id, doc_id, row_no,
       {_int('grade_id')} AS grade_id, {_int('class_nos')} AS class_nos, r.*
FROM roster_rows r WHERE {_clean('adm_no')} IS NOT NULL
"""

ENROLMENT_STATUS_SQL = f"""
WITH r AS ({ROSTER_ROWS_SQL}),
top AS (SELECT academic_year_id, max(grade_id) AS top_grade FROM r GROUP BY 1),
k AS (SELECT r.adm_no, r.academic_year_id, bool_or(COALESCE(r.grade_id = top.top_grade, false)) AS in_top
      FROM r LEFT JOIN top USING (academic_year_id) GROUP BY 1, 2),
tc AS (SELECT DISTINCT {_clean('adm_no')} AS adm_no FROM tc_list WHERE {_clean('adm_no')} IS NOT NULL)
SELECT k.adm_no, k.academic_year_id, CAST(CASE
    WHEN k.academic_year_id = 1 AND n.adm_no IS NULL AND k.in_top THEN 4
    WHEN k.academic_year_id = 1 AND tc.adm_no IS NOT NULL THEN 5
    WHEN k.academic_year_id = 1 AND n.adm_no IS NULL THEN 2
    WHEN k.academic_year_id = 1 THEN 1
    WHEN p.adm_no IS NOT NULL THEN 1 ELSE 3 END AS INTEGER) AS status_id
FROM k LEFT JOIN k n ON n.adm_no = k.adm_no AND n.academic_year_id = k.academic_year_id + 1
       LEFT JOIN k p ON p.adm_no = k.adm_no AND p.academic_year_id = k.academic_year_id - 1
       LEFT JOIN tc ON tc.adm_no = k.adm_no
"""

ROSTER_LEAVERS_JOINERS_SQL = f"""
WITH k AS (SELECT DISTINCT adm_no, academic_year_id FROM ({ROSTER_ROWS_SQL}))
SELECT adm_no, CASE WHEN bool_or(academic_year_id = 1) THEN 'left' ELSE 'joined' END AS change
FROM k WHERE academic_year_id IN (1, 2) GROUP BY adm_no HAVING count(DISTINCT academic_year_id) = 1
"""

ROSTER_CONTINUING_SQL = f"""
SELECT adm_no, count(*) FILTER (WHERE academic_year_id = 1) AS rows_year1,
       count(*) FILTER (WHERE academic_year_id = 2) AS rows_year2
FROM ({ROSTER_ROWS_SQL}) GROUP BY adm_no
HAVING count(*) FILTER (WHERE academic_year_id = 1) > 0 AND count(*) FILTER (WHERE academic_year_id = 2) > 0
"""

TOP_GRADE_STUDENTS_SQL = f"""
WITH r AS ({ROSTER_ROWS_SQL}), t AS (SELECT academic_year_id, max(grade_id) AS g FROM r GROUP BY 1)
SELECT DISTINCT r.academic_year_id, r.adm_no, CAST(t.g AS INTEGER) AS top_grade
FROM r JOIN t ON r.academic_year_id = t.academic_year_id AND r.grade_id = t.g
"""

INVALID_BIRTH_DATES_SQL = f"""
SELECT doc_id, row_no, adm_no, dob,
       CASE WHEN {_clean('dob')} IS NULL THEN 'missing' ELSE 'unparsed' END AS reason
FROM roster_rows
WHERE {_clean('dob')} IS NULL
   OR NOT regexp_full_match({_strip('dob')}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
   OR try_strptime({_strip('dob')}, '%d-%m-%Y') IS NULL
"""

COHORT_RETENTION_SQL = f"""
WITH r AS ({ROSTER_ROWS_SQL}),
y1 AS (SELECT adm_no, grade_id FROM r WHERE academic_year_id = 1 AND grade_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY adm_no ORDER BY row_no, doc_id) = 1),
y2 AS (SELECT DISTINCT adm_no FROM r WHERE academic_year_id = 2)
SELECT CAST(grade_id AS INTEGER) AS grade_id, count(*) AS students, count(y2.adm_no) AS returning,
       CAST(count(y2.adm_no) AS DOUBLE) / count(*) AS rate
FROM y1 LEFT JOIN y2 USING (adm_no) GROUP BY grade_id
"""

# ---------------------------------------------------------------------------
# Gateway
# ---------------------------------------------------------------------------

_GATEWAY_CLEAN = f"""
SELECT doc_id, row_no, {_clean('gateway_txn_id')} AS gateway_txn_id, {_clean('merchant_txn_id')} AS merchant_txn_id,
       {_clean('udfex5')} AS adm_no, {_money_or_null('amount')} AS amount, {_clean('txn_date')} AS txn_date,
       {_clean('product')} AS product, {_clean('txn_type')} AS txn_type, {_clean('bank_name')} AS bank_name,
       {_clean('recon_status')} AS recon_status, {_clean('bank_ref_no')} AS bank_ref_no,
       {_clean('settlement_date')} AS settlement_date, {_money_or_null('txn_charges')} AS txn_charges,
       {_money_or_null('gst_18')} AS gst_18, {_money_or_null('net_amount')} AS net_amount,
       {_clean('description')} AS description
FROM gateway_export
"""

GATEWAY_TRANSACTIONS_SQL = f"""
SELECT gateway_txn_id, merchant_txn_id, adm_no, amount,
       CAST(try_strptime(txn_date, '%d-%b-%Y %H:%M:%S') AS TIMESTAMP) AS txn_time,
       product, txn_type, bank_name, recon_status, bank_ref_no,
       CAST(try_strptime(settlement_date, '%d-%b-%Y') AS DATE) AS settlement_date, txn_charges, gst_18, net_amount
FROM ({_GATEWAY_CLEAN}) WHERE gateway_txn_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gateway_txn_id ORDER BY amount DESC NULLS LAST, doc_id, row_no) = 1
    AND description = 'TRANSACTION IS SUCCESSFUL'
"""

GATEWAY_DUPLICATE_IDS_SQL = f"""
SELECT doc_id, row_no, gateway_txn_id, count(*) OVER (PARTITION BY gateway_txn_id) AS id_rows
FROM ({_GATEWAY_CLEAN}) WHERE gateway_txn_id IS NOT NULL QUALIFY id_rows > 1
"""

DISTINCT_GATEWAY_DESCRIPTIONS_SQL = f"""
SELECT description, count(*) AS rows FROM ({_GATEWAY_CLEAN}) GROUP BY description
"""

GATEWAY_CHARGES_SUMMARY_SQL = f"""
SELECT product, CAST(date_trunc('month', txn_time) AS DATE) AS month, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS amount, CAST(sum(txn_charges) AS DECIMAL(22,2)) AS txn_charges,
       CAST(sum(gst_18) AS DECIMAL(22,2)) AS gst_18, CAST(sum(net_amount) AS DECIMAL(22,2)) AS net_amount
FROM ({GATEWAY_TRANSACTIONS_SQL}) GROUP BY 1, 2
"""

GATEWAY_SETTLEMENT_LAG_SQL = f"""
SELECT CAST(txn_time AS DATE) AS txn_date, count(*) AS transactions,
       CAST(min(settlement_date - CAST(txn_time AS DATE)) AS INTEGER) AS min_lag,
       CAST(max(settlement_date - CAST(txn_time AS DATE)) AS INTEGER) AS max_lag,
       avg(settlement_date - CAST(txn_time AS DATE)) AS mean_lag
FROM ({GATEWAY_TRANSACTIONS_SQL}) WHERE txn_time IS NOT NULL AND settlement_date IS NOT NULL GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Attendance
# ---------------------------------------------------------------------------

# One row per (student row, day column) with the stripped, upper-cased mark.
GRID_CELLS_SQL = f"""
WITH hdr AS (SELECT doc_id, pos, {_strip('h')} AS h
             FROM (SELECT doc_id, unnest(cells) AS h, generate_subscripts(cells, 1) AS pos
                   FROM attendance_grid WHERE row_no = 1)),
days AS (SELECT doc_id, pos, CAST(try_strptime(h, '%d.%m.%Y') AS DATE) AS date FROM hdr
         WHERE regexp_full_match(h, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}') AND try_strptime(h, '%d.%m.%Y') IS NOT NULL),
rows AS (SELECT doc_id, row_no, {_clean('cells[1]')} AS adm_no, cells[3] AS grid_class, cells
         FROM attendance_grid WHERE row_no > 1)
SELECT r.doc_id, r.row_no, r.adm_no, r.grid_class, d.date, y.academic_year_id,
       NULLIF(upper({_strip('r.cells[d.pos]')}), '') AS mark
FROM rows r JOIN days d ON r.doc_id = d.doc_id
LEFT JOIN academic_years y ON d.date BETWEEN y.start_date AND y.end_date
WHERE r.adm_no IS NOT NULL
"""

FIRST_ATTENDANCE_DATE_SQL = f"""
SELECT adm_no, CAST(academic_year_id AS INTEGER) AS academic_year_id, min(date) FILTER (WHERE mark IS NOT NULL) AS first_date
FROM ({GRID_CELLS_SQL}) WHERE academic_year_id IS NOT NULL GROUP BY 1, 2
"""

ATTENDANCE_LAST_FILE_WINS_SQL = f"""
SELECT adm_no, date, mark FROM ({GRID_CELLS_SQL})
QUALIFY row_number() OVER (PARTITION BY adm_no, date ORDER BY doc_id DESC, row_no DESC) = 1
"""

ATTENDANCE_DAILY_SQL = f"""
WITH cells AS (SELECT * FROM ({GRID_CELLS_SQL})
               WHERE academic_year_id IS NOT NULL AND adm_no <> '786' AND NOT regexp_full_match(adm_no, '[[:alpha:]]+')
                 AND (adm_no, academic_year_id) IN (SELECT adm_no, academic_year_id FROM ({ROSTER_ROWS_SQL}))),
marks AS (SELECT adm_no, academic_year_id, date, bool_or(mark = 'A') AS a, bool_or(mark = 'P') AS p,
                 bool_or(mark = 'H') AS h, bool_or(mark IS NOT NULL) AS m FROM cells GROUP BY 1, 2, 3),
firsts AS (SELECT adm_no, academic_year_id, min(date) FILTER (WHERE m) AS first_date FROM marks GROUP BY 1, 2),
students AS (SELECT adm_no, academic_year_id, arg_min(grid_class, (doc_id, row_no)) AS grid_class FROM cells GROUP BY 1, 2),
days AS (SELECT DISTINCT academic_year_id, date FROM ({GRID_CELLS_SQL}) WHERE academic_year_id IS NOT NULL),
rc AS (SELECT adm_no, academic_year_id, {_clean('class')} AS class FROM ({ROSTER_ROWS_SQL})
       QUALIFY row_number() OVER (PARTITION BY adm_no, academic_year_id ORDER BY row_no, doc_id) = 1),
full_grid AS (SELECT s.adm_no, s.academic_year_id, d.date, s.grid_class FROM students s JOIN days d USING (academic_year_id))
SELECT f.adm_no, f.date, CAST(f.academic_year_id AS INTEGER) AS academic_year_id,
       CAST(COALESCE(c1.classno, 0) AS INTEGER) AS classno,
       CAST(COALESCE(c1.classid, c2.classid, 0) AS INTEGER) AS classid,
       CAST(COALESCE(c1.branchid, c2.branchid, 0) AS INTEGER) AS branchid,
       CAST(CASE WHEN mk.a THEN 1 WHEN mk.p THEN 2 WHEN mk.h THEN 4 WHEN mk.m THEN 0
                 WHEN fi.first_date IS NOT NULL AND f.date < fi.first_date THEN 3 ELSE 0 END AS INTEGER) AS attendancestatusid
FROM full_grid f
LEFT JOIN marks mk USING (adm_no, academic_year_id, date)
LEFT JOIN firsts fi USING (adm_no, academic_year_id)
LEFT JOIN rc USING (adm_no, academic_year_id)
LEFT JOIN class_sections c1 ON c1.class = rc.class
LEFT JOIN class_sections c2 ON c2.class = regexp_replace(regexp_replace(regexp_replace({_strip('f.grid_class')},
     '^ICSE\\s*\\((.*)\\)$', '\\1'), '\\s*/\\s*', ' - ', 'g'), '^Pre KG\\s*-.*$', 'Pre KG')
"""

DAILY_HEADCOUNT_SQL = f"""
SELECT date, count(*) AS rows, count(*) FILTER (WHERE attendancestatusid = 2) AS present,
       count(*) FILTER (WHERE attendancestatusid = 1) AS absent
FROM ({ATTENDANCE_DAILY_SQL}) GROUP BY date
"""

ATTENDANCE_TREND_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, classno,
       count(*) FILTER (WHERE attendancestatusid = 2) AS present, count(*) FILTER (WHERE attendancestatusid = 1) AS absent,
       CASE WHEN count(*) FILTER (WHERE attendancestatusid IN (1, 2)) > 0
            THEN CAST(count(*) FILTER (WHERE attendancestatusid = 2) AS DOUBLE)
                 / count(*) FILTER (WHERE attendancestatusid IN (1, 2)) END AS rate
FROM ({ATTENDANCE_DAILY_SQL}) GROUP BY 1, 2
"""

CHRONIC_ABSENTEES_SQL = f"""
SELECT adm_no, academic_year_id, count(*) FILTER (WHERE attendancestatusid = 1) AS absent,
       count(*) FILTER (WHERE attendancestatusid = 2) AS present,
       CAST(count(*) FILTER (WHERE attendancestatusid = 1) AS DOUBLE) / count(*) FILTER (WHERE attendancestatusid IN (1, 2)) AS absence_rate
FROM ({ATTENDANCE_DAILY_SQL}) GROUP BY 1, 2 HAVING count(*) FILTER (WHERE attendancestatusid = 1) > 30
"""

ATTENDANCE_DISTINCT_COUNTS_SQL = f"""
WITH c AS ({GRID_CELLS_SQL}),
ids AS (SELECT DISTINCT adm_no, academic_year_id FROM c WHERE academic_year_id IS NOT NULL),
kept AS (SELECT * FROM ids WHERE adm_no <> '786' AND NOT regexp_full_match(adm_no, '[[:alpha:]]+')
         AND (adm_no, academic_year_id) IN (SELECT adm_no, academic_year_id FROM ({ROSTER_ROWS_SQL})))
SELECT CAST(d.academic_year_id AS INTEGER) AS academic_year_id, d.days,
       (SELECT count(*) FROM ids WHERE ids.academic_year_id = d.academic_year_id) AS ids_in_grids,
       (SELECT count(*) FROM kept WHERE kept.academic_year_id = d.academic_year_id) AS ids_kept
FROM (SELECT academic_year_id, count(DISTINCT date) AS days FROM c WHERE academic_year_id IS NOT NULL GROUP BY 1) d
"""

# ---------------------------------------------------------------------------
# Dimensions and checks
# ---------------------------------------------------------------------------

BRANCHES_WITH_MANY_CLASSES_SQL = """
SELECT CAST(branchid AS BIGINT) AS branchid, min(branchname) AS branchname, count(*) AS sections
FROM class_sections GROUP BY branchid HAVING count(*) > 1
"""

DATE_BATCHES_SQL = """
SELECT CAST(academic_year_id AS BIGINT) AS academic_year_id, CAST(k + 1 AS INTEGER) AS batch_no,
       CAST(start_date + CAST(k * 31 AS INTEGER) AS DATE) AS batch_start,
       least(CAST(start_date + CAST(k * 31 + 30 AS INTEGER) AS DATE), end_date) AS batch_end
FROM academic_years, range(0, 400) t(k)
WHERE start_date + CAST(k * 31 AS INTEGER) <= end_date
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in (
        "academic_years", "class_sections", "fee_schedule", "roster_rows", "tc_list", "fee_ledger_rows",
        "portal_pages", "gateway_export", "attendance_grid", "workbook_grid",
    )
)

CALENDAR_DIM_SQL = f"""
WITH cal AS (SELECT academic_year_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
             FROM academic_years),
m AS (SELECT date, count(*) FILTER (WHERE mark = 'H') AS h, count(*) FILTER (WHERE mark IS NOT NULL AND mark <> 'H') AS o
      FROM ({GRID_CELLS_SQL}) GROUP BY date)
SELECT cal.date, CAST(academic_year_id AS BIGINT) AS academic_year_id, CAST(year(cal.date) AS INTEGER) AS year,
       strftime(cal.date, '%b') AS month, strftime(cal.date, '%A') AS weekday,
       CAST(CASE WHEN COALESCE(h, 0) > 0 AND COALESCE(o, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_holiday
FROM cal LEFT JOIN m USING (date)
"""

ORACLE_SQL: dict[str, str] = {
    "fee_ledger": FEE_LEDGER_SQL,
    "payment_status_dim": PAYMENT_STATUS_DIM_SQL,
    "staff_dim": STAFF_DIM_SQL,
    "class_strength": CLASS_STRENGTH_SQL,
    "ledger_unique_check": LEDGER_UNIQUE_CHECK_SQL,
    "fee_ledger_slice": FEE_LEDGER_SLICE_SQL,
    "staff_children_fees": STAFF_CHILDREN_FEES_SQL,
    "fee_summary": FEE_SUMMARY_SQL,
    "students_by_payment_status": STUDENTS_BY_PAYMENT_STATUS_SQL,
    "payments_by_branch": PAYMENTS_BY_BRANCH_SQL,
    "fee_year_over_year": FEE_YEAR_OVER_YEAR_SQL,
    "collection_vs_schedule_by_class": COLLECTION_VS_SCHEDULE_SQL,
    "orphan_class_numbers": ORPHAN_CLASS_NUMBERS_SQL,
    "term_allocation": TERM_ALLOCATION_SQL,
    "enrolment_status": ENROLMENT_STATUS_SQL,
    "roster_leavers_joiners": ROSTER_LEAVERS_JOINERS_SQL,
    "roster_continuing": ROSTER_CONTINUING_SQL,
    "top_grade_students": TOP_GRADE_STUDENTS_SQL,
    "invalid_birth_dates": INVALID_BIRTH_DATES_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "gateway_transactions": GATEWAY_TRANSACTIONS_SQL,
    "gateway_duplicate_ids": GATEWAY_DUPLICATE_IDS_SQL,
    "distinct_gateway_descriptions": DISTINCT_GATEWAY_DESCRIPTIONS_SQL,
    "gateway_charges_summary": GATEWAY_CHARGES_SUMMARY_SQL,
    "gateway_settlement_lag": GATEWAY_SETTLEMENT_LAG_SQL,
    "first_attendance_date": FIRST_ATTENDANCE_DATE_SQL,
    "attendance_last_file_wins": ATTENDANCE_LAST_FILE_WINS_SQL,
    "attendance_daily": ATTENDANCE_DAILY_SQL,
    "daily_headcount": DAILY_HEADCOUNT_SQL,
    "attendance_trend": ATTENDANCE_TREND_SQL,
    "chronic_absentees": CHRONIC_ABSENTEES_SQL,
    "attendance_distinct_counts": ATTENDANCE_DISTINCT_COUNTS_SQL,
    "branches_with_many_classes": BRANCHES_WITH_MANY_CLASSES_SQL,
    "date_batches": DATE_BATCHES_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "calendar_dim": CALENDAR_DIM_SQL,
}
