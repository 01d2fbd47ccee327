"""Ranges of days, versions of records and changes between tables, on made-up rows."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from feewise.operators.intervals import join_ranges
from feewise.plans.changes import changed_ranges, changed_rows, store_version
from feewise.plans.drift import AMOUNTS, export_drift
from feewise.plans.levels import attendance_level_shifts, best_cutting
from feewise.plans.ranges import students_in_date_range
from feewise.plans.spells import activity_outside_enrolment, append_rosters, enrolment_spells
from feewise.sources.store import TableStore

DAY = date(2025, 6, 1)


def day(n):
    return DAY + timedelta(n)


@pytest.mark.parametrize("dates", [True, False])
def test_points_meet_all_ranges_that_hold_them(spark, dates):
    rnd = random.Random(3)
    to = day if dates else int
    kind = "date" if dates else "bigint"
    points = [(rnd.choice("ab"), rnd.randint(-50, 2000)) for _ in range(200)]
    ranges = [(rnd.choice("ab"), i, s := rnd.randint(-50, 1500), s + rnd.choice([-1, 0, 1, 2, 7, 8, 300, 1999])) for i in range(120)]
    a = spark.createDataFrame([(k, to(x)) for k, x in points] + [("a", None), (None, to(5))], f"k string, x {kind}")
    b = spark.createDataFrame([(k, i, to(s), to(e)) for k, i, s, e in ranges] + [("a", 999, None, to(5))], f"k string, i int, s {kind}, e {kind}")
    got = sorted((r["k"], r["x"], r["i"]) for r in join_ranges(a, b, ["k"], "x", "s", "e").collect())
    assert got == sorted((k, to(x), i) for k, x in points for own, i, s, e in ranges if k == own and s <= x <= e)
    assert join_ranges(a, b.limit(0), ["k"], "x", "s", "e").count() == 0


def test_activities_after_a_transfer_certificate(spark):
    years = spark.createDataFrame([(1, day(0), day(99)), (2, day(150), day(249))], "academic_year_id bigint, start_date date, end_date date")
    roster = spark.createDataFrame(
        [("roster_2024-25_0", 4, " a "), ("roster_2025-26_0", 4, "a"), ("roster_2024-25_0", 5, "b")], "doc_id string, row_no bigint, adm_no string"
    )
    left = [("a", day(20)), ("a ", day(10)), ("b", day(120)), ("c", day(5)), ("b", None)]
    tc = spark.createDataFrame([(a, d and d.strftime("%d-%m-%Y")) for a, d in left], "adm_no string, tc_date string")
    receipts = [("1", "a", 10), ("2", "a", 11), ("2", "a", 11), ("3", "a", 200), ("4", "b", 99), ("5", "b", 100), ("6", "c", 5)]
    receipts = spark.createDataFrame([(n, a, day(d), Decimal(500)) for n, a, d in receipts], "receipt_no string, adm_no string, date date, received_amount decimal(12,2)")
    fact = spark.createDataFrame([("a", day(9), 2), ("a", day(12), 2), ("a", day(13), 1)], "adm_no string, date date, attendancestatusid int")
    got = activity_outside_enrolment(enrolment_spells(roster, tc, years), receipts, fact).collect()
    assert sorted((r["source"], r["adm_no"], r["ref"], r["enrolled_until"]) for r in got if r["ref"]) == [
        ("receipt", "a", "2", day(10)), ("receipt", "a", "2", day(10)), ("receipt", "b", "5", day(99)), ("receipt", "c", "6", None),
    ]
    assert [(r["date"], r["amount"], r["enrolled_until"]) for r in got if r["source"] == "attendance"] == [(day(12), None, day(10))]


def test_versions_of_a_record(spark, tmp_path):
    columns = "doc_id string, row_no bigint, adm_no string, mother_name string, father_name string, phone_no string, second_lang string"
    old, new = "roster_2024-25_0", "roster_2025-26_0"
    first = [(old, 4, " a", "M", "F", "99.0", "Hindi"), (old, 5, "a", "other", "F", "1", "x"), (old, 6, "b", "M", None, "1", ""), (old, 7, "c", "M", "F", "1", "x")]
    second = [(new, 9, "a", " m ", "f", "99", "HINDI"), (new, 5, "b", "M", "F", "1", None), (new, 6, "d", None, None, None, None), (new, 7, " ", "M", "F", "1", "x")]
    years = spark.createDataFrame([(1, day(0), day(99)), (2, day(150), day(249))], "academic_year_id int, start_date date, end_date date")
    store = TableStore(spark, str(tmp_path))
    before = append_rosters(spark, spark.createDataFrame(first, columns), years, store).collect()
    assert {(r["adm_no"], r["valid_to"]) for r in before} == {("a", None), ("b", None), ("c", None)}
    both = spark.createDataFrame(first + second, columns)
    for _ in range(2):  # appending a year again changes nothing
        got = {tuple(r) for r in append_rosters(spark, both, years, store).collect()}
        assert got == {
            ("a", day(0), None, "M", "F", "99", "Hindi"),
            ("b", day(0), day(149), "M", None, "1", None),
            ("b", day(150), None, "M", "F", "1", None),
            ("c", day(0), day(99), "M", "F", "1", "x"),
            ("d", day(150), None, None, None, None, None),
        }
    assert len(store.versions("student_record_history")) == 2


def test_changes_equal_a_full_comparison_and_leave_unchanged_ranges_out(spark, tmp_path):
    rows = [(f"n{i}", "x" if i % 3 else None, i) for i in range(2000)] + [("n7", "x", 7), (None, "y", 1)]
    later = [r for r in rows if r[0] != "n5"] + [("new", None, 5), ("n7", "x", 7)]
    later[11] = (later[11][0], later[11][1], 99)
    columns = "k string, v string, n int"
    store = TableStore(spark, str(tmp_path))
    for name, own in (("before", rows), ("after", later)):
        store_version(store, name, spark.createDataFrame(own, columns), "k")
    got = {tuple(r) for r in changed_rows(store, "before", "after", "k").collect()}
    changed = rows[12]
    assert got == {
        ("n5", "x", 5, 1, 0, "removed"), ("new", None, 5, 0, 1, "added"), ("n7", "x", 7, 2, 3, "altered"),
        (*changed, 1, 0, "altered"), (changed[0], changed[1], 99, 0, 1, "altered"),
    }
    sums = [store.read(f"{name}_checksums") for name in ("before", "after")]
    assert len(changed_ranges(*sums)) <= 4 and changed_ranges(sums[0], sums[0]) == []
    assert changed_rows(store, "before", "before", "k").count() == 0


def test_students_of_every_range_equal_a_count_of_the_different_ones(spark):
    rnd = random.Random(4)
    fact = [(s, day(2 * d), rnd.choice([1, 2, 2, 3, 4])) for s in "abcdefgh" for d in range(12) if rnd.random() < 0.5]
    receipts = [(rnd.choice("abcz"), day(rnd.randint(-3, 27))) for _ in range(25)]
    got = students_in_date_range(
        spark.createDataFrame(fact, "adm_no string, date date, attendancestatusid int"), spark.createDataFrame(receipts, "adm_no string, date date")
    ).collect()
    days = sorted({d for _, d, _ in fact})

    def count(rows, a, b):
        return len({s for s, d in rows if a <= d <= b})

    marked = {status: [(s, d) for s, d, own in fact if own == status] for status in (1, 2)}
    assert {tuple(r) for r in got} == {
        (a, b, count(marked[2], a, b), count(marked[1], a, b), count(receipts, a, b)) for a in days for b in days if a <= b
    }


def test_drift_equals_the_distance_to_all_earlier_files(spark):
    rnd = random.Random(5)
    rows = []
    for file in range(11):
        for i in range(rnd.randint(1, 30)):
            cells = [rnd.choice([None, "", "NIL", f" {rnd.randint(1, 9 + 5 * (file == 7)) * 100:,} ", "400.00"]) for _ in AMOUNTS]
            rows.append((f"f{file:02d}", i, *cells))
    for i in range(3):
        rows.append(("f99", i, *[None] * len(AMOUNTS)))
    export = spark.createDataFrame(rows, "doc_id string, row_no bigint, " + ", ".join(f"{c} string" for c in AMOUNTS))
    got = {(r["doc_id"], r["column_name"]): r for r in export_drift(export).collect()}
    files = sorted({r[0] for r in rows})
    assert set(got) == {(f, c) for f in files[1:] for c in AMOUNTS}

    def numbers(own, i):
        return [float(v) for r in own if (v := (r[2 + i] or "").strip().replace(",", "")).replace(".", "").isdigit()]

    for file in files[1:]:
        for i, column in enumerate(AMOUNTS):
            own, others = [r for r in rows if r[0] == file], [r for r in rows if r[0] < file]
            a, b, r = numbers(own, i), numbers(others, i), got[file, column]
            assert r["rows"] == len(own) and r["missing_share"] == pytest.approx(1 - len(a) / len(own))
            assert r["earlier_missing_share"] == pytest.approx(1 - len(b) / len(others))
            if a and b:
                assert r["distance"] == pytest.approx(max(abs(np.mean(np.array(a) <= x) - np.mean(np.array(b) <= x)) for x in a + b))
            else:
                assert r["distance"] is None


def test_the_cheapest_cutting_of_all(spark):
    rng = np.random.default_rng(6)

    def cost(weight, rate, starts, penalty):
        total = 0
        for a, b in zip(starts, [*starts[1:], len(rate)], strict=True):
            level = (weight[a:b] * rate[a:b]).sum() / weight[a:b].sum()
            total += penalty + (weight[a:b] * (rate[a:b] - level) ** 2).sum()
        return total

    for _ in range(60):
        n = int(rng.integers(1, 10))
        weight, rate = rng.integers(1, 40, n).astype(float), rng.choice([0.2, 0.9, 0.85, 1.0], n)
        every = [[0, *[i for i in range(1, n) if bits >> i & 1]] for bits in range(0, 2**n, 2)]
        assert cost(weight, rate, best_cutting(weight, rate, 1.0), 1.0) == pytest.approx(min(cost(weight, rate, s, 1.0) for s in every))
    rows = [(5, 1, day(d), 38 if d < 20 else 20, 2 if d < 20 else 20) for d in range(40)] + [(6, 1, day(0), 1, 0)]
    by_day = spark.createDataFrame(rows, "classno int, academic_year_id int, date date, present bigint, absent bigint")
    got = attendance_level_shifts(by_day.orderBy(F.rand(1))).collect()
    assert sorted(tuple(r) for r in got) == [(5, 1, day(0), day(19), 20, 0.95), (5, 1, day(20), day(39), 20, 0.5), (6, 1, day(0), day(0), 1, 1.0)]
