import os

import pytest
from pyspark.sql import functions as F

from feewise import jobs
from feewise.functions.codes import year_from_label
from feewise.plans.merge import merge_receipts
from feewise.plans.refresh import REFRESH_ORDER
from feewise.plans.workbook import fill_down
from feewise.sources.html import parse_page
from feewise.sources.store import TableStore
from feewise.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_jobs_store_what_they_return_with_rejects_and_counts(spark, folder):
    store = TableStore.for_input(spark, folder)
    for name in ("fee_ledger", "receipts_collection", "attendance_daily", "gateway_transactions", "student_years"):
        assert same_rows(getattr(jobs, name)(spark, folder), store.read(name))
    rejects = store.read("fee_ledger_rejects").groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in rejects}["footer"] == 14
    for side in ("receipts_rejects", "attendance_rejects", "gateway_duplicate_counts", "payment_status_dim", "staff_dim"):
        assert store.exists(side)
    counts = store.read("attendance_id_counts").filter("ids_in_grids >= ids_kept and ids_kept > 0")
    assert counts.count() == 2
    ids = store.read("student_years").agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
    assert ids[0] == 1 and ids[1] == ids[2] == store.read("student_years").count()


def test_overrides_reach_the_fees_table(spark, folder):
    merged = jobs.ledger_overrides(spark, folder)
    fees = TableStore.for_input(spark, folder).read("fee_ledger")
    both = fees.join(merged.withColumnRenamed("fine", "new"), ["adm_no", "academic_year_id"])
    assert both.count() == fees.count() == merged.count() and both.filter("fine <> new").isEmpty()


def test_receipts_merge_is_per_folder_and_survives_a_stop(spark, folder, tmp_path):
    pages = read_table(spark, folder, "portal_pages")
    store = TableStore(spark, str(tmp_path / "a"))
    whole = merge_receipts(spark, pages, store)
    parts = TableStore(spark, str(tmp_path / "b"))
    first = pages.filter("page_id < 'm' or pmod(hash(page_id), 2) = 0")
    merge_receipts(spark, first, parts)
    # A stop before the log was written: the rows are there, the pages count as new.
    stopped = TableStore(spark, str(tmp_path / "c"))
    stopped.replace("receipts_merged", parts.spark.read.parquet(f"{parts.table_dir('receipts_merged')}/{parts.current_version('receipts_merged')}"))
    for again in (parts, stopped, stopped):
        assert same_rows(merge_receipts(spark, pages, again), whole)


def test_an_unknown_year_fails_by_name(spark):
    names = spark.createDataFrame([("roster_2026-27_a",)], "doc_id string")
    with pytest.raises(Exception, match="roster_2026-27_a"):
        names.select(year_from_label("doc_id")).collect()


def test_labels_are_filled_down_across_blocks(spark):
    rows = [(d, i, f"{d}{i}" if i in (2, 3, 17) else None) for d in "ab" for i in range(30)]
    got = fill_down(spark.createDataFrame(rows, "doc_id string, row_no int, label string"), "label", "section", block_rows=4)
    for r in got.collect():
        last = max((i for i in (2, 3, 17) if i <= r["row_no"]), default=None)
        assert r["section"] == (None if last is None else f"{r['doc_id']}{last}")


def test_a_table_in_a_cell_has_its_own_rows():
    inner = "<table class='in'><tr><td>1<td>2</tr></table>"
    page = f"<table class='out'><tr><th>A</th><th>B</th></tr><tr><td>x {inner}</td><td>y</td></tr><tr><td>z</table>after"
    rows = [(number, class_, row, header, cells) for kind, number, class_, row, header, cells, _ in parse_page(page) if kind == "row"]
    assert sorted(rows) == [
        (0, "out", 0, True, ["A", "B"]), (0, "out", 1, False, ["x 12", "y"]), (0, "out", 2, False, ["z"]),
        (1, "in", 0, False, ["1", "2"]),
    ]


def test_months_add_up_to_the_attendance_fact(spark, folder):
    months = jobs.attendance_status_by_month(spark, folder)
    days = months.agg(F.sum(F.expr("present + absent + holiday + not_joined + other"))).first()[0]
    assert days == jobs.attendance_fact(spark, folder).count()
    trend = jobs.attendance_trend(spark, folder).agg(F.sum("present"), F.sum("absent")).first()
    assert tuple(trend) == tuple(months.filter("classno is not null").agg(F.sum("present"), F.sum("absent")).first())


def test_a_reload_keeps_the_version_before(spark, folder):
    store = TableStore.for_input(spark, folder)
    first, again = (jobs.ledger_snapshot_reload(spark, folder).first() for _ in range(2))
    assert again.snapshot_version == first.version != again.version == store.current_version("fee_ledger")
    kept = spark.read.parquet(f"{store.table_dir('fee_ledger')}/{first.version}")
    assert kept.count() == first["rows"] == again["rows"] == store.read("fee_ledger").count() > 0


def test_audit_copies_hold_every_row(spark, folder):
    store = TableStore.for_input(spark, folder)
    written = {(r.table_name, r.file_set): r for r in jobs.audit_csv_export(spark, folder).collect()}
    assert len(written) == 9
    for (name, kind), copy in written.items():
        table = store.read(name)
        assert copy["rows"] == table.count()
        if kind == "load_tsv":
            assert len(spark.read.option("sep", "\t").csv(copy.path).columns) == len(table.columns)
        else:
            keys = ["adm_no", F.col("academic_year_id").cast("string")]
            assert same_rows(spark.read.option("header", True).csv(copy.path).select(keys), table.select(keys))


def test_a_refresh_counts_what_it_stored(spark, folder):
    store = TableStore.for_input(spark, folder)
    counts = {r.table_name: r["rows"] for r in jobs.nightly_refresh(spark, folder).collect()}
    assert set(counts) == set(REFRESH_ORDER)
    assert counts == {name: store.read(name).count() for name in counts}
