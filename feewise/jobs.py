"""Runnable jobs: each takes a session and the folder holding the raw input
tables and returns the job's result as a DataFrame.

Jobs whose output is a stored table (the fees table, the students table,
the attendance report, ...) write it through ``feewise.sources.store`` and
return the stored rows; the others return the lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.plans import attendance as att
from feewise.plans import changes, checks, dashboard, drift, gateway, ledger, levels, matching, portal, ranges, refresh, reports, roster
from feewise.plans import spells, trails
from feewise.sources.html import html_grid_rows as _html_grid_rows
from feewise.sources.store import TableStore
from feewise.sources.tables import Inputs


def _in(spark: SparkSession, base: str) -> Inputs:
    return Inputs(spark, base)


# ---------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------


def ledger_rows(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned, deduplicated ledger with total fees."""
    return ledger.ledger_measures(_in(spark, base).fee_ledger_rows)


def attendance_fact(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return att.attendance_daily(i.attendance_grid, i.roster_rows, i.class_sections, i.academic_years)


def receipts_table(spark: SparkSession, base: str) -> DataFrame:
    return portal.receipts_collection(_in(spark, base).portal_pages)


def gateway_table(spark: SparkSession, base: str) -> DataFrame:
    return gateway.gateway_transactions(_in(spark, base).gateway_export)


# ---------------------------------------------------------------------------
# Attendance
# ---------------------------------------------------------------------------


def attendance_daily(spark: SparkSession, base: str) -> DataFrame:
    """One status per rostered student and school day. Written in full, see ``refresh.build_table``."""
    return refresh.build_table(spark, base, "attendance_daily")


def attendance_dims(spark: SparkSession, base: str) -> DataFrame:
    from feewise.plans.dims import attendance_dimensions

    i = _in(spark, base)
    return attendance_dimensions(attendance_fact(spark, base), i.class_sections)


def attendance_last_file_wins(spark: SparkSession, base: str) -> DataFrame:
    return att.last_file_wins(_in(spark, base).attendance_grid)


def first_attendance_date(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return att.first_attendance_date(i.attendance_grid, i.academic_years)


def daily_headcount(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_headcount(attendance_fact(spark, base))


def attendance_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return att.distinct_counts(i.attendance_grid, i.roster_rows, i.academic_years)


def previous_day_absentees(spark: SparkSession, base: str, as_of: str = "2025-11-04") -> DataFrame:
    i, day = _in(spark, base), F.date_sub(F.lit(as_of).cast("date"), 1)
    absent = att.absentees(i.attendance_grid, i.roster_rows, i.class_sections, i.academic_years, day)
    return reports.previous_day_absentees(absent, as_of)


def attendance_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.attendance_trend(attendance_fact(spark, base))


def attendance_status_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Days present, absent, on holiday and not joined per student and month."""
    return att.status_by_month(attendance_fact(spark, base))


def chronic_absentees(spark: SparkSession, base: str, threshold: int = 30) -> DataFrame:
    return reports.chronic_absentees(attendance_fact(spark, base), threshold)


def absence_streaks(spark: SparkSession, base: str) -> DataFrame:
    return reports.absence_streaks(attendance_fact(spark, base))


def class_attendance_ranking(spark: SparkSession, base: str) -> DataFrame:
    return reports.class_attendance_ranking(reports.attendance_trend(attendance_fact(spark, base)))


def approx_daily_distinct_students(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return att.approx_daily_distinct_students(i.attendance_grid, i.academic_years)


def pre_admission_marks(spark: SparkSession, base: str) -> DataFrame:
    return att.pre_admission_marks(_in(spark, base).attendance_grid)


def calendar_dim(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return att.calendar_dim(i.academic_years, i.attendance_grid)


# ---------------------------------------------------------------------------
# Fee ledger
# ---------------------------------------------------------------------------


def fee_ledger(spark: SparkSession, base: str) -> DataFrame:
    """The fees table: one row per student and year. Written in full, see ``refresh.build_table``."""
    return refresh.build_table(spark, base, "fee_ledger")


def payment_status_dim(spark: SparkSession, base: str) -> DataFrame:
    return ledger.payment_status_dim(ledger.cleaned_rows(_in(spark, base).fee_ledger_rows))


def staff_dim(spark: SparkSession, base: str) -> DataFrame:
    return ledger.staff_children(ledger.cleaned_rows(_in(spark, base).fee_ledger_rows))


def term_allocation(spark: SparkSession, base: str) -> DataFrame:
    return ledger.term_allocation(_in(spark, base).fee_ledger_rows)


def scheduled_fees(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return ledger.scheduled_fees(i.fee_ledger_rows, i.fee_schedule)


def ledger_overrides(spark: SparkSession, base: str) -> DataFrame:
    return refresh.override_ledger(spark, base)


def staff_children_fees(spark: SparkSession, base: str, year: int = 2) -> DataFrame:
    return ledger.staff_children_fees(_in(spark, base).fee_ledger_rows, year)


def fee_ledger_slice(spark: SparkSession, base: str) -> DataFrame:
    return ledger.ledger_slice(_in(spark, base).fee_ledger_rows)


def class_strength(spark: SparkSession, base: str) -> DataFrame:
    return ledger.class_strength(_in(spark, base).fee_ledger_rows)


def ledger_unique_check(spark: SparkSession, base: str) -> DataFrame:
    return ledger.duplicate_keys(_in(spark, base).fee_ledger_rows)


# ---------------------------------------------------------------------------
# Gateway
# ---------------------------------------------------------------------------


def gateway_transactions(spark: SparkSession, base: str) -> DataFrame:
    """One successful transaction per gateway id. Written in full, see ``refresh.build_table``."""
    return refresh.build_table(spark, base, "gateway_transactions")


def gateway_duplicate_ids(spark: SparkSession, base: str) -> DataFrame:
    return gateway.duplicate_ids(_in(spark, base).gateway_export)


def distinct_gateway_descriptions(spark: SparkSession, base: str) -> DataFrame:
    return gateway.distinct_descriptions(_in(spark, base).gateway_export)


def gateway_charges_summary(spark: SparkSession, base: str) -> DataFrame:
    return gateway.charges_summary(_in(spark, base).gateway_export)


def gateway_settlement_lag(spark: SparkSession, base: str) -> DataFrame:
    return gateway.settlement_lag(_in(spark, base).gateway_export)


def approx_frequent_payers(spark: SparkSession, base: str) -> DataFrame:
    return gateway.frequent_payers(_in(spark, base).gateway_export)


def payment_mismatches(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return reports.payment_mismatches(portal.portal_payments(i.portal_pages), gateway_table(spark, base))


def receipts_vs_gateway(spark: SparkSession, base: str) -> DataFrame:
    return reports.receipts_vs_gateway(receipts_table(spark, base), gateway_table(spark, base))


# ---------------------------------------------------------------------------
# Checks
# ---------------------------------------------------------------------------


def table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return checks.table_row_counts(_in(spark, base))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return checks.sheet_null_profile(_in(spark, base))


def orphan_class_numbers(spark: SparkSession, base: str) -> DataFrame:
    return checks.orphan_class_numbers(ledger_rows(spark, base), _in(spark, base).class_sections)


def fee_class_fk_check(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return checks.fee_class_fk_check(ledger_rows(spark, base), i.roster_rows, i.class_sections)


def branches_with_many_classes(spark: SparkSession, base: str, n: int = 1) -> DataFrame:
    return checks.branches_with_many_classes(_in(spark, base).class_sections, n)


def date_batches(spark: SparkSession, base: str, months: int = 1) -> DataFrame:
    return checks.date_batches(_in(spark, base).academic_years, months)


# ---------------------------------------------------------------------------
# Portal pages
# ---------------------------------------------------------------------------


def html_grid_rows(spark: SparkSession, base: str) -> DataFrame:
    return _html_grid_rows(_in(spark, base).portal_pages)


def receipts_collection(spark: SparkSession, base: str) -> DataFrame:
    """The day-wise collection table. Written in full, see ``refresh.build_table``."""
    return refresh.build_table(spark, base, "receipts_collection")


def flat_receipts(spark: SparkSession, base: str) -> DataFrame:
    return portal.flat_receipts(_in(spark, base).portal_pages)


def fee_collection_portal(spark: SparkSession, base: str) -> DataFrame:
    """The portal's fee totals per student. Written in full, see ``refresh.build_table``."""
    return refresh.build_table(spark, base, "fee_collection_portal")


def concession_lines(spark: SparkSession, base: str) -> DataFrame:
    """The concession lines of the portal. Written in full, see ``refresh.build_table``."""
    return refresh.build_table(spark, base, "concession_lines")


def portal_payments(spark: SparkSession, base: str) -> DataFrame:
    """The online payments listed by the portal. Written in full, see ``refresh.build_table``."""
    return refresh.build_table(spark, base, "portal_payments")


def non_cash_receipts(spark: SparkSession, base: str) -> DataFrame:
    return reports.non_cash_receipts(receipts_table(spark, base))


def latest_receipts_preview(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_receipts(receipts_table(spark, base))


def collections_by_date(spark: SparkSession, base: str) -> DataFrame:
    return reports.collections_by_date(receipts_table(spark, base))


def monthly_collection_by_account(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_collection_by_account(receipts_table(spark, base))


def student_payment_history(spark: SparkSession, base: str) -> DataFrame:
    names = roster.roster_class_labels(_in(spark, base).roster_rows)
    return reports.student_payment_history(receipts_table(spark, base), names)


def concession_breakdown(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return reports.concession_breakdown(
        portal.concession_rows(i.portal_pages), roster.roster_class_labels(i.roster_rows), i.class_sections
    )


# ---------------------------------------------------------------------------
# Fee reports
# ---------------------------------------------------------------------------


def students_by_payment_status(spark: SparkSession, base: str) -> DataFrame:
    return reports.students_by_payment_status(ledger_rows(spark, base))


def fee_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.fee_summary(ledger_rows(spark, base))


def payments_by_branch(spark: SparkSession, base: str) -> DataFrame:
    return reports.payments_by_branch(ledger_rows(spark, base), _in(spark, base).class_sections)


def ledger_vs_portal(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return reports.ledger_vs_portal(ledger_rows(spark, base), portal.fee_collection_portal(i.portal_pages))


def defaulters_with_attendance(spark: SparkSession, base: str) -> DataFrame:
    return reports.defaulters_with_attendance(ledger_rows(spark, base), attendance_fact(spark, base))


def collection_vs_schedule_by_class(spark: SparkSession, base: str) -> DataFrame:
    return reports.collection_vs_schedule(ledger_rows(spark, base), _in(spark, base).fee_schedule)


def fee_year_over_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.fee_year_over_year(ledger_rows(spark, base))


def approx_paid_quantiles_by_class(spark: SparkSession, base: str) -> DataFrame:
    return reports.paid_quantiles_by_class(ledger_rows(spark, base))


# ---------------------------------------------------------------------------
# Rosters
# ---------------------------------------------------------------------------


def enrolment_status(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return roster.enrolment_status(i.roster_rows, i.tc_list)


def student_years(spark: SparkSession, base: str) -> DataFrame:
    """The students table: one row per student and year. Written in full, see ``refresh.build_table``."""
    return refresh.build_table(spark, base, "student_years")


def student_master(spark: SparkSession, base: str) -> DataFrame:
    """One personal record per student. Written in full, see ``refresh.build_table``."""
    return refresh.build_table(spark, base, "student_master")


def roster_leavers_joiners(spark: SparkSession, base: str) -> DataFrame:
    return roster.leavers_joiners(_in(spark, base).roster_rows)


def roster_continuing(spark: SparkSession, base: str) -> DataFrame:
    return roster.continuing(_in(spark, base).roster_rows)


def top_grade_students(spark: SparkSession, base: str) -> DataFrame:
    return roster.top_grade_students(_in(spark, base).roster_rows)


def invalid_birth_dates(spark: SparkSession, base: str) -> DataFrame:
    return refresh.report_birth_dates(spark, base)


def roster_column_checks(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    return roster.roster_column_checks(i.roster_rows, i.class_sections)


def sibling_families(spark: SparkSession, base: str) -> DataFrame:
    return roster.sibling_families(spark, _in(spark, base).roster_rows)


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return roster.cohort_retention(_in(spark, base).roster_rows)


def new_students_first_payment(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    status = roster.enrolment_status(i.roster_rows, i.tc_list)
    firsts = att.first_attendance_date(i.attendance_grid, i.academic_years)
    return reports.new_students_first_payment(status, firsts, receipts_table(spark, base))


def withdrawn_student_cascade(spark: SparkSession, base: str) -> DataFrame:
    i = _in(spark, base)
    status = roster.enrolment_status(i.roster_rows, i.tc_list)
    return reports.withdrawn_student_cascade(status, ledger_rows(spark, base), receipts_table(spark, base))


# ---------------------------------------------------------------------------
# Money and marks followed across sources
# ---------------------------------------------------------------------------


def dashboard_slices(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's figures for every setting of its filters."""
    return dashboard.dashboard_slices(ledger_rows(spark, base), receipts_table(spark, base), attendance_fact(spark, base))


def ledger_vs_receipts(spark: SparkSession, base: str) -> DataFrame:
    """The year-end proof of the ledger against receipts and concession lines."""
    concessions = portal.concession_rows(_in(spark, base).portal_pages)
    return trails.ledger_vs_receipts(ledger_rows(spark, base), receipts_table(spark, base), concessions)


def payment_trail(spark: SparkSession, base: str) -> DataFrame:
    """Each online payment from the gateway to its receipt."""
    payments = portal.portal_payments(_in(spark, base).portal_pages)
    return trails.payment_trail(payments, gateway_table(spark, base), receipts_table(spark, base))


def unattributed_payments(spark: SparkSession, base: str) -> DataFrame:
    """Payments without a known admission number, with the students they may belong to."""
    i = _in(spark, base)
    return trails.unattributed_payments(i.gateway_export, i.roster_rows)


def fee_reminders(spark: SparkSession, base: str) -> DataFrame:
    """One fee reminder per phone number.

    Children without a phone number are stored apart, as ``fee_reminders_without_phone``.
    """
    store = TableStore.for_input(spark, base)
    children = trails.children_with_fees_due(ledger_rows(spark, base), _in(spark, base).roster_rows)
    store.replace("children_with_fees_due", children)
    children = store.read("children_with_fees_due")
    store.replace("fee_reminders_without_phone", children.filter("phone is null").drop("phone"))
    return trails.fee_reminders(children)


def attendance_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Attendance marks that changed between exports."""
    return att.corrections(_in(spark, base).attendance_grid)


def class_attendance_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Attendance of each class and day against its recent rate."""
    return reports.class_attendance_by_day(attendance_fact(spark, base))


def match_open_payments(spark: SparkSession, base: str) -> DataFrame:
    """Gateway payments and online receipts that the portal's payment list doesn't link.

    What stays without a partner is stored apart, as
    ``payments_without_receipt`` and ``receipts_without_payment``.
    """
    portal_list = portal.portal_payments(_in(spark, base).portal_pages)
    store = TableStore.for_input(spark, base)
    store.replace("open_payments", matching.open_payments(gateway_table(spark, base), portal_list))
    store.replace("open_receipts", matching.open_receipts(receipts_table(spark, base), portal_list))
    payments, receipts = store.read("open_payments"), store.read("open_receipts")
    store.replace("payment_matches", matching.match_payments(payments, receipts))
    pairs = store.read("payment_matches")
    store.replace("payments_without_receipt", payments.join(pairs, "payment", "left_anti"))
    store.replace("receipts_without_payment", receipts.join(pairs, "receipt", "left_anti"))
    return matching.matched_payments(pairs, payments, receipts)


def activity_outside_enrolment(spark: SparkSession, base: str) -> DataFrame:
    """Fees received and days present of students who were not enrolled then."""
    i = _in(spark, base)
    enrolled = spells.enrolment_spells(i.roster_rows, i.tc_list, i.academic_years)
    return spells.activity_outside_enrolment(enrolled, receipts_table(spark, base), attendance_fact(spark, base))


def student_record_history(spark: SparkSession, base: str) -> DataFrame:
    """All versions of every student's record; years that the stored history lacks are appended first."""
    i = _in(spark, base)
    return spells.append_rosters(spark, i.roster_rows, i.academic_years, TableStore.for_input(spark, base))


def receipts_changes(spark: SparkSession, base: str, as_of: str = "2025-12-01 00:00:00") -> DataFrame:
    """Receipts added, removed or altered by the pages fetched since ``as_of``; both versions stay stored."""
    pages, store = _in(spark, base).portal_pages, TableStore.for_input(spark, base)
    before = pages.filter(F.col("fetched_at") < F.lit(as_of).cast("timestamp"))
    for name, part in (("receipts_before", before), ("receipts_after", pages)):
        changes.store_version(store, name, portal.receipts_collection(part), "receipt_no")
    return changes.changed_rows(store, "receipts_before", "receipts_after", "receipt_no")


def students_in_date_range(spark: SparkSession, base: str) -> DataFrame:
    """Different students present, absent and paying between any two school days."""
    return ranges.students_in_date_range(attendance_fact(spark, base), receipts_table(spark, base))


def gateway_export_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far each gateway export departs from the earlier ones."""
    return drift.export_drift(_in(spark, base).gateway_export)


def attendance_level_shifts(spark: SparkSession, base: str, penalty: float = 1.0) -> DataFrame:
    """Periods of a steady attendance rate for each class and year."""
    return levels.attendance_level_shifts(class_attendance_by_day(spark, base), penalty)


# ---------------------------------------------------------------------------
# Stored-table jobs, workbooks and models
# ---------------------------------------------------------------------------


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    return refresh.nightly_refresh(spark, base)


def ledger_snapshot_reload(spark: SparkSession, base: str) -> DataFrame:
    return refresh.ledger_snapshot_reload(spark, base)


def audit_csv_export(spark: SparkSession, base: str) -> DataFrame:
    return refresh.audit_csv_export(spark, base)


def receipts_incremental_merge(spark: SparkSession, base: str) -> DataFrame:
    from feewise.plans.merge import merge_receipts
    return merge_receipts(spark, _in(spark, base).portal_pages, TableStore.for_input(spark, base))


def term_report_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Term-wise workbook report, also written as one output folder per class section."""
    from feewise.plans.workbook import printed_copy, term_report
    i = _in(spark, base)
    labels = [r["class"] for r in i.class_sections.select("class").distinct().collect()]
    report = term_report(i.workbook_grid, labels)
    store = TableStore.for_input(spark, base)
    store.replace("term_report_by_class", report, partition_by=["class"])
    printed = printed_copy(store.read("term_report_by_class"))
    printed.write.mode("errorifexists").option("header", True).partitionBy("class").csv(
        f"{store.root}/term_report_printed/{store.current_version('term_report_by_class')}"
    )
    return store.read("term_report_by_class").select(
        "doc_id", "class", "adm_no", "total_fees", "paid", "term1", "term2", "term3", "term4"
    )


def dropout_risk_model(spark: SparkSession, base: str) -> DataFrame:
    from feewise.plans.models import dropout_risk

    i = _in(spark, base)
    return dropout_risk(i.roster_rows, i.tc_list, ledger_rows(spark, base), attendance_fact(spark, base))


def fee_default_model(spark: SparkSession, base: str) -> DataFrame:
    from feewise.plans.models import fee_default_risk

    i = _in(spark, base)
    days = att.day_columns(i.attendance_grid, i.academic_years)
    return fee_default_risk(ledger_rows(spark, base), attendance_fact(spark, base), days)
