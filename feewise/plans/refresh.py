"""Stored-table jobs: build, validate and write each table, in dependency order.

Every table is written through ``TableStore.replace`` (validate first, new
version, previous version kept as the snapshot), so a run that stops half
way leaves each table at its previous contents and a rerun on unchanged
input produces the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.operators.quality import ValidationError, assert_unique, assert_unique_days
from feewise.plans import attendance as att
from feewise.plans import gateway, ledger, portal, roster
from feewise.sources.store import TableStore
from feewise.sources.tables import Inputs

LOG = logging.getLogger(__name__)


def _unique(keys: list[str], name: str) -> Callable[[DataFrame], None]:
    def check(df: DataFrame) -> None:
        assert_unique(df, keys, name)

    return check


def _not_empty(name: str) -> Callable[[DataFrame], None]:
    def check(df: DataFrame) -> None:
        if df.limit(1).count() == 0:
            raise ValidationError(f"{name}: no rows to write")

    return check


def _both(*checks: Callable[[DataFrame], None]) -> Callable[[DataFrame], None]:
    def check(df: DataFrame) -> None:
        for c in checks:
            c(df)

    return check


# Stored tables: name -> (builder, partition columns, validation).
def table_plans(inputs: Inputs, store: TableStore) -> dict[str, tuple[Callable[[], DataFrame], list[str], Callable]]:
    i = inputs

    def attendance_report() -> DataFrame:
        return att.attendance_daily(i.attendance_grid, i.roster_rows, i.class_sections, i.academic_years)

    def clean() -> DataFrame:
        return ledger.cleaned_rows(i.fee_ledger_rows)

    return {
        "student_years": (
            lambda: roster.student_years(i.roster_rows, i.tc_list),
            ["academic_year_id"],
            _both(_not_empty("student_years"), _unique(["adm_no", "academic_year_id"], "student_years")),
        ),
        "student_master": (
            lambda: roster.student_master(i.roster_rows),
            [],
            _unique(["adm_no"], "student_master"),
        ),
        "fee_ledger": (
            lambda: ledger.fees_table(i.fee_ledger_rows),
            ["academic_year_id"],
            _both(_not_empty("fee_ledger"), _unique(["adm_no", "academic_year_id"], "fee_ledger")),
        ),
        "payment_status_dim": (lambda: ledger.payment_status_dim(clean()), [], _unique(["payment_status_id"], "payment_status_dim")),
        "staff_dim": (lambda: ledger.staff_children(clean()), [], _unique(["staff_id"], "staff_dim")),
        "receipts_collection": (lambda: portal.receipts_collection(i.portal_pages), ["academic_year_id"], _not_empty("receipts_collection")),
        "fee_collection_portal": (lambda: portal.fee_collection_portal(i.portal_pages), ["academic_year_id"], _not_empty("fee_collection_portal")),
        "concession_lines": (lambda: portal.concession_lines(i.portal_pages), ["academic_year_id"], _unique(["id"], "concession_lines")),
        "portal_payments": (lambda: portal.portal_payments(i.portal_pages), [], _not_empty("portal_payments")),
        "gateway_transactions": (
            lambda: gateway.gateway_transactions(i.gateway_export),
            [],
            _unique(["gateway_txn_id"], "gateway_transactions"),
        ),
        "attendance_daily": (
            attendance_report,
            ["academic_year_id"],
            _both(_not_empty("attendance_daily"), lambda df: assert_unique_days(df, "adm_no", "date", "attendance_daily")),
        ),
    }


# Build order: attendance depends on the fee ledger and the students table having been built.
REFRESH_ORDER = (
    "student_years",
    "student_master",
    "fee_ledger",
    "payment_status_dim",
    "staff_dim",
    "receipts_collection",
    "fee_collection_portal",
    "concession_lines",
    "portal_payments",
    "gateway_transactions",
    "attendance_daily",
)


def refresh_tables(spark: SparkSession, base: str, names=REFRESH_ORDER, store: TableStore | None = None) -> DataFrame:
    """Rebuild the named stored tables in order; returns ``(table_name, rows)`` per table.

    A failed validation raises and stops the run before that table is
    written; tables written earlier in the run keep their new version.
    """
    store = store or TableStore.for_input(spark, base)
    plans = table_plans(Inputs(spark, base), store)
    counts = []
    for name in names:
        build, parts, check = plans[name]
        rows = store.replace(name, build(), partition_by=parts, validate=check)
        counts.append((name, rows))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild every stored table from the raw inputs and report rows written per table."""
    return refresh_tables(spark, base)


def ledger_snapshot_reload(spark: SparkSession, base: str) -> DataFrame:
    """Reload the fees table safely and report the version written and the snapshot kept."""
    store = TableStore.for_input(spark, base)
    before = store.current_version("fee_ledger")
    refresh_tables(spark, base, ("fee_ledger",), store)
    after = store.current_version("fee_ledger")
    written = store.read("fee_ledger").count()
    return spark.createDataFrame(
        [("fee_ledger", after, before, written)],
        "table_name string, version string, snapshot_version string, rows bigint",
    )


# Tables that are written together with a main one.
DIMENSIONS = {"fee_ledger": ("payment_status_dim", "staff_dim")}
# Main tables that also get CSV copies for the auditors.
AUDITED = ("student_years", "receipts_collection")


def side_tables(inputs: Inputs, name: str) -> dict[str, DataFrame]:
    """What a job keeps beside its table: rejected rows with their reason, and counts for the load report."""
    i = inputs
    if name == "fee_ledger":
        return {"fee_ledger_rejects": ledger.rejected_rows(i.fee_ledger_rows)}
    if name == "receipts_collection":
        return {"receipts_rejects": portal.receipts_rejects(i.portal_pages)}
    if name == "fee_collection_portal":
        return {"fee_collection_rejects": portal.fee_collection_rejects(i.portal_pages)}
    if name == "gateway_transactions":
        return {"gateway_duplicate_counts": gateway.duplicate_counts(i.gateway_export)}
    if name == "attendance_daily":
        return {
            "attendance_rejects": att.unparsed_headers(i.attendance_grid),
            "attendance_id_counts": att.distinct_counts(i.attendance_grid, i.roster_rows, i.academic_years),
        }
    return {}


def build_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Run one job in full and return the stored rows.

    The table is written and checked, together with its dimensions, its
    rejected rows and its CSV copies, and the number of rows is logged.
    """
    store, inputs = TableStore.for_input(spark, base), Inputs(spark, base)
    for row in refresh_tables(spark, base, (name, *DIMENSIONS.get(name, ())), store).collect():
        LOG.info("%s: %d rows written", row["table_name"], row["rows"])
    for side, rows in side_tables(inputs, name).items():
        LOG.info("%s: %d rows written", side, store.replace(side, rows))
    if name in AUDITED:
        csv_copies(store.read(name), f"{store.root}/audit/{store.current_version(name)}/{name}")
    return store.read(name)


def override_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Apply the office's updates, rewrite the fees table with the new fines, and return the merged rows."""
    store, keys = TableStore.for_input(spark, base), ["adm_no", "academic_year_id"]
    rows = Inputs(spark, base).fee_ledger_rows
    store.replace("ledger_overrides", ledger.ledger_overrides(rows), validate=_unique(keys, "ledger_overrides"))
    merged = store.read("ledger_overrides")
    fees = ledger.fees_table(rows)
    new = fees.drop("fine").join(merged.select(*keys, "fine"), keys).select(fees.columns)
    store.replace("fee_ledger", new, ["academic_year_id"], _unique(keys, "fee_ledger"))
    return merged


def report_birth_dates(spark: SparkSession, base: str) -> DataFrame:
    """List the invalid birth dates; their number per sheet is stored and logged beside."""
    store, rows = TableStore.for_input(spark, base), Inputs(spark, base).roster_rows
    store.replace("invalid_birth_date_counts", roster.invalid_birth_date_counts(rows))
    for row in store.read("invalid_birth_date_counts").orderBy("doc_id", "reason").collect():
        LOG.info("%s: %d birth dates %s", row["doc_id"], row["rows"], row["reason"])
    return roster.invalid_birth_dates(rows)


def csv_copies(table: DataFrame, path: str) -> list[tuple[str, str, int]]:
    """Write a table as one CSV set, one set per year and one without headers for loaders.

    Returns kind, path and the rows counted in each set as it was written.
    """
    kinds = {
        "combined": ({"header": True}, []),
        "by_year": ({"header": True}, ["academic_year_id"]),
        "load_tsv": ({"header": False, "sep": "\t"}, []),
    }
    written = []
    for kind, (options, parts) in kinds.items():
        table.write.mode("errorifexists").options(**options).partitionBy(*parts).csv(f"{path}/{kind}")
        rows = table.sparkSession.read.options(**options).csv(f"{path}/{kind}").count()
        written.append((kind, f"{path}/{kind}", rows))
    return written


def audit_csv_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Audit CSV copies of the cleaned tables per year and combined, plus headerless load files.

    Returns ``(table_name, file_set, path, rows)`` for every set of files written.
    """
    store = TableStore.for_input(spark, base)
    names = ("student_years", "fee_ledger", "receipts_collection")
    refresh_tables(spark, base, names, store)
    written = []
    for name in names:
        path = f"{out or store.root + '/audit'}/{store.current_version(name)}/{name}"
        written += [(name, *copy) for copy in csv_copies(store.read(name), path)]
    return spark.createDataFrame(written, "table_name string, file_set string, path string, rows bigint")
