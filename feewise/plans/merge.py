"""Incremental upsert of receipts into a stored table.

All new pages are merged in one pass.  Their receipts go into the stored
table by receipt number: the row from
the later-fetched page wins (within a page, the later row), new receipt
numbers are inserted and none is deleted.  The merge keeps, for every
receipt number, the greatest (fetched_at, page_id, position), so it is
idempotent: replaying a batch after a stop, or rerunning any prefix of the
pages, leaves the same table.  A log of processed page ids lets a rerun
skip work already merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.operators.rows import first_per_key
from feewise.plans.portal import receipts_with_source
from feewise.sources.store import TableStore

OUTPUT_COLS = (
    "receipt_no",
    "adm_no",
    "date",
    "received_amount",
    "academic_year_id",
    "account_name",
    "payment_mode",
    "last_page_id",
)


def merge_batch(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Upsert ``rows`` (receipts with page_id, fetched_at, block_no) into ``current`` by receipt_no."""
    new = rows.filter(F.col("receipt_no").isNotNull()).withColumnRenamed("page_id", "last_page_id")
    both = new if current is None else current.unionByName(new)
    order = [F.col("fetched_at").desc(), F.col("last_page_id").desc(), F.col("block_no").desc()]
    return first_per_key(both, ["receipt_no"], order)


def merge_receipts(spark: SparkSession, pages: DataFrame, store: TableStore, name: str = "receipts_merged") -> DataFrame:
    """Merge every not yet processed receipts page into the stored table; return the table.

    The log of pages is written last: after a stop in between, the next run
    merges the same pages again, which changes nothing.
    """
    log_name = f"{name}_pages"
    receipts = pages.filter(F.col("report") == "receipts")
    done = store.read(log_name) if store.exists(log_name) else None
    if done is not None:
        receipts = receipts.join(done, "page_id", "left_anti")
    if done is None or not receipts.select("page_id").isEmpty():
        current = store.read(name) if store.exists(name) else None
        store.replace(name, merge_batch(current, receipts_with_source(receipts, latest=False)))
        new = receipts.select("page_id")
        store.replace(log_name, new if done is None else done.unionByName(new))
    return store.read(name).select(*OUTPUT_COLS)
