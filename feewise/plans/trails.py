"""Money followed across sources: what the ledger books against the receipts
and concessions behind it, online payments from the gateway to the posted
receipt, payments without a usable admission number, and reminders for fees
still due.

Every source is summed per key before it meets another one, so repeated
receipts or payment parts never multiply each other's amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.functions.parse import MONEY
from feewise.functions.text import WS_CLASS, clean_text
from feewise.plans import gateway, roster

BIG = "decimal(22,2)"
KEY = ["adm_no", "academic_year_id"]


def ledger_vs_receipts(ledger: DataFrame, receipts: DataFrame, concessions: DataFrame) -> DataFrame:
    """Paid and discount amounts of the ledger against the receipts and concession lines of each student and year.

    ``outcome`` is ``not_in_ledger``, ``proven`` (both gaps are 0) or ``open``.
    """
    booked = ledger.select(
        *KEY, F.col("total_fee_paid").alias("ledger_paid"), F.col("discount_concession").alias("ledger_discount"), F.lit(True).alias("booked")
    )
    paid = receipts.groupBy(*KEY).agg(F.sum("received_amount").alias("receipts"))
    lines = concessions.groupBy(F.col("student_number").alias("adm_no"), "academic_year_id")
    sides = booked.join(paid, KEY, "full").join(lines.agg(F.sum("discount_given").alias("concessions")), KEY, "full")

    def amount(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast(BIG)

    sides = sides.withColumn("paid_gap", (amount("ledger_paid") - amount("receipts")).cast(BIG))
    sides = sides.withColumn("discount_gap", (amount("ledger_discount") - amount("concessions")).cast(BIG))
    proven = (F.col("paid_gap") == 0) & (F.col("discount_gap") == 0)
    return sides.select(
        *KEY,
        F.col("ledger_paid").cast(MONEY).alias("ledger_paid"),
        amount("receipts").alias("receipts"),
        "paid_gap",
        F.col("ledger_discount").cast(MONEY).alias("ledger_discount"),
        amount("concessions").alias("concessions"),
        "discount_gap",
        F.when(F.col("booked").isNull(), "not_in_ledger").when(proven, "proven").otherwise("open").alias("outcome"),
    )


def payment_trail(portal: DataFrame, transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each online payment from the gateway through the portal's list to its receipts, and where it stops.

    A payment's receipts are those that carry the receipt number and the
    admission number of one of its parts.
    """
    parts = portal.filter(F.col("payment_id").isNotNull())
    flagged = F.coalesce(F.col("difference_is_text"), F.lit(False)) | F.coalesce(F.col("difference") != 0, F.lit(False))
    listed = parts.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("parts"),
        F.count_if(~F.col("term_amount").eqNullSafe(F.col("received_amount"))).alias("differing_parts"),
        F.count_if(flagged).alias("flagged_parts"),
    )
    settled = transactions.filter(F.col("gateway_txn_id").isNotNull()).select(
        F.col("gateway_txn_id").alias("payment_id"), F.col("amount").alias("gateway_amount"), F.lit(True).alias("settled")
    )
    posted = receipts.groupBy("receipt_no", "adm_no").agg(F.sum("received_amount").alias("posted"))
    named = parts.select("payment_id", "receipt_no", F.col("admno").alias("adm_no")).distinct()
    posted = named.join(posted, ["receipt_no", "adm_no"]).groupBy("payment_id").agg(F.sum("posted").cast(BIG).alias("receipt_amount"))
    outcome = (
        F.when(F.col("parts").isNull(), "not_in_portal")
        .when(F.col("settled").isNull(), "not_in_gateway")
        .when(F.col("receipt_amount").isNull(), "no_receipt")
        .when(~F.col("gateway_amount").eqNullSafe(F.col("receipt_amount")), "amount_differs")
        .otherwise("complete")
    )
    return listed.join(settled, "payment_id", "full").join(posted, "payment_id", "left").select(
        "payment_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("parts", "differing_parts", "flagged_parts")],
        "gateway_amount",
        "receipt_amount",
        outcome.alias("outcome"),
    )


def _plain_name(name: str) -> Column:
    """A name for matching: lower case, single spaces."""
    return F.lower(F.regexp_replace(clean_text(name), f"{WS_CLASS}+", " "))


def unattributed_payments(export: DataFrame, roster_rows: DataFrame) -> DataFrame:
    """Successful payments whose admission number is on no roster, with the students of the name given."""
    students = roster.keyed_rows(roster_rows).select("adm_no", _plain_name("name").alias("plain"))
    known = students.select(F.col("adm_no").alias("given_adm_no")).distinct()
    payments = gateway.successful_winners(export).select(
        "gateway_txn_id",
        F.col("amount_value").cast(MONEY).alias("amount"),
        F.col("udfex5").alias("given_adm_no"),
        F.col("udf1").alias("student_name"),
        _plain_name("udf1").alias("plain"),
    )
    payments = payments.join(known, "given_adm_no", "left_anti")
    namesakes = students.filter(F.col("plain").isNotNull()).groupBy("plain").agg(
        F.array_sort(F.collect_set("adm_no")).alias("candidates")
    )
    found = payments.join(namesakes, "plain", "left").withColumn(
        "candidates", F.coalesce("candidates", F.array().cast("array<string>"))
    )
    n = F.size("candidates")
    return found.select(
        "gateway_txn_id",
        "amount",
        "given_adm_no",
        "student_name",
        "candidates",
        F.when(n == 1, F.get("candidates", F.lit(0))).alias("adm_no"),
        F.when(n == 1, "matched").when(n > 1, "ambiguous").otherwise("unknown").alias("outcome"),
    )


def children_with_fees_due(ledger: DataFrame, roster_rows: DataFrame, year: int = 2) -> DataFrame:
    """The year's students who owe fees, with their name and phone number from the roster (null if it has none)."""
    due = ledger.filter((F.col("academic_year_id") == year) & (F.col("total_fee_due") > 0))
    rows = roster.keyed_rows(roster_rows).filter(F.col("academic_year_id") == year)
    place = F.struct("row_no", "doc_id")
    phone = roster.normalized_phone("phone_no")
    contacts = rows.groupBy("adm_no").agg(
        # In a struct, so that a blank name on the first row stays blank.
        F.min_by(F.struct(clean_text("name").alias("name")), place)["name"].alias("name"),
        F.min_by(phone, F.when(phone.isNotNull(), place)).alias("phone"),
    )
    return due.join(contacts, "adm_no", "left").select(
        "adm_no", "name", "classno", F.col("total_fee_due").cast(MONEY).alias("due"), "phone"
    )


def fee_reminders(children: DataFrame) -> DataFrame:
    """One reminder per phone number, naming every child with fees due and the family's total."""
    child = F.struct("adm_no", "name", "classno", "due")
    return children.filter(F.col("phone").isNotNull()).groupBy("phone").agg(
        F.array_sort(F.collect_list(child)).alias("children"), F.sum("due").cast(BIG).alias("total_due")
    )
