"""Payment-gateway export: cleaning, the one-transaction-per-id table and
its summaries.

One transaction id may carry a parent row and its split parts, a failed
row beside a successful one, or a lone failed row; about 3% of rows are
repeated in the next fortnight's file.  Per id the row with the largest
amount wins (ties to the earliest file position) and only then is the
success filter applied, so a larger failed row hides a smaller successful
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewise.functions.parse import MONEY, parse_amount_or_null, parse_date, parse_timestamp_ntz
from feewise.functions.text import clean_text
from feewise.operators.rows import first_per_key

SUCCESS = "TRANSACTION IS SUCCESSFUL"
TXN_TIME_FORMAT = "dd-MMM-yyyy HH:mm:ss"
SETTLEMENT_FORMAT = "dd-MMM-yyyy"

POSITION_COLS = ("doc_id", "row_no")


def cleaned_export(export: DataFrame) -> DataFrame:
    """Every cell stripped (blank is null) and the amount parsed."""
    cols = [F.col(c) if c in POSITION_COLS else clean_text(c).alias(c) for c in export.columns]
    out = export.select(*cols)
    return out.withColumn("amount_value", parse_amount_or_null("amount"))


def winning_rows(export: DataFrame) -> DataFrame:
    """Per transaction id, the row with the largest amount (ties: smallest doc_id, row_no)."""
    clean = cleaned_export(export).filter(F.col("gateway_txn_id").isNotNull())
    order = [F.col("amount_value").desc_nulls_last(), F.col("doc_id"), F.col("row_no")]
    return first_per_key(clean, ["gateway_txn_id"], order)


def successful_winners(export: DataFrame) -> DataFrame:
    return winning_rows(export).filter(F.col("description") == SUCCESS)


def gateway_transactions(export: DataFrame) -> DataFrame:
    """One successful transaction per id, split payments collapsed to their parent row."""
    win = successful_winners(export)
    return win.select(
        "gateway_txn_id",
        "merchant_txn_id",
        F.col("udfex5").alias("adm_no"),
        F.col("amount_value").cast(MONEY).alias("amount"),
        parse_timestamp_ntz("txn_date", TXN_TIME_FORMAT).alias("txn_time"),
        "product",
        "txn_type",
        "bank_name",
        "recon_status",
        "bank_ref_no",
        parse_date("settlement_date", (SETTLEMENT_FORMAT,)).alias("settlement_date"),
        parse_amount_or_null("txn_charges").alias("txn_charges"),
        parse_amount_or_null("gst_18").alias("gst_18"),
        parse_amount_or_null("net_amount").alias("net_amount"),
    )


def duplicate_counts(export: DataFrame) -> DataFrame:
    """``(measure, value)``: rows and distinct ids before the dedupe, transactions after it."""
    clean = cleaned_export(export).filter(F.col("gateway_txn_id").isNotNull())
    before = clean.agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_distinct("gateway_txn_id").alias("ids_before")
    ).select(
        F.explode(
            F.array(
                F.struct(F.lit("rows_before").alias("measure"), F.col("rows_before").alias("value")),
                F.struct(F.lit("ids_before").alias("measure"), F.col("ids_before").alias("value")),
            )
        ).alias("m")
    ).select("m.*")
    after = gateway_transactions(export).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("transactions_after").alias("measure"), "value"
    )
    return before.unionByName(after)


def duplicate_ids(export: DataFrame) -> DataFrame:
    """Every row whose non-null transaction id occurs on two or more rows, with that id's row count."""
    clean = cleaned_export(export).filter(F.col("gateway_txn_id").isNotNull())
    counts = clean.groupBy("gateway_txn_id").agg(F.count(F.lit(1)).alias("id_rows")).filter(F.col("id_rows") > 1)
    return clean.join(counts, "gateway_txn_id").select("doc_id", "row_no", "gateway_txn_id", "id_rows")


def distinct_descriptions(export: DataFrame) -> DataFrame:
    """Distinct descriptions (null is one group) with their row counts."""
    return cleaned_export(export).groupBy("description").agg(F.count(F.lit(1)).alias("rows"))


def charges_summary(export: DataFrame) -> DataFrame:
    """Successful transactions per product and month with amount, charges, tax and net sums."""
    tx = gateway_transactions(export)
    month = F.trunc(F.to_date("txn_time"), "month")
    big = "decimal(22,2)"
    return tx.groupBy("product", month.alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(big).alias("amount"),
        F.sum("txn_charges").cast(big).alias("txn_charges"),
        F.sum("gst_18").cast(big).alias("gst_18"),
        F.sum("net_amount").cast(big).alias("net_amount"),
    )


def settlement_lag(export: DataFrame) -> DataFrame:
    """Days from transaction to settlement per transaction date."""
    tx = gateway_transactions(export).filter(F.col("txn_time").isNotNull() & F.col("settlement_date").isNotNull())
    tx = tx.withColumn("txn_date", F.to_date("txn_time")).withColumn(
        "lag", F.datediff("settlement_date", "txn_date")
    )
    return tx.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        F.avg("lag").cast("double").alias("mean_lag"),
    )


def frequent_payers(export: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` admission numbers with the most successful gateway rows.

    Counting is exact and distributed (a partial aggregation per admission
    number); only the top ``k`` of the per-key counts is ranked, which Spark
    plans as a top-k, not a full sort.
    """
    rows = cleaned_export(export).filter((F.col("description") == SUCCESS) & F.col("udfex5").isNotNull())
    counts = rows.groupBy(F.col("udfex5").alias("adm_no")).agg(F.count(F.lit(1)).alias("estimated_payments"))
    top = counts.orderBy(F.col("estimated_payments").desc(), F.col("adm_no")).limit(k)
    w = Window.orderBy(F.col("estimated_payments").desc(), F.col("adm_no"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "adm_no", "estimated_payments")
