"""Gateway payments matched with the receipts that the portal doesn't link to them.

Every payment and every receipt is used once at most, and the scores of all
pairs add up to the highest possible total.  Most pairs are settled by joins
alone:

* A payment and a receipt of one student that fit nothing else belong together.
* Payments without a student take receipts of their amount and day that no
  known student's payment fits.  Whatever else such a receipt was used for,
  this is worth as much.

What is left falls apart into small groups that have no pair in common, and
each is solved exactly.  A payment without a student brings no more receipts
of a day into its group than there are payments that could want them.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feewise.operators.graph import linked_components
from feewise.session import checkpoint_dir

ONLINE_MODES = ("ONLINE", "UPI", "CARD")
MOST_DAYS = 3
SAME_STUDENT = 10
PAIRS = "payment string, receipt bigint, score int"


def best_pairs(edges: Iterable[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Of ``(payment, receipt, score)``, scores above 0, those that use each side once and have the highest total.

    Payments come in one by one.  Each sets off the chain of changes that
    gains most, at whose end a free receipt is taken or a payment goes without.
    """
    options: dict[str, dict[int, int]] = defaultdict(dict)
    for payment, receipt, score in edges:
        options[payment][receipt] = score
    owner: dict[int, str] = {}
    taken: dict[str, int] = {}
    for new in sorted(options):
        gain, before, todo = {new: 0}, {}, deque([new])
        best: tuple[int, str, int | None] = (0, new, None)
        while todo:
            payment = todo.popleft()
            for receipt, score in options[payment].items():
                total, other = gain[payment] + score, owner.get(receipt)
                if other is None:
                    best = max(best, (total, payment, receipt), key=lambda b: b[0])
                elif other != payment and total - options[other][receipt] > gain.get(other, -(2**60)):
                    gain[other] = total - options[other][receipt]
                    before[other] = payment, receipt
                    best = max(best, (gain[other], other, None), key=lambda b: b[0])
                    todo.append(other)
        _, payment, receipt = best
        changes = [(payment, receipt)]
        while payment != new:
            payment, receipt = before[payment]
            changes.append((payment, receipt))
        for payment, receipt in changes:
            taken.pop(payment, None)
            if receipt is not None:
                taken[payment], owner[receipt] = receipt, payment
    return [(payment, receipt, options[payment][receipt]) for payment, receipt in taken.items()]


def _solved(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``PAIRS``: the best pairs of each group of edges that hang together."""
    ends = edges.select("*", F.concat(F.lit("p"), "payment").alias("a"), F.concat(F.lit("r"), "receipt").alias("b"))
    groups = linked_components(spark, ends, "a", "b").filter("node like 'p%'")

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(best_pairs(group[["payment", "receipt", "score"]].itertuples(index=False)), columns=["payment", "receipt", "score"])

    return ends.join(groups, F.col("a") == F.col("node")).groupBy("component").applyInPandas(solve, PAIRS)


def open_payments(transactions: DataFrame, portal: DataFrame) -> DataFrame:
    """Successful gateway transactions that the portal's payment list doesn't name."""
    listed = portal.select(F.col("payment_id").alias("gateway_txn_id"))
    open_ = transactions.join(listed, "gateway_txn_id", "left_anti")
    return open_.select(F.col("gateway_txn_id").alias("payment"), "adm_no", "amount", F.to_date("txn_time").alias("day"))


def open_receipts(receipts: DataFrame, portal: DataFrame) -> DataFrame:
    """Online receipts that the payment list doesn't name with their student, each row with a number of its own."""
    listed = portal.select("receipt_no", F.col("admno").alias("adm_no"))
    open_ = receipts.filter(F.col("payment_mode").isin(*ONLINE_MODES)).join(listed, ["receipt_no", "adm_no"], "left_anti")
    columns = ["receipt_no", "adm_no", F.col("received_amount").alias("amount"), F.col("date").alias("day")]
    return open_.select(F.monotonically_increasing_id().alias("receipt"), *columns)


def match_payments(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """``PAIRS`` of ``open_payments`` and ``open_receipts``.

    A pair has one amount, at most ``MOST_DAYS`` days between its dates, and
    one student or none on the payment.  It scores 1 more than the days that
    it stays below that limit, and ``SAME_STUDENT`` more for one student.
    """
    spark = payments.sparkSession
    checkpoint_dir(spark)
    apart = F.abs(F.datediff("day", "on"))
    due = receipts.select("receipt", "adm_no", "amount", F.col("day").alias("on"))
    known = payments.join(due, ["adm_no", "amount"]).filter(apart <= MOST_DAYS)
    known = known.select("payment", "receipt", (SAME_STUDENT + MOST_DAYS + 1 - apart).alias("score")).checkpoint()
    choices = known.groupBy("payment").agg(F.count(F.lit(1)).alias("choices"))
    wanted = known.join(choices, "payment").groupBy("receipt").agg(F.max("choices").alias("most"), F.count(F.lit(1)).alias("payments"))
    # Giving up a student's only receipt costs more than any payment without a student could gain by it.
    single = wanted.filter("most = 1 and payments = 1").select("receipt")
    contested = wanted.filter("most > 1").select("receipt")

    nameless = payments.filter("adm_no is null and day is not null")
    free = due.join(wanted, "receipt", "left_anti").withColumnRenamed("on", "day")
    numbered = {}
    for name, table, key in (("payment", nameless, "payment"), ("receipt", free, "receipt")):
        place = F.row_number().over(Window.partitionBy("amount", "day").orderBy(key))
        numbered[name] = table.select(key, "amount", "day", place.alias("place"))
    same_day = numbered["payment"].join(numbered["receipt"], ["amount", "day", "place"])
    same_day = same_day.select("payment", "receipt", F.lit(MOST_DAYS + 1).alias("score")).checkpoint()

    around = F.explode(F.sequence(F.date_sub("day", MOST_DAYS), F.date_add("day", MOST_DAYS))).alias("on")
    looking = nameless.join(same_day, "payment", "left_anti").select("payment", "amount", "day", around)
    demand = looking.groupBy("amount", "on").agg(F.count(F.lit(1)).alias("demand"))
    spare = due.join(wanted, "receipt", "left_anti").join(same_day, "receipt", "left_anti").join(demand, ["amount", "on"])
    place = F.row_number().over(Window.partitionBy("amount", "on").orderBy("receipt"))
    spare = spare.withColumn("place", place).filter("place <= demand").select("receipt", "amount", "on")
    offered = spare.union(due.join(contested, "receipt").select("receipt", "amount", "on"))
    others = looking.join(offered, ["amount", "on"]).select("payment", "receipt", (MOST_DAYS + 1 - apart).alias("score"))

    settled = known.join(single, "receipt").select("payment", "receipt", "score").union(same_day)
    edges = known.join(single, "receipt", "left_anti").select("payment", "receipt", "score").union(others)
    return settled.union(_solved(spark, edges.checkpoint()))


def matched_payments(pairs: DataFrame, payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """The pairs with what they hold; ``adm_no`` is the receipt's."""
    sides = pairs.join(payments.select("payment", "day"), "payment")
    sides = sides.join(receipts.withColumnRenamed("day", "on"), "receipt")
    return sides.select(
        F.col("payment").alias("gateway_txn_id"), "receipt_no", "adm_no", "amount", F.abs(F.datediff("day", "on")).alias("days_apart"), "score"
    )
