"""Risk models: who does not return next year, and who leaves a year's fees
wholly unpaid.

Both are logistic regressions fitted with Spark ML on features built with
DataFrame joins.  Students are split by a hash of the admission number:
even hashes train, every student is scored, and the odd half serves as the
held-out set for the area under the ROC curve.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feewise.functions.parse import parse_int
from feewise.plans import reports, roster
from feewise.plans.attendance import ABSENT, PRESENT
from feewise.session import checkpoint_dir


def train_half(adm_no: str = "adm_no"):
    """True for the training half: an even hash of the admission number."""
    return F.pmod(F.xxhash64(F.col(adm_no)), F.lit(2)) == 0


def _fit_and_score(rows: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    """Fit on the training half and score every row.

    Fitting reads the rows many times, so they are stored first, one for each student and year.
    """
    checkpoint_dir(rows.sparkSession)
    filled = rows.fillna(0.0, subset=features).checkpoint()
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(filled.filter(train_half()))
    scored = model.transform(filled)
    return scored.withColumn("risk", vector_to_array("probability")[1].cast("double"))


def held_out_auc(scored: DataFrame, label: str = "label") -> float:
    """Area under the ROC curve on the odd (held-out) half."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol=label, metricName="areaUnderROC")
    return float(ev.evaluate(scored.filter(~train_half()).withColumn(label, F.col(label).cast("double"))))


def _attendance_features(att: DataFrame) -> DataFrame:
    keys = ["adm_no", "academic_year_id"]
    a = att.groupBy(*keys).agg(
        F.count_if(F.col("attendancestatusid") == PRESENT).alias("present"),
        F.count_if(F.col("attendancestatusid") == ABSENT).alias("absent"),
    )
    a = a.withColumn(
        "att_rate", F.when((F.col("present") + F.col("absent")) > 0, F.col("present") / (F.col("present") + F.col("absent")))
    )
    streaks = reports.absence_streaks(att).select(*keys, F.col("longest_streak").cast("double").alias("streak"))
    return a.join(streaks, keys, "left").select(*keys, "att_rate", "streak")


def dropout_risk(roster_rows: DataFrame, tc_list: DataFrame, ledger: DataFrame, att: DataFrame, year: int = 1) -> DataFrame:
    """Score every first-year student's risk of not returning (status 2 or 5 against 1; graduates left out)."""
    status = roster.enrolment_status(roster_rows, tc_list).filter(F.col("academic_year_id") == year)
    status = status.filter(F.col("status_id").isin(1, 2, 5))
    grades = roster.first_row_per_year(roster_rows).filter(F.col("academic_year_id") == year).select(
        "adm_no", parse_int("grade_id").cast("double").alias("grade")
    )
    fees = ledger.filter(F.col("academic_year_id") == year).select(
        "adm_no",
        F.when(F.col("total_fees") > 0, F.col("total_fee_due") / F.col("total_fees")).cast("double").alias("due_share"),
        F.when(F.col("total_fees") > 0, F.col("total_fee_paid") / F.col("total_fees")).cast("double").alias("paid_share"),
        (F.col("discount_concession") > 0).cast("double").alias("discount_flag"),
        F.when(F.col("staff_name").isNotNull(), 1.0).otherwise(0.0).alias("staff_flag"),
    )
    a = _attendance_features(att.filter(F.col("academic_year_id") == year)).drop("academic_year_id")
    rows = (
        status.select("adm_no", F.when(F.col("status_id") == 1, 0).otherwise(1).alias("label"))
        .join(grades, "adm_no", "left")
        .join(fees, "adm_no", "left")
        .join(a, "adm_no", "left")
    )
    feats = ["grade", "due_share", "paid_share", "discount_flag", "staff_flag", "att_rate", "streak"]
    scored = _fit_and_score(rows, feats)
    return scored.select("adm_no", F.col("label").cast("int"), "risk")


def fee_default_risk(ledger: DataFrame, att: DataFrame, school_days: DataFrame, first_days: int = 60) -> DataFrame:
    """Score every student-year's risk of leaving the year's fees wholly unpaid.

    ``school_days`` has the ``academic_year_id`` and ``date`` of the days in ``att``.

    Features avoid the same year's amounts and status: attendance over the
    year's first ``first_days`` school days (rate, absences, days before the
    student joined), the grade, the staff flag and the previous year's due
    share and status.
    """
    keys = ["adm_no", "academic_year_id"]
    rows = ledger.filter(F.col("payment_status").isNotNull() & ~F.col("payment_status").isin("RTE", "Exempted"))
    rows = rows.select(
        *keys,
        F.when(F.col("payment_status") == "Not Paid", 1).otherwise(0).alias("label"),
        F.col("classno").cast("double").alias("classno_f"),
        F.when(F.col("staff_name").isNotNull(), 1.0).otherwise(0.0).alias("staff_flag"),
    )
    prev = ledger.select(
        "adm_no",
        (F.col("academic_year_id") + 1).alias("academic_year_id"),
        F.when(F.col("total_fees") > 0, F.col("total_fee_due") / F.col("total_fees")).cast("double").alias("prev_due_share"),
        (F.col("payment_status") == "Not Paid").cast("double").alias("prev_not_paid"),
        F.lit(1.0).alias("has_prev"),
    )
    days = school_days.select("academic_year_id", "date").distinct()
    days = days.withColumn("day_no", F.row_number().over(Window.partitionBy("academic_year_id").orderBy("date")))
    early_days = days.filter(F.col("day_no") <= first_days).select("academic_year_id", "date")
    s = F.col("attendancestatusid")
    early = att.join(F.broadcast(early_days), ["academic_year_id", "date"]).groupBy(*keys).agg(
        F.count_if(s == PRESENT).alias("p"),
        F.count_if(s == ABSENT).alias("early_absent"),
        F.count_if(s == 3).alias("early_not_joined"),
        F.max("classid").cast("double").alias("grade"),
    )
    early = early.select(
        *keys,
        "early_absent",
        "early_not_joined",
        "grade",
        F.when((F.col("p") + F.col("early_absent")) > 0, F.col("p") / (F.col("p") + F.col("early_absent"))).alias("early_rate"),
    )
    j = rows.join(prev, keys, "left").join(early, keys, "left")
    feats = ["grade", "classno_f", "staff_flag", "prev_due_share", "prev_not_paid", "has_prev", "early_rate",
             "early_absent", "early_not_joined"]
    scored = _fit_and_score(j, feats)
    return scored.select(*keys, F.col("label").cast("int"), "risk")
