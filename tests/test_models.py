import os

from pyspark.sql import functions as F

from feewise import jobs
from feewise.plans.models import _fit_and_score, held_out_auc


def test_risk_models_beat_chance_on_held_out_half(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    drop = jobs.dropout_risk_model(spark, base).cache()
    assert drop.filter("risk < 0 or risk > 1").count() == 0
    assert held_out_auc(drop) >= 0.6
    default = jobs.fee_default_model(spark, base).cache()
    assert default.filter("risk < 0 or risk > 1").count() == 0
    assert held_out_auc(default) >= 0.6


def test_rows_are_made_once_however_often_fitting_reads_them(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(value):
        made.add(1)
        return float(value % 7)

    rows = spark.range(200).select(F.col("id").cast("string").alias("adm_no"), (F.col("id") % 7 > 3).cast("int").alias("label"), counted("id").alias("x"))
    assert _fit_and_score(rows, ["x"]).count() == 200
    assert made.value <= 2 * 200  # storing them reads them twice
