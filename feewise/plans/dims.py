"""Dimensions derived from the attendance fact: class section, grade, branch
and attendance status, each holding only the ids the fact uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewise.functions.codes import ATTENDANCE_STATUS_NAMES, map_codes

UNKNOWN = "Unknown"


def attendance_dimensions(fact: DataFrame, classes: DataFrame) -> DataFrame:
    """``(dimension, id, label)`` rows for the class, grade, branch and status ids in ``fact``."""
    ids = fact.select("classno", "classid", "branchid", "attendancestatusid")
    used = ids.select(
        F.explode(
            F.array(
                F.struct(F.lit("class").alias("dimension"), F.col("classno").alias("id")),
                F.struct(F.lit("grade").alias("dimension"), F.col("classid").alias("id")),
                F.struct(F.lit("branch").alias("dimension"), F.col("branchid").alias("id")),
                F.struct(F.lit("status").alias("dimension"), F.col("attendancestatusid").alias("id")),
            )
        ).alias("d")
    ).select("d.*").distinct()
    c = classes
    labels = (
        c.select(F.lit("class").alias("dimension"), F.col("classno").cast("int").alias("id"), F.col("class").alias("label"))
        .unionByName(c.select(F.lit("grade"), F.col("classid").cast("int"), F.col("classname")).toDF("dimension", "id", "label"))
        .unionByName(c.select(F.lit("branch"), F.col("branchid").cast("int"), F.col("branchname")).toDF("dimension", "id", "label"))
        .groupBy("dimension", "id")
        .agg(F.min("label").alias("label"))
    )
    j = used.join(F.broadcast(labels), ["dimension", "id"], "left")
    status_name = map_codes(F.col("id"), ATTENDANCE_STATUS_NAMES)
    label = (
        F.when(F.col("dimension") == "status", status_name)
        .when(F.col("id") == 0, F.lit(UNKNOWN))
        .otherwise(F.col("label"))
    )
    return j.select("dimension", F.col("id").cast("int"), F.coalesce(label, F.lit(UNKNOWN)).alias("label"))
