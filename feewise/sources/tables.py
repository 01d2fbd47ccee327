"""Readers for the raw input tables.

Each raw table is one Parquet dataset under a base folder, named as in
``INPUT_TABLES``.  Readers return lazy DataFrames; filters and column
selections placed on them reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The school's raw inputs, in load order.
INPUT_TABLES = (
    "academic_years",
    "class_sections",
    "fee_schedule",
    "roster_rows",
    "tc_list",
    "fee_ledger_rows",
    "portal_pages",
    "gateway_export",
    "attendance_grid",
    "workbook_grid",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base``."""
    return spark.read.parquet(table_path(base, name))


class Inputs:
    """Lazy access to the input tables of one folder: ``Inputs(spark, path).roster_rows``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
