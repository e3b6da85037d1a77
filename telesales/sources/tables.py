"""Typed loading of the inputs.

Each input is one Parquet table (file or folder) named after the table in a
data folder.  Reading with the declared schema keeps types fixed and lets
Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telesales import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the inputs from ``data_dir`` with its declared schema."""
    if name not in schemas.BY_TABLE:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(schemas.BY_TABLE)}")
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(table_path(data_dir, name))


def employee_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_calls")


def employee_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_sales")


def sales_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_calls")


def call_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_attempts")


def country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_aliases")
