"""Validated ingest: typed table of valid rows plus a quarantine.

Every input is read with its declared schema, repeats are collapsed to one
row per key (repeats of a key are identical redeliveries), and each row is
tested against the table's rules.  One write lays down both outcomes as
partitions of one folder -- ``status=valid`` and ``status=quarantine`` -- so
the input is scanned once; quarantined rows carry the first rule they broke.
Every distinct input row therefore ends in exactly one of the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesales import schemas
from telesales.functions import amount_as_money
from telesales.operators.dedup import keep_one_per_key
from telesales.sources import storage
from telesales.sources.csv import read_csv_typed

Rule = tuple[str, Column]



def employee_calls_rules() -> list[Rule]:
    return [
        ("id_present", F.col("id").isNotNull()),
        ("area_present", F.col("area").isNotNull()),
        ("calls_made_present", F.col("calls_made").isNotNull()),
        ("calls_successful_present", F.col("calls_successful").isNotNull()),
        ("successful_not_negative", F.col("calls_successful") >= 0),
        ("successful_within_made", F.col("calls_successful") <= F.col("calls_made")),
    ]


def employee_sales_rules() -> list[Rule]:
    return [
        ("id_present", F.col("id").isNotNull()),
        ("amount_is_money", amount_as_money("sales_amount").isNotNull()),
    ]


def sales_calls_rules() -> list[Rule]:
    return [
        ("caller_present", F.col("caller_id").isNotNull()),
        ("country_present", F.col("country").isNotNull()),
        ("product_present", F.col("product_sold").isNotNull()),
        ("quantity_present", F.col("quantity").isNotNull()),
    ]


def call_attempts_rules() -> list[Rule]:
    return [
        ("known_outcome", F.col("outcome").isin(schemas.OUTCOMES)),
    ]


def read_declared(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with a declared schema; a missing path raises ``ValueError``."""
    if not storage.exists(spark, path):
        raise ValueError(f"input path does not exist: {path}")
    if fmt == "csv":
        return read_csv_typed(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def failed_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row breaks (a NULL test counts as broken), else NULL."""
    expr = F.lit(None).cast("string")
    for name, ok in reversed(list(rules)):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def classify(df: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per key with ``failed_rule`` and ``status`` columns."""
    once = keep_one_per_key(df, key)
    return once.withColumn("failed_rule", failed_rule(rules)).withColumn(
        "status", F.when(F.col("failed_rule").isNull(), "valid").otherwise("quarantine")
    )


def write_classified(classified: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Write valid and quarantined rows in one pass, split by ``status``."""
    classified.write.mode(mode).partitionBy("status").parquet(out_dir)


def read_valid(spark: SparkSession, out_dir: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(out_dir).where(F.col("status") == "valid").select(*columns)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).where(F.col("status") == "quarantine").drop("status")


def _ingest(spark, path, out_dir, schema, key, rules, fmt, shape=None) -> DataFrame:
    raw = read_declared(spark, path, schema, fmt)
    classified = classify(raw, key, rules)
    if shape is not None:
        classified = shape(classified)
    write_classified(classified, out_dir)
    columns = [c for c in classified.columns if c not in ("failed_rule", "status")]
    if shape is not None:
        columns = [c for c in columns if c != "sales_amount_text"]
    return read_valid(spark, out_dir, columns)


def ingest_employee_calls(spark: SparkSession, path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Valid employee call counts, one row per id; the rest quarantined with the broken rule."""
    return _ingest(spark, path, out_dir, schemas.EMPLOYEE_CALLS, "id", employee_calls_rules(), fmt)


def _money_shape(classified: DataFrame) -> DataFrame:
    # Valid rows get the parsed amount; quarantined rows keep the original text.
    return classified.select(
        "id",
        "name",
        "address",
        amount_as_money("sales_amount").alias("sales_amount"),
        F.col("sales_amount").alias("sales_amount_text"),
        "failed_rule",
        "status",
    )


def ingest_employee_sales(spark: SparkSession, path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Valid employee details with the amount as DECIMAL(18,2); unparsable amounts quarantined."""
    return _ingest(
        spark, path, out_dir, schemas.EMPLOYEE_SALES, "id", employee_sales_rules(), fmt, shape=_money_shape
    )


def ingest_sales_calls(spark: SparkSession, path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Sale calls once per id, without rows lacking caller, country, product or quantity."""
    return _ingest(spark, path, out_dir, schemas.SALES_CALLS, "id", sales_calls_rules(), fmt)


def ingest_call_attempts(spark: SparkSession, path: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Call attempts once per attempt id, without those lacking a known outcome."""
    return _ingest(spark, path, out_dir, schemas.CALL_ATTEMPTS, "attempt_id", call_attempts_rules(), fmt)


def conform_sale_call_countries(facts: DataFrame, aliases: DataFrame, out_dir: str) -> DataFrame:
    """Sale calls once per id with their country's canonical name; unknown spellings quarantined as stored.

    A country is looked up among the ``aliases`` exactly as stored.  Running
    this on its own valid rows changes nothing, provided that the canonical
    names are aliases of themselves.
    """
    once = keep_one_per_key(facts, "id")
    names = aliases.where(F.col("country").isNotNull()).distinct()
    found = once.join(names.select(F.col("alias").alias("country"), F.col("country").alias("canonical")), "country", "left")
    known = F.col("canonical").isNotNull()
    classified = found.withColumn("country", F.coalesce("canonical", "country")).select(
        *facts.columns,
        F.when(~known, "known_country").alias("failed_rule"),
        F.when(known, "valid").otherwise("quarantine").alias("status"),
    )
    write_classified(classified, out_dir)
    return read_valid(facts.sparkSession, out_dir, facts.columns)
