"""Loading the sale-call log into a star schema: a fact table and a table of names per dimension.

Every load adds one folder to each table and changes none that is there, so a
name keeps its key for good.  A load that failed is repeated under its own
number and replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesales.functions import name_key
from telesales.operators.dedup import keep_one_per_key
from telesales.sources import storage

FACTS = "id long, caller_id long, company_key long, product_key long, country string, quantity long, call_time timestamp"
NAMES = "key long, name string"


def _read(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all loads, or of those with a number under ``before``."""
    loads = [n for n in storage.list_dirs(spark, folder) if n.startswith("load=")]
    paths = [f"{folder}/{n}" for n in loads if before is None or int(n[5:]) < before]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _add_names(spark: SparkSession, found: DataFrame, folder: str, load: int) -> DataFrame:
    """Give the names that have no key yet the next free ones; returns all names."""
    known = _read(spark, folder, NAMES, before=load)
    first = (known.agg(F.max("key")).first()[0] or 0) + 1
    new = found.where(F.col("name").isNotNull()).distinct().join(known.select("name"), "name", "left_anti")
    # The written rows decide: ids are unique but not the same each time they are computed.
    new.select((F.monotonically_increasing_id() + first).alias("key"), "name").write.mode("overwrite").parquet(f"{folder}/load={load}")
    return _read(spark, folder, NAMES, before=load + 1)


def load_sales_star(facts: DataFrame, aliases: DataFrame, out_dir: str, load: int = 0) -> DataFrame:
    """Add the sale calls and names that earlier loads lack; returns the fact table.

    ``out_dir`` gets ``sales``, ``companies`` and ``products``; loads are
    numbered upwards from 0.  Keys are above 0, and 0 stands for no name.
    Names are equal whatever their case and surrounding spaces.  A country that
    isn't among the ``aliases`` as stored is NULL.
    """
    spark = facts.sparkSession
    columns = ["id", "caller_id", "company", "product_sold", "country", "quantity", "call_time"]
    loaded = _read(spark, f"{out_dir}/sales", FACTS, before=load).select("id")
    calls = keep_one_per_key(facts.select(*columns), "id").join(loaded, "id", "left_anti")
    calls = calls.withColumn("company", name_key("company")).withColumn("product_sold", name_key("product_sold"))
    companies = _add_names(spark, calls.select(F.col("company").alias("name")), f"{out_dir}/companies", load)
    products = _add_names(spark, calls.select(F.col("product_sold").alias("name")), f"{out_dir}/products", load)

    names = aliases.distinct().select(F.col("alias").alias("country"), F.col("country").alias("canonical"))
    keyed = calls.join(names, "country", "left")
    keyed = keyed.join(companies.select(F.col("name").alias("company"), F.col("key").alias("company_key")), "company", "left")
    keyed = keyed.join(products.select(F.col("name").alias("product_sold"), F.col("key").alias("product_key")), "product_sold", "left")
    keyed = keyed.fillna(0, ["company_key", "product_key"]).drop("country").withColumnRenamed("canonical", "country")
    keyed.select("id", "caller_id", "company_key", "product_key", "country", "quantity", "call_time").write.mode("overwrite").parquet(f"{out_dir}/sales/load={load}")
    return read_sales(spark, out_dir)


def read_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir}/sales", FACTS)


def read_names(spark: SparkSession, out_dir: str, dimension: str) -> DataFrame:
    """``(key, name)`` of the dimension ``companies`` or ``products``."""
    return _read(spark, f"{out_dir}/{dimension}", NAMES)
