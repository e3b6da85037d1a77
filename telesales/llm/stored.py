"""Intermediate tables of one run, written to the shared checkpoint folder and read back.

A written table is computed once, cuts the lineage and outlives executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telesales.sources.storage import fresh_dir


class Stored:
    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self._names = spark, fresh_dir(spark, label), count()

    def keep(self, table: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self._names)}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def with_fields(table: DataFrame, dropped: str, added: str) -> StructType:
    """The schema of ``table`` without the column ``dropped``, followed by the ``added`` ones (as DDL)."""
    return StructType([f for f in table.schema.fields if f.name != dropped] + StructType.fromDDL(added).fields)
