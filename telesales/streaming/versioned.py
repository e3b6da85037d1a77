"""Tables that streaming jobs update batch by batch, rewriting only what changed.

A table is cut into parts, such as days.  A batch writes its changed parts
into ``<root>/v=<batch id>`` and then a small state file that names the folder
of every part, changed or not.  Readers follow the newest state file, so they
always see a whole table.  A batch starts from the newest state of an
*earlier* batch: run again after a failure, it writes the same parts from the
same rows, and no batch is lost or applied twice.

Superseded parts stay; expiring them is left to a scheduled clean-up.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesales.sources import storage

WHOLE = "all"  # the one part of a table that isn't cut


def write_state(spark: SparkSession, root: str, version: int, state: dict) -> None:
    storage.write_text(spark, f"{root}/_state/{version}.json", json.dumps(state))


def read_state(spark: SparkSession, root: str, before: int | None = None) -> dict:
    """The newest state, written earlier than ``before`` if given; empty if there is none."""
    names = [n for n in storage.list_files(spark, f"{root}/_state") if n.endswith(".json") and n[:-5].isdigit()]
    for version in sorted((int(n[:-5]) for n in names), reverse=True):
        if before is None or version < before:
            try:
                return json.loads(storage.read_text(spark, f"{root}/_state/{version}.json"))
            except ValueError:  # cut off by a failure; the batch runs again
                continue
    return {}


def read_parts(spark: SparkSession, root: str, schema: T.StructType, state: dict, parts: Iterable[str] | None = None) -> DataFrame:
    """The rows of the named ``parts`` (all if None) as of ``state``."""
    wanted = state.keys() if parts is None else state.keys() & set(parts)
    paths = [f"{root}/v={state[p]['version']}/part={p}" for p in sorted(wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The whole table as of the newest complete batch."""
    return read_parts(spark, root, schema, read_state(spark, root))


def write_parts(
    df: DataFrame, root: str, version: int, state: dict, replaced: Iterable[str], part: Column | None = None, reach: str | None = None
) -> dict:
    """Publish ``df`` in place of the ``replaced`` parts of ``state``; returns the new state.

    ``part`` names each row's part (all rows form one if None).  With
    ``reach``, a timestamp column, the state keeps each part's latest value.
    """
    spark, folder = df.sparkSession, f"{root}/v={version}"
    named = df.withColumn("part", (F.lit(WHOLE) if part is None else part).cast("string"))
    # Few files for a small part, several for a large one.
    named.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(folder)
    written = [n.removeprefix("part=") for n in storage.list_dirs(spark, folder) if n.startswith("part=")]
    new = {p: {"version": version} for p in written}
    if reach and written:
        latest = spark.read.parquet(folder).groupBy(F.col("part").cast("string")).agg(F.max(F.unix_micros(reach)))
        for name, last in latest.collect():
            new[name]["reach"] = last
    gone = set(replaced)
    state = {p: s for p, s in state.items() if p not in gone} | new
    write_state(spark, root, version, state)
    return state
