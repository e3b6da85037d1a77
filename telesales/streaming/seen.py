"""The keys of attempts that a streaming job has taken in, by the day they arrived.

A batch looks only into the folders of its own arrival days, so its cost
doesn't grow with the age of the job, and an attempt is recognised however
late it or a copy of it lands.  Each batch adds one folder to a day.  Once a
day has several, the next batch writes all of its keys together, and only that
folder and later ones are read from then on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.functions import utc_date
from telesales.sources import storage

# What tells attempts apart; copies agree on both.
ATTEMPT_KEYS = ["attempt_id", "received_at"]
SCHEMA = "attempt_id long, received_at timestamp"
MOST_FOLDERS = 8


def key_folders(names: list[str], batch_id: int) -> list[str]:
    """Of a day's folders, those that together hold its keys from before ``batch_id``.

    ``keys=<batch>-new`` holds what one batch added, ``keys=<batch>-all`` everything up to it.
    """
    found = []
    for batch, kind in sorted((int(n[5:-4]), n[-3:]) for n in names if n.startswith("keys=")):
        if batch < batch_id:
            found = [*([] if kind == "all" else found), f"keys={batch}-{kind}"]
    return found


def for_new_attempts(checkpoint: str, process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A batch step that hands ``process`` each attempt once, however late it or its copies land."""
    root = f"{checkpoint}/seen_attempts"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(ATTEMPT_KEYS).withColumn("_day", utc_date("received_at")).persist()
        days: list[dt.date] = [r["_day"] for r in rows.select("_day").distinct().collect()]
        # A batch that runs again after a failure must not meet its own keys.
        folders = {day: key_folders(storage.list_dirs(spark, f"{root}/day={day}"), batch_id) for day in days}
        paths = [f"{root}/day={day}/{name}" for day, names in folders.items() for name in names]
        full = [day for day, names in folders.items() if len(names) >= MOST_FOLDERS]
        fresh = rows
        if paths:
            earlier = spark.read.schema(SCHEMA).parquet(*paths)
            fresh = rows.join(earlier, ATTEMPT_KEYS, "left_anti")
        keys = fresh.select(*ATTEMPT_KEYS, F.col("_day").alias("day"))
        if full:
            old = earlier.withColumn("day", utc_date("received_at"))
            keys = keys.union(old.where(F.col("day").isin(full)))
        name = F.when(F.col("day").isin(full), f"{batch_id}-all").otherwise(f"{batch_id}-new")
        named = keys.withColumn("keys", name).hint("rebalance", "day")
        # Only this batch's own folders are replaced, should it run again.
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "keys").parquet(root)
        process(fresh.select(*batch.columns), batch_id)
        rows.unpersist()

    return step
