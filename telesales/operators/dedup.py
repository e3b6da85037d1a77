"""Redelivered repeats.

In every input, rows that share their id are identical copies of one record
(a redelivery).  Two treatments follow from that promise:

* ``keep_one_per_key`` drops the repeats (one row per id), and
* ``collapse_copies`` keeps one row per id *plus the number of copies*, so a
  report that must count repeats (a join multiplies them) can still be
  computed exactly after shrinking the data before a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.operators.checks import require_columns


def keep_one_per_key(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """One row per key value; repeats of a key must be identical copies.

    Because copies are identical, one row per key is one row per distinct
    row, so this is a plain ``distinct()``: a hash aggregation that drops
    copies inside each task before the shuffle and needs no sort.  (Taking
    ``first()`` of every column per key would force a sort-based aggregation
    for text columns.)  Catalyst cannot prune columns below a distinct, so
    select the columns needed downstream first.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    require_columns(df, *keys)
    return df.distinct()


def collapse_copies(df: DataFrame, key: str, columns: Sequence[str], copies_col: str = "copies") -> DataFrame:
    """One row per ``key`` with ``columns`` and how many copies of it there were.

    Copies of a key are identical, so grouping by the key *and* the columns
    gives one row per key; the aggregation buffer is a single count, which
    keeps it a hash aggregation even for text columns.
    """
    require_columns(df, key, *columns)
    return df.groupBy(key, *columns).agg(F.count(F.lit(1)).alias(copies_col))
