"""CSV in and out.

Reading: a headered, comma-separated file (or folder of files) comes back as
all-text columns named by the header, the way the report inputs are
delivered.  Quoting follows RFC 4180 (a quote inside a quoted value is doubled),
and values may span lines, so ``multiLine`` parsing is on by default; Spark
then reads each file in one task, so large inputs should arrive as many
files.

Writing: a report goes to a folder as exactly one headered CSV file,
replacing what was there.  Values are written as they are -- no trimming of
surrounding spaces -- and quoted when they hold commas, quotes or line
breaks.  A single file means a single writing task: the upstream plan keeps
its parallelism and only the final rows meet in one task
(``repartition(1)``), or, for an already ordered result, the ordered
partitions are concatenated in order (``coalesce(1)``).  Whole tables go to as
many files as they need (``write_csv``), so that reading them is shared out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesales.sources import storage

_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a headered CSV as nullable text columns named by its header.

    A path that does not exist raises ``ValueError`` before any job runs.
    """
    if not storage.exists(spark, path):
        raise ValueError(f"input path does not exist: {path}")
    return spark.read.options(**_READ_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read a headered CSV and cast its columns *by header name* to ``schema``.

    Binding by name (not position) keeps a reordered delivery correct; text
    that does not fit a type becomes NULL instead of failing the job.
    Integer columns accept whole numbers written with decimals ('12.0').
    """
    text = read_csv_text(spark, path, multiline)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{path}: header lacks column(s) {missing}")
    return text.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _typed(text, data_type: T.DataType):
    """Text to ``data_type``; whole numbers written with decimals ('12.0') count as integers."""
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        number = F.trim(text).try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number).try_cast(data_type)
    return text.try_cast(data_type)


def write_csv(df: DataFrame, folder: str, rows_per_file: int = 500_000, mode: str = "overwrite") -> None:
    """Write ``df`` into ``folder`` as headered CSV files of at most ``rows_per_file`` rows each."""
    df.write.mode(mode).options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(folder)


def write_single_csv(df: DataFrame, folder: str, ordered: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` into ``folder`` as one headered CSV file.

    With ``ordered=True`` the file keeps the DataFrame's row order (use it
    for sorted or top-k results); otherwise row order is unspecified.
    """
    single = df.coalesce(1) if ordered else df.repartition(1)
    single.write.mode(mode).options(**_WRITE_OPTIONS).csv(folder)


def read_back_numbered(spark: SparkSession, folder: str, line_col: str = "line_no") -> DataFrame:
    """A single-file CSV folder read back with 1-based data line numbers.

    Meant for ordered, bounded results such as a top-k report: the numbering
    is one window over the file's rows in file order.
    """
    text = read_csv_text(spark, folder).withColumn("_pos", F.monotonically_increasing_id())
    numbered = text.withColumn(line_col, F.row_number().over(Window.orderBy("_pos")).cast("long"))
    return numbered.select(line_col, *[c for c in text.columns if c != "_pos"])
