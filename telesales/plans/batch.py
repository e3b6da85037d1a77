"""The report run: three inputs in, eight single-file CSV reports out.

``run_report_batch`` checks that all three inputs exist before anything is
written, then writes the reports one after the other, each into its own
folder as one headered CSV file.  A failure stops the run and leaves the
folders already written in place.

``resume_report_batch`` finishes a run that stopped part-way.  A folder is
complete when Spark's commit marker (``_SUCCESS``) is present, it holds
exactly one data file and a marker of the inputs it was made from; the latter
is written last and names their files, sizes and times.  A folder cut off
mid-write, or left by a run over other inputs, is rewritten; the others are kept.
Running the resume again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesales import schemas
from telesales.plans import reports
from telesales.sources import storage
from telesales.sources.csv import read_csv_text, read_csv_typed, write_single_csv


@dataclass(frozen=True)
class ReportSpec:
    folder: str
    build: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    ordered: bool = False


# The eight reports in run order, with the folder each is written to.
REPORTS = [
    ReportSpec("it_data", lambda c, s, f: reports.department_top_sellers(c, s), ordered=True),
    ReportSpec("marketing_address_info", lambda c, s, f: reports.department_addresses(c, s)),
    ReportSpec("department_breakdown", lambda c, s, f: reports.department_breakdown(c, s)),
    ReportSpec("top_3", lambda c, s, f: reports.top_performers(c, s)),
    ReportSpec(
        "top_3_most_sold_per_department_netherlands",
        lambda c, s, f: reports.top_products_per_department(c, f),
    ),
    ReportSpec("best_salesperson", lambda c, s, f: reports.best_salesperson(s, f)),
    ReportSpec("extra_insight_one", lambda c, s, f: reports.top_product_per_country(f)),
    ReportSpec("extra_insight_two", lambda c, s, f: reports.average_age_per_department(c, f)),
]


def load_inputs(
    spark: SparkSession, calls_path: str, sales_path: str, facts_path: str, fmt: str = "parquet", multiline: bool = True
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs, typed; every path is checked before any is read.

    CSV values may hold line breaks, which leaves each file to one task; with
    ``multiline=False``, for inputs without such values, large files are split.
    """
    paths = {"employee_calls": calls_path, "employee_sales": sales_path, "sales_calls": facts_path}
    missing = [p for p in paths.values() if not storage.exists(spark, p)]
    if missing:
        raise ValueError(f"input path(s) do not exist: {missing}")
    frames = []
    for name, path in paths.items():
        schema = schemas.BY_TABLE[name]
        if fmt == "csv":
            frames.append(read_csv_typed(spark, path, schema, multiline))
        else:
            frames.append(spark.read.schema(schema).format(fmt).load(path))
    return tuple(frames)


def folder_is_complete(spark: SparkSession, folder: str, inputs_id: str) -> bool:
    """True when ``folder`` holds a whole report made from the inputs that ``inputs_id`` stands for."""
    whole = storage.is_complete(spark, folder) and len(storage.data_files(spark, folder)) == 1
    return whole and storage.exists(spark, f"{folder}/_inputs-{inputs_id}")


def write_report(spark: SparkSession, spec: ReportSpec, inputs: tuple[DataFrame, ...], out_root: str, inputs_id: str) -> None:
    folder = f"{out_root}/{spec.folder}"
    write_single_csv(spec.build(*inputs), folder, ordered=spec.ordered)
    storage.touch(spark, f"{folder}/_inputs-{inputs_id}")


def written_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per report folder: ``report`` and the data lines of its file."""
    parts = [
        read_csv_text(spark, f"{out_root}/{spec.folder}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(spec.folder).alias("report"), "rows")
        for spec in REPORTS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _write_reports(spark, inputs, out_root: str, inputs_id: str, only_incomplete: bool) -> DataFrame:
    calls, sales, facts = inputs
    pending = [
        spec for spec in REPORTS
        if not (only_incomplete and folder_is_complete(spark, f"{out_root}/{spec.folder}", inputs_id))
    ]
    # Four reports read the sale-call log.  They are answered from one
    # summary of it (a row per caller, country and product), computed once
    # for the run and kept, so the log is scanned once instead of four times.
    summary = reports.sale_call_summary(facts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for spec in pending:
            write_report(spark, spec, (calls, sales, summary), out_root, inputs_id)
    finally:
        summary.unpersist()
    return written_rows(spark, out_root)


def run_report_batch(
    spark: SparkSession,
    calls_path: str,
    sales_path: str,
    facts_path: str,
    out_root: str,
    fmt: str = "parquet",
    multiline: bool = True,
) -> DataFrame:
    """Write all eight reports below ``out_root``; returns rows written per report."""
    inputs = load_inputs(spark, calls_path, sales_path, facts_path, fmt, multiline)
    inputs_id = storage.files_id(spark, calls_path, sales_path, facts_path)
    return _write_reports(spark, inputs, out_root, inputs_id, only_incomplete=False)


def resume_report_batch(
    spark: SparkSession,
    calls_path: str,
    sales_path: str,
    facts_path: str,
    out_root: str,
    fmt: str = "parquet",
    multiline: bool = True,
) -> DataFrame:
    """Rewrite only the report folders that an interrupted run over the same inputs left missing or incomplete."""
    inputs = load_inputs(spark, calls_path, sales_path, facts_path, fmt, multiline)
    inputs_id = storage.files_id(spark, calls_path, sales_path, facts_path)
    return _write_reports(spark, inputs, out_root, inputs_id, only_incomplete=True)
