"""CSV round trips, validated ingest and the report run, on hand-built inputs."""

import os

import pytest
from pyspark.sql import functions as F

from telesales import schemas
from telesales.plans import batch
from telesales.sources import csv, ingest, storage

SALES = "id long, name string, address string, sales_amount string"


def _data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith(("_", ".")) and not f.endswith(".crc")]


def test_single_csv_round_trip_keeps_text(spark, scratch):
    # Names, addresses and amounts are made up for the test, dirt included.
    rows = [
        (1, "  Anne-Marie van der Berg ", 'Dreef 1, 1234 AB, "Oss"', "1.234,56"),
        (2, "Zoë", "line one\nline two", None),
        (3, None, None, ""),
        (3, None, None, ""),
    ]
    df = spark.createDataFrame(rows, SALES)
    folder = f"{scratch}/out"
    csv.write_single_csv(df, folder)
    assert len(_data_files(folder)) == 1
    with open(os.path.join(folder, _data_files(folder)[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "id,name,address,sales_amount"
    back = csv.read_csv_text(spark, folder)
    assert dict(back.dtypes) == {c: "string" for c in ("id", "name", "address", "sales_amount")}
    got = sorted((r.id, r.name, r.address, r.sales_amount or "") for r in back.collect())
    want = sorted((str(i), n, a, s or "") for i, n, a, s in rows)
    assert got == want


def test_single_csv_replaces_previous_content(spark, scratch):
    folder = f"{scratch}/out"
    csv.write_single_csv(spark.range(5).withColumnRenamed("id", "a"), folder)
    csv.write_single_csv(spark.range(2).withColumnRenamed("id", "b"), folder)
    back = csv.read_csv_text(spark, folder)
    assert back.columns == ["b"] and back.count() == 2
    assert len(_data_files(folder)) == 1


def test_empty_result_still_writes_a_header(spark, scratch):
    folder = f"{scratch}/out"
    csv.write_single_csv(spark.createDataFrame([], SALES), folder)
    files = _data_files(folder)
    assert len(files) == 1
    with open(os.path.join(folder, files[0])) as fh:
        assert fh.readline().strip() == "id,name,address,sales_amount"


def test_ordered_csv_keeps_order_and_numbers_lines(spark, scratch):
    df = spark.range(500).withColumn("v", (F.col("id") * 7919) % 500)
    top = df.orderBy(F.col("v").desc()).limit(50)
    folder = f"{scratch}/out"
    csv.write_single_csv(top, folder, ordered=True)
    back = csv.read_back_numbered(spark, folder).collect()
    assert [r.line_no for r in back] == list(range(1, 51))
    assert [int(r.v) for r in back] == list(range(499, 449, -1))


def test_missing_input_is_an_error(spark, scratch):
    with pytest.raises(ValueError, match="does not exist"):
        csv.read_csv_text(spark, f"{scratch}/nothing.csv")
    with pytest.raises(ValueError):
        ingest.ingest_employee_calls(spark, f"{scratch}/nothing.parquet", f"{scratch}/out")


def test_typed_csv_binds_columns_by_header_name(spark, scratch):
    folder = f"{scratch}/in"
    spark.createDataFrame(
        [("IT", "5", "2", "x", "12.0"), ("HR", "5.5", "3", "y", "n/a")],
        "area string, calls_made string, id string, extra string, calls_successful string",
    ).coalesce(1).write.option("header", True).csv(folder)
    got = sorted(tuple(r) for r in csv.read_csv_typed(spark, folder, schemas.EMPLOYEE_CALLS).collect())
    assert got == [(2, "IT", 5, 12), (3, "HR", None, None)]
    with pytest.raises(ValueError, match="header lacks"):
        csv.read_csv_typed(spark, folder, schemas.EMPLOYEE_SALES)


def test_ingest_employee_calls_splits_valid_and_quarantine(spark, scratch):
    rows = [(1, "IT", 10, 5), (1, "IT", 10, 5), (2, None, 3, 1), (3, "HR", 0, 1), (4, " HR", 5, -1), (5, "hr", 5, 5)]
    src = f"{scratch}/calls.parquet"
    spark.createDataFrame(rows, schemas.EMPLOYEE_CALLS).write.parquet(src)
    out = f"{scratch}/out"
    valid = ingest.ingest_employee_calls(spark, src, out)
    assert sorted(tuple(r) for r in valid.collect()) == [(1, "IT", 10, 5), (5, "hr", 5, 5)]
    quarantine = {r.id: r.failed_rule for r in ingest.read_quarantine(spark, out).collect()}
    assert quarantine == {2: "area_present", 3: "successful_within_made", 4: "successful_not_negative"}


def test_ingest_employee_sales_keeps_original_text_in_quarantine(spark, scratch):
    rows = [(1, "A", "x", " 12.5 "), (2, "B", "y", "1.234,56"), (3, "C", None, None)]
    src = f"{scratch}/sales.parquet"
    spark.createDataFrame(rows, SALES).write.parquet(src)
    out = f"{scratch}/out"
    valid = ingest.ingest_employee_sales(spark, src, out)
    assert [(r.id, str(r.sales_amount)) for r in valid.collect()] == [(1, "12.50")]
    q = {r.id: r.sales_amount_text for r in ingest.read_quarantine(spark, out).collect()}
    assert q == {2: "1.234,56", 3: None}


def _write_inputs(spark, scratch):
    # A tiny made-up company: names, addresses and amounts are invented.
    calls = spark.createDataFrame(
        [(1, "IT", 100, 80), (2, "IT", 100, 90), (3, "Marketing", 10, 5), (4, "Finance", 5, 5)], schemas.EMPLOYEE_CALLS
    )
    sales = spark.createDataFrame(
        [(1, "A, Jr.", "Dreef 1, 1234 AB, Oss", "100"), (2, 'B "the best"', "2345CD, Ede", "200.5"),
         (3, "C", "Postbus 123456 ABC, Ede", "3"), (4, "D", None, "n/a")],
        schemas.EMPLOYEE_SALES,
    )
    facts = spark.createDataFrame(
        [(1, 1, "Acme", "Oss", "Netherlands", "Mouse", 3, 40, None), (2, 2, "Acme", "Oss", "Belgium", "Pen", 1, 30, None)],
        schemas.SALES_CALLS,
    )
    paths = []
    for name, df in (("calls", calls), ("sales", sales), ("facts", facts)):
        path = f"{scratch}/{name}.parquet"
        df.write.parquet(path)
        paths.append(path)
    return paths


def test_report_batch_writes_eight_single_file_folders(spark, scratch):
    paths = _write_inputs(spark, scratch)
    out = f"{scratch}/reports"
    counts = {r.report: r.rows for r in batch.run_report_batch(spark, *paths, out).collect()}
    assert list(counts) == [s.folder for s in batch.REPORTS] or set(counts) == {s.folder for s in batch.REPORTS}
    for spec in batch.REPORTS:
        assert len(_data_files(f"{out}/{spec.folder}")) == 1
        assert batch.folder_is_complete(spark, f"{out}/{spec.folder}", storage.files_id(spark, *paths))
    assert counts["it_data"] == 2 and counts["marketing_address_info"] == 1
    text = open(os.path.join(f"{out}/it_data", _data_files(f"{out}/it_data")[0])).read()
    assert text.index('"B ""the best"""') < text.index('"A, Jr."')


def test_report_batch_checks_every_input_before_writing(spark, scratch):
    paths = _write_inputs(spark, scratch)
    out = f"{scratch}/reports"
    with pytest.raises(ValueError, match="do not exist"):
        batch.run_report_batch(spark, paths[0], paths[1], f"{scratch}/missing", out)
    assert not os.path.exists(out)


def test_resume_rewrites_only_incomplete_folders(spark, scratch):
    paths = _write_inputs(spark, scratch)
    out = f"{scratch}/reports"
    first = {r.report: r.rows for r in batch.run_report_batch(spark, *paths, out).collect()}
    kept = f"{out}/it_data"
    kept_file = _data_files(kept)[0]
    broken = f"{out}/top_3"
    os.remove(os.path.join(broken, "_SUCCESS"))
    os.makedirs(os.path.join(broken, "_temporary", "0"))
    open(os.path.join(broken, "_temporary", "0", "part-00009.csv"), "w").close()
    resumed = {r.report: r.rows for r in batch.resume_report_batch(spark, *paths, out).collect()}
    assert resumed == first
    assert _data_files(kept) == [kept_file]
    assert not os.path.exists(os.path.join(broken, "_temporary"))
    assert batch.folder_is_complete(spark, broken, storage.files_id(spark, *paths))


def test_resume_does_not_keep_reports_of_other_inputs(spark, scratch):
    paths = _write_inputs(spark, scratch)
    out = f"{scratch}/reports"
    batch.run_report_batch(spark, *paths, out).collect()
    facts = spark.read.parquet(paths[2])
    changed = f"{scratch}/changed.parquet"
    facts.withColumn("product_sold", F.lit("Lamp")).write.parquet(changed)
    batch.resume_report_batch(spark, paths[0], paths[1], changed, out).collect()
    products = csv.read_csv_text(spark, f"{out}/extra_insight_one").select("product_sold").distinct().collect()
    assert [r.product_sold for r in products] == ["Lamp"]


def test_fresh_dir_is_new_each_time(spark):
    a, b = storage.fresh_dir(spark, "x"), storage.fresh_dir(spark, "x")
    assert a != b and not storage.exists(spark, a)


def test_report_batch_reads_csv_inputs_like_parquet(spark, scratch):
    paths = _write_inputs(spark, scratch)
    csv_paths = []
    for path in paths:
        target = path.replace(".parquet", ".csv")
        csv.write_single_csv(spark.read.parquet(path), target)
        csv_paths.append(target)
    from_parquet = {r.report: r.rows for r in batch.run_report_batch(spark, *paths, f"{scratch}/a").collect()}
    from_csv = {r.report: r.rows for r in batch.run_report_batch(spark, *csv_paths, f"{scratch}/b", fmt="csv").collect()}
    assert from_csv == from_parquet
    for spec in batch.REPORTS:
        a = sorted(tuple(r) for r in csv.read_csv_text(spark, f"{scratch}/a/{spec.folder}").collect())
        b = sorted(tuple(r) for r in csv.read_csv_text(spark, f"{scratch}/b/{spec.folder}").collect())
        assert a == b, spec.folder


def test_csv_reader_accepts_glob_paths(spark, scratch):
    for name in ("a", "b"):
        csv.write_single_csv(spark.createDataFrame([(name,)], "x string"), f"{scratch}/{name}")
    assert sorted(r.x for r in csv.read_csv_text(spark, f"{scratch}/*/part-*.csv").collect()) == ["a", "b"]
    with pytest.raises(ValueError):
        csv.read_csv_text(spark, f"{scratch}/nothing-*/part-*.csv")


def test_command_line_runs_the_reports_and_reports_failures(spark, scratch, capsys):
    from telesales import cli

    paths = _write_inputs(spark, scratch)
    out = f"{scratch}/reports"
    assert cli.main([*paths, out], spark=spark) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {spec.folder for spec in batch.REPORTS}
    assert printed["it_data"] == "2"
    assert cli.main([paths[0], paths[1], f"{scratch}/missing.parquet", f"{scratch}/other"], spark=spark) == 1
    assert not os.path.exists(f"{scratch}/other")


def test_large_tables_are_written_as_several_csv_files(spark, scratch):
    made = [(i, None if i % 7 == 0 else f' a "{i}",\nb ') for i in range(100)]
    table = spark.createDataFrame(made, "id long, note string").coalesce(1)
    csv.write_csv(table, f"{scratch}/t", rows_per_file=30)
    assert len(storage.data_files(spark, f"{scratch}/t")) == 4
    back = csv.read_csv_typed(spark, f"{scratch}/t", table.schema)
    assert sorted(back.collect(), key=lambda r: r.id) == made
