"""Column expressions on hand-built rows, dirty ones included.

Amount texts and addresses are made up for the tests, deliberately dirty
ones included.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from telesales import functions as fx


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_amount_as_money_accepts_only_plain_amounts(spark):
    texts = ["80976.14", "67580", "4643.5", " 12.00 ", "-250", "1.234,56", "€ 250", "n/a", "-", "", None,
             "1e5", "+5", "12.345", "62701,86"]
    got = [r[0] for r in _one_col(spark, texts).select(fx.amount_as_money("s")).collect()]
    assert got == [Decimal("80976.14"), Decimal("67580.00"), Decimal("4643.50"), Decimal("12.00"),
                   Decimal("-250.00"), None, None, None, None, None, None, None, None, None, None]


def test_amount_as_double_accepts_signed_numbers(spark):
    texts = ["67580", "4643.5", " 12.00 ", "-250.00", "+7", "n/a", "-", "", "1,5", "€ 250", None, ".5"]
    got = [r[0] for r in _one_col(spark, texts).select(fx.amount_as_double("s")).collect()]
    assert got == [67580.0, 4643.5, 12.0, -250.0, 7.0, None, None, None, None, None, None, None]


def test_format_amount_rounds_half_to_even_with_grouping(spark):
    df = spark.createDataFrame(
        [(Decimal(x),) if x is not None else (None,) for x in ["0.5", "1.5", "2.5", "1234568.5", "-1250", "-0.4", None]],
        "a decimal(18,2)",
    )
    got = [r[0] for r in df.select(fx.format_amount("a")).collect()]
    assert got == ["0", "2", "2", "1,234,568", "-1,250", "0", None]


def test_ratio_percent_truncates_after_multiplying(spark):
    df = spark.createDataFrame([(6561, 9117), (29, 50), (57, 100), (1, 0), (None, 5), (120, 100)], "a long, b long")
    got = [r[0] for r in df.select(fx.ratio_percent("a", "b")).collect()]
    assert got == [71, 57, 56, None, None, 120]


def test_truncate_to_long_handles_large_totals(spark):
    df = spark.createDataFrame([(Decimal("3000000000.99"),), (Decimal("-2.7"),)], "a decimal(18,2)")
    assert [r[0] for r in df.select(fx.truncate_to_long("a")).collect()] == [3000000000, -2]


def test_postcode_pattern_has_no_word_boundaries(spark):
    texts = ["1234AB", "1234 ab", "123456 ABC", None, "Merdreef 70, 3453 EB, Westkerke", "Postbus 108858 WJC, Kapwijk", ""]
    got = [r[0] for r in _one_col(spark, texts).select(fx.extract_first_match("s", fx.POSTCODE_PATTERN)).collect()]
    assert got == ["1234AB", "", "3456 AB", None, "3453 EB", "8858 WJ", ""]


def test_town_pattern_takes_text_after_last_comma(spark):
    texts = ["4893 FF, Oss", "Oss", "Street 1, 1234 AB,", "", None]
    got = [r[0] for r in _one_col(spark, texts).select(fx.extract_first_match("s", fx.TOWN_PATTERN)).collect()]
    assert got == [" Oss", "Oss", "", "", None]


def test_utc_parts_ignore_session_time_zone(spark):
    ts = dt.datetime(2026, 1, 4, 23, 30, tzinfo=dt.timezone.utc)  # a Sunday, late evening UTC
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(
            fx.utc_date("t").alias("d"), fx.utc_hour("t").alias("h"), fx.iso_weekday(fx.utc_date("t")).alias("w")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == dt.date(2026, 1, 4)
    assert row["h"] == 23
    assert row["w"] == 7


def test_month_start(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 31),)], "d date")
    assert df.select(fx.month_start(F.col("d"))).first()[0] == dt.date(2026, 3, 1)
