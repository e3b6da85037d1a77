"""Column expressions used by the reports.

All of them are compositions of built-in Spark SQL functions: they run in the
JVM, inside whole-stage code generation, and never raise on dirty input --
text that is not a number becomes NULL instead of failing the job, whatever
the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Dutch postcode: four digits, at most one white-space character, two
# capital letters.  Unanchored on purpose: '123456 ABC' yields '3456 AB'.
POSTCODE_PATTERN = r"\d{4}\s?[A-Z]{2}"

# The town part of an address: the characters after the last comma.
TOWN_PATTERN = r"[^,]+$"

# Amount text accepted as money: optional minus, digits, optionally a point
# and one or two decimals, with surrounding white space allowed.
_MONEY_TEXT = r"^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$"

# Amount text accepted as a plain number: optional sign, digits, optionally a
# point and digits, with surrounding white space allowed.
_NUMBER_TEXT = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_as_money(text: Column | str) -> Column:
    """Amount text as DECIMAL(18,2); NULL unless it is ``-?digits[.d{1,2}]``.

    Decimal commas, thousands separators, currency signs and junk such as
    'n/a' or '-' give NULL.  Amounts beyond DECIMAL(18,2) also give NULL.
    """
    clean = F.regexp_extract(_col(text), _MONEY_TEXT, 1)
    return F.when(clean != "", clean).try_cast("decimal(18,2)")


def amount_as_double(text: Column | str) -> Column:
    """Amount text as a double; NULL unless it is ``[+-]digits[.digits]``."""
    clean = F.regexp_extract(_col(text), _NUMBER_TEXT, 1)
    return F.when(clean != "", clean).try_cast("double")


def format_amount(amount: Column | str) -> Column:
    """Whole euros, rounded half to even, with a comma every three digits.

    ``1234567.5`` gives ``'1,234,568'``, ``2.5`` gives ``'2'`` and ``-1250``
    gives ``'-1,250'``; NULL stays NULL.
    """
    return F.format_number(F.bround(_col(amount), 0), 0)


def ratio_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` in double precision, truncated to a long.

    The order of operations is fixed: 29 of 50 gives 57 and 57 of 100 gives
    56, as floating point dictates.  A zero or NULL denominator gives NULL.
    """
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return truncate_to_long(ratio * F.lit(100.0))


def truncate_to_long(value: Column | str) -> Column:
    """Truncate toward zero into a long; NULL when out of range or not finite."""
    return _col(value).try_cast("long")


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """The first whole match of a Java regular expression, '' when none, NULL for NULL."""
    return F.regexp_extract(_col(text), pattern, 0)


def name_key(name: Column | str) -> Column:
    """A company or product name by which its spellings are equal: lower case, no surrounding spaces."""
    return F.lower(F.trim(_col(name)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_HOUR), F.lit(24)).cast("long")


def iso_weekday(day: Column | str) -> Column:
    """ISO day of the week of a date: 1 = Monday ... 7 = Sunday."""
    # 1970-01-01 was a Thursday (ISO day 4).
    return (F.pmod(F.unix_date(_col(day)) + F.lit(3), F.lit(7)) + F.lit(1)).cast("long")


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")
