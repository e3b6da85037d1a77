"""Column expressions, all built from Spark's own functions so they stay in
whole-stage code generation."""

from telesales.functions.expressions import (
    POSTCODE_PATTERN,
    TOWN_PATTERN,
    amount_as_double,
    amount_as_money,
    extract_first_match,
    format_amount,
    iso_weekday,
    month_start,
    name_key,
    ratio_percent,
    truncate_to_long,
    utc_date,
    utc_hour,
)
