"""Declared schemas of the inputs.

Inputs are always read with these schemas, never inferred, so a changed
delivery fails loudly at the scan instead of silently changing types.
"""

from pyspark.sql import types as T

EMPLOYEE_CALLS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("calls_made", T.LongType()),
        T.StructField("calls_successful", T.LongType()),
    ]
)

EMPLOYEE_SALES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("sales_amount", T.StringType()),
    ]
)

SALES_CALLS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("caller_id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("product_sold", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("call_time", T.TimestampType()),
    ]
)

CALL_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("caller_id", T.LongType()),
        T.StructField("company", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("duration_s", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

COUNTRY_ALIASES = T.StructType([T.StructField("alias", T.StringType()), T.StructField("country", T.StringType())])

BY_TABLE = {
    "employee_calls": EMPLOYEE_CALLS,
    "employee_sales": EMPLOYEE_SALES,
    "sales_calls": SALES_CALLS,
    "call_attempts": CALL_ATTEMPTS,
    "country_aliases": COUNTRY_ALIASES,
}

# Outcomes the phone system reports; anything else is not a known outcome.
OUTCOMES = ["sale", "no_sale", "no_answer", "busy", "voicemail"]
