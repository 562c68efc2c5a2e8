"""Column expressions shared by the operators (all built-in Spark SQL)."""

from lakeward.functions.json import (
    array_items,
    is_object,
    json_string,
    one_document,
    page_items,
    string_field,
)
from lakeward.functions.text import (
    blank_to_null,
    iso_timestamp,
    lower_trim,
    round_half_up,
    strip_ws,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
)

__all__ = [
    "array_items",
    "blank_to_null",
    "is_object",
    "iso_timestamp",
    "json_string",
    "lower_trim",
    "one_document",
    "page_items",
    "round_half_up",
    "string_field",
    "strip_ws",
    "utc_date",
    "utc_hour_of_day",
    "utc_hour_start",
]
