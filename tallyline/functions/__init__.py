"""Column-level functions. Every function takes and returns ``Column`` objects
and stays inside Spark's built-in expressions (no Python UDFs)."""

from tallyline.functions.dates import (
    feed_period,
    first_ten_date,
    date_from_serial,
    quarter_label,
    quarter_start,
    release_period,
    release_period_ok,
    date_from_label,
)
from tallyline.functions.numbers import (
    PLAIN_NUMBER,
    plain_number,
    grouped_number,
    nan_to_null,
    round_half_even,
    safe_growth,
)
from tallyline.functions.formats import format_number_text, format_date_text, spreadsheet_date_pattern

__all__ = [
    "feed_period",
    "first_ten_date",
    "date_from_serial",
    "quarter_label",
    "quarter_start",
    "release_period",
    "release_period_ok",
    "date_from_label",
    "PLAIN_NUMBER",
    "plain_number",
    "grouped_number",
    "nan_to_null",
    "round_half_even",
    "safe_growth",
    "format_number_text",
    "format_date_text",
    "spreadsheet_date_pattern",
]
