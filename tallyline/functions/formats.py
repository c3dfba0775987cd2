"""Spreadsheet-style display formats rendered as text.

Published values keep their types; these helpers only build display text
for dashboards that show cells as formatted strings.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet number formats used by the dashboards and the decimals each shows.
NUMBER_FORMATS = {"#,##0": 0, "0.0": 1, "$#,###": 0}
# Spreadsheet percent formats and the decimals each shows.
PERCENT_FORMATS = {"0%": 0, "0.0%": 1, "#0.0%": 1}
# Spreadsheet date formats used by the dashboards.
DATE_FORMATS = ["dd-mmm", "dd-mmm-yy", "yyyy-mm-dd"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _round_away(x: Column, digits: int) -> Column:
    # Spreadsheets round ties away from zero; F.round is HALF_UP on magnitude.
    return F.round(x, digits)


def format_number_text(c, pattern: str = "#,##0") -> Column:
    """Render a number as a spreadsheet would show it under ``pattern``; NULL stays NULL."""
    x = _col(c).cast("double")
    return F.when(x.isNotNull(), _number_text(x, pattern))


def _number_text(x: Column, pattern: str) -> Column:
    if pattern in NUMBER_FORMATS:
        digits = NUMBER_FORMATS[pattern]
        r = _round_away(x, digits)
        if pattern == "0.0":
            return F.format_string("%.1f", r)
        text = F.format_number(r, digits)
        if pattern.startswith("$"):
            return F.when(r < 0, F.concat(F.lit("-$"), F.regexp_replace(text, "^-", ""))).otherwise(
                F.concat(F.lit("$"), text)
            )
        return text
    if pattern in PERCENT_FORMATS:
        digits = PERCENT_FORMATS[pattern]
        r = _round_away(x * F.lit(100.0), digits)
        return F.concat(F.format_string(f"%.{digits}f", r), F.lit("%"))
    raise ValueError(f"unsupported number format {pattern!r}")


def spreadsheet_date_pattern(pattern: str) -> str:
    """Translate a spreadsheet date format to a Spark datetime pattern.

    ``mmm`` is a month name and ``mm`` a month number in spreadsheets; in
    Spark ``mm`` means minutes, so both are rewritten."""
    out = re.sub(r"m{3,}", "MMM", pattern)
    return out.replace("mm", "MM")


def format_date_text(c, pattern: str = "dd-mmm-yy") -> Column:
    """Render a date as a spreadsheet would show it under ``pattern``."""
    return F.date_format(_col(c), spreadsheet_date_pattern(pattern))
