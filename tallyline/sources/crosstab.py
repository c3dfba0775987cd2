"""Cross-tab CSV lines (``crosstab_lines``) -> long rows.

Files whose header carries the dates: line 1 is ``Category,Unit,`` and then
year-less labels; every other line is a row label, a unit and one value per
label. Header order is the only record of time order, so each value keeps
its 0-based position ``col_no``. Reading the header as data (instead of as
column names) also keeps repeated labels distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import plain_number

# A comma outside double quotes.
CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def clean_line(c) -> Column:
    """Drop a leading byte-order mark and trailing carriage returns."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, "^\ufeff", ""), "\r+$", "")


def unquote(c: Column) -> Column:
    """A CSV field without its enclosing quotes; doubled quotes become one."""
    return F.when(c.rlike(r'^".*"$'), F.regexp_replace(F.regexp_extract(c, r'^"(.*)"$', 1), '""', '"')).otherwise(c)


def split_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines as ``file_name, line_no, fields`` (array of unquoted text)."""
    text = clean_line("line_text")
    kept = lines.select("file_name", "line_no", text.alias("__line")).where(F.col("__line") != "")
    return kept.select(
        "file_name", "line_no", F.transform(F.split(F.col("__line"), CSV_SPLIT), unquote).alias("fields")
    )


def long_rows(lines: DataFrame) -> DataFrame:
    """One row per body field from the third on: file_name, line_no, row_label,
    col_no, header and value (plain decimal number, else NULL)."""
    split = split_lines(lines)
    header = split.where(F.col("line_no") == 1).select(
        "file_name", F.posexplode(F.slice("fields", 3, F.greatest(F.size("fields") - 2, F.lit(0)))).alias("col_no", "header")
    )
    body = split.where(F.col("line_no") != 1).select(
        "file_name", "line_no", F.col("fields")[0].alias("row_label"),
        F.posexplode(F.slice("fields", 3, F.greatest(F.size("fields") - 2, F.lit(0)))).alias("col_no", "__text"),
    )
    joined = body.join(header, ["file_name", "col_no"], "left")
    return joined.select(
        "file_name", "line_no", "row_label", F.col("col_no").cast("int"), "header",
        plain_number("__text").alias("value"),
    )
