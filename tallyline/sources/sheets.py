"""Workbook cells (``sheet_cells``) -> typed tables.

Workbooks land as one row per non-empty cell with its sheet, row, column,
cell type and number format. Readers select a sheet, skip banner rows, find
columns by position or header text and type the cells. Dates are day
serials counted from 1899-12-30 under a date number format.

Every reader works on the whole cell table at once: rows of all workbooks
are aggregated in parallel, keyed by ``(file_name, sheet_no, row_no)``, so a
workbook is never collected into one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import date_from_serial

DATE_FORMAT = r"y|d|mmm"
SHEET_ROW = ["file_name", "sheet_no", "row_no"]


def office_of(file_name) -> Column:
    """The office prefix of a landed file name (text before the first '/')."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def cell_number() -> Column:
    """The cell as a number when it is a number cell, else NULL."""
    return F.when(F.col("cell_type") == "n", F.col("cell_value").try_cast("double"))


def cell_date() -> Column:
    """The cell as a date when it is a number cell with a date format."""
    return F.when(F.col("number_format").rlike(DATE_FORMAT), date_from_serial(cell_number()))


def read_sheet_range(cells: DataFrame, sheet: str = "Unemployment", skip: int = 3, first_col: int = 1, last_col: int = 3) -> DataFrame:
    """Cells of a named sheet below its banner rows, limited to a column range.

    Row ``skip + 1`` is the header. Every later row with a cell in the range
    yields one row per column of the range; a missing header cell is named
    ``Unnamed: k`` (k counted from the first column of the range)."""
    in_range = cells.where((F.col("sheet_name") == sheet) & F.col("col_no").between(first_col, last_col))
    header_row = skip + 1
    headers = in_range.where(F.col("row_no") == header_row).select(
        "file_name", "sheet_no", "col_no", F.col("cell_value").alias("header")
    )
    body = in_range.where(F.col("row_no") > header_row)
    rows = body.select(*SHEET_ROW).distinct().withColumn(
        "col_no", F.explode(F.sequence(F.lit(first_col), F.lit(last_col)))
    )
    typed = body.select(
        *SHEET_ROW, "col_no", F.col("cell_value").alias("text"), cell_number().alias("number"), cell_date().alias("date")
    )
    grid = rows.join(typed, [*SHEET_ROW, "col_no"], "left").join(headers, ["file_name", "sheet_no", "col_no"], "left")
    unnamed = F.concat(F.lit("Unnamed: "), (F.col("col_no") - F.lit(first_col)).cast("string"))
    return grid.select(
        "file_name", F.col("row_no").cast("int"), F.col("col_no").cast("int"),
        F.coalesce(F.col("header"), unnamed).alias("header"), "text", "number", "date",
    )


def pivot_rows(cells: DataFrame, columns: Mapping[int, tuple[str, Column]]) -> DataFrame:
    """One row per sheet row with a column per declared position.

    ``columns`` maps a column number to (name, value expression)."""
    aggs = [F.max(F.when(F.col("col_no") == n, expr)).alias(name) for n, (name, expr) in columns.items()]
    return cells.where(F.col("col_no").isin(list(columns))).groupBy(*SHEET_ROW).agg(*aggs)


def header_positions(cells: DataFrame, header_row: int, names: Mapping[str, str]) -> DataFrame:
    """Per sheet, the column number of each header text (first if repeated)."""
    hdr = cells.where((F.col("row_no") == header_row) & F.col("cell_value").isin(list(names)))
    return hdr.groupBy("file_name", "sheet_no").agg(
        *[F.min(F.when(F.col("cell_value") == text, F.col("col_no"))).alias(alias) for text, alias in names.items()]
    )


def stack_sheets(cells: DataFrame, header_row: int = 5, by_header: bool = True) -> DataFrame:
    """Stack every sheet of each workbook in sheet order, with ``seq`` (0-based).

    Columns ``Business Date`` and ``Total`` are found by header text, or by
    position 1 and 5 when ``by_header`` is false. One row per sheet row below
    the header that has at least one cell."""
    body = cells.where(F.col("row_no") > header_row)
    if by_header:
        pos = header_positions(cells, header_row, {"Business Date": "__date_col", "Total": "__total_col"})
        body = body.join(pos, ["file_name", "sheet_no"], "left")
    else:
        body = body.withColumns({"__date_col": F.lit(1), "__total_col": F.lit(5)})
    value = F.col("cell_value").try_cast("double")
    rows = body.groupBy(*SHEET_ROW).agg(
        F.max(F.when(F.col("col_no") == F.col("__date_col"), value)).alias("__serial"),
        F.max(F.when(F.col("col_no") == F.col("__total_col"), value)).alias("total"),
    )
    w = Window.partitionBy("file_name").orderBy("sheet_no", "row_no")
    return rows.select(
        "file_name", F.col("sheet_no").cast("int"), F.col("row_no").cast("int"),
        (F.row_number().over(w) - 1).cast("bigint").alias("seq"),
        date_from_serial(F.col("__serial")).alias("business_date"), "total",
    )


def layout_report(cells: DataFrame) -> DataFrame:
    """Check every workbook against the layout its reader expects.

    kind comes from the file name; the checked sheets are ``Unemployment``
    (header row 4), ``Confidence`` (header row 7) or every sheet of a
    patronage workbook (header row 5)."""
    f = F.col("file_name")
    kind = (
        F.when(f.contains("/unemployment-"), "unemployment")
        .when(f.contains("/confidence-"), "confidence")
        .when(f.contains("/patronage-"), "patronage")
        .otherwise("other")
    )
    hdr = F.when(F.col("kind") == "unemployment", 4).when(F.col("kind") == "confidence", 7).when(F.col("kind") == "patronage", 5)
    checked = (
        F.when(F.col("kind") == "unemployment", F.col("sheet_name") == "Unemployment")
        .when(F.col("kind") == "confidence", F.col("sheet_name") == "Confidence")
        .when(F.col("kind") == "patronage", F.lit(True))
        .otherwise(F.lit(False))
    )
    c = cells.withColumn("kind", kind).withColumn("__hdr", hdr).withColumn("__checked", checked)
    files = c.groupBy("file_name", "kind").agg(F.count(F.lit(1)).alias("__cells"))
    at_header = F.col("row_no") == F.col("__hdr")
    is_text = F.col("cell_type") == "s"
    sheets = c.where(F.col("__checked")).groupBy("file_name", "sheet_no", "kind").agg(
        F.max(at_header & (F.col("col_no") == 2) & is_text).alias("__c2"),
        F.max(at_header & (F.col("col_no") == 3) & is_text).alias("__c3"),
        F.max(at_header & (F.col("cell_value") == "Business Date")).alias("__bd"),
        F.max(at_header & (F.col("cell_value") == "Total")).alias("__tot"),
        F.count_distinct(
            F.when((F.col("row_no") > F.col("__hdr")) & (F.col("col_no") == 1) & (F.col("cell_type") == "n"), F.col("row_no"))
        ).alias("__rows"),
    )
    sheet_ok = F.when(F.col("kind") == "patronage", F.col("__bd") & F.col("__tot")).otherwise(F.col("__c2") & F.col("__c3"))
    per_file = sheets.withColumn("__ok", sheet_ok).groupBy("file_name").agg(
        F.min(F.col("__ok").cast("int")).alias("__all_ok"), F.sum("__rows").alias("__rows")
    )
    out = files.join(per_file, "file_name", "left")
    return out.select(
        "file_name", "kind",
        ((F.col("kind") != "other") & F.coalesce(F.col("__all_ok") == 1, F.lit(False))).alias("layout_ok"),
        F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("data_rows"),
    )


def valid_cells(cells: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Cells of workbooks that pass their layout check; readers fed from this
    never see a workbook whose layout changed. ``report`` is the layout report, if it is at hand."""
    ok = (layout_report(cells) if report is None else report).where(F.col("layout_ok")).select("file_name")
    return cells.join(ok, "file_name", "left_semi")
