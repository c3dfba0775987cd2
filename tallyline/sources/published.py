"""Tables published by earlier runs, read back from their display text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_layouts
from tallyline.functions.numbers import grouped_number

# Published dates, tried in this order; slashes after a two-digit number mean day first.
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
]
CELL_COLUMNS = ["workbook", "sheet_no", "row_no", "col_no", "cell_text"]


def named_cells(cells: DataFrame) -> DataFrame:
    """Data cells (row 1 on) with the column name from row 0 of the same slot."""
    header = cells.where(F.col("row_no") == 0).select("workbook", "sheet_no", "col_no", F.col("cell_text").alias("column"))
    body = cells.where(F.col("row_no") >= 1)
    return body.join(header, ["workbook", "sheet_no", "col_no"], "left")


def history_table(cells: DataFrame, workbook_part: str = "-dashboard-transport-", slot: int = 2) -> DataFrame:
    """Typed rows of a published history slot: Date, 2019 and 2022 columns."""
    chosen = cells.where(F.col("workbook").contains(workbook_part) & (F.col("sheet_no") == slot))
    named = named_cells(chosen)
    text = F.nullif(F.col("cell_text"), F.lit(""))
    rows = named.groupBy("workbook", "row_no").agg(
        *[F.max(F.when(F.col("column") == name, text)).alias(alias) for name, alias in
          [("Date", "__date"), ("2019", "__2019"), ("2022", "__2022")]]
    )
    return rows.select(
        "workbook", F.col("row_no").cast("int"), parse_layouts(F.trim("__date"), DATE_LAYOUTS).alias("date"),
        grouped_number("__2019").alias("v2019"), grouped_number("__2022").alias("v2022"),
    )
