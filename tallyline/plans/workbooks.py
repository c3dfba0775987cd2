"""Jobs over landed workbook cells (``sheet_cells``) and published history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import date_from_serial, quarter_label
from tallyline.functions.numbers import round_half_even
from tallyline.operators import series as S
from tallyline.operators.clean import drop_sparse, filter_period
from tallyline.sources import sheets as X
from tallyline.sources.tables import read_table


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_cells")


def read_sheet_range(spark: SparkSession, root: str, sheet: str = "Unemployment", skip: int = 3,
                     first_col: int = 1, last_col: int = 3) -> DataFrame:
    """A named sheet of every workbook below its banner rows, limited to a column range."""
    return X.read_sheet_range(_cells(spark, root), sheet, skip, first_col, last_col)


def unemployment_rates(cells: DataFrame) -> DataFrame:
    """Quarterly unemployment rate of each region beside the rest of its country."""
    files = cells.where(F.col("file_name").rlike(r"^[^/]+/unemployment-.*\.xlsx$") & (F.col("sheet_name") == "Unemployment"))
    region = files.where((F.col("row_no") == 4) & (F.col("col_no") == 2)).select(
        "file_name", "sheet_no", F.col("cell_value").alias("region")
    )
    rows = X.pivot_rows(
        files.where(F.col("row_no") >= 5),
        {1: ("__serial", X.cell_number()), 2: ("region_rate", X.cell_number()), 3: ("rest_rate", X.cell_number())},
    ).dropna("any", subset=["__serial", "region_rate", "rest_rate"])
    out = rows.join(region, ["file_name", "sheet_no"], "left").withColumn("date", date_from_serial("__serial"))
    return out.select(
        X.office_of("file_name").alias("office"), "region", "date", quarter_label("date").alias("quarter"),
        "region_rate", "rest_rate",
    )


def regional_unemployment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly unemployment rate of each region beside the rest of its country."""
    return unemployment_rates(_cells(spark, root))


def confidence_series(cells: DataFrame, since: str = "2000-01-01") -> DataFrame:
    """Consumer and business confidence from each office's survey workbook."""
    files = cells.where(F.col("file_name").rlike(r"^[^/]+/confidence-survey\.xlsx$") & (F.col("sheet_name") == "Confidence"))
    rows = X.pivot_rows(
        files.where(F.col("row_no") >= 8),
        {1: ("__serial", X.cell_number()), 2: ("consumer_index", X.cell_number()), 3: ("business_confidence", X.cell_number())},
    )
    rows = drop_sparse(rows, 2, ["__serial", "consumer_index", "business_confidence"])
    kept = filter_period(rows.withColumn("date", date_from_serial("__serial")), "date", start=since)
    return kept.select(
        X.office_of("file_name").alias("office"), "date", quarter_label("date").alias("quarter"),
        "consumer_index", "business_confidence",
    )


def confidence_indices(spark: SparkSession, root: str, since: str = "2000-01-01") -> DataFrame:
    """Consumer and business confidence series from a start date."""
    return confidence_series(_cells(spark, root), since)


def validate_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Layout check of every landed workbook."""
    return X.layout_report(_cells(spark, root))


def _patronage_cells(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("file_name").contains("/patronage-"))


def stack_workbook_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet of each patronage workbook stacked in sheet order, columns by header."""
    return X.stack_sheets(_patronage_cells(_cells(spark, root)), header_row=5, by_header=True)


def smoothed_boardings(stacked: DataFrame) -> DataFrame:
    """Reverse the stacked (newest-first) sequence and add the rounded 7-row mean."""
    oldest_first = S.reverse_order(stacked.drop("seq"), ["file_name"], ["sheet_no", "row_no"], out="seq")
    oldest_first = oldest_first.withColumn("seq", F.col("seq").cast("bigint"))
    smooth = S.rolling_mean(oldest_first, ["total"], 7, ["file_name"], "seq", out={"total": "smoothed"})
    return smooth.withColumn("smoothed", round_half_even("smoothed"))


def patronage_smoothed(spark: SparkSession, root: str) -> DataFrame:
    """Oldest-first daily boardings of every patronage workbook with the rounded 7-row mean."""
    stacked = X.stack_sheets(_patronage_cells(_cells(spark, root)), header_row=5, by_header=True)
    return smoothed_boardings(stacked).select("file_name", "seq", "business_date", "total", "smoothed")
