"""Jobs over cross-tab CSV lines (``crosstab_lines``): weekly card spending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import date_from_label
from tallyline.operators.series import assign_year
from tallyline.sources import crosstab as C
from tallyline.sources.sheets import office_of
from tallyline.sources.tables import read_table

# Year-less weekly labels start in 2020; positions 48 and 100 start 2021 and 2022.
FIRST_YEAR = 2020
YEAR_BREAKS = [48, 100]


def read_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tab CSV files as long rows with their header position."""
    rows = C.long_rows(read_table(spark, root, "crosstab_lines"))
    return rows.select("file_name", "row_label", "col_no", "header", "value")


def card_spending(lines: DataFrame) -> DataFrame:
    """Weekly card-spend change of each region beside the national total."""
    rows = C.long_rows(lines).withColumn("office", office_of("file_name"))
    name = F.substring_index(F.col("file_name"), "/", -1)
    regional = rows.where(name == "card-spend-regional-weekly.csv")
    national = rows.where((name == "card-spend-national-weekly.csv") & (F.col("row_label") == "Total")).select(
        "office", "col_no", (F.col("value") / 100).alias("national_change")
    )
    dated = regional.withColumn("date", date_from_label(F.col("header"), assign_year("col_no", FIRST_YEAR, YEAR_BREAKS)))
    out = dated.join(national, ["office", "col_no"], "left")
    return out.select(
        "office", F.col("row_label").alias("region"), "date", (F.col("value") / 100).alias("region_change"),
        "national_change",
    )


def card_spending_index(spark: SparkSession, root: str) -> DataFrame:
    """Weekly card-spend change per region beside the national total."""
    return card_spending(read_table(spark, root, "crosstab_lines"))
