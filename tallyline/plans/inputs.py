"""The check before the daily refresh: can each landed input be used, and how recent is it?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import date_from_label, date_from_serial
from tallyline.operators.series import assign_year
from tallyline.plans.crosstabs import FIRST_YEAR, YEAR_BREAKS
from tallyline.plans.published import TRANSPORT
from tallyline.sources import crosstab as C
from tallyline.sources import mobility as M
from tallyline.sources import observations as O
from tallyline.sources import published as P
from tallyline.sources import sheets as X
from tallyline.sources.tables import read_table

# The slots of the daily dashboard that each kind of input feeds.
DEPENDENT_SLOTS = {"workbook": [0, 5], "mobility": [1], "feed": [2, 3], "card_spending": [4], "history": [5]}


def _workbooks(cells: DataFrame, layouts: DataFrame | None) -> DataFrame:
    """Survey and patronage workbooks: usable when their layout is as expected."""
    header = F.when(F.col("file_name").contains("/patronage-"), 5).when(F.col("sheet_name") == "Confidence", 7)
    dates = cells.where((F.col("col_no") == 1) & (F.col("row_no") > header)).groupBy("file_name").agg(F.max(date_from_serial(X.cell_number())).alias("latest"))
    kinds = (X.layout_report(cells) if layouts is None else layouts).where(F.col("kind").isin("confidence", "patronage"))
    return kinds.join(dates, "file_name", "left").select(F.lit("workbook").alias("source"), F.col("file_name").alias("item"), F.col("layout_ok").alias("usable"), "latest")


def _dated(source: str, item, rows: DataFrame, date) -> DataFrame:
    """Inputs that are usable when they hold a date; those without one keep their row."""
    latest = rows.groupBy((F.col(item) if isinstance(item, str) else item).alias("item")).agg(F.max(date).alias("latest"))
    return latest.select(F.lit(source).alias("source"), "item", F.col("latest").isNotNull().alias("usable"), "latest")


def _card_files(lines: DataFrame) -> DataFrame:
    lines = lines.where(F.col("file_name").endswith("-weekly.csv"))
    values = C.long_rows(lines).where(F.col("value").isNotNull())
    dated = values.select("file_name", date_from_label(F.col("header"), assign_year("col_no", FIRST_YEAR, YEAR_BREAKS)).alias("date"))
    every = lines.select("file_name", F.lit(None).cast("date").alias("date"))
    return _dated("card_spending", "file_name", every.unionByName(dated), F.col("date"))


def _feeds(obs: DataFrame, current: DataFrame | None) -> DataFrame:
    """Feed data sets by service. Records without a readable period count as landed, not as data."""
    used, names = F.col("resource_id").isin("TRF01", "ARR02"), ["service", "resource_id"]
    current = O.current_observations(obs.where(used)) if current is None else current.where(used)
    every = obs.where(used).select(*names, F.lit(None).cast("date").alias("period"))
    rows = every.unionByName(current.where(F.col("value").isNotNull()).select(*names, "period"))
    latest = rows.groupBy(*names).agg(F.max("period").alias("period"))
    return _dated("feed", F.concat_ws(" ", *names), latest, F.col("period"))


def _histories(cells: DataFrame) -> DataFrame:
    cells = cells.where(F.col("workbook").contains(TRANSPORT))
    every = cells.select("workbook", F.lit(None).cast("date").alias("date"))
    return _dated("history", "workbook", every.unionByName(P.history_table(cells).select("workbook", "date")), F.col("date"))


def check_daily_inputs(spark: SparkSession, root: str, current: DataFrame | None = None, layouts: DataFrame | None = None) -> DataFrame:
    """Every input of the daily refresh with whether it can be used and its latest date.

    ``current`` holds the current feed values and ``layouts`` the layout report of the workbooks, if they are at hand."""
    movement = read_table(spark, root, "mobility_daily")
    parts = [
        _workbooks(read_table(spark, root, "sheet_cells"), layouts),
        _dated("mobility", "country_region_code", movement, M.report_date("date")),
        _feeds(read_table(spark, root, "observations"), current),
        _card_files(read_table(spark, root, "crosstab_lines")),
        _histories(read_table(spark, root, "published_cells")),
    ]
    return reduce(DataFrame.unionByName, parts)


def held_slots(report: DataFrame) -> set[int]:
    """Slots of the daily dashboard to leave as they are: a kind of input that they need has nothing usable."""
    usable = {r.source for r in report.where("usable").select("source").distinct().collect()}  # at most five kinds
    return {slot for source, slots in DEPENDENT_SLOTS.items() if source not in usable for slot in slots}
