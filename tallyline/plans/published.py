"""Jobs over tables published by earlier runs (``published_cells``).

The landed ``published_cells`` table is read-only input. Refreshed slots are
written to a slot store (``tallyline.sinks.publish``) as new committed
versions, never over the table being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_layouts
from tallyline.functions.formats import format_number_text
from tallyline.functions.numbers import grouped_number
from tallyline.plans.workbooks import smoothed_boardings
from tallyline.sinks import publish as K
from tallyline.sinks import storage
from tallyline.sources import published as P
from tallyline.sources import sheets as X
from tallyline.sources.tables import read_table

TRANSPORT = "-dashboard-transport-"
HISTORY_SLOT = 2


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "published_cells")


def read_published_table(spark: SparkSession, root: str, workbook_part: str = TRANSPORT, slot: int = HISTORY_SLOT) -> DataFrame:
    """A published slot read back from display text into typed columns."""
    return P.history_table(_cells(spark, root), workbook_part, slot)


def _chosen(slots: Sequence[tuple[str, int]] | None):
    """The slots to clear: given (workbook, slot) pairs, or by default slot 0
    of every transport dashboard workbook."""
    if slots is None:
        return F.col("workbook").contains(TRANSPORT) & (F.col("sheet_no") == 0)
    chosen = F.lit(False)
    for wb, n in slots:
        chosen = chosen | ((F.col("workbook") == wb) & (F.col("sheet_no") == n))
    return chosen


def cleared_cells(cells: DataFrame, slots: Sequence[tuple[str, int]] | None = None) -> DataFrame:
    """Published cells after emptying the chosen slots (their header row stays)."""
    return cells.where(~_chosen(slots) | (F.col("row_no") == 0)).select(*P.CELL_COLUMNS)


def clear_published(spark: SparkSession, root: str, slots: Sequence[tuple[str, int]] | None = None) -> DataFrame:
    """Published cells with the chosen slots emptied, column names kept."""
    return cleared_cells(_cells(spark, root), slots)


def write_cleared_slots(spark: SparkSession, root: str, store: str, slots: Sequence[tuple[str, int]] | None = None) -> None:
    """Write the cleared slots (header rows only) to ``store``; other slots untouched."""
    cells = _cells(spark, root)
    K.publish_cells(spark, cells.where(_chosen(slots) & (F.col("row_no") == 0)), store)


# --- patronage history refresh ---------------------------------------------------


def fresh_patronage(sheet_cells: DataFrame, year: int = 2022) -> DataFrame:
    """Smoothed daily boardings of ``year`` per operator workbook, numbered from 0,
    keyed by the dashboard workbook the history lives in."""
    files = sheet_cells.where(F.col("file_name").rlike(r"^[^/]+/patronage-.*\.xlsx$"))
    stacked = X.stack_sheets(files, header_row=5, by_header=False)
    smooth = smoothed_boardings(stacked).where(F.year("business_date") == year)
    numbered = smooth.withColumn(
        "pos", F.row_number().over(Window.partitionBy("file_name").orderBy("seq")) - 1
    )
    suffix = F.regexp_extract(F.col("file_name"), r"/patronage-(.*)\.xlsx$", 1)
    workbook = F.concat(F.lower(X.office_of("file_name")), F.lit(TRANSPORT), suffix)
    return numbered.select(workbook.alias("workbook"), "pos", "smoothed")


def history_rows(cells: DataFrame) -> DataFrame:
    """Typed rows of each transport workbook's history slot (Date read as yyyy-MM-dd only)."""
    chosen = cells.where(F.col("workbook").contains(TRANSPORT) & (F.col("sheet_no") == HISTORY_SLOT))
    named = P.named_cells(chosen)
    text = F.nullif(F.col("cell_text"), F.lit(""))
    rows = named.groupBy("workbook", "row_no").agg(
        F.max(F.when(F.col("column") == "Date", text)).alias("__date"),
        F.max(F.when(F.col("column") == "2019", text)).alias("__2019"),
    )
    return rows.select(
        "workbook", F.col("row_no").cast("int"),
        parse_layouts(F.col("__date"), [(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")]).alias("date"),
        grouped_number("__2019").alias("v2019"),
    )


def refreshed_history(sheet_cells: DataFrame, cells: DataFrame, year: int = 2022) -> DataFrame:
    fresh = fresh_patronage(sheet_cells, year)
    hist = history_rows(cells).withColumn("pos", F.col("row_no") - 1)
    joined = hist.join(fresh, ["workbook", "pos"], "left")
    return joined.select("workbook", "row_no", "date", "v2019", F.col("smoothed").alias("v2022"))


def transit_patronage_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Each published patronage history with its current-year column replaced
    by fresh smoothed daily boardings."""
    return refreshed_history(read_table(spark, root, "sheet_cells"), _cells(spark, root))


def refreshed_history_cells(spark: SparkSession, root: str, layouts: DataFrame | None = None) -> DataFrame:
    """Cells of the refreshed history slots: the ``2022`` column rewritten,
    every other column passed through unchanged. A slot whose workbook failed
    its layout check is passed through whole."""
    good = X.valid_cells(read_table(spark, root, "sheet_cells"), layouts)
    fresh = fresh_patronage(good, 2022).select("workbook").distinct()
    cells = _cells(spark, root)
    slot = cells.where(F.col("workbook").contains(TRANSPORT) & (F.col("sheet_no") == HISTORY_SLOT))
    col2022 = slot.where((F.col("row_no") == 0) & (F.col("cell_text") == "2022")).select(
        "workbook", F.col("col_no").alias("__c")
    ).join(fresh, "workbook", "left_semi")
    table = refreshed_history(good, cells)
    new = table.join(col2022, "workbook", "inner").select(
        "workbook", F.lit(HISTORY_SLOT).alias("sheet_no"), "row_no", F.col("__c").alias("col_no"),
        F.coalesce(format_number_text("v2022", "#,##0"), F.lit("")).alias("cell_text"),
    )
    kept = slot.join(col2022, "workbook", "left").where(
        F.col("__c").isNull() | (F.col("col_no") != F.col("__c")) | (F.col("row_no") == 0)
    ).select(*P.CELL_COLUMNS)
    return kept.unionByName(new)


def refresh_patronage_history(spark: SparkSession, root: str, store: str, layouts: DataFrame | None = None) -> None:
    """Publish the refreshed history slots to ``store`` as a new version."""
    K.publish_cells(spark, refreshed_history_cells(spark, root, layouts), store)


def publish_tables(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish refreshed history slots into a store seeded with the published
    workbooks and return the store's cells: the history slots are replaced,
    every other slot is as it was."""
    store = store or storage.work_dir(spark, "published")
    if K.read_cells(spark, store) is None:
        K.publish_cells(spark, _cells(spark, root), store)
    refresh_patronage_history(spark, root, store)
    return K.read_cells(spark, store)
