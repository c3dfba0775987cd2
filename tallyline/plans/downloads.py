"""Jobs that start from downloaded files: archive rows, workbook cells, broken files, release history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sinks.storage import work_dir
from tallyline.sources import downloads as D
from tallyline.sources.releases import typed_release_rows
from tallyline.sources.tables import read_table


def release_archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Text rows of the data file in every landed release archive."""
    return D.archive_rows(read_table(spark, root, "release_archives"))


def workbook_cells_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Filled cells of every landed workbook file."""
    return D.workbook_cells(read_table(spark, root, "workbook_files"))


def unusable_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed archives and workbooks that give no rows, with the reason, so that they can be fetched again."""
    archives = D.archive_faults(read_table(spark, root, "release_archives"))
    workbooks = D.workbook_faults(read_table(spark, root, "workbook_files"))
    return archives.select(F.lit("release archive").alias("source"), "*").unionByName(workbooks.select(F.lit("workbook").alias("source"), "*"))


def release_history_of(typed: DataFrame) -> DataFrame:
    """Latest and first published figure of every series and period.

    A release is an archive; its figure is the mean of its values for the
    series and period. Releases follow each other in text order, whatever
    order they landed in. A figure that a later release leaves out or
    suppresses keeps its earlier value. Both steps are aggregates with partial results, so a series in
    very many releases is not gathered in one task."""
    figures = (
        typed.where(F.col("value").isNotNull())
        .groupBy("series_reference", "period", "archive").agg(F.avg("value").alias("figure"))
    )
    return figures.groupBy("series_reference", "period").agg(
        F.max_by("figure", "archive").alias("value"), F.max("archive").alias("release"),
        F.min_by("figure", "archive").alias("first_value"), F.min("archive").alias("first_release"),
        F.count("figure").alias("releases"),
    )


def release_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One continuous history per series over archived and current releases, written to ``table``.

    Without ``table`` it goes to a new folder under the shared checkpoint folder."""
    rows = release_archive_members(spark, root).unionByName(read_table(spark, root, "release_rows"), allowMissingColumns=True)
    table = table or work_dir(spark, "release-history")
    release_history_of(typed_release_rows(rows)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
