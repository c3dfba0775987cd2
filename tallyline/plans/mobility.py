"""Jobs over the daily movement report (``mobility_daily``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import series as S
from tallyline.sources import mobility as M
from tallyline.sources.tables import read_table


def ingest_mobility_report(spark: SparkSession, root: str) -> DataFrame:
    """The report as a typed table: dates parsed, repeated deliveries removed."""
    return M.typed_report(read_table(spark, root, "mobility_daily"))


def mobility_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Report rows whose date does not parse."""
    return M.quarantined_report_rows(read_table(spark, root, "mobility_daily"))


def write_mobility_report(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the typed report table, partitioned by country."""
    ingest_mobility_report(spark, root).write.mode("overwrite").partitionBy("country_region_code").parquet(out_path)


def smoothed_measures(days: DataFrame, place, measures, keep=()) -> DataFrame:
    """7-row trailing mean per place, NULL unless 7 values, as a fraction; columns in ``keep`` pass through."""
    out = {m + M.SUFFIX: m for m in measures}
    smooth = S.rolling_mean(days, list(out), 7, place, "date", out={k: f"__{v}" for k, v in out.items()})
    return smooth.select(*place, "date", *keep, *[(F.col(f"__{v}") / 100).alias(v) for v in out.values()])


def mobility_rolling_all(spark: SparkSession, root: str) -> DataFrame:
    """Seven-row trailing mean of all six measures for every place, as fractions."""
    days = M.place_days(read_table(spark, root, "mobility_daily"), M.PLACE)
    return smoothed_measures(days, M.PLACE, M.MEASURES)


def smoothed_regions(days: DataFrame, since: str = "2021-01-01") -> DataFrame:
    """Seven-day trailing mean of retail, workplace and residential movement, from a table of region days."""
    smooth = smoothed_measures(days, M.REGION, ["retail_and_recreation", "workplaces", "residential"])
    return smooth.where(F.col("date") >= F.lit(since).cast("date")).withColumnRenamed("retail_and_recreation", "retail")


def mobility_smoothed(spark: SparkSession, root: str, since: str = "2021-01-01") -> DataFrame:
    """Seven-day trailing mean of retail, workplace and residential movement per region."""
    return smoothed_regions(M.place_days(M.whole_regions(read_table(spark, root, "mobility_daily")), M.REGION), since)
