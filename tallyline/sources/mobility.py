"""Daily movement report (``mobility_daily``): typing and place series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_layouts

PLACE_TEXT = ["country_region_code", "country_region", "sub_region_1", "sub_region_2", "metro_area", "iso_3166_2_code"]
MEASURES = [
    "retail_and_recreation", "grocery_and_pharmacy", "parks", "transit_stations", "workplaces", "residential",
]
SUFFIX = "_percent_change_from_baseline"
RAW_MEASURES = [m + SUFFIX for m in MEASURES]
PLACE = ["country_region_code", "sub_region_1", "sub_region_2", "metro_area"]
REGION = ["country_region_code", "sub_region_1"]


def report_date(c) -> F.Column:
    """Trimmed ``yyyy-MM-dd`` text -> DATE, NULL unless a real calendar date."""
    col = F.col(c) if isinstance(c, str) else c
    return parse_layouts(F.trim(col), [(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")])


def typed_report(raw: DataFrame) -> DataFrame:
    """Distinct delivered rows with a valid date, typed; nothing else is dropped."""
    distinct = raw.dropDuplicates()
    typed = distinct.withColumn("date", report_date("date")).where(F.col("date").isNotNull())
    return typed.select(*PLACE_TEXT, F.col("census_fips_code").cast("double"), "date", *RAW_MEASURES)


def quarantined_report_rows(raw: DataFrame) -> DataFrame:
    """Delivered rows whose date does not parse, kept raw with the reason."""
    return raw.where(report_date("date").isNull()).withColumn("reason", F.lit("unparseable date"))


def whole_regions(raw: DataFrame) -> DataFrame:
    """The report's rows about whole regions, not their districts or the country."""
    return raw.where(F.col("sub_region_1").isNotNull() & F.col("sub_region_2").isNull() & F.col("metro_area").isNull())


def place_days(raw: DataFrame, place) -> DataFrame:
    """One row per place and day with the six measures.

    Exact repeats collapse. Differing deliveries for the same place and day
    are resolved deterministically (largest value per measure), so results
    never depend on row order."""
    typed = raw.withColumn("date", report_date("date")).where(F.col("date").isNotNull())
    return typed.groupBy(*place, "date").agg(*[F.max(c).alias(c) for c in RAW_MEASURES])
