"""All indicators of a region in one quarterly table.

Releases and feeds differ in grain, regions and names. Each source is brought
to (office, region, quarter) with its own columns; the rows are stacked and
aggregated once, so no chain of outer joins is needed and a region that one
source lacks keeps its other indicators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import quarter_label
from tallyline.plans import releases
from tallyline.plans.feeds import NATIONAL
from tallyline.sources import observations as O
from tallyline.sources.tables import read_table

PLACE = ["office", "region", "quarter"]
LABOUR = ["active_labour_force", "participation_rate"]
CONSENTS = ["residential_annual", "non_residential_annual"]


def _office(text: str, before: str) -> Column:
    return F.nullif(F.regexp_extract(text, before + "([0-9]+)", 1), F.lit(""))


def _region(c: str) -> Column:
    return F.when(F.col(c) == releases.TOTAL_REGION, NATIONAL).otherwise(F.col(c)).alias("region")


def _release_rows(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Rows of a release table, with the archive in front of the values so that the last archive's row wins."""
    return table.select(_office("archive", "^s").alias("office"), _region("region"), "quarter", F.struct("archive", *columns).alias(name))


def scorecard(typed: DataFrame, current: DataFrame) -> DataFrame:
    """One row for each office, region and quarter, from typed release rows and current feed values."""
    rid, value = F.col("resource_id"), F.col("value")
    light = (rid == "TRF01") & F.col("label2").isNull() & (F.lower(F.trim("label1")) == "light vehicles")
    feeds = current.where(value.isNotNull() & (rid.isin("BEN03", "JOB08") | light)).select(
        _office("service", "//api\\.stats").alias("office"), _region("geo"), quarter_label("period").alias("quarter"),
        F.when(rid == "BEN03", value).alias("jobseekers"), F.when(rid == "TRF01", value).alias("light_traffic"), F.when(rid == "JOB08", value).alias("job_ads"),
    )
    sources = [
        _release_rows(releases.labour_force_levels_of(typed), "labour", LABOUR),
        _release_rows(releases.building_consents_annual_of(typed), "consents", CONSENTS), feeds,
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    cards = rows.where(F.col("office").isNotNull()).groupBy(*PLACE).agg(
        F.max("labour").alias("labour"), F.max("consents").alias("consents"), F.avg("jobseekers").alias("jobseekers"),
        F.avg("light_traffic").alias("light_traffic"), F.sum("job_ads").alias("job_ads"),
    )
    return cards.select(*PLACE, *[f"labour.{c}" for c in LABOUR], *[f"consents.{c}" for c in CONSENTS], "jobseekers", "light_traffic", "job_ads")


def regional_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Labour, building, welfare, traffic and job-market indicators of every region, by quarter."""
    obs = read_table(spark, root, "observations").where(F.col("resource_id").isin("BEN03", "TRF01", "JOB08"))
    return scorecard(releases.typed_releases(spark, root), O.current_observations(obs))
