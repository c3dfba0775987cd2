"""Indicator jobs over statistical release archives (``release_rows``).

Labour-force, youth and building-approval tables, per archive and region.
Means per quarter come from one hash aggregation each (map-side combined);
the per-series windows that follow are clustered on ``(archive, region)``
and reuse the aggregation's shuffle where the keys allow.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import quarter_label, release_period_ok
from tallyline.functions.numbers import PLAIN_NUMBER
from tallyline.operators import series as S
from tallyline.operators.clean import from_quarter
from tallyline.operators.reshape import pivot_mean, residual
from tallyline.sources import releases as R
from tallyline.sources.tables import read_table

LABOUR_GROUP = "Labour force status by region"
YOUTH_GROUP = "Youth not in employment, education or training"
CONSENTS_GROUP = "Approvals by region and building type"
TOTAL_REGION = "Total All Regions"

# Labour-force statuses (series_title_1) and their column names.
STATUS_COLUMNS = {
    "Persons Employed in Labour Force": "employed",
    "Persons Unemployed in Labour Force": "unemployed",
    "Total Labour Force": "labour_force",
    "Not in Labour Force": "not_in_labour_force",
    "Working Age Population": "working_age_population",
    "Labour Force Participation Rate": "participation_rate",
}
# Youth age bands (series_title_4) and their column names.
YOUTH_BANDS = {"15-19 years": "rate_15_19", "20-24 years": "rate_20_24", "Total 15-24 years": "rate_15_24"}
# Building types (series_title_2) and their column names.
BUILDING_TYPES = {"Residential buildings": "residential", "Non-residential buildings": "non_residential"}

QKEY = ["archive", "region"]


def typed_releases(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every release archive in ``root``."""
    return R.typed_release_rows(read_table(spark, root, "release_rows"))


def _group(typed: DataFrame, group: str) -> DataFrame:
    return typed.where(F.col("group_name") == group).withColumn("quarter_start", F.trunc("period", "quarter"))


def _with_quarter(df: DataFrame) -> DataFrame:
    return df.withColumn("quarter", quarter_label("quarter_start"))


# --- ingest and validation ------------------------------------------------------


def ingest_release_archives(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every release archive; malformed periods are left out."""
    return R.typed_release_rows(read_table(spark, root, "release_rows")).select(*R.TYPED_COLUMNS)


def release_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Release rows with a malformed period, with the reason."""
    return R.quarantined_release_rows(read_table(spark, root, "release_rows"))


def release_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Validation counts per archive."""
    rows = read_table(spark, root, "release_rows")
    value_ok = F.coalesce(F.trim("data_value").rlike(PLAIN_NUMBER), F.lit(False))
    counts = rows.groupBy("archive").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(~release_period_ok("period"), 1).otherwise(0)).alias("bad_periods"),
        F.sum(F.when(~value_ok, 1).otherwise(0)).alias("non_numeric_values"),
        F.sum(F.when(F.col("suppressed") == "Y", 1).otherwise(0)).alias("suppressed_rows"),
    )
    others = [c for c in rows.columns if c != "line_no"]
    distinct = rows.groupBy(*others).agg(F.count(F.lit(1)).alias("__n")).groupBy("archive").agg(
        (F.sum("__n") - F.count(F.lit(1))).alias("repeated_records")
    )
    conflicts = (
        rows.where(release_period_ok("period") & value_ok)
        .groupBy("archive", "series_reference", F.trim("period").alias("__p"))
        .agg(F.count_distinct(F.trim("data_value").cast("double")).alias("__values"))
        .where(F.col("__values") >= 2)
        .groupBy("archive")
        .agg(F.count(F.lit(1)).alias("conflicting_keys"))
    )
    out = counts.join(distinct, "archive", "left").join(conflicts, "archive", "left").fillna(0, ["conflicting_keys"])
    cols = ["n_rows", "bad_periods", "non_numeric_values", "suppressed_rows", "repeated_records", "conflicting_keys"]
    return out.select("archive", *[F.col(c).cast("bigint").alias(c) for c in cols])


# --- labour force ---------------------------------------------------------------


def pivot_series_of(typed: DataFrame) -> DataFrame:
    """Long labour rows to one wide row per archive, region, adjustment and quarter."""
    rows = _group(typed, LABOUR_GROUP).withColumnsRenamed(
        {"series_title_2": "region", "series_title_5": "adjustment"}
    )
    wide = pivot_mean(rows, ["archive", "region", "adjustment", "quarter_start"], "series_title_1", "value", STATUS_COLUMNS)
    return _with_quarter(wide).select(
        "archive", "region", "adjustment", "quarter", "quarter_start", *STATUS_COLUMNS.values()
    )


def residual_rest_of_country_of(typed: DataFrame) -> DataFrame:
    """Rest-of-country labour counts: the national total minus each region."""
    wide = pivot_series_of(typed)
    counts = [c for c in STATUS_COLUMNS.values() if c != "participation_rate"]
    parts = wide.where(F.col("region") != TOTAL_REGION)
    totals = wide.where(F.col("region") == TOTAL_REGION)
    out = residual(parts, totals, ["archive", "adjustment", "quarter"], counts)
    return out.select("archive", "region", "adjustment", "quarter", *counts)


LEVEL_STATUSES = {
    "Total Labour Force": "labour_force",
    "Not in Labour Force": "not_in_labour_force",
    "Working Age Population": "working_age_population",
    "Labour Force Participation Rate": "participation_rate",
}


def _labour_quarters(typed: DataFrame) -> DataFrame:
    rows = _group(typed, LABOUR_GROUP).where(F.col("series_title_5") == "Actual")
    rows = rows.withColumnRenamed("series_title_2", "region")
    return pivot_mean(rows, [*QKEY, "quarter_start"], "series_title_1", "value", LEVEL_STATUSES)


def _day(text: str):
    return F.lit(text).cast("date")


def labour_force_levels_of(typed: DataFrame) -> DataFrame:
    """Quarterly labour force, people outside it, working-age population and participation."""
    q = from_quarter(_labour_quarters(typed), "quarter_start", "2000 Q1")
    return _with_quarter(q).select(
        *QKEY, "quarter", "quarter_start",
        (F.col("labour_force") * 1000).alias("active_labour_force"),
        (F.col("not_in_labour_force") * 1000).alias("not_in_labour_force"),
        (F.col("working_age_population") * 1000).alias("working_age_population"),
        (F.col("participation_rate") / 100).alias("participation_rate"),
    )


def labour_force_growth_of(typed: DataFrame) -> DataFrame:
    """Annual growth rate (after forward fill) and level change of the labour force.

    Computed over all history; only quarters from 2000 Q1 are returned, so
    the first output rows already have a year of history behind them."""
    q = _labour_quarters(typed)
    g = S.pct_change(q, ["labour_force"], 4, QKEY, "quarter_start", out={"labour_force": "growth_rate"})
    g = S.diff(g, ["labour_force"], 4, QKEY, "quarter_start", out={"labour_force": "growth_level"})
    g = from_quarter(g.withColumn("growth_level", F.col("growth_level") * 1000), "quarter_start", "2000 Q1")
    return _with_quarter(g).select(*QKEY, "quarter", "quarter_start", "growth_rate", "growth_level")


def region_beside_total(
    rows: DataFrame, column: str, names: Mapping[str, str], region_col: str = "region", total: str = TOTAL_REGION
) -> DataFrame:
    """Per archive, region and quarter: the region's means beside the national
    total's (prefixed ``total_``). A quarter appears when either side has a
    value; a region with no value in a quarter gets NULLs there.

    Region rows and total rows are aggregated separately (each with map-side
    combining); the region list per archive is small and joined to the
    totals by equi-join, then one full outer join by (archive, region, quarter)."""
    keys = ["archive", region_col, "quarter_start"]
    parts = rows.where(F.col(region_col) != total)
    part_means = pivot_mean(parts, keys, column, "value", names)
    total_means = pivot_mean(
        rows.where(F.col(region_col) == total), ["archive", "quarter_start"], column, "value",
        {k: f"total_{v}" for k, v in names.items()},
    )
    regions = parts.select("archive", region_col).distinct()
    totals = regions.join(total_means, "archive", "inner")
    return part_means.join(totals, keys, "full_outer")


EMPLOYMENT = {"Persons Employed in Labour Force": "employed", "Persons Unemployed in Labour Force": "unemployed"}


def _employment_quarters(typed: DataFrame) -> DataFrame:
    rows = _group(typed, LABOUR_GROUP).where(
        (F.col("series_title_5") == "Actual")
        & F.col("series_title_1").isin(list(EMPLOYMENT))
        & (F.col("period") >= F.lit("1999-01-01").cast("date"))
    ).withColumnRenamed("series_title_2", "region")
    both = region_beside_total(rows, "series_title_1", EMPLOYMENT)
    scaled = both.withColumns({c: F.col(c) * 1000 for c in ["employed", "unemployed", "total_employed", "total_unemployed"]})
    return scaled.withColumns(
        {
            "employed_rest": F.col("total_employed") - F.col("employed"),
            "unemployed_rest": F.col("total_unemployed") - F.col("unemployed"),
        }
    )


def employment_levels_of(typed: DataFrame) -> DataFrame:
    """Employed and unemployed people for each region and the rest of its country."""
    q = S.skip_rows(_employment_quarters(typed), 4, QKEY, "quarter_start")
    return _with_quarter(q).select(
        *QKEY, "quarter", "quarter_start", "employed", "employed_rest", "unemployed", "unemployed_rest"
    )


def employment_growth_of(typed: DataFrame) -> DataFrame:
    """Annual employment growth for each region and the rest of its country."""
    q = _employment_quarters(typed)
    g = S.pct_change(
        q, ["employed", "employed_rest"], 4, QKEY, "quarter_start",
        out={"employed": "employed_growth", "employed_rest": "employed_rest_growth"},
    )
    g = S.skip_rows(g, 4, QKEY, "quarter_start")
    return _with_quarter(g).select(*QKEY, "quarter", "quarter_start", "employed_growth", "employed_rest_growth")


# --- youth not in employment, education or training ------------------------------



def _youth_rows(typed: DataFrame) -> DataFrame:
    return (
        _group(typed, YOUTH_GROUP)
        .where(F.col("period") >= _day("2007-01-01"))
        .withColumnRenamed("series_title_2", "region")
    )


def youth_neet_by_location_of(typed: DataFrame) -> DataFrame:
    """Youth rate of each region beside its national rate, quarterly, as fractions."""
    rows = _youth_rows(typed).where(F.col("series_title_4") == "Total 15-24 years")
    both = region_beside_total(rows, "series_title_4", {"Total 15-24 years": "region_rate"})
    out = both.select(
        *QKEY, "quarter_start",
        (F.col("region_rate") / 100).alias("region_rate"),
        (F.col("total_region_rate") / 100).alias("national_rate"),
    )
    return _with_quarter(out).select(*QKEY, "quarter", "quarter_start", "region_rate", "national_rate")


def youth_neet_by_age_of(typed: DataFrame) -> DataFrame:
    """Youth rate by age band for every region, quarterly, as fractions."""
    wide = pivot_mean(_youth_rows(typed), [*QKEY, "quarter_start"], "series_title_4", "value", YOUTH_BANDS)
    wide = wide.withColumns({c: F.col(c) / 100 for c in YOUTH_BANDS.values()})
    return _with_quarter(wide).select(*QKEY, "quarter", "quarter_start", *YOUTH_BANDS.values())


# --- building approvals ---------------------------------------------------------

ANNUAL = {"residential": "residential_annual", "non_residential": "non_residential_annual"}


def _consent_annuals(typed: DataFrame) -> DataFrame:
    rows = (
        _group(typed, CONSENTS_GROUP)
        .where((F.col("series_title_3") == "Value") & (F.col("period") >= F.lit("2006-01-01").cast("date")))
        .withColumnRenamed("series_title_1", "region")
    )
    wide = pivot_mean(rows, [*QKEY, "quarter_start"], "series_title_2", "value", BUILDING_TYPES)
    return S.rolling_sum(wide, list(ANNUAL), 4, QKEY, "quarter_start", out=ANNUAL)


def building_consents_annual_of(typed: DataFrame) -> DataFrame:
    """Rolling annual value of residential and non-residential approvals."""
    q = S.skip_rows(_consent_annuals(typed), 8, QKEY, "quarter_start")
    return _with_quarter(q).select(*QKEY, "quarter", "quarter_start", *ANNUAL.values())


def building_consents_growth_of(typed: DataFrame) -> DataFrame:
    """Annual growth of the rolling annual approval values."""
    q = _consent_annuals(typed)
    out = {"residential_annual": "residential_growth", "non_residential_annual": "non_residential_growth"}
    g = S.pct_change(q, list(out), 4, QKEY, "quarter_start", out=out)
    g = S.skip_rows(g, 8, QKEY, "quarter_start")
    return _with_quarter(g).select(*QKEY, "quarter", "quarter_start", *out.values())


# --- jobs over the landed release table ------------------------------------------


def pivot_series(spark: SparkSession, root: str) -> DataFrame:
    """Long labour rows to one wide row per archive, region, adjustment and quarter."""
    return pivot_series_of(typed_releases(spark, root))


def residual_rest_of_country(spark: SparkSession, root: str) -> DataFrame:
    """Rest-of-country labour counts: the national total minus each region."""
    return residual_rest_of_country_of(typed_releases(spark, root))


def labour_force_levels(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly labour force, people outside it, working-age population and participation."""
    return labour_force_levels_of(typed_releases(spark, root))


def labour_force_growth(spark: SparkSession, root: str) -> DataFrame:
    """Annual growth rate (after forward fill) and level change of the labour force."""
    return labour_force_growth_of(typed_releases(spark, root))


def employment_levels(spark: SparkSession, root: str) -> DataFrame:
    """Employed and unemployed people for each region and the rest of its country."""
    return employment_levels_of(typed_releases(spark, root))


def employment_growth(spark: SparkSession, root: str) -> DataFrame:
    """Annual employment growth for each region and the rest of its country."""
    return employment_growth_of(typed_releases(spark, root))


def youth_neet_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Youth rate of each region beside its national rate, quarterly, as fractions."""
    return youth_neet_by_location_of(typed_releases(spark, root))


def youth_neet_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Youth rate by age band for every region, quarterly, as fractions."""
    return youth_neet_by_age_of(typed_releases(spark, root))


def building_consents_annual(spark: SparkSession, root: str) -> DataFrame:
    """Rolling annual value of residential and non-residential approvals."""
    return building_consents_annual_of(typed_releases(spark, root))


def building_consents_growth(spark: SparkSession, root: str) -> DataFrame:
    """Annual growth of the rolling annual approval values."""
    return building_consents_growth_of(typed_releases(spark, root))
