"""What the activity feeds say: outliers, yearly patterns, recovery, one index per region, and forecasts.

Every job starts from the current feed values. Neighbours in time are found
with range frames over week or month numbers, so a missing period leaves a gap
and does not shift the comparison. Months are given by their first day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.numbers import array_median
from tallyline.sources import observations as O
from tallyline.sources.tables import read_table

SERIES = O.SERIES
MONTHLY_SERIES = [*SERIES, "month"]
INDEX_RESOURCES = ["TRF01", "ELC05", "CRD06", "PED10", "JOB08", "BEN03"]
#: Rises when activity falls.
COUNTER_CYCLICAL = "BEN03"
FORECAST_DAYS, LEAST_ROWS, LEVEL_WEEKS, PATTERN_YEARS, TESTED_DAYS = 28, 730, 16, 2, 182


def _values(spark: SparkSession, root: str, resources: Iterable[str] | None = None) -> DataFrame:
    """Current feed values that are not null."""
    obs = read_table(spark, root, "observations")
    return O.current_observations(obs if resources is None else obs.where(F.col("resource_id").isin(*resources))).where("value is not null")


def _label() -> Column:
    return F.lower(F.trim("label1"))


def _monthly(values: DataFrame) -> DataFrame:
    """Mean value of every series and month; labels that differ in case or outer blanks are one series."""
    rows = values.withColumn("label1", _label()).withColumn("month", F.trunc("period", "month"))
    means = rows.groupBy(*MONTHLY_SERIES).agg(F.avg("value").alias("value"))
    return means.withColumn("number", F.year("month") * 12 + F.month("month"))


def _weekday_frame(keys: list[str | Column]):
    """Rows of a series on one weekday, in order of weeks."""
    day = F.unix_date("period")
    return Window.partitionBy(*keys, F.pmod(day, F.lit(7))).orderBy(F.floor(day / 7))


def unusual_rows(values: DataFrame, weeks: int = 8, least: int = 8, limit: float = 7.5) -> DataFrame:
    """Rows further than ``limit`` times the usual spread from the median of the same weekday in the weeks around them.

    A row's own value affects neither. Rows with fewer than ``least`` neighbours are not judged.
    """
    frame = _weekday_frame([_label() if c == "label1" else c for c in SERIES])
    around = F.concat(F.collect_list("value").over(frame.rangeBetween(-weeks, -1)), F.collect_list("value").over(frame.rangeBetween(1, weeks)))
    # Spark repeats an expression wherever a later filter uses it, except for what explode() returns: each row is sorted once.
    judged = values.withColumn("around", around).withColumn("around", F.explode(F.array(F.sort_array("around")))).where(F.size("around") >= least)
    size = F.size("around")

    def at(place: Column) -> Column:
        return F.get("around", place.cast("int"))

    expected = (at(F.floor((size - 1) / 2)) + at(F.floor(size / 2))) / 2
    off = F.abs(F.col("value") - expected)
    # Half of the neighbours lie within the spread of the median, side by side in order. So of two neighbours half
    # of them apart, around the middle, one does too. That rules out most rows before any distance is sorted.
    low = F.floor(size / 4)
    high = F.least(low + F.floor((size + 1) / 2), size - 1)
    judged = judged.where(off > limit * F.least(expected - at(low), at(high) - expected))
    spread = array_median(F.transform("around", lambda v: F.abs(v - expected)))
    return judged.where(off > limit * spread).select(*SERIES, "period", "value", expected.alias("expected"), spread.alias("spread"))


def unusual_observations(spark: SparkSession, root: str) -> DataFrame:
    """Daily feed values far outside their series' usual range, such as counter faults."""
    return unusual_rows(_values(spark, root, O.DAILY))


def without_season(values: DataFrame) -> DataFrame:
    """Monthly means with their trend, seasonal factor and adjusted value.

    The trend is the centred 13-month mean with half weights at both ends. A
    calendar month's factor is its median ratio to the trend, scaled so that the
    twelve average 1. Series that lack the factor of a month are left out.
    """
    series = Window.partitionBy(*SERIES)
    frame = series.orderBy("number").rangeBetween(-6, 6)
    ends = F.first("value").over(frame) + F.last("value").over(frame)
    trend = F.when(F.count("*").over(frame) == 13, (F.sum("value").over(frame) - ends / 2) / 12)
    calendar = Window.partitionBy(*SERIES, F.month("month"))
    rows = _monthly(values).withColumn("trend", trend)
    rows = rows.withColumn("raw", F.median(F.col("value") / F.nullif("trend", F.lit(0.0))).over(calendar))
    rows = rows.withColumn("once", F.row_number().over(calendar.orderBy("month")) == 1)
    factor = F.when(F.col("once"), F.col("raw"))
    rows = rows.withColumns({"factors": F.count(factor).over(series), "level": F.avg(factor).over(series), "largest": F.max(F.abs(factor)).over(series)})
    rows = rows.where("factors = 12 and largest > 0").withColumn("seasonal", F.col("raw") / F.nullif("level", F.lit(0.0)))
    return rows.select(*MONTHLY_SERIES, "value", "trend", "seasonal", (F.col("value") / F.nullif("seasonal", F.lit(0.0))).alias("adjusted"))


def seasonally_adjusted_series(spark: SparkSession, root: str) -> DataFrame:
    """Every feed series by month without its yearly pattern, so that a month can be compared with the one before."""
    return without_season(_values(spark, root))


def recovery(values: DataFrame, base_year: int = 2019) -> DataFrame:
    """How far each series fell below the same months of ``base_year``, when it was lowest and when it was back.

    Series without a non-zero mean in each month of the base year are left out.
    """
    calendar, series = Window.partitionBy(*SERIES, F.month("month")), Window.partitionBy(*SERIES)
    in_base = F.year("month") == base_year
    rows = _monthly(values).withColumn("base", F.max(F.when(in_base & (F.col("value") != 0), F.col("value"))).over(calendar))
    rows = rows.withColumn("complete", F.count(F.when(in_base, F.col("base"))).over(series) == 12)
    rows = rows.where(F.col("complete") & (F.year("month") > base_year)).withColumn("level", F.round(F.col("value") / F.col("base"), 6))
    rows = rows.withColumn("low", F.min(F.struct("level", "month")).over(series))
    back = F.when((F.col("month") > F.col("low.month")) & (F.col("level") >= 1), F.col("month"))
    return rows.groupBy(*SERIES).agg(
        F.min("low.month").alias("lowest_month"), F.min("low.level").alias("lowest_level"), F.min(back).alias("recovered_month"),
        F.count(F.when(F.col("level") < 1, 1)).alias("months_below"), F.max_by("level", "month").alias("latest_level"),
    )


def crisis_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Depth, low point and recovery of every daily activity series against its pre-crisis year."""
    return recovery(_values(spark, root, O.DAILY))


def common_movement(growths: pd.DataFrame) -> pd.DataFrame:
    """Score of each month on the first principal component of one region's standardised growths."""
    table = growths.pivot(index="month", columns="resource_id", values="growth").dropna().sort_index()
    x = table.to_numpy(float)
    spread = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf) if len(x) else 1.0
    x = (x - x.mean(axis=0)) / spread if len(x) else x
    variances, directions = np.linalg.eigh(x.T @ x / max(1, len(x)))
    weights = directions[:, -1]
    if (weights * np.where(table.columns == COUNTER_CYCLICAL, -1, 1)).sum() < 0:
        weights = -weights
    share = variances[-1] / variances.sum() if variances.sum() > 0 else None
    first = growths.iloc[0]
    return pd.DataFrame({"service": first["service"], "geo": first["geo"], "month": table.index, "activity": x @ weights, "share": share})


def activity_index(values: DataFrame) -> DataFrame:
    """Common movement of a region's traffic, power, card spend, pedestrians, job adverts and jobseekers, by month.

    Each resource enters with the mean annual growth of its series. A region has
    one row a month and resource by then, so its group stays small.
    """
    year_before = Window.partitionBy(*SERIES).orderBy("number").rangeBetween(-12, -12)
    growth = F.col("value") / F.nullif(F.first("value").over(year_before), F.lit(0.0)) - 1
    growths = _monthly(values).withColumn("growth", growth).groupBy("service", "geo", "resource_id", "month").agg(F.avg("growth").alias("growth"))
    return growths.where("growth is not null").groupBy("service", "geo").applyInPandas(common_movement, "service string, geo string, month date, activity double, share double")


def regional_activity_index(spark: SparkSession, root: str) -> DataFrame:
    """One monthly activity index for every region, with the share of all movement that it explains."""
    return activity_index(_values(spark, root, INDEX_RESOURCES))


def forecast(values: DataFrame, origin: dt.date, partitions: int | None = None) -> DataFrame:
    """Values expected on each of the 28 days after ``origin``, with a range meant to hold 80% of them.

    A day is expected at the median of its weekday over 16 weeks, times the
    change that the season brought in the two years before. Only values at least
    28 days older are used, so the same rule also predicts the past half year as it
    would have been forecast; its errors there give the range. Series with
    fewer than 730 rows are left out. ``partitions`` is the number to deal the series out to,
    by default that of the session.
    """
    known = values.where(F.col("period") <= F.lit(origin)).select(*SERIES, "period", "value")
    ahead = F.explode(F.sequence(F.lit(origin + dt.timedelta(1)), F.lit(origin + dt.timedelta(FORECAST_DAYS))))
    future = known.groupBy(*SERIES).agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_ROWS).select(*SERIES, ahead.alias("period"), F.lit(None).cast("double").alias("value"))
    frame, lag = _weekday_frame(SERIES), FORECAST_DAYS // 7

    def usual(latest: int, earliest: int) -> Column:
        return array_median(F.collect_list("value").over(frame.rangeBetween(-earliest, -latest)))

    years = range(1, PATTERN_YEARS + 1)
    # Dealt out by series once: all windows below run in the same stage.
    partitions = partitions or O.partitions_for(known.sparkSession, 0)
    rows = known.union(future).repartition(partitions, *SERIES).withColumns(
        {"usual": usual(lag, lag + LEVEL_WEEKS - 1)}
        | {f"then_{y}": usual(52 * y - 3, 52 * y + 3) for y in years}
        | {f"before_{y}": usual(52 * y + lag, 52 * y + lag + LEVEL_WEEKS - 1) for y in years}
    )
    changes = F.filter(F.array(*[F.try_divide(f"then_{y}", f"before_{y}") for y in years]), lambda c: c.isNotNull())
    rows = rows.withColumn("forecast", F.col("usual") * F.coalesce(array_median(changes), F.lit(1.0)))
    series = Window.partitionBy(*SERIES)
    tested = F.when(F.col("period") > F.lit(origin - dt.timedelta(TESTED_DAYS)), F.col("value") / F.nullif("forecast", F.lit(0.0)))
    rows = rows.withColumn("off", F.percentile(tested, F.array(F.lit(0.1), F.lit(0.9))).over(series))
    edges = [F.col("forecast") * F.col("off")[i] for i in (0, 1)]
    out = rows.where((F.col("period") > F.lit(origin)) & F.col("forecast").isNotNull())
    return out.select(*SERIES, F.col("period").alias("date"), "forecast", F.least("forecast", *edges).alias("lower"), F.greatest("forecast", *edges).alias("upper"))


def forecast_daily_series(spark: SparkSession, root: str, origin: dt.date = dt.date(2024, 8, 31)) -> DataFrame:
    """Every daily feed series four weeks ahead of ``origin``, with a likely range."""
    records = read_table(spark, root, "observations").where(F.col("resource_id").isin(*O.DAILY))
    return forecast(_values(spark, root, O.DAILY), origin, O.partitions(records))
