"""Aligning series: positional joins and year-beside-year overlays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_by_position(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_order, right_order, pos: str = "pos"
) -> DataFrame:
    """Pair the n-th row of ``left`` with the n-th row of ``right`` per key.

    A short right side gives nulls; extra right rows are dropped."""
    lw = Window.partitionBy(*keys).orderBy(left_order)
    rw = Window.partitionBy(*keys).orderBy(right_order)
    l2 = left.withColumn(pos, F.row_number().over(lw) - 1)
    r2 = right.withColumn(pos, F.row_number().over(rw) - 1)
    return l2.join(r2, [*keys, pos], "left")


def year_overlay(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value: str,
    base_year: int,
    other_year: int,
    date_out: str = "date",
    base_out: str = "base_value",
    other_out: str = "other_value",
) -> DataFrame:
    """Put ``other_year`` beside ``base_year``, matched by position within the year.

    Rows of each year are numbered from 0 in date order; each base-year row
    gets the value of the other-year row with the same number (NULL if none).
    Gaps and leap days shift the pairing, by design.

    Plan: one window clustered on ``(*keys, year)`` and one aggregation on
    ``(*keys, pos)``; both are satisfied by a hash partitioning on ``keys``,
    so after the first shuffle no further exchange is needed and no join is
    planned."""
    year = F.year(F.col(date_col))
    sel = df.where(year.isin(base_year, other_year)).withColumn("__year", year)
    # Number rows over the whole series, then subtract each year's first number:
    # the second window clusters on (*keys, year) and reuses the first one's
    # partitioning on keys, so no extra exchange is planned.
    in_series = F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    numbered = sel.withColumn("__rn", in_series)
    numbered = numbered.withColumn(
        "__pos", F.col("__rn") - F.min("__rn").over(Window.partitionBy(*keys, "__year"))
    ).drop("__rn")
    is_base = F.col("__year") == F.lit(base_year)
    grouped = numbered.groupBy(*keys, "__pos").agg(
        F.max(F.when(is_base, F.col(date_col))).alias(date_out),
        F.max(F.when(is_base, F.struct(F.col(value).alias("v")))).alias("__b"),
        F.max(F.when(~is_base, F.struct(F.col(value).alias("v")))).alias("__o"),
    )
    return grouped.where(F.col(date_out).isNotNull()).select(
        *keys, date_out, F.col("__b.v").alias(base_out), F.col("__o.v").alias(other_out)
    )
