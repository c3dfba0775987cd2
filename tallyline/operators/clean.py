"""Row selection and cleaning shared by the indicator jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quarter_start_of(label: str) -> Column:
    """``'2000 Q1'`` -> the first day of that quarter, as a literal date."""
    year, q = label.strip().split(" Q")
    return F.make_date(F.lit(int(year)), F.lit(3 * int(q) - 2), F.lit(1))


def from_quarter(df: DataFrame, col: str, label: str) -> DataFrame:
    """Rows dated in the quarter ``label`` (``'2000 Q1'``) or later."""
    return df.where(F.col(col) >= quarter_start_of(label))


def filter_period(df: DataFrame, col: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows with ``start <= col <= end``; either end may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return df.where(cond)


def present_count(cols: Sequence[str]) -> Column:
    """How many of ``cols`` are non-null in a row."""
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def drop_sparse(df: DataFrame, min_present: int, subset: Sequence[str]) -> DataFrame:
    """Keep rows with at least ``min_present`` non-null values among ``subset``."""
    return df.where(present_count(subset) >= min_present)


def blank_zeros(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Zeros become NULL (shown blank), after any totals have been taken."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(0.0)) for c in cols})
