"""Numeric cleaning: text to numbers, NaN handling, rounding and growth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_number(c) -> Column:
    """Trimmed text -> DOUBLE when it is a plain decimal number, else NULL.

    A bare ``try_cast`` would accept ``'1d'``, ``'NaN'`` and ``'1e3'``; the
    guard keeps statistical placeholders such as ``..`` and ``S`` out."""
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def grouped_number(c) -> Column:
    """Text with thousands commas (``123,456``) -> DOUBLE, else NULL."""
    return plain_number(F.regexp_replace(_col(c).cast("string"), ",", ""))


def nan_to_null(c) -> Column:
    """NaN -> NULL, so aggregates and windows treat it as missing."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def round_half_even(c, scale: int = 0) -> Column:
    """Round ties to even, as spreadsheet-free numeric code does."""
    return F.bround(_col(c), scale)


def safe_growth(now, before) -> Column:
    """``now / before - 1``; NULL when either side is NULL or the base is zero."""
    return F.try_divide(_col(now), F.nullif(_col(before), F.lit(0.0))) - F.lit(1.0)


def array_median(values: Column | str) -> Column:
    """Median of an array of numbers (mean of the middle two of an even count); NULL for an empty one."""
    def middle(ordered: Column) -> Column:
        size = F.size(ordered)
        return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2

    # The array of one sorted array lets both middle values share one sort.
    return F.get(F.transform(F.array(F.sort_array(values)), middle), F.lit(0))
