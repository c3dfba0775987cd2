"""Long-to-wide reshaping, stacking and residual arithmetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_mean(
    df: DataFrame, keys: Sequence[str], column: str, value: str, names: Mapping[str, str]
) -> DataFrame:
    """Long to wide: one column per declared ``column`` value, the mean of its
    non-null values. Rows whose key has no non-null value in any declared
    column are absent, as a pivot table drops all-empty rows.

    ``names`` maps the source value to the output column name; declaring the
    values avoids a pass over the data to discover them."""
    kept = df.where(F.col(value).isNotNull() & F.col(column).isin(list(names)))
    return kept.groupBy(*keys).agg(
        *[F.avg(F.when(F.col(column) == F.lit(src), F.col(value))).alias(dst) for src, dst in names.items()]
    )


def pivot_multi(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], value: str, names: Mapping[tuple, str]
) -> DataFrame:
    """Pivot on several dimensions at once: ``names`` maps a tuple of
    dimension values to an output column."""
    conds = {
        dst: F.lit(True) if not combo else _all_equal(columns, combo) for combo, dst in names.items()
    }
    any_match = None
    for c in conds.values():
        any_match = c if any_match is None else (any_match | c)
    kept = df.where(F.col(value).isNotNull() & any_match)
    return kept.groupBy(*keys).agg(*[F.avg(F.when(cond, F.col(value))).alias(dst) for dst, cond in conds.items()])


def _all_equal(columns: Sequence[str], combo: tuple) -> Column:
    cond = None
    for c, v in zip(columns, combo):
        e = F.col(c) == F.lit(v)
        cond = e if cond is None else (cond & e)
    return cond


def row_total(cols: Sequence[str]) -> Column:
    """Sum across columns, skipping nulls (a row of nulls sums to 0)."""
    total = None
    for c in cols:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total


def stack(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates; absent columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def residual(
    parts: DataFrame,
    totals: DataFrame,
    on: Sequence[str],
    cols: Sequence[str],
    total_prefix: str = "__total_",
    keep_total: bool = False,
) -> DataFrame:
    """Rest-of-country: the matching total row minus each part row.

    ``parts`` keeps all its rows (left join); a missing total gives NULL.
    Keys compare null-safely, as grouping does.
    The join is an equi-join on ``on``; Spark's adaptive planner broadcasts
    the totals only when their measured size is small."""
    t = totals.select(*[F.col(c).alias(total_prefix + "key_" + c) for c in on],
                      *[F.col(c).alias(total_prefix + c) for c in cols])
    # Null-safe keys: a NULL dimension matches the total with the same NULL.
    cond = [parts[c].eqNullSafe(t[total_prefix + "key_" + c]) for c in on]
    joined = parts.join(t, cond, "left").drop(*[total_prefix + "key_" + c for c in on])
    out = joined.withColumns({c: F.col(total_prefix + c) - F.col(c) for c in cols})
    if not keep_total:
        out = out.drop(*[total_prefix + c for c in cols])
    return out
