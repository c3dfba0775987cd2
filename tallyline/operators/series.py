"""Row-counting window operators over many series at once.

A *series frame* is ``(*keys, order, measures...)`` with one row per key and
order value. Every operator windows by ``keys`` and orders by ``order``, so
all series run in parallel and the data is shuffled once on ``keys``: later
windows and aggregations that group by a superset of ``keys`` reuse that
partitioning. Frames count rows, not elapsed time, so a missing period makes
"n rows earlier" reach further back.

Pass ``keys=[]`` only on data already reduced to a handful of rows, since an
empty key list puts the whole window into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.functions.numbers import safe_growth


def _window(keys: Sequence[str], order) -> WindowSpec:
    order_cols = [order] if isinstance(order, (str, Column)) else list(order)
    return Window.partitionBy(*keys).orderBy(*order_cols)


def position(keys: Sequence[str], order) -> Column:
    """0-based row number within each series."""
    return F.row_number().over(_window(keys, order)) - F.lit(1)


def with_position(df: DataFrame, keys: Sequence[str], order, out: str = "pos") -> DataFrame:
    """Number the rows of each series from 0 in ``order``."""
    return df.withColumn(out, position(keys, order))


def filled(c: str, keys: Sequence[str], order) -> Column:
    """Last non-null value of ``c`` up to this row; leading nulls stay null."""
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.col(c), ignorenulls=True).over(w)


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order, suffix: str = "") -> DataFrame:
    """Carry the last known value forward over nulls, per series."""
    return df.withColumns({f"{c}{suffix}": filled(c, keys, order) for c in cols})


def lag(c, n: int, keys: Sequence[str], order) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lag(col, n).over(_window(keys, order))


def pct_change(
    df: DataFrame, cols: Sequence[str], periods: int, keys: Sequence[str], order, out: dict | None = None, fill: bool = True
) -> DataFrame:
    """Growth on ``periods`` rows earlier as a fraction.

    With ``fill`` both operands are forward-filled first. A zero or missing
    base gives NULL (not infinity)."""
    out = out or {c: f"{c}_growth" for c in cols}
    tmp = {c: f"__filled_{c}" for c in cols}
    if fill:
        df = df.withColumns({tmp[c]: filled(c, keys, order) for c in cols})
    else:
        df = df.withColumns({tmp[c]: F.col(c) for c in cols})
    df = df.withColumns({out[c]: safe_growth(F.col(tmp[c]), lag(tmp[c], periods, keys, order)) for c in cols})
    return df.drop(*tmp.values())


def diff(df: DataFrame, cols: Sequence[str], periods: int, keys: Sequence[str], order, out: dict | None = None) -> DataFrame:
    """Change in level on ``periods`` rows earlier; no filling."""
    out = out or {c: f"{c}_diff" for c in cols}
    return df.withColumns({out[c]: F.col(c) - lag(c, periods, keys, order) for c in cols})


def _complete_frame(agg, c: str, n: int, keys: Sequence[str], order) -> Column:
    w = _window(keys, order).rowsBetween(1 - n, Window.currentRow)
    return F.when(F.count(F.col(c)).over(w) == F.lit(n), agg(F.col(c)).over(w))


def rolling_sum(df: DataFrame, cols: Sequence[str], n: int, keys: Sequence[str], order, out: dict | None = None) -> DataFrame:
    """Trailing ``n``-row total; NULL unless all ``n`` rows exist and are non-null."""
    out = out or {c: f"{c}_sum_{n}" for c in cols}
    return df.withColumns({out[c]: _complete_frame(F.sum, c, n, keys, order) for c in cols})


def rolling_mean(df: DataFrame, cols: Sequence[str], n: int, keys: Sequence[str], order, out: dict | None = None) -> DataFrame:
    """Trailing ``n``-row mean; NULL unless all ``n`` rows exist and are non-null."""
    out = out or {c: f"{c}_mean_{n}" for c in cols}
    return df.withColumns({out[c]: _complete_frame(F.avg, c, n, keys, order) for c in cols})


def skip_rows(df: DataFrame, n: int, keys: Sequence[str], order) -> DataFrame:
    """Drop the first ``n`` rows of each series (warm-up rows)."""
    pos = "__skip_pos"
    return with_position(df, keys, order, pos).where(F.col(pos) >= n).drop(pos)


def every_nth(df: DataFrame, step: int, keys: Sequence[str], order, out: str | None = None) -> DataFrame:
    """Keep rows 0, step, 2*step, ... of each series; optionally keep the number."""
    pos = out or "__nth_pos"
    kept = with_position(df, keys, order, pos).where(F.col(pos) % step == 0)
    return kept if out else kept.drop(pos)


def reverse_order(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], out: str = "seq") -> DataFrame:
    """Number rows from 0 in reverse file order (newest-first -> oldest-first)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_cols])
    return df.withColumn(out, F.row_number().over(w) - F.lit(1))


def piecewise_scale(c: Column | str, pos: Column | str, breaks: Sequence[int], factors: Sequence[float]) -> Column:
    """Multiply by ``factors[i]`` for positions in ``[breaks[i-1], breaks[i])``.

    ``factors`` has one more entry than ``breaks``; results are rounded
    half to even."""
    col = F.col(c) if isinstance(c, str) else c
    p = F.col(pos) if isinstance(pos, str) else pos
    expr = None
    for b, f in zip(breaks, factors):
        expr = (F.when(p < b, col * F.lit(f)) if expr is None else expr.when(p < b, col * F.lit(f)))
    expr = expr.otherwise(col * F.lit(factors[-1])) if expr is not None else col * F.lit(factors[-1])
    return F.bround(expr, 0)


def assign_year(pos: Column | str, first_year: int, breaks: Sequence[int]) -> Column:
    """Year for a year-less label by position: ``first_year`` before
    ``breaks[0]``, the next year before ``breaks[1]``, and so on."""
    p = F.col(pos) if isinstance(pos, str) else pos
    expr = None
    for i, b in enumerate(breaks):
        expr = F.when(p < b, F.lit(first_year + i)) if expr is None else expr.when(p < b, F.lit(first_year + i))
    return expr.otherwise(F.lit(first_year + len(breaks)))
