"""DataFrame -> DataFrame operators for series frames."""

from tallyline.operators.series import (
    position,
    with_position,
    filled,
    forward_fill,
    lag,
    pct_change,
    diff,
    rolling_sum,
    rolling_mean,
    skip_rows,
    every_nth,
    reverse_order,
    piecewise_scale,
    assign_year,
)
from tallyline.operators.latest import latest_per_key
from tallyline.operators.reshape import pivot_mean, pivot_multi, row_total, stack, residual
from tallyline.operators.align import join_by_position, year_overlay

__all__ = [
    "position",
    "with_position",
    "filled",
    "forward_fill",
    "lag",
    "pct_change",
    "diff",
    "rolling_sum",
    "rolling_mean",
    "skip_rows",
    "every_nth",
    "reverse_order",
    "piecewise_scale",
    "assign_year",
    "latest_per_key",
    "pivot_mean",
    "pivot_multi",
    "row_total",
    "stack",
    "residual",
    "join_by_position",
    "year_overlay",
]
