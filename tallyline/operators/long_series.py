"""Row windows over series too long for one task.

A window partitioned by series puts each series into one task. Here the rows
are numbered in parallel and every series is cut into blocks; a block also gets
copies of the earlier rows that its first frames reach. Any operator with a
frame of bounded length then runs block by block with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.rownum import row_numbers
from tallyline.operators.series import filled

BLOCK = 1_000_000


def in_blocks(
    df: DataFrame, operator: Callable[[DataFrame, list[str], str], DataFrame], before: int, keys: Sequence[str], order: str, block: int = BLOCK
) -> DataFrame:
    """Apply ``operator(rows, keys, order)``, which looks at most ``before`` rows back, in blocks of ``block`` rows.

    For example ``in_blocks(df, lambda d, k, o: rolling_mean(d, ["value"], 7, k, o), 6, keys, "date")``."""
    rows = row_numbers(df, [*keys, order], "__at")
    blocks = F.sequence(F.floor(F.col("__at") / block), F.floor((F.col("__at") + before) / block))
    copied = rows.withColumn("__block", F.explode(blocks))
    out = operator(copied, [*keys, "__block"], "__at")
    return out.where(F.floor(F.col("__at") / block) == F.col("__block")).drop("__at", "__block")


def fill_in_blocks(df: DataFrame, column: str, keys: Sequence[str], order: str, out: str, block: int = BLOCK) -> DataFrame:
    """Carry the last known value forward: within each block, then from the blocks before it (one row a block)."""
    rows = row_numbers(df, [*keys, order], "__at").withColumn("__block", F.floor(F.col("__at") / block))
    within = rows.withColumn(out, filled(column, [*keys, "__block"], "__at"))
    last = rows.groupBy(*keys, "__block").agg(F.max_by(column, F.when(F.col(column).isNotNull(), F.col("__at"))).alias("__last"))
    earlier = Window.partitionBy(*keys).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.col("__block").alias("__b"), F.last("__last", True).over(earlier).alias("__carried"))
    same = F.col("__block") == F.col("__b")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"__k{i}"))
    joined = within.join(carried, same).withColumn(out, F.coalesce(out, "__carried"))
    return joined.select(*df.columns, out)
