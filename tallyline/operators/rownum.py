"""Consecutive row numbers over a whole table without a one-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the table is sorted (range-partitioned, in parallel), pinned with a
reliable checkpoint so partitions and order cannot change on recomputation,
and each row gets its partition's offset plus its position in the partition.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.sinks.storage import checkpoint_root

# monotonically_increasing_id() keeps the record number within a partition in its lower 33 bits.
_RECORD_BITS = 33


def row_numbers(df: DataFrame, order_cols, out: str = "row_no", start: int = 0) -> DataFrame:
    """Number all rows ``start, start + 1, ...`` in ``order_cols`` order."""
    checkpoint_root(df.sparkSession)
    pinned = df.orderBy(*order_cols).checkpoint(eager=True)
    tagged = pinned.withColumns({"__pid": F.spark_partition_id(), "__mid": F.monotonically_increasing_id()})
    counts = dict(tagged.groupBy("__pid").count().collect())
    n_parts = pinned.rdd.getNumPartitions()
    sizes = [counts.get(p, 0) for p in range(n_parts)]
    offsets = [0, *accumulate(sizes)][:n_parts]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), F.col("__pid") + 1) if offsets else F.lit(0)
    within = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), _RECORD_BITS)
    return tagged.withColumn(out, (offset + within + F.lit(start)).cast("long")).drop("__pid", "__mid")
