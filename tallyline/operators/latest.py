"""Keep one record per key: the latest version, with a deterministic tie rule.

Implemented as an aggregate of ``max(struct(...))`` so Spark combines
records map-side before the shuffle; a key with millions of repeated or
revised records is reduced in every task before it reaches one reducer.

Spark sorts the records for this aggregate. Where most keys hold one record,
combining them before the shuffle saves nothing, and each task sorts all that
it reads. With ``spread`` the records are dealt out first and sorted once, in
shuffle partitions, whose size does not depend on that of the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[str], carry: Sequence[str] = (), spread: Sequence[str | int] = ()) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``rank`` tuple.

    Struct ordering puts NULL lowest in every field, so ``rank=[ts, value]``
    means latest ``ts``, then largest ``value`` with NULL losing. Columns in
    ``carry`` come from the same winning row; they break remaining ties. ``spread`` names some or
    all of ``keys``, after a number of partitions if one is wanted; windows and
    aggregations by these need no further shuffle."""
    packed = F.struct(*[F.col(c).alias(c) for c in [*rank, *carry]])
    df = df.repartition(*spread) if spread else df
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in [*rank, *carry]])
