"""Feed observation records: typing, current values and quarantine.

``observations`` holds flattened feed records as landed, with period text in
several layouts, revisions (same series and period fetched again), late
rows and pages landed twice. The *current* table keeps, per exact series and
period, the record fetched last.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import feed_period
from tallyline.functions.numbers import nan_to_null
from tallyline.operators.latest import latest_per_key

# Columns identifying a feed series; text compared exactly, NULL matches NULL.
SERIES = ["service", "resource_id", "geo", "label1", "label2", "measure"]
KEY = [*SERIES, "period"]
CURRENT_COLUMNS = [*KEY, "value", "unit", "fetched_at"]

# Records that one task sorts in memory, some 100 MB.
PARTITION_ROWS = 400_000

# Feed data sets by grain.
DAILY = ["TRF01", "ARR02", "ELC05", "CRD06", "PED10"]
WEEKLY = ["BEN03", "INC04", "FUL07"]
MONTHLY = ["JOB08", "CRG01"]


def typed_observations(obs: DataFrame) -> DataFrame:
    """Parse period text and turn NaN into NULL; keeps ``period_text``."""
    return obs.withColumn("period_text", F.col("period")).withColumns(
        {"period": feed_period("period_text"), "value": nan_to_null("value")}
    )


def bad_period_rows(obs: DataFrame) -> DataFrame:
    """Quarantine: records whose period text parses under no accepted layout,
    with the raw text kept for inspection."""
    return (
        typed_observations(obs)
        .where(F.col("period").isNull())
        .select("page_id", "rec_no", *SERIES, F.col("period_text").alias("raw_period"), "value", "fetched_at")
        .withColumn("reason", F.lit("unparseable period"))
    )


def partitions(df: DataFrame) -> int:
    """Shuffle partitions for landed feed records, which are counted for it.

    Feed records compress to a tenth or less, so partitions that Spark joins
    because their files are small need much memory once they are sorted. A
    number that is asked for is kept, and it grows with the records, so that the
    memory of a task does not."""
    return partitions_for(df.sparkSession, df.count())


def partitions_for(spark: SparkSession, records: int) -> int:
    """Shuffle partitions for so many feed records: those of the session, or more, so that none gets many times ``PARTITION_ROWS``."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(records / PARTITION_ROWS))


def reduce_current(records: DataFrame, spread: Sequence[str | int] = KEY) -> DataFrame:
    """One row per series and period: latest ``fetched_at``, ties to the
    larger value with NULL lowest. Exact repeats collapse on the way.

    Few records are revisions, so they are dealt out by ``spread`` first."""
    return latest_per_key(records, KEY, ["fetched_at", "value"], ["unit"], spread).select(*CURRENT_COLUMNS)


def current_observations(obs: DataFrame, spread: Sequence[str] = KEY) -> DataFrame:
    """Current value of every series and period from raw feed records.

    With ``spread=SERIES``, windows over series need no shuffle of their own."""
    typed = typed_observations(obs).where(F.col("period").isNotNull())
    return reduce_current(typed.select(*CURRENT_COLUMNS), [partitions(obs), *spread])


def upsert_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw records into an existing current table.

    Newer ``fetched_at`` wins; a record fetched earlier than the kept one
    changes nothing, so the merge is order-independent and idempotent."""
    fresh = typed_observations(batch).where(F.col("period").isNotNull()).select(*CURRENT_COLUMNS)
    return reduce_current(current.select(*CURRENT_COLUMNS).unionByName(fresh), spread=())
