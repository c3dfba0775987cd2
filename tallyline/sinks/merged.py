"""The stored table of current feed values, merged batch by batch.

A batch is what one service delivered on one day. Merging brings in all landed
batches that the journal lacks, in date order, in one pass, and then switches
the current table, the journal and the quarantine together: a batch is in the
journal exactly when its records are in the table. A stop loses nothing and
repeats nothing, and merging a batch again changes nothing.

The table is stored in buckets by series, so windows over series read it
without a shuffle. It also holds the values that the last merge replaced, from
which the journal is counted, so records are shuffled and sorted once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.sinks import catalogue, storage
from tallyline.sinks.bucketed import read_bucketed, write_bucketed
from tallyline.sources import observations as O

BATCH = ["service", "batch_date"]
OUTCOMES = ["inserted", "changed", "unchanged"]
JOURNAL_COLUMNS = [*BATCH, "n_rows", "bad_periods", *OUTCOMES]


def read_current(spark: SparkSession, store: str) -> DataFrame | None:
    """The stored current values, or None before the first merge."""
    path = catalogue.current(spark, store).get("current")
    if not path:
        return None
    table = read_bucketed(spark, path, O.SERIES)
    # Tables of earlier releases hold current values only.
    return (table.where("is_current") if "is_current" in table.columns else table).select(*O.CURRENT_COLUMNS)


def read_journal(spark: SparkSession, store: str) -> DataFrame | None:
    """One row for each merged batch: its rows, and the series periods that it inserted, changed or left."""
    path = catalogue.current(spark, store).get("journal")
    return spark.read.parquet(path) if path else None


def read_quarantine(spark: SparkSession, store: str) -> DataFrame | None:
    """Records of merged batches whose period does not parse, with the raw text."""
    paths = [path for name, path in catalogue.current(spark, store).items() if name.startswith("quarantine/")]
    return spark.read.parquet(*paths).dropDuplicates(["page_id", "rec_no"]) if paths else None


def _changes(stored: DataFrame | None, records: DataFrame, buckets: int | None = None) -> DataFrame:
    """The best record of every series period and batch, what it did to the value, and whether it is the current one.

    Stored values come first and belong to no batch."""
    rows = records.select(*O.CURRENT_COLUMNS, "batch_date")
    if stored is not None:
        rows = rows.unionByName(stored.select(*O.CURRENT_COLUMNS, F.lit(None).cast("date").alias("batch_date")))
    # Dealt out by series once: all below runs in the same stage. Rows are sorted by a number made of the
    # series' hash and the day, so texts are compared only where both are equal.
    place = F.shiftleft(F.xxhash64(*O.SERIES), 20).bitwiseOR(F.unix_date("period").bitwiseAND(F.lit(2**20 - 1)))
    rows = rows.repartition(buckets or O.partitions_for(records.sparkSession, 0), *O.SERIES).withColumn("place", place)
    events = rows.groupBy("place", *O.KEY, "batch_date").agg(F.max(F.struct("fetched_at", "value", "unit")).alias("best"))
    so_far = Window.partitionBy("place", *O.KEY).orderBy(F.col("batch_date").asc_nulls_first())
    seen = events.withColumns({
        "before": F.max("best").over(so_far.rowsBetween(Window.unboundedPreceding, -1)),
        "is_current": F.lead(F.lit(1)).over(so_far).isNull(),
    }).withColumn("after", F.greatest("before", "best"))
    # A record that an earlier part of the same batch brought has been counted already.
    other = F.to_date("before.fetched_at") != F.col("batch_date")
    differs = ~F.col("before.value").eqNullSafe(F.col("after.value"))
    outcome = F.when(F.col("before").isNull(), "inserted").when(other & differs, "changed").otherwise("unchanged")
    return seen.select(*O.KEY, "after.value", "after.unit", "after.fetched_at", "batch_date", outcome.alias("outcome"), "is_current")


def _outcomes(stored: DataFrame | None, records: DataFrame, buckets: int | None = None, keep: Callable[[DataFrame], DataFrame] = lambda changes: changes) -> DataFrame:
    """Per batch, how many series periods it inserted, changed or left as they were.

    ``keep`` may store the changes and return them as stored, so that they are found once."""
    seen = keep(_changes(stored, records, buckets)).where(F.col("batch_date").isNotNull())
    return seen.groupBy(*BATCH).agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])


def merge_batches(spark: SparkSession, obs: DataFrame, store: str, buckets: int | None = None) -> bool:
    """Merge all landed batches that are new, or have grown since they were merged; False if there are none."""
    store = store.rstrip("/")
    version = storage.new_version()
    records = O.typed_observations(obs).withColumn("batch_date", F.to_date("fetched_at"))
    landed = records.groupBy(*BATCH).agg(F.count("*").alias("n_rows"), F.count_if(F.col("period").isNull()).alias("bad_periods"))
    journal, stored = read_journal(spark, store), read_current(spark, store)
    if journal is not None:
        known = journal.select(*BATCH, F.col("n_rows").alias("known"))
        landed = landed.join(known, BATCH, "left").where("known is null or known < n_rows").drop("known")
    landed.write.parquet(f"{store}/landed/version={version}")
    landed = spark.read.parquet(f"{store}/landed/version={version}")
    if landed.isEmpty():
        return False
    if journal is not None:
        obs = obs.withColumn("batch_date", F.to_date("fetched_at")).join(landed.select(*BATCH), BATCH, "left_semi")
        records = O.typed_observations(obs)
    good = records.where(F.col("period").isNotNull()).select(*O.CURRENT_COLUMNS, "batch_date")

    if buckets is None:
        merged_rows = landed if journal is None else landed.unionByName(journal, allowMissingColumns=True)
        buckets = O.partitions_for(spark, merged_rows.agg(F.sum("n_rows")).first()[0])
    current = ""

    def keep(changes: DataFrame) -> DataFrame:
        nonlocal current
        current = write_bucketed(changes, f"{store}/current", O.SERIES, buckets)
        return spark.read.parquet(current)

    merged = landed.join(_outcomes(stored, good, buckets, keep), BATCH, "left").fillna(0, OUTCOMES)
    if journal is not None:
        merged = merged.unionByName(journal)
    keys = F.max(F.col("inserted") + F.col("changed") + F.col("unchanged"))
    merged = merged.groupBy(*BATCH).agg(
        F.max("n_rows").alias("n_rows"), F.max("bad_periods").alias("bad_periods"), F.sum("inserted").alias("inserted"),
        F.sum("changed").alias("changed"), (keys - F.sum("inserted") - F.sum("changed")).alias("unchanged"),
    )
    merged.select(*JOURNAL_COLUMNS).write.parquet(f"{store}/journal/version={version}")
    O.bad_period_rows(obs).write.parquet(f"{store}/quarantine/version={version}")
    catalogue.switch(spark, store, {
        "current": current, "journal": f"{store}/journal/version={version}", f"quarantine/{version}": f"{store}/quarantine/version={version}",
    })
    return True
