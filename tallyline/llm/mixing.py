"""Mixing sources to target weights with DataFrame operations only.

The mix is made of blocks of equal word counts. Seats in it are dealt to the
sources by highest quotients (odd divisors), so the first seats of the list,
and every shard cut from it, already follow the targets. Each source lays its
documents out in a seeded order and cuts them into blocks; shard by shard, its
quota is filled from another seeded order of the blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.words import save

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCKS_PER_SOURCE = 4096
SEATS_PER_SHARD = 1024
_SPREAD = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """``source, source_size, target``: all words shared by weight, no source above ``most`` times its size.

    Sources are ordered by code point, null last, and weigh ``weights`` in
    turn. Those that fill up first, by size for weight, are capped in that
    order; the rest share what is left.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy(F.lit(1)))
    level = (total - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0))) / F.sum("weight").over(after)
    full = F.col("source_size") * most <= F.col("level") * F.col("weight")
    # The level of the first source that is not full holds for all after it.
    first = F.min(F.when(~full, F.struct(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"), F.col("level").alias("level")))).over(Window.partitionBy(F.lit(1)))
    leveled = weighted.withColumn("level", level).withColumn("first", first).withColumn("full", full)
    return leveled.select("source", "source_size", F.when(F.col("full"), F.col("source_size") * most).otherwise(F.col("first.level") * F.col("weight")).cast("double").alias("target"))


def seats(targets: DataFrame, block: int, most: int = MOST_PASSES) -> DataFrame:
    """``source, seat, shard``: seats of ``block`` words dealt by highest quotients ``target / (2 seat + 1)``.

    No source gets more than ``most`` seats for each of its blocks; a seat that
    it can't take goes to the next quotient.
    """
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("total"), F.count("*").alias("n")).first()
    count = round(total.total / block)
    # No source can get more than its share with the divisor lowered by one block a source.
    share = F.ceil(F.col("target") / block * (1 + total.n / max(1, count - total.n)) + 1)
    listed = targets.where("target > 0").withColumn("last", F.least(share, F.ceil(F.col("source_size") / block) * most - 1).cast("int"))
    listed = listed.select("source", "target", F.explode(F.sequence(F.lit(0), "last")).alias("seat"))
    # About total / (2 quotient) seats have a higher quotient, so each of these strips holds about a shard's seats and is ranked alone.
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    listed = listed.withColumn("quotient", quotient).withColumn("strip", F.floor(total.total / SEATS_PER_SHARD / (2 * F.col("quotient"))))
    strips = listed.groupBy("strip").agg(F.count("*").alias("held"))
    before = Window.orderBy("strip").rowsBetween(Window.unboundedPreceding, -1)
    strips = strips.select("strip", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    inner = Window.partitionBy("strip").orderBy(F.desc("quotient"), "source", "seat")
    ranked = listed.withColumn("rank", F.row_number().over(inner)).join(strips, "strip").withColumn("rank", F.col("rank") + F.col("offset"))
    return ranked.where(F.col("rank") <= count).select("source", "seat", F.floor((F.col("rank") - 1) / SEATS_PER_SHARD).alias("shard"))


def shard_quotas(dealt: DataFrame) -> DataFrame:
    """``source, shard, quota, first``: blocks that each shard takes from each source, and how many earlier shards take."""
    quotas = dealt.groupBy("source", "shard").agg(F.count("*").alias("quota"))
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return quotas.withColumn("first", F.coalesce(F.sum("quota").over(before), F.lit(0)))


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """``docs`` (needs ``doc_id, text, source``) as ``row, doc_id, size, source_size, target, taken, first_shard``.

    ``taken`` is at most ``MOST_PASSES`` times ``size``; ``first_shard`` is the
    first shard of the mix with words of the document, null if there is none.
    A null or empty text has size 0 and nothing is taken from it. A null
    source is a source like others, last in order. Equal rows are told apart by
    their place only. An empty table gives an empty result. Other columns are
    left out.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = save(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("place")), "sizes")
    targets = save(source_targets(sized), "targets")
    total = targets.agg(F.sum("source_size").alias("words"), F.count("*").alias("n")).first()
    block = max(1, (total.words or 0) // max(1, BLOCKS_PER_SOURCE * total.n))
    dealt = save(seats(targets, block), "seats")

    # Where each document starts in its source: sums over strips of the seeded order, then within a strip.
    sized = sized.withColumn("strip", F.shiftright("place", 64 - _SPREAD.bit_length() + 1))
    strips = sized.groupBy("source", "strip").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("strip").rowsBetween(Window.unboundedPreceding, -1)
    strips = strips.select("source", "strip", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inner = Window.partitionBy("source", "strip").orderBy("place", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = sized.withColumn("stop", F.sum("size").over(inner)).withColumnRenamed("source", "s").withColumnRenamed("strip", "p")
    laid = laid.join(strips, F.col("s").eqNullSafe(F.col("source")) & (F.col("p") == F.col("strip"))).drop("s", "p", "strip")
    laid = save(laid.withColumn("stop", F.col("stop") + F.col("offset")).withColumn("start", F.col("stop") - F.col("size")), "laid")

    # Each shard fills its quota with the next blocks of the source's seeded block order, which begins anew once all are used.
    cut = targets.where("source_size > 0").select("source", F.explode(F.sequence(F.lit(0), F.floor((F.col("source_size") - 1) / block))).alias("block"))
    per = Window.partitionBy("source")
    cut = cut.select(F.col("source").alias("s"), F.col("block").alias("b"), (F.row_number().over(per.orderBy(F.xxhash64("block", "source", F.lit(seed)), "block")) - 1).alias("turn"))
    blocks = F.floor((F.col("source_size") - 1) / block) + 1
    drawn = shard_quotas(dealt).withColumnRenamed("source", "s").join(targets, F.col("s").eqNullSafe(F.col("source")))
    drawn = drawn.select("source", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("quota") - 1)).alias("draw"), blocks.alias("blocks"))
    drawn = drawn.groupBy("source", (F.col("draw") % F.col("blocks")).alias("place")).agg(F.count("*").alias("times"), F.min("shard").alias("shard"))
    chosen = cut.join(drawn, F.col("s").eqNullSafe(F.col("source")) & (F.col("turn") == F.col("place"))).select("s", "b", "times", "shard")
    spans = laid.where("size > 0").select("row", "source", "start", "stop", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("stop") - 1) / block))).alias("block"))
    inside = F.least("stop", (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block)
    taken = spans.join(chosen, F.col("s").eqNullSafe(F.col("source")) & (F.col("b") == F.col("block"))).groupBy("row").agg(F.sum(inside * F.col("times")).alias("taken"), F.min("shard").alias("first_shard"))
    out = laid.join(taken, "row", "left").join(targets.withColumnRenamed("source", "s"), F.col("s").eqNullSafe(F.col("source")))
    return out.select("row", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_shard")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix(spark.read.parquet(f"{root}/documents.parquet")).drop("row")


def mixed(spark: SparkSession, docs: DataFrame, root: str = "") -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, in whole documents.

    A document taken 1.3 times comes twice with a seeded chance of 0.3, else
    once, so the expected words of every source are those of the mix.
    """
    rows = save(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("own")), "rows")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("copies")), 32) / (1 << 32)
    copies = mix(rows.select("doc_id", "own.text", "own.source")).where("size > 0").select("doc_id", F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("copies")).where("copies > 0")
    return rows.join(copies, "doc_id").select("own", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("own.*")
