"""Building blocks for restartable incremental jobs.

* ``table_stream`` reads a landed Parquet table as a file stream.
* ``ChangeLog`` is an append-only folder of per-batch outputs. Each micro
  batch writes ``batch_id=<n>`` with overwrite, so a batch replayed after a
  restart replaces its own earlier attempt instead of adding to it; readers
  see only batches Spark committed (``_SUCCESS``).
* ``run_available_now`` drives a streaming query over everything that has
  landed and returns when it is processed; the checkpoint folder records the
  offsets and state, so the next run resumes where this one stopped.

Together these give exactly-once results: Structured Streaming replays an
unfinished batch with the same input and state, and the batch's output
folder is rewritten whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.sinks import storage


def table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A landed Parquet table (a folder of files, or a single file) as a stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    p, fs = storage._fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


class ChangeLog:
    """Append-only per-batch outputs under ``path``, resolved to the newest row
    per key, with periodic compaction into a base table.

    Layout: ``batch_id=<n>/`` per micro batch and ``base/upto=<n>/`` per
    compaction. A read takes the newest committed base and only the batches
    after it, so reading cost follows the size of the current table plus the
    recent batches, not the whole history.

    With ``bucket_by``, rows are also partitioned by a hash bucket of those
    columns (``bucket=<b>/``), and a read can ask for a few buckets only:
    Spark then prunes every other folder, so recomputing the series touched
    by one batch reads those series, not the table.

    By default the row of the newest batch counts. ``resolve`` gives another
    rule: it reduces rows of any batches to one per key, whatever their order.
    Then batches need no knowledge of earlier ones, and a log that holds a
    single batch (or only a base) is read as it is."""

    def __init__(self, path: str, keys=None, compact_every: int = 16, bucket_by=None, buckets: int = 256, resolve: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys) if keys else None
        self.compact_every = compact_every
        self.bucket_by = list(bucket_by) if bucket_by else None
        self.buckets = buckets
        self.resolve = resolve

    def bucket(self):
        """The bucket of a row, from ``bucket_by``."""
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")

    def _write(self, df: DataFrame, path: str) -> None:
        if self.bucket_by:
            df = df.withColumn("bucket", self.bucket()) if "bucket" not in df.columns else df
            df.write.mode("overwrite").partitionBy("bucket").parquet(path)
        else:
            df.write.mode("overwrite").parquet(path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._write(df, f"{self.path}/batch_id={batch_id:012d}")

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows one bucketed batch wrote, or None when it wrote none."""
        path = f"{self.path}/batch_id={batch_id:012d}"
        if not storage.list_dirs(spark, path):
            return None
        return spark.read.parquet(path)

    def _batch_ids(self, spark: SparkSession) -> list[int]:
        names = [n for n in storage.list_dirs(spark, self.path) if n.startswith("batch_id=")]
        return [int(n.split("=")[1]) for n in names if storage.committed(spark, f"{self.path}/{n}")]

    def _base(self, spark: SparkSession, before: int | None = None) -> int | None:
        names = [n for n in storage.list_dirs(spark, f"{self.path}/base") if n.startswith("upto=")]
        done = [int(n.split("=")[1]) for n in names if storage.committed(spark, f"{self.path}/base/{n}")]
        if before is not None:
            done = [d for d in done if d < before]
        return max(done) if done else None

    def _parts(self, spark: SparkSession) -> int:
        """How many folders a read opens: the newest base and the batches after it."""
        base = self._base(spark)
        return (base is not None) + sum(base is None or i > base for i in self._batch_ids(spark))

    def read(self, spark: SparkSession, schema=None, upto: int | None = None, buckets=None) -> DataFrame | None:
        """Committed rows since the newest base (base rows included), with ``batch_id``.

        With ``upto``, only a base older than ``upto`` and batches up to it are
        read, so a compaction never reads the folder it writes."""
        base = self._base(spark, before=upto)
        ids = [i for i in self._batch_ids(spark) if (base is None or i > base) and (upto is None or i <= upto)]
        frames = []
        if base is not None:
            frames.append(
                spark.read.option("basePath", f"{self.path}/base/upto={base:012d}")
                .parquet(f"{self.path}/base/upto={base:012d}")
                .withColumn("batch_id", F.lit(base).cast("long"))
            )
        if ids:
            paths = [f"{self.path}/batch_id={i:012d}" for i in ids]
            frames.append(
                spark.read.option("basePath", self.path).parquet(*paths).withColumn("batch_id", F.col("batch_id").cast("long"))
            )
        if not frames:
            return spark.createDataFrame([], schema) if schema is not None else None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        if buckets is not None:
            out = out.where(F.col("bucket").isin(list(buckets)))
        return out

    def read_latest(self, spark: SparkSession, schema=None, upto: int | None = None, buckets=None, keep_batch: bool = False) -> DataFrame | None:
        """The newest row per key (optionally of some buckets only, or with its
        ``batch_id``); with ``schema``, an empty frame when nothing was written yet."""
        df = self.read(spark, upto=upto, buckets=buckets)
        if df is None and schema is not None:
            return spark.createDataFrame([], schema)
        if df is None or self.keys is None:
            return df
        if self.resolve:
            return self.resolve(df) if self._parts(spark) > 1 else df.drop("batch_id")
        out = latest_per_batch(df, self.keys, keep_batch)
        return out.drop("bucket") if self.bucket_by and buckets is None else out

    def maybe_compact(self, spark: SparkSession, batch_id: int) -> None:
        """Fold everything up to ``batch_id`` into a new base every ``compact_every`` batches."""
        if self.keys is None or (batch_id + 1) % self.compact_every:
            return
        df = self.read(spark, upto=batch_id)
        self._write(self.resolve(df) if self.resolve else latest_per_batch(df, self.keys), f"{self.path}/base/upto={batch_id:012d}")


def latest_per_batch(df: DataFrame, keys, keep_batch: bool = False) -> DataFrame:
    """Per key, the row from the newest batch, with or without its ``batch_id``."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    newest = df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")
    return newest if keep_batch else newest.drop("batch_id")


def in_reach(keys, order: str, rows: int, batch_id: int):
    """Whether a trailing frame of ``rows`` rows holds a row that this batch brought or changed."""
    frame = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - rows, Window.currentRow)
    return F.max(F.col("batch_id") == batch_id).over(frame)


def run_available_now(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything landed so far in micro batches, then stop."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_continuous(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    interval: str = "1 minute",
):
    """Start the same job on a processing-time trigger; returns the running query."""
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )
