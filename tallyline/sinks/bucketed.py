"""Parquet tables stored in hash buckets, so that work on their key needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.sinks import storage


def write_bucketed(df: DataFrame, root: str, keys: Sequence[str], buckets: int) -> str:
    """Write ``df`` in ``buckets`` files by ``keys``, rows in the order in which they come; returns the folder."""
    version = storage.new_version()
    path = f"{root.rstrip('/')}/buckets={buckets}/version={version}"
    name = f"writing_{version.replace('-', '_')}"
    parts = df.repartition(buckets, *keys)
    parts.write.format("parquet").bucketBy(buckets, *keys).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # the files of a table with its own path stay
    return path


def read_bucketed(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Read a folder that :func:`write_bucketed` wrote; windows and aggregations on ``keys`` run on it in place."""
    base, _, version = path.rstrip("/").rpartition("/version=")
    buckets, name = base.rpartition("buckets=")[2], f"bucketed_{version.replace('-', '_')}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) "
        f"INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(name)
