"""Readers for raw landed files: CSV, JSON feed pages and cross-tab CSV files.

Page and cross-tab readers return the same rows as the landed tables
``feed_pages`` and ``crosstab_lines``, so every job runs unchanged on either.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A CSV with a header, every column as text (nothing is inferred)."""
    return spark.read.option("header", True).option("encoding", encoding).option("inferSchema", False).csv(path)


def read_typed_csv(spark: SparkSession, path: str, types: Mapping[str, str], encoding: str = "UTF-8") -> DataFrame:
    """A CSV with declared types bound by column name (a CSV schema would bind by position)."""
    text = read_text_csv(spark, path, encoding)
    return text.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in types.items()])


def read_page_files(spark: SparkSession, path: str, service: str, endpoint: str, entity: str = "Observations") -> DataFrame:
    """Landed JSON page files as feed pages (one row per file, status 200)."""
    raw = spark.read.format("binaryFile").load(path).select(
        F.decode("content", "UTF-8").alias("body"), F.col("path").alias("request_url"),
        F.col("modificationTime").alias("fetched_at"),
    )
    return raw.select(
        F.xxhash64("request_url").alias("page_id"), F.lit(service).alias("service"), F.lit(endpoint).alias("endpoint"),
        F.lit(entity).alias("entity"), "request_url", F.col("fetched_at").cast("timestamp_ntz"),
        F.lit(200).alias("http_status"), "body",
    )


def read_crosstab_files(spark: SparkSession, path: str, strip_prefix: str = "") -> DataFrame:
    """Cross-tab CSV files as numbered lines (``file_name, line_no, line_text``).

    Each file is read whole as bytes (cross-tabs are small) and split on
    newlines, so carriage returns and a byte-order mark stay for the line parser."""
    raw = spark.read.format("binaryFile").load(path).select(
        F.decode("content", "UTF-8").alias("value"), F.col("path").alias("file_name")
    )
    if strip_prefix:
        raw = raw.withColumn("file_name", F.regexp_replace("file_name", "^.*?" + re.escape(strip_prefix), ""))
    lines = raw.select("file_name", F.posexplode(F.split("value", "\n")).alias("pos", "line_text"))
    return lines.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line_text")
