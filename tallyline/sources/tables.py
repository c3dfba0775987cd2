"""Locating landed tables.

Each landed table is a Parquet dataset named ``<root>/<name>.parquet``.
Readers take the root as an argument and never assume a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(root, name))
