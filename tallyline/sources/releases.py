"""Statistical release rows: typing, quarantine and the typed release table.

``release_rows`` holds the text rows of the CSV members of release archives,
every column as text (members are read Latin-1 where the source file is, so
nothing is inferred and ``2020.10`` never turns into ``2020.1``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import quarter_label, release_period, release_period_ok
from tallyline.functions.numbers import plain_number

TITLES = [f"series_title_{i}" for i in range(1, 6)]
TYPED_COLUMNS = [
    "archive", "member", "line_no", "series_reference", "period", "quarter", "value", "suppressed", "status",
    "units", "magnitude", "subject", "group_name", *TITLES,
]


def typed_release_rows(rows: DataFrame) -> DataFrame:
    """Kept rows typed: period as the first day of its month, value as a plain
    decimal number (``..``, ``S``, empty and grouped digits give NULL)."""
    kept = rows.where(release_period_ok("period"))
    mag = F.trim(F.col("magnitude"))
    return kept.select(
        "archive", "member", F.col("line_no").cast("bigint"), "series_reference",
        release_period("period").alias("period"),
        quarter_label(release_period("period")).alias("quarter"),
        plain_number("data_value").alias("value"),
        "suppressed", "status", "units",
        F.when(mag.rlike(r"^[+-]?[0-9]+$"), mag.try_cast("int")).alias("magnitude"),
        "subject", "group_name", *TITLES,
    )


def quarantined_release_rows(rows: DataFrame) -> DataFrame:
    """Rows with a malformed period, kept whole with the reason."""
    return rows.where(~release_period_ok("period")).withColumn("reason", F.lit("malformed period"))


def write_release_table(typed: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write the typed release table partitioned by archive.

    Dynamic partition overwrite replaces only the archives present in
    ``typed``: re-ingesting an archive swaps its rows, others stay. Tasks
    write their own rows without a shuffle by archive, so one very large
    archive is written by many tasks; files are capped in size."""
    (
        typed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("archive")
        .parquet(path)
    )
