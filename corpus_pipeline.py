"""From raw documents to token shards: filter, deduplicate, decontaminate, mix, encode.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import leaks, mixing, near, packed, quality
from tallyline.llm.words import discard, save

STAGES = [
    ("quality rules", quality.keep_good),
    ("near duplicates", near.keep_one),
    ("benchmark decontamination", leaks.drop_leaking),
    ("source mixing", mixing.mixed),
    ("token shards", packed.write_and_verify),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs, written = spark.read.parquet(f"{root}/documents.parquet"), []
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, root), name.replace(" ", "-"))
        discard(*written)
        written = [docs]
    return STAGES[-1][1](spark, docs, root)
