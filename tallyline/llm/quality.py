"""Quality rules: counts that reject junk, and a likelihood ratio between a trusted sample and the corpus.

Every document gets the mean log-likelihood ratio of its word unigrams and
bigrams, hashed into a fixed number of buckets, under two multinomials: one of
trusted documents, one of the whole corpus. Documents whose mean is under the
threshold read unlike the trusted sample and are not kept.

A null text is an empty one: it has no words, so the rules reject it. Repeated
rows are scored alike, an empty table gives an empty result, and other columns
pass through untouched. Without trusted documents the ratio is 0 for all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.llm.words import Words, chunks, per_row, save

BUCKETS = 1 << 14
TRUSTED_ROWS = 20_000
THRESHOLD = -0.08
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
SCORES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double"
_BLANK, _SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
_NOT_A_CHARACTER = _BLANK + bytes(range(0x80, 0xC0))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of each word and each pair of neighbours."""
    pairs, _, pair_rows = words.windows(2)
    return np.r_[words.hashes, pairs] % np.uint64(BUCKETS), np.r_[words.row_of_word(), pair_rows]


def _counts(batches):
    totals = np.zeros((2, BUCKETS))
    for batch in batches:
        for part in chunks(batch, "text"):
            bucket, row = _features(Words(part["text"]))
            trusted = np.asarray(part["trusted"].to_numpy(zero_copy_only=False), bool)
            totals[1] += np.bincount(bucket.astype(np.int64), minlength=BUCKETS)
            totals[0] += np.bincount(bucket[trusted[row]].astype(np.int64), minlength=BUCKETS)
    if totals.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals[0]), pa.array(totals[1])], ["bucket", "trusted", "corpus"])


def fit_ratio(docs: DataFrame, trusted_ids: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> list[float]:
    """Log-ratio of each hash bucket: trusted documents against the whole corpus.

    The trusted multinomial is fitted on at most ``trusted_rows`` ids, those
    with the lowest hashes; the corpus multinomial counts every document.
    """
    some = trusted_ids.select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows)
    marked = docs.select("doc_id", "text").join(F.broadcast(some.withColumn("trusted", F.lit(True))), "doc_id", "left")
    counts = (
        marked.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
        .mapInArrow(_counts, "bucket long, trusted double, corpus double")
        .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("corpus").alias("corpus"))
    )
    rows = np.zeros((BUCKETS, 2))
    for r in counts.collect():  # one row for each of the fixed number of buckets
        rows[r.bucket] = r.trusted, r.corpus
    if not rows[:, 0].any():
        return [0.0] * BUCKETS
    rows += 1
    return np.log(rows[:, 0] / rows[:, 0].sum() / (rows[:, 1] / rows[:, 1].sum())).tolist()


def _repeated_words(words: Words) -> np.ndarray:
    """Words in each row that lie in a five-word window found twice or more in that row."""
    windows, at, row = words.windows(5)
    order = np.lexsort((windows, row))
    same = (windows[order][1:] == windows[order][:-1]) & (row[order][1:] == row[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(covered, at[twice], 1)
    np.add.at(covered, at[twice] + 5, -1)
    return per_row((np.cumsum(covered[:-1]) > 0).astype(np.int64), words.rows)


def _line_repeats(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(_BLANK)]
    return len(lines) - len(set(lines))


def score(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with the columns of :data:`SCORES` added."""
    table = docs.sparkSession.sparkContext.broadcast(np.array(ratios))
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(SCORES).fields])
    names = schema.names

    def run(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                words = Words(part["text"])
                bucket, row = _features(words)
                total = np.bincount(row, table.value[bucket.astype(np.int64)], len(part))
                texts = [x or b"" for x in part["text"].cast(pa.binary()).to_pylist()]
                columns = [
                    words.counts,
                    np.array([len(x.translate(None, _NOT_A_CHARACTER)) for x in texts], np.int64),
                    np.array([len(x) - len(x.translate(None, _SYMBOLS)) for x in texts], np.int64),
                    np.array([_line_repeats(x) for x in texts], np.int64),
                    _repeated_words(words),
                    total / np.maximum(1, np.bincount(row, minlength=len(part))),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns)], names)

    return docs.mapInArrow(run, schema)


def judge(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to scored documents."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold))


def _trusted(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet").where("quality = 1")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, ratio and verdict for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    ratios = fit_ratio(docs, _trusted(spark, root))
    return judge(score(docs, ratios).drop("text"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the rules keep, with their own columns only."""
    from_text = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    return judge(score(from_text, fit_ratio(docs, _trusted(spark, root)))).where("kept").select("row.*")
