"""Benchmark passages in documents, found by spaced seeds that tolerate replaced words.

A seed hashes some of the words in a short span and ignores the others, so one
replaced word spares the seeds that skip it. Seeds of the benchmark and of the
documents are joined; around each hit the two texts are compared word by word
along their common diagonal.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import Words, chunks, mix, save

#: Word positions that count in each span.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 7, 8), (0, 2, 3, 6, 7, 9), (0, 1, 4, 6, 8, 9))
#: A passage leaks when this share of the words in a window of this length agree; shorter items must agree as a whole.
WINDOW, AGREEING = 13, 0.8
_FILTER_BITS = 25
_ODD = np.uint64(0x9E3779B97F4A7C15)


def masks(size: int) -> tuple[tuple[int, ...], ...]:
    """Masks for items of ``size`` words; for those under :data:`WINDOW`, one skips all words that may differ.

    A short item is cut into two parts more than words may differ, and each
    mask leaves out as many parts as words may differ.
    """
    if size >= WINDOW:
        return MASKS
    differing = sum(size - k >= AGREEING * size for k in range(1, size))
    parts = [p.tolist() for p in np.array_split(np.arange(size), differing + 2 if differing else 1)]
    return tuple(tuple(k for part in kept for k in part) for kept in combinations(parts, len(parts) - differing))


def seeds(words: Words, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, first word and item size of every spaced seed that fits in its row, for items of these sizes."""
    row = words.row_of_word()
    found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    for size in sizes:
        for number, mask in enumerate(masks(size)):
            span = mask[-1] if size >= WINDOW else size - 1
            n = max(0, len(row) - span)
            total = np.full(n, size * 16 + number, np.uint64)
            for k in mask:
                total = (total + words.hashes[k : k + n]) * _ODD
            at = np.flatnonzero(row[:n] == row[span : span + n])
            found.append((mix(total[at]), row[at], at, np.full(len(at), size)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _slots(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << _FILTER_BITS) - 1)
    return (values & mask).astype(np.int64), ((values >> np.uint64(32)) & mask).astype(np.int64)


def _word_lists(words: Words) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(words.rows.astype(np.int32)), pa.array(words.hashes.view(np.int64)))


def _items(batches):
    for batch in batches:
        for part in chunks(batch, "text"):
            words = Words(part["text"], lower=True)
            found, row, at, size = seeds(words, range(1, WINDOW + 1))
            own = size == np.minimum(words.counts, WINDOW)[row]
            found, row, at = found[own], row[own], at[own]
            order = np.argsort(row, kind="stable")
            cut = np.searchsorted(row[order], np.arange(len(part) + 1)).astype(np.int32)
            first = at - words.rows[row]
            yield pa.RecordBatch.from_arrays(
                [part["item_id"], _word_lists(words), pa.ListArray.from_arrays(cut, pa.array(found[order].view(np.int64))), pa.ListArray.from_arrays(cut, pa.array(first[order].astype(np.int32)))],
                ["item_id", "item_words", "seed", "item_at"],
            )


def _agreement(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start, length and equal words of the longest leak along a diagonal; length 0 if there is none."""
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    if high <= low:
        return 0, 0, 0
    same = doc[low + shift : high + shift] == item[low:high]
    size = min(WINDOW, len(item))
    if len(same) < size:
        return 0, 0, 0
    sums = np.r_[0, np.cumsum(same)]
    good = np.flatnonzero(sums[size:] - sums[:-size] >= AGREEING * size)
    if not len(good):
        return 0, 0, 0
    start, stop = int(good[0]), int(good[-1]) + size
    return low + shift + start, stop - start, int(sums[stop] - sums[start])


def _verify(batches):
    for batch in batches:
        found = []
        for doc, item, shift in zip(batch["doc_words"], batch["item_words"], batch["shift"].to_pylist(), strict=True):
            found.append(_agreement(doc.values.to_numpy(), item.values.to_numpy(), shift))
        start, length, equal = (pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else ((), (), ())))
        out = pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["item_id"], start, length, equal], ["row", "doc_id", "item_id", "start_word", "n_words", "n_equal"])
        yield out.filter(pa.array([x[1] > 0 for x in found], pa.bool_()))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row, doc_id, item_id, start_word, n_words, n_equal`` of every benchmark item found in a document.

    Case of ASCII letters is ignored. Null and empty texts and items match
    nothing; repeated rows are each reported; empty tables give an empty result.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((benchmark, "item_id"), (docs, "doc_id"))]
    items = save(benchmark.select("item_id", "text").mapInArrow(_items, f"item_id {kinds[0]}, item_words array<long>, seed array<long>, item_at array<int>").withColumn("item", F.monotonically_increasing_id()), "items")
    planted = items.select("item", F.explode(F.arrays_zip("seed", "item_at")).alias("x")).select("item", "x.seed", "x.item_at")

    lengths = items.select(F.least(F.size("item_words"), F.lit(WINDOW)).alias("size")).where("size > 0").distinct()
    sizes = sorted(r.size for r in lengths.collect())

    # A filter of fixed size spares the shuffle what no item can match; the join after it is exact.
    def slots(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(_slots(batch["seed"].to_numpy().view(np.uint64)))))], ["slot"])

    filled = np.zeros(1 << _FILTER_BITS, bool)
    filled[planted.select("seed").mapInArrow(slots, "slot long").distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(filled))

    def hits(batches):
        bits = shared.value
        for batch in batches:
            for part in chunks(batch, "text"):
                words = Words(part["text"], lower=True)
                found, row, at, _ = seeds(words, sizes)
                one, two = _slots(found)
                hit = np.flatnonzero((bits[one >> 3] >> (7 - (one & 7)).astype(np.uint8)) & 1)
                hit = hit[((bits[two[hit] >> 3] >> (7 - (two[hit] & 7)).astype(np.uint8)) & 1) > 0]
                hit = hit[np.argsort(row[hit], kind="stable")]
                cut = np.searchsorted(row[hit], np.arange(len(part) + 1)).astype(np.int32)
                first = at[hit] - words.rows[row[hit]]
                out = pa.RecordBatch.from_arrays(
                    [part["doc_id"], _word_lists(words), pa.ListArray.from_arrays(cut, pa.array(found[hit].view(np.int64))), pa.ListArray.from_arrays(cut, pa.array(first.astype(np.int32)))],
                    ["doc_id", "doc_words", "seed", "doc_at"],
                )
                yield out.filter(pa.array(np.diff(cut) > 0))

    struck = docs.select("doc_id", "text").mapInArrow(hits, f"doc_id {kinds[1]}, doc_words array<long>, seed array<long>, doc_at array<int>")
    struck = save(struck.withColumn("row", F.monotonically_increasing_id()), "hits")
    lines = struck.select("row", F.explode(F.arrays_zip("seed", "doc_at")).alias("x")).select("row", "x.seed", "x.doc_at")
    lines = lines.join(planted, "seed").select("row", "item", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct()
    full = lines.join(struck.select("row", "doc_id", "doc_words"), "row").join(items.select("item", "item_id", "item_words"), "item")
    return (
        full.select("row", "doc_id", "item_id", "shift", "doc_words", "item_words")
        .mapInArrow(_verify, f"row long, doc_id {kinds[1]}, item_id {kinds[0]}, start_word long, n_words long, n_equal long")
        .groupBy("row", "doc_id", "item_id").agg(F.max(F.struct("n_equal", "n_words", "start_word")).alias("x"))
        .select("row", "doc_id", "item_id", "x.start_word", "x.n_words", "x.n_equal")
    )


def leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")).drop("row")


def drop_leaking(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    rows = save(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("own")), "rows")
    leaking = find_leaks(rows.select("doc_id", "own.text"), spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id").distinct()
    return rows.join(leaking, "doc_id", "left_anti").select("own.*")
