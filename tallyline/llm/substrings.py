"""Exact removal of repeated byte strings, by interval expansion from shared anchors.

Every string of :data:`LENGTH` bytes holds the lowest-hashed k-mer among its
own, so equal strings share an anchor at the same place. The places of one
anchor, sorted by what follows them, are an interval of a Burrows-Wheeler
order. Breadth-first steps extend the anchors backwards byte by byte: each step
splits the intervals by the preceding byte and lengthens the common prefixes by
one, and intervals with one place left are dropped. A place is repeated once
its common prefix reaches the length asked for.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import _BASE, _INVERSE, _power, chunks, discard, mix, raw, save

LENGTH, ANCHOR = 200, 64
_BACK = LENGTH - ANCHOR


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the k-mers that are lowest in some string of full length within a text."""
    windows = len(data) - LENGTH + 1
    if windows < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _power(_BASE, len(data) + 1)[:-1], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * _power(_INVERSE, len(data) + 1)[: len(data) - ANCHOR + 1]) | np.uint64(1)
    lowest = _slide(hashes, _BACK + 1, np.minimum)
    inside = np.zeros(windows + 1, np.int64)
    starts, ends = offsets[:-1], offsets[1:] - LENGTH + 1
    full = ends > starts
    np.add.at(inside, starts[full], 1)
    np.add.at(inside, ends[full], -1)
    lowest = np.where(np.cumsum(inside)[:-1] > 0, lowest, 0)
    edge = np.zeros(_BACK, np.uint64)
    at = np.flatnonzero(_slide(np.r_[edge, lowest, edge], _BACK + 1, np.maximum) == hashes)
    return hashes[at], at


def _find_anchors(batches):
    for batch in batches:
        for part in chunks(batch, "text"):
            data, offsets = raw(part["text"])
            found, at = anchors(data, offsets)
            cut = np.searchsorted(at, offsets).astype(np.int32)
            at = at - np.repeat(offsets[:-1], np.diff(cut))
            yield pa.RecordBatch.from_arrays([part["key"], pa.ListArray.from_arrays(cut, pa.array(found.view(np.int64))), pa.ListArray.from_arrays(cut, pa.array(at.astype(np.int32)))], ["key", "anchor", "at"])


def _contexts(batches):
    for batch in batches:
        for one in range(len(batch)):
            text, key = batch["text"][one].as_py().encode(), batch["key"][one]
            hits = batch["hits"][one].values
            at = hits.field("at").to_pylist()
            for start in range(0, len(at), 4096):
                some = at[start : start + 4096]
                yield pa.RecordBatch.from_arrays(
                    [
                        hits.field("anchor").slice(start, len(some)), pa.array([key.as_py()] * len(some), pa.binary()), pa.array(some, pa.int32()),
                        pa.array([text[max(0, p - _BACK) : p][::-1] for p in some], pa.binary()), pa.array([text[p : p + LENGTH] for p in some], pa.binary()),
                    ],
                    ["anchor", "key", "at", "before", "after"],
                )


def _grid(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw(values)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), width), np.uint8)
    out[np.arange(width) < sizes[:, None]] = data
    return out, sizes


def expand(anchor: np.ndarray, before: np.ndarray, n_before: np.ndarray, after: np.ndarray, n_after: np.ndarray) -> np.ndarray:
    """For places sorted by anchor and following bytes: whether the string that starts ``a`` bytes before is repeated."""
    n = len(anchor)
    found = np.zeros((n, _BACK + 1), bool)
    differ = after[1:] != after[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    common = np.minimum(common, np.minimum(n_after[1:], n_after[:-1]))
    # prefix[i]: bytes that places i-1 and i share from the anchor on; 0 where a new interval starts.
    prefix = np.r_[0, np.where(anchor[1:] == anchor[:-1], common, 0), 0]
    place = np.arange(n)
    for back in range(_BACK + 1):
        alone = (prefix[:-1] == 0) & (prefix[1:] == 0)
        if alone.any():
            place, prefix = place[~alone], np.r_[prefix[:-1][~alone], 0]
        if not len(place):
            break
        longest = np.maximum(prefix[:-1], prefix[1:])
        found[place[longest + back >= LENGTH], back] = True
        if back == _BACK:
            break
        symbol = np.where(n_before[place] > back, before[place, back], 256 + np.arange(len(place))).astype(np.int64)
        if not ((symbol[1:] != symbol[:-1]) & (prefix[1:-1] > 0)).any():
            continue
        interval = np.cumsum(prefix[:-1] == 0)
        order = np.lexsort((symbol, interval))
        together = (interval[order][1:] == interval[order][:-1]) & (symbol[order][1:] == symbol[order][:-1])
        ranges = np.stack([order[:-1][together] + 1, order[1:][together] + 1], 1).reshape(-1)
        new = np.zeros(len(place) + 1, np.int64)
        if len(ranges):
            new[1:-1][together] = np.minimum.reduceat(prefix, ranges)[::2]
        place, prefix = place[order], new
    return found


def _repeats(batches):
    """Covered spans of each place; only whole anchor groups are expanded at a time."""

    def spans(table: pa.Table):
        batch = table.combine_chunks()
        column = {c: batch[c].combine_chunks() for c in batch.column_names}
        before, n_before = _grid(column["before"], _BACK)
        after, n_after = _grid(column["after"], LENGTH)
        found = expand(column["anchor"].to_numpy(), before, n_before, after, n_after)
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        at = column["at"].to_numpy()[row].astype(np.int64)
        return pa.RecordBatch.from_arrays([column["key"].take(pa.array(row)), pa.array(at - high + 1), pa.array(at - low + LENGTH)], ["key", "start", "stop"])

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if rows > 10_000 and len(batch):
            anchor = batch["anchor"].to_numpy()
            last = held[-1]["anchor"][-1].as_py()
            split = int(np.searchsorted(anchor != last, True)) if (anchor != last).any() else len(batch)
            held.append(batch.slice(0, split))
            batch, rows = batch.slice(split), rows + split
            if len(batch):
                yield spans(pa.Table.from_batches(held))
                held, rows = [], 0
        if len(batch):
            held.append(batch)
            rows += len(batch)
    if rows:
        yield spans(pa.Table.from_batches(held))


def _cut(batches):
    for batch in batches:
        out = []
        for text, starts, stops, whole in zip(*(batch[c].to_pylist() for c in ("text", "starts", "stops", "whole")), strict=True):
            text = (text or "").encode()
            merged: list[list[int]] = [[0, len(text)]] if whole else []
            for start, stop in sorted(zip(starts or (), stops or (), strict=True)) if not whole else ():
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            kept = b"".join(text[a:b] for a, b in zip([0, *(x[1] for x in merged)], [*(x[0] for x in merged), len(text)], strict=True))
            out.append((len(text), len(text) - len(kept), len(merged), hashlib.sha256(kept).hexdigest()))
        columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True) if out else ((),) * 4, [pa.int64()] * 3 + [pa.string()], strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every row once each byte in a repeated string of full length is removed.

    A null text is an empty one. Repeated rows are wholly removed if they are
    long enough, shorter ones stay whole. An empty table gives an empty result.
    Other columns are left out.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.unhex(F.md5("text")))
    copies = save(keyed.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("doc_id"), "doc_id"))["doc_id"].alias("first")), "copies")
    marked = save(keyed.select("key", "text").mapInArrow(_find_anchors, "key binary, anchor array<long>, at array<int>"), "anchors")
    single = marked.dropDuplicates(["key"])
    places = single.select("key", F.explode(F.arrays_zip("anchor", "at")).alias("x")).select("key", "x.anchor", "x.at")
    again = places.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    hits = save(places.join(again, "anchor").groupBy("key").agg(F.collect_list(F.struct("anchor", "at")).alias("hits")), "hits")
    discard(marked)
    known = copies.select("key", "first", (F.col("n") > 1).alias("copied")).join(hits, "key", "left")
    joined = keyed.join(known, "key").withColumn("whole", F.col("copied") & (F.octet_length("text") >= LENGTH))
    joined = save(joined, "texts")
    discard(copies, hits)
    around = joined.where(F.col("hits").isNotNull() & F.col("doc_id").eqNullSafe(F.col("first"))).select("key", "text", "hits")
    sides = around.mapInArrow(_contexts, "anchor long, key binary, at int, before binary, after binary")
    covered = sides.repartition("anchor").sortWithinPartitions("anchor", "after").mapInArrow(_repeats, "key binary, start long, stop long")
    covered = save(covered.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")), "covered")
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    touched = joined.where("hits is not null and not whole").join(covered, "key", "left").select("doc_id", "text", "starts", "stops", "whole").mapInArrow(_cut, shape)
    size = F.octet_length("text").cast("long")
    plain = joined.where("hits is null or whole").select(
        "doc_id", size.alias("n_bytes"), F.when(F.col("whole"), size).otherwise(0).alias("n_removed"), F.col("whole").cast("long").alias("n_spans"),
        F.sha2(F.when(F.col("whole"), "").otherwise(F.col("text")), 256).alias("kept_sha256"),
    )
    return touched.union(plain)


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses to repeated strings."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
