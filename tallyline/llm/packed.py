"""Token ids in Simple-8b words, written as Parquet shards in document order.

Each 64-bit word holds a 4-bit selector and up to 60 bits of ids: the selector
says how many ids of which width follow. A value too wide for 60 bits takes an
escape word and then a word of its own. A document's ids are cut into blocks of
:data:`BLOCK`; the offset of each block's first word is kept, so that all
blocks can be decoded side by side.
"""

from __future__ import annotations

import zlib
from array import array
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.llm.pieces import Encoder, tokenizer_path
from tallyline.llm.words import chunks
from tallyline.sinks.storage import work_dir

BLOCK = 256
END = 1
#: Ids in a word, by selector; the last is the escape.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 1], np.int64)
WIDTHS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0], np.int64)
ESCAPE = len(COUNTS) - 1
_CACHED = 500_000
SHARD = "doc_id {}, shard int, start long, n_tokens long, blocks binary, words binary"


class _Known(dict):
    """Ids of words as bytes, encoded when first asked for; words in use outlive a full cache."""

    def __init__(self, encoder: Encoder):
        self.encoder, self.older = encoder, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.pop(word, None) or array("I", self.encoder.word(word)).tobytes()
        self[word] = ids
        return ids

    def rest(self) -> None:
        """Between texts: when full, keep only what is asked for from here on and what was in use."""
        if len(self) > _CACHED:
            self.older = dict(self)
            self.clear()


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the ids of several documents.

    Returns the words, the number of words in each block, and the number of
    blocks in each document.
    """
    ids, lengths = ids.astype(np.uint64), np.asarray(lengths, np.int64)
    blocks = -(-lengths // BLOCK)
    first = np.r_[0, np.cumsum(blocks)]
    starts = np.arange(first[-1]) - np.repeat(first[:-1], blocks)
    starts = np.repeat(np.r_[0, np.cumsum(lengths)][:-1], blocks) + starts * BLOCK
    ends = np.minimum(starts + BLOCK, np.repeat(np.cumsum(lengths), blocks))
    rest = ends - starts
    # Blocks side by side, each followed by zeros, so that a word may reach past the end.
    grid = np.zeros((len(starts), BLOCK + 60), np.uint64)
    inside = np.arange(BLOCK) < rest[:, None]
    grid[:, :BLOCK][inside] = ids
    width = np.zeros(grid.shape, np.uint8)
    high = grid >> np.uint64(32)
    width[:] = np.where(high > 0, np.frexp(high.astype(np.float64))[1] + 32, np.frexp((grid & np.uint64(0xFFFFFFFF)).astype(np.float64))[1])
    selector = np.where(width > 60, ESCAPE, 0).astype(np.uint8)
    widest, reach = width.copy(), 1
    for k in range(1, ESCAPE):
        step = int(COUNTS[k]) - reach
        while step:  # widest[i] covers the next ``reach`` ids
            by = min(step, reach)
            widest[:, :-by] = np.maximum(widest[:, :-by], widest[:, by:])
            reach += by
            step -= by
        selector[widest <= WIDTHS[k]] = k
    at, active = np.zeros(len(starts), np.int64), np.arange(len(starts))
    made, block_of = [], []
    while len(active):
        here = at[active]
        chosen = selector[active, here].astype(np.int64)
        words = chosen.astype(np.uint64) << np.uint64(60)
        for k in np.unique(chosen[chosen != ESCAPE]):
            which = np.flatnonzero(chosen == k)
            for j in range(COUNTS[k]):
                words[which] |= grid[active[which], here[which] + j] << np.uint64(j * WIDTHS[k])
        made.append(words)
        block_of.append(active)
        if len(raw := np.flatnonzero(chosen == ESCAPE)):
            made.append(grid[active[raw], here[raw]])
            block_of.append(active[raw])
        at[active] = here + COUNTS[chosen]
        active = active[at[active] < rest[active]]
    if not made:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), blocks
    owner = np.concatenate(block_of)
    return np.concatenate(made)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(starts)), blocks


def unpack(words: np.ndarray, sizes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids again; ``sizes`` are the words in each block, ``lengths`` the ids in each document."""
    lengths = np.asarray(lengths, np.int64)
    blocks = -(-lengths // BLOCK)
    rest = np.full(len(sizes), BLOCK)
    last = np.cumsum(blocks)[blocks > 0] - 1
    rest[last] = (lengths[blocks > 0] - 1) % BLOCK + 1
    selector = (words >> np.uint64(60)).astype(np.int64)
    if (selector == ESCAPE).any():
        return _unpack_escaped(words, sizes, rest)
    counts = COUNTS[selector]
    ends = np.cumsum(counts)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    begin = ends - counts
    for k in np.unique(selector):
        which = np.flatnonzero(selector == k)
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        for j in range(COUNTS[k]):
            out[begin[which] + j] = (words[which] >> np.uint64(j * WIDTHS[k])) & mask
    # Drop what a block's last word holds past the block's end.
    held = np.add.reduceat(counts, np.r_[0, np.cumsum(sizes)[:-1]]) if len(sizes) else np.zeros(0, np.int64)
    place = np.arange(len(out)) - np.repeat(np.cumsum(held) - held, held)
    return out[place < np.repeat(rest, held)]


def _unpack_escaped(words: np.ndarray, sizes: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """As :func:`unpack`, one word at a time: a value after an escape looks like any other word."""
    out: list[int] = []
    for stop, size, left in zip(np.cumsum(sizes), sizes, rest, strict=True):
        block, i = [], stop - size
        while i < stop:
            word = int(words[i])
            k = word >> 60
            if k == ESCAPE:
                i += 1
                block.append(int(words[i]))
            else:
                width = int(WIDTHS[k])
                block += [word >> (j * width) & ((1 << width) - 1) for j in range(COUNTS[k])]
            i += 1
        out += block[:left]
    return np.array(out, np.uint64)


def write_tokens(docs: DataFrame, path: str, target: str, shards: int | None = None) -> None:
    """Encode every text, add the end id, and write the shards in ascending ``doc_id`` order.

    A null text is an empty one: its document holds the end id alone. Rows with
    a null id come first; rows with equal ids follow each other. An empty table
    gives shards without rows. Other columns are left out.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        from pyspark import TaskContext

        encoder, start = Encoder.of(path), 0
        known = encoder.__dict__.setdefault("packed", _Known(encoder))
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = [(x or b"").split() for x in part["text"].cast(pa.binary()).to_pylist()]
                known.rest()
                ids = [b"".join([*map(known.__getitem__, words), END.to_bytes(4, "little")]) for words in texts]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                words, sizes, blocks = pack(np.frombuffer(b"".join(ids), np.uint32), lengths)
                cut = np.r_[0, np.cumsum(blocks)]
                stops = np.r_[0, np.cumsum(sizes)][cut]
                starts = start + np.cumsum(lengths) - lengths
                start += int(lengths.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"], pa.array(np.full(len(part), TaskContext.get().partitionId(), np.int32)), pa.array(starts), pa.array(lengths),
                        pa.array([sizes[a:b].astype(np.uint16).tobytes() for a, b in zip(cut, cut[1:], strict=False)], pa.binary()),
                        pa.array([words[a:b].tobytes() for a, b in zip(stops, stops[1:], strict=False)], pa.binary()),
                    ],
                    ["doc_id", "shard", "start", "n_tokens", "blocks", "words"],
                )
        known.older = {}

    ordered = docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SHARD.format(kind)).write.parquet(target)


def read_tokens(spark: SparkSession, target: str, keep_ids: bool = False) -> DataFrame:
    """Decode the shards: each document's place in the whole stream, its length, a checksum and, if asked, its ids."""
    shards = spark.read.parquet(target)
    sizes = {r.shard: r.n for r in shards.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect()}  # one row a shard
    order = sorted(sizes)
    before = dict(zip(order, accumulate([0, *(sizes[k] for k in order)]), strict=False))
    kind = shards.schema["doc_id"].dataType.simpleString()

    def decode(batches):
        for batch in batches:
            for part in chunks(batch, "words"):
                lengths = part["n_tokens"].to_numpy()
                words = np.frombuffer(b"".join(part["words"].to_pylist()), np.uint64)
                ids = unpack(words, np.frombuffer(b"".join(part["blocks"].to_pylist()), np.uint16).astype(np.int64), lengths).astype("<u4")
                stops = np.r_[0, np.cumsum(lengths)]
                each = [ids[a:b] for a, b in zip(stops, stops[1:], strict=False)]
                starts = part["start"].to_numpy() + np.array([before[k] for k in part["shard"].to_pylist()], np.int64)
                columns = [part["doc_id"], pa.array(starts), part["n_tokens"], pa.array([zlib.crc32(x) for x in each], pa.int64())]
                columns += [pa.array([x.astype(np.int64) for x in each], pa.list_(pa.int64()))] * keep_ids
                yield pa.RecordBatch.from_arrays(columns, out.names)

    out = StructType.fromDDL(f"doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * keep_ids)
    return shards.mapInArrow(decode, out)


def write_and_verify(spark: SparkSession, docs: DataFrame, root: str = "") -> DataFrame:
    """Write the token shards of ``docs`` to a new folder and report what they hold."""
    target = work_dir(spark, "llm", "tokens")
    write_tokens(docs, tokenizer_path(), target)
    return read_tokens(spark, target)


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's start, length and checksum, read back from its token shards."""
    return write_and_verify(spark, spark.read.parquet(f"{root}/documents.parquet"))
