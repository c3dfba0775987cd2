"""Vectorised word hashing shared by the text operators.

Words are maximal runs of bytes other than ASCII white space. All functions
work on whole Arrow columns with numpy, a bounded number of bytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyline.sinks.storage import remove_own, work_dir

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 20
_powers: dict[int, np.ndarray] = {}


def save(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    # Spark deletes a finished job's shuffle files once the driver has collected the job's objects.
    df.sparkSession.sparkContext._jvm.System.gc()
    saved = df.sparkSession.read.schema(df.schema).parquet(path)
    saved.saved_at = path
    return saved


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`save` wrote, once everything made from them has been saved as well."""
    for table in tables:
        remove_own(table.sparkSession, table.saved_at)


def _power(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, _CHUNK + 1), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= _CHUNK + 1:
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def chunks(batch: pa.RecordBatch, column: str, most: int = _CHUNK) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold at most ``most`` bytes together; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > most:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield batch.slice(first)


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a text column: ``hashes``, byte ``starts`` and ``ends``, and each row's word offsets ``rows``."""

    def __init__(self, column: pa.Array, lower: bool = False):
        data, self.offsets = raw(column)
        if lower:
            data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        self.data = data
        gap = np.ones(len(data) + 1, bool)
        gap[:-1] = SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[self.offsets] = True
        before = np.r_[True, gap[:-1]]
        self.starts = np.flatnonzero(~gap & (before | cut))
        self.ends = np.flatnonzero(~before & (gap | cut))
        n = len(data) + 1
        sums = np.zeros(n, np.uint64)
        np.cumsum((data + np.uint64(1)) * _power(_BASE, n)[:-1], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * _power(_INVERSE, n)[self.starts])
        self.rows = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first word and row of every run of ``size`` words within a row."""
        n = max(0, len(self.hashes) - size + 1)
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out = (out + self.hashes[k : k + n]) * np.uint64(_BASE)
        row = self.row_of_word()
        at = np.flatnonzero(row[:n] == row[size - 1 : size - 1 + n])
        return mix(out[at]), at, row[at]


def per_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive offsets ``rows``."""
    sums = np.zeros(len(values) + 1, values.dtype if values.dtype.kind in "fu" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[rows[1:]] - sums[rows[:-1]]
