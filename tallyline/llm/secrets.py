"""Secrets in texts: fixed patterns, and strings that read like random ones.

Two character Markov models, one of random strings and one of ordinary words
and identifiers, score every long run of key characters; a run is a secret when
its log-likelihood ratio per character passes the threshold.
"""

from __future__ import annotations

import hashlib
import re
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import chunks

ORDINARY_DOCUMENTS, RANDOM_STRINGS = 2_000, 4_000
THRESHOLD = 0.5
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"[0-9a-f]{32,}")
_RUN = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
KINDS = ("assign", "access", "hex", "random")
#: Characters of a run; all others share the last place.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_PLACE = np.full(256, len(ALPHABET))
_PLACE[list(ALPHABET)] = np.arange(len(ALPHABET))


def labelled_samples(docs: DataFrame, n_docs: int = ORDINARY_DOCUMENTS, n_random: int = RANDOM_STRINGS) -> DataFrame:
    """``sample, random``: strings drawn at random, and identifiers made of neighbouring words.

    Ordinary words come from at most ``n_docs`` documents, those whose ids have
    the lowest hashes, and from the English help texts that Python brings along,
    since identifiers are mostly English whatever the corpus speaks. They are
    joined in the usual ways: with underscores, hyphens, slashes or capitals,
    in upper case, and with numbers.
    """
    some = docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_docs).distinct()
    english = docs.sparkSession.createDataFrame([(text,) for text in topics.values()], "text string")
    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text").union(english)
    words = F.transform(F.filter(F.split("text", r"[^A-Za-z]+"), lambda w: F.length(w) > 1), F.lower)
    capitals = F.transform("words", F.initcap)
    numbered = F.transform("words", lambda w, i: F.when(i % 4 == 0, F.concat(w, (i % 1000).cast("string"))).otherwise(w))
    forms = [F.array_join("words", mark) for mark in "_-/"] + [F.upper(F.array_join("words", "_")), F.array_join(capitals, ""), F.array_join(numbered, "_")]
    joined = texts.select(words.alias("words")).select(F.explode(F.array(*forms)).alias("sample"), F.lit(False).alias("random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    plain = F.regexp_replace(F.base64(F.unhex(digest)), "[+/=]", "")
    drawn = docs.sparkSession.range(n_random).select(F.explode(F.array(digest, F.base64(F.unhex(digest)), plain, F.upper(plain))).alias("sample"), F.lit(True).alias("random"))
    return joined.union(drawn)


def _transitions(batches):
    size = len(ALPHABET) + 1
    total = np.zeros((2, size * size))
    for batch in batches:
        for sample, drawn in zip(batch["sample"].to_pylist(), batch["random"].to_pylist(), strict=True):
            at = _PLACE[np.frombuffer((sample or "").encode(), np.uint8)]
            total[int(drawn)] += np.bincount(at[:-1] * size + at[1:], minlength=size * size) if len(at) > 1 else 0
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total[0]), pa.array(total[1])], ["pair", "ordinary", "drawn"])


def fit(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random against ordinary, of each character after another."""
    size = len(ALPHABET) + 1
    counts = np.full((2, size * size), 0.5)
    found = samples.mapInArrow(_transitions, "pair long, ordinary double, drawn double").groupBy("pair").agg(F.sum("ordinary").alias("o"), F.sum("drawn").alias("d"))
    for r in found.collect():  # one row for each pair of characters
        counts[:, r.pair] += r.o, r.d
    counts = counts.reshape(2, size, size)
    rates = np.log(counts / counts.sum(axis=2, keepdims=True))
    return rates[1] - rates[0]


def randomness(run: bytes, model: np.ndarray) -> float:
    """Mean log-likelihood ratio of a string's transitions."""
    at = _PLACE[np.frombuffer(run, np.uint8)]
    return float(model[at[:-1], at[1:]].mean()) if len(at) > 1 else 0.0


def spans_of(text: bytes, model: np.ndarray, threshold: float = THRESHOLD) -> list[tuple[int, int, int]]:
    """``start, kind, end`` in bytes of every secret; random runs only where no pattern has matched."""
    lower = text.lower()
    out = []
    if any(k in lower for k in _KEYWORDS):
        out += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if b"AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    runs = [(m.start(), m.end()) for m in _RUN.finditer(text)]
    if runs:
        out += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        base = list(out)
        out += [(a, 3, b) for a, b in runs if not any(a < y and x < b for x, _, y in base) and randomness(text[a:b], model) >= threshold]
    return sorted(out)


def _line(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def find_secrets(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Counts by kind, a digest of the pattern matches, and all spans in code points, for every row.

    A null text is an empty one and has none; repeated rows are reported each;
    an empty table gives an empty result. Other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"]

    def scan(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                rows = []
                for text in part["text"].cast(pa.binary()).to_pylist():
                    text = text or b""
                    found = spans_of(text, shared.value)
                    points, last, at = {}, 0, 0
                    for edge in sorted({x for a, _, b in found for x in (a, b)}):
                        at += len(text[last:edge].decode())
                        points[edge], last = at, edge
                    found = [(points[a], k, points[b]) for a, k, b in found]
                    base = _line([x for x in found if x[1] < 3])
                    rows.append([*(sum(x[1] == k for x in found) for k in range(4)), hashlib.sha256(base.encode()).hexdigest(), _line(found)])
                columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.string()] * 2, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return find_secrets(docs, fit(labelled_samples(docs)))
