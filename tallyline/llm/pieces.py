"""Token ids of single pre-tokens, and token counts without materialised ids.

The tokenizers served here drop white space, so a text's tokens are those of
its white-space-separated pre-tokens in turn. That lets each distinct
pre-token be encoded once instead of once per occurrence.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import chunks, save

TOKENIZER = "word_bpe_49k.json"
FREQUENT = 1 << 18
LIMIT = 2048
_DISTINCT = 300_000
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_loaded: dict[str, Encoder] = {}


class Encoder:
    """Encodes pre-tokens with a tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.marks = {"": [], **{m: [t.id for t in self.model.tokenize(m)] for m in ".,"}}

    @staticmethod
    def of(path: str) -> Encoder:
        """One encoder for each file and worker process."""
        if path not in _loaded:
            _loaded[path] = Encoder(path)
        return _loaded[path]

    def ids(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Ids by pre-token. Latin-1 letters need no normalising but case, so they go straight to the model."""
        out, rest = {}, []
        tokenize, spelling, match = self.model.tokenize, self.spelling, _PLAIN.fullmatch
        marks = {"": [], **{m: [t.id for t in tokenize(m)] for m in ".,"}}
        for word in words:
            if plain := match(word.decode()):
                letters, mark = plain.groups()
                out[word] = [t.id for t in tokenize(letters.lower().translate(spelling))] + marks[mark]
            else:
                rest.append(word)
        for start in range(0, len(rest), 20_000):
            some = rest[start : start + 20_000]
            for word, got in zip(some, self.tokenizer.encode_batch([w.decode() for w in some], add_special_tokens=False), strict=True):
                out[word] = got.ids
        return out

    def word(self, word: bytes) -> list[int]:
        """Ids of one pre-token."""
        if plain := _PLAIN.fullmatch(text := word.decode()):
            letters, mark = plain.groups()
            return [t.id for t in self.model.tokenize(letters.lower().translate(self.spelling))] + self.marks[mark]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def vocabulary(docs: DataFrame, path: str) -> DataFrame:
    """Every distinct pre-token of all texts with its frequency and number of pieces."""

    def tally(batches):
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                seen.update((text.as_py() or b"").split())
                if len(seen) > _DISTINCT:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
                    seen.clear()
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    def count(batches):
        for batch in batches:
            words = batch["word"].to_pylist()
            ids = Encoder.of(path).ids(words)
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array([len(ids[w]) for w in words], pa.int64())], ["word", "n", "pieces"])

    found = docs.select("text").mapInArrow(tally, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return save(found.mapInArrow(count, "word binary, n long, pieces long"), "vocabulary")


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """At most ``most`` of the words with the highest ``n``: all above a frequency that a histogram gives."""
    step = F.floor(F.log2("n") * 16)
    total, least = 0, None
    for r in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():  # under 1,024 steps
        total += r["count"]
        if total > most:
            break
        least = r.step
    return words.where(F.lit(False) if least is None else step >= least)


def count_tokens(docs: DataFrame, path: str, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``.

    The pieces of each distinct pre-token are counted once. At most
    ``frequent`` of the most common pre-tokens (so a bounded broadcast) are looked
    up where the text is read, which also keeps hot keys out of the shuffle;
    all others are joined to the per-document frequencies and summed.

    A null text counts as empty and has 0 tokens; repeated rows are counted
    each for itself; an empty table gives an empty result.
    """
    words = vocabulary(docs, path)
    common = most_frequent(words, frequent).select("word", "pieces").toPandas()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(map(bytes, common["word"]), common["pieces"].tolist(), strict=True)))

    def frequencies(batches):
        table = known.value
        for batch in batches:
            for part in chunks(batch, "text"):
                size, sure, rare, times = [], [], [], []
                for text in part["text"].cast(pa.binary()).to_pylist():
                    found = (text or b"").split()
                    pieces = list(map(table.get, found))
                    tail = Counter(w for w, p in zip(found, pieces, strict=True) if p is None) if None in pieces else {}
                    size.append(len(text or b""))
                    sure.append(sum(filter(None, pieces)))
                    rare.append(list(tail.keys()))
                    times.append(list(tail.values()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(size, pa.int64()), pa.array(sure, pa.int64()), pa.array(rare, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int32()))],
                    ["doc_id", "n_bytes", "sure", "rare", "times"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(frequencies, f"doc_id {kind}, n_bytes long, sure long, rare array<binary>, times array<int>")
    counted = save(counted.withColumn("row", F.monotonically_increasing_id()), "frequencies")
    rare = counted.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), "x.times")
    tails = rare.join(words.select("word", "pieces"), "word").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("tail"))
    total = F.col("sure") + F.coalesce("tail", F.lit(0))
    return counted.select("row", "doc_id", "n_bytes", "sure").join(tails, "row", "left").select("doc_id", "n_bytes", total.alias("n_tokens"))


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the context length."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return count_tokens(docs, tokenizer_path()).withColumn("over_limit", F.col("n_tokens") > LIMIT)
