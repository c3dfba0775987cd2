"""Phrases whose words keep company, from a weighted de Bruijn graph of the corpus.

Texts are cut into pieces at punctuation and line ends. Every word starts one
longest gram: up to five words, or fewer where its piece ends. Equal grams are
the weighted edges of the graph. A shorter phrase occurs as often as edges
leave through it, plus the grams that ended there. Where one edge carries the
whole flow of a phrase, the path is unary and the phrase is compacted into the
longer one.

Most word pairs are too rare to be part of any wanted phrase. A gram also ends
before such a pair, which changes no count that matters and keeps the graph
small. The pairs are told apart by a filter of fixed size without misses.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.words import Words, chunks, mix, raw, save

LONGEST = 5
#: A phrase must occur this often, and each language lists this many.
FREQUENT, LISTED = 100, 2000
#: The share of a phrase's occurrences that lie inside one longer phrase for it to be dropped, in percent.
ABSORBED = 100
_FILTER_BITS = 27
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[_BREAK] = _PLAIN[9] = 32


def _words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Lower-case words of a text column, and which of them are followed by another in their piece."""
    data, offsets = raw(column)
    plain = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.copy()), pa.py_buffer(_PLAIN[data])])
    words = Words(plain)
    breaks = np.r_[0, np.cumsum(_BREAK[data])]
    row, followed = words.row_of_word(), np.zeros(len(words.hashes), bool)
    followed[:-1] = (row[1:] == row[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
    return words, followed


def _pairs(words: Words, followed: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(followed)
    return mix(words.hashes[at] * _ODD + words.hashes[at + 1])


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bit for every hash of a word pair, set if pairs with that hash may occur ``least`` times."""

    def count(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                pairs, times = np.unique(_pairs(*_words(part["text"])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(times)], ["pair", "times"])

    pairs = docs.select("text").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times"))
    slot = F.col("pair").bitwiseAND((1 << _FILTER_BITS) - 1)
    kept = pairs.where(F.col("times") >= least).select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, int(pair & 63))").alias("bit"))
    found = kept.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()  # at most 2^21 rows, whatever the corpus
    bits = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def _grams(text: pa.Array, lang: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Language, text, length in words and number of the distinct longest grams of some texts."""
    words, followed = _words(text)
    pairs = _pairs(words, followed) & np.uint64((1 << _FILTER_BITS) - 1)
    followed[followed] = (bits[(pairs >> np.uint64(6)).astype(np.int64)] >> (pairs & np.uint64(63)) & np.uint64(1)).astype(bool)
    size, going = np.ones(len(followed), np.int64), np.flatnonzero(followed)
    key = words.hashes + lang[words.row_of_word()].astype(np.uint64)
    for k in range(1, LONGEST):
        key[going] = mix(key[going] * _ODD + words.hashes[going + k])
        size[going] += 1
        going = going[followed[going + k]]
    _, first, times = np.unique(key, return_index=True, return_counts=True)
    # Keep the words' bytes and one blank after each; every gram is then one slice of what is left.
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] += 1
    inside[words.ends] -= 1
    kept = np.cumsum(inside[:-1]).astype(bool)
    kept[words.ends[words.ends < len(kept)]] = True
    place = np.r_[0, np.cumsum(kept)]
    packed = words.data[kept]
    starts, stops = place[words.starts[first]], place[words.ends[first + size[first] - 1]]
    offsets = np.r_[0, np.cumsum(stops - starts)]
    taken = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)
    texts = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(packed[taken])])
    return lang[words.row_of_word()[first]], texts.cast(pa.large_string()).cast(pa.string()), size[first], times


def phrase_counts(docs: DataFrame, least: int = FREQUENT) -> DataFrame:
    """How often every phrase of up to five words occurs in its language, if ``least`` times: lang, words, phrase, times.

    The phrase of no words stands for all words of the language.
    """
    bits = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, least))  # 16 MiB, whatever the corpus

    def edges(batches):
        for batch in batches:
            for part in chunks(batch, "text"):
                names = part["lang"].dictionary_encode()
                lang, texts, size, times = _grams(part["text"], names.indices.to_numpy(), bits.value)
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(lang)), texts, pa.array(size), pa.array(times)], ["lang", "phrase", "words", "times"])

    known = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    grams = known.mapInArrow(edges, "lang string, phrase string, words long, times long").groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times"))
    # An edge flows through every phrase that it starts with.
    passed = grams.select("lang", "phrase", "times", F.explode(F.sequence(F.lit(0).cast("long"), "words")).alias("words"))
    flow = passed.select("lang", "words", F.expr("substring_index(phrase, ' ', int(words))").alias("phrase"), "times")
    return flow.groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least)


def collocations(docs: DataFrame, least: int = FREQUENT, listed: int = LISTED, absorbed: int = ABSORBED) -> DataFrame:
    """The phrases of two to five words that stick together most, ranked within their language.

    A phrase is cut in two where its parts are least surprising together; the
    score is how many times more often than by chance they meet there, in
    thousandths. A phrase that mostly lies within a longer one is dropped.
    Null texts have no words; a null language is ``und``. Repeated documents
    count each time, an empty table has no phrases, and columns other than
    ``text`` and ``lang`` are left out.
    """
    counts = save(phrase_counts(docs, least), "phrase-counts")
    phrases = counts.where("words > 1").withColumnRenamed("times", "a")
    # One more word before or after: whatever carries a phrase further passes through such a step.
    tail = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    inner = F.explode(F.array_distinct(F.array(F.expr("substring_index(phrase, ' ', int(words) - 1)"), tail))).alias("phrase")
    within = phrases.where("words > 2").select("lang", inner, F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = phrases.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))

    part = counts.where("words between 1 and 4").select("lang", "phrase", "times")
    cuts = free.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, int(words) - 1)")).alias("k"))
    first = F.expr("substring_index(phrase, ' ', k)")
    cuts = cuts.withColumn("first", first).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")), ["lang", "first"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
    cuts = cuts.join(counts.where("words = 0").select("lang", F.col("times").alias("n")), "lang")
    exact = "1000 * cast(a as decimal(15)) * cast(n as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15)))"
    least_cut = F.min(F.struct(F.expr(exact).cast("long").alias("score"), "k", "l", "r", "n")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(least_cut).select("lang", "phrase", "a", "cut.*")

    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))  # first within shares of a language, so that no task ranks it whole
    near = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("rank") <= listed)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= listed)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_report(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
