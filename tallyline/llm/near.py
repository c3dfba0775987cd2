"""Near-duplicate classes: weighted-Jaccard signatures, banding, and checked multiset overlap.

A text is the multiset of its five-word shingles. Each shingle drives Poisson
processes whose points carry a time, a register and a weight level; a register
keeps the earliest point whose level lies under the shingle's count. Levels are
grouped in shells that double in width, so a count costs its logarithm, and two
texts agree in a register with the probability of their weighted Jaccard
similarity. Texts that agree in a whole band of registers are candidates;
a candidate pair counts once its multisets overlap by the threshold. Candidates
already in one class are not compared again, all others are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import Words, chunks, discard, mix, save

SHINGLE, SIMILARITY = 5, 0.8
REGISTERS, BAND = 80, 4
BLOCK = 256
#: Leaders whose signatures agree less than this with a text are not compared with it at first; four standard deviations under the threshold.
ESTIMATE = 0.62
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CELLS = 4 << 20


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct shingles: row, hash and count. A text of fewer words is one shingle."""
    found, _, row = words.windows(size)
    counts = words.counts
    for n in range(1, size):
        if len(short := np.flatnonzero(counts == n)):
            some, _, rows = words.windows(n)
            keep = np.isin(rows, short)
            found, row = np.r_[found, some[keep]], np.r_[row, rows[keep]]
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    first = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | (row[1:] != row[:-1])][: len(found)])
    return row[first], found[first], np.diff(np.r_[first, len(found)])


def signatures(row: np.ndarray, seed: np.ndarray, weight: np.ndarray, n_rows: int, registers: int = REGISTERS) -> np.ndarray:
    """One signature of 32-bit registers for each row of weighted elements."""
    out = np.full((n_rows, registers), np.inf)
    flat = out.reshape(-1)
    # Shell 0 is the level [0, 1); shell k the levels [2^(k-1), 2^k).
    shells = 1 + np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64)
    owner = np.repeat(np.arange(len(row)), shells)
    shell = np.arange(len(owner)) - np.repeat(np.cumsum(shells) - shells, shells)
    low = np.where(shell > 0, 2.0 ** (shell - 1), 0)
    width = np.maximum(low, 1)
    row, weight = row[owner], weight[owner]
    state = mix(seed[owner] + shell.astype(np.uint64) * _STEP)
    time = np.zeros(len(owner))
    while len(row):
        state = state + _STEP
        bits = mix(state)
        time = time - np.log(((bits >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / width
        place = mix(bits)
        level = low + ((place >> np.uint64(32)).astype(np.float64) / 2.0**32) * width
        good = level < weight
        np.minimum.at(flat, row[good] * registers + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)[good], time[good])
        more = time < out.max(axis=1)[row]
        row, weight, low, width, state, time = (x[more] for x in (row, weight, low, width, state, time))
    return out.astype(np.float32).view(np.uint32)


def _sign(batches):
    for batch in batches:
        for part in chunks(batch, "text"):
            words = Words(part["text"])
            row, found, count = shingles(words)
            signed = signatures(row, found, count, len(part))
            signed[words.counts == 0] = 0
            bands = np.zeros((len(part), REGISTERS // BAND), np.uint64)
            for k in range(BAND):
                bands = (bands + signed[:, k::BAND]) * _STEP
            bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)
            # The exact-copy key: two hashes over the words in order.
            place = np.arange(len(words.hashes)) - np.repeat(words.rows[:-1], words.counts)
            sums = []
            for salt in (1, 2):
                terms = np.r_[np.uint64(0), np.cumsum(mix(words.hashes + mix(place.astype(np.uint64) * np.uint64(2) + np.uint64(salt))))]
                sums.append(terms[words.rows[1:]] - terms[words.rows[:-1]])
            keys = np.stack(sums, 1)
            bag = np.stack([(found >> np.uint64(32)).astype(np.uint32), count.astype(np.uint32)], 1)
            cut = np.searchsorted(row, np.arange(len(part) + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"], part["row"], pa.array([x.tobytes() for x in keys], pa.binary()), pa.array(list(bands), pa.list_(pa.int64())),
                    pa.array([x.tobytes() for x in signed], pa.binary()), pa.array([_small(bag[a:b]) for a, b in zip(cut, cut[1:], strict=False)], pa.binary()),
                ],
                ["doc_id", "row", "text_key", "bands", "signature", "bag"],
            )


def _small(bag: np.ndarray) -> bytes:
    """Shingles counted once, then pairs of shingle and count for the rest."""
    once = bag[:, 1] == 1
    return np.r_[np.uint32(once.sum()), bag[once, 0], bag[~once].reshape(-1)].astype(np.uint32).tobytes()


def _bag(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(data, np.uint32)
    n = int(values[0])
    rest = values[1 + n :].reshape(-1, 2)
    return np.r_[values[1 : 1 + n], rest[:, 0]], np.r_[np.ones(n, np.int64), rest[:, 1]]


def overlap(a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two shingle multisets."""
    (x, m), (y, n) = _bag(a), _bag(b)
    _, i, j = np.intersect1d(x, y, return_indices=True)
    both = np.minimum(m[i], n[j]).sum()
    total = m.sum() + n.sum() - both
    return float(both / total) if total else 1.0


def _agreeing(batches):
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, REGISTERS) for c in ("sa", "sb"))
        estimate = (left == right).mean(axis=1)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(estimate)], ["a", "b", "estimate"])


def _overlapping(batches):
    for batch in batches:
        same = [overlap(x, y) >= SIMILARITY for x, y in zip(batch["ba"].to_pylist(), batch["bb"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(same, pa.bool_()))


def components(edges: DataFrame) -> DataFrame:
    """``node, label`` with the smallest connected node as label, for every node of ``a, b`` edges.

    Each step takes the smallest label among neighbours, then follows that
    label's own label, so long chains shorten by half.
    """
    both = save(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    while True:
        labels = save(labels, "labels")
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = save(lower.join(jump, "label").select("node", "old", F.least("label", "next").alias("label")), "moved")
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels


def _candidates(banded: DataFrame) -> DataFrame:
    """Each text of ``row, band`` with the leader of each of its bands, drawn by hash."""
    led = banded.groupBy("band").agg(F.min(F.struct(F.xxhash64("row"), "row"))["row"].alias("leader"), F.count("*").alias("n")).where("n > 1")
    met = banded.join(led.select("band", "leader"), "band").where("row != leader")
    return met.select(F.least("row", "leader").alias("a"), F.greatest("row", "leader").alias("b")).distinct()


def similarities(bags: list[bytes], left: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each text marked ``left`` with each of the others.

    The n-th occurrence of a shingle counts as an element of its own, so shared
    elements are a product of 0/1 matrices, built a bounded number of cells at a time.
    """
    owner, element = [], []
    for i, (values, counts) in enumerate(map(_bag, bags)):
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        element.append(np.repeat(values, counts).astype(np.uint64) | nth.astype(np.uint64) << np.uint64(32))
        owner.append(np.full(len(nth), i))
    owner, (_, code) = np.concatenate(owner), np.unique(np.concatenate(element), return_inverse=True)
    sizes = np.bincount(owner, minlength=len(bags)).astype(np.float64)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    both = np.zeros((left.sum(), (~left).sum()))
    step = max(1, _CELLS // len(bags))
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, step):
        some = slice(*np.searchsorted(code, (start, start + step)))
        grid = np.zeros((len(bags), min(step, int(code[-1]) + 1 - start)), np.float32)
        grid[owner[some], code[some] - start] = 1
        both += grid[left] @ grid[~left].T
    return both / np.maximum(1, sizes[left][:, None] + sizes[~left] - both)


def _meet(block: pa.Table) -> pa.Table:
    """Links between different classes with near copies in one block, no more than it takes to connect them."""
    left, label = block["left"].to_numpy(), block["label"].to_numpy()
    i, j = np.nonzero(similarities(block["bag"].to_pylist(), left) >= SIMILARITY)
    pairs = np.sort(np.stack([label[left][i], label[~left][j]], 1), axis=1)
    above: dict[int, int] = {}
    links = []
    for pair in np.unique(pairs, axis=0).tolist():
        low, high = sorted(_top(above, x) for x in pair)
        if low != high:
            above[high] = low
            links.append((high, low))
    return pa.table([pa.array(x, pa.int64()) for x in (zip(*links, strict=True) if links else ((), ()))], ["a", "b"])


def _top(above: dict[int, int], x: int) -> int:
    while x in above:
        above[x] = above.get(above[x], above[x])
        x = above[x]
    return x


def _links_between(known: DataFrame, bags: DataFrame) -> DataFrame:
    """Labels ``a, b`` of classes with near copies in a common band; every two texts of different classes there are compared.

    ``known`` has ``row, label, band``. The largest class of a band need not
    meet itself, so only the texts outside it are set against all members. Both
    sides are dealt into blocks of about :data:`BLOCK` texts, one pair of blocks
    a group, so no group grows with the band.
    """
    counted = known.groupBy("band", "label").agg(F.count("*").alias("n")).groupBy("band")
    bands = counted.agg(F.sum("n").alias("n"), F.max(F.struct("n", "label")).alias("main"), F.count("*").alias("classes")).where("classes > 1")
    bands = save(bands.select("band", "main.label", F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("lefts"), F.ceil(F.col("n") / BLOCK).alias("rights")).withColumnRenamed("label", "main"), "bands")
    own = [F.pmod(F.xxhash64("row", F.lit(side)), side) for side in ("lefts", "rights")]
    as_right = F.transform(F.sequence(F.lit(0), F.col("lefts") - 1), lambda k: F.struct(k.alias("i"), own[1].alias("j"), F.lit(False).alias("left")))
    as_left = F.transform(F.sequence(F.lit(0), F.col("rights") - 1), lambda k: F.struct(own[0].alias("i"), k.alias("j"), F.lit(True).alias("left")))
    seats = F.when(F.col("label") == F.col("main"), as_right).otherwise(F.concat(as_right, as_left))
    dealt = known.join(bands, "band").select("row", "label", "band", F.explode(seats).alias("x")).select("row", "label", "band", "x.*")
    return save(dealt.join(bags.select("row", "bag"), "row").drop("row").groupBy("band", "i", "j").applyInArrow(_meet, "a long, b long").distinct(), "links")


def _likely(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """The pairs whose signatures agree well enough to compare their texts."""
    left, right = (bags.select(F.col("row").alias(c), F.col("signature").alias(f"s{c}")) for c in "ab")
    likely = pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInArrow(_agreeing, "a long, b long, estimate double")
    return save(likely.where(F.col("estimate") >= ESTIMATE), "likely")


def _checked(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    left, right = (bags.select(F.col("row").alias(c), F.col("bag").alias(f"b{c}")) for c in "ab")
    return save(pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "ba", "bb").mapInArrow(_overlapping, "a long, b long"), "links")


def near_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_copies`` for every row: rows of one class are near copies, directly or in a chain.

    ``class_id`` numbers the classes; ``n_copies`` counts the rows of a class.
    Rows are told apart by themselves, so null or repeated ids do no harm.
    Texts with the same words form one class at once and only one of them is
    compared. Texts without words, null ones included, form one class. An
    empty table gives an empty result. Other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    signed = numbered.mapInArrow(_sign, f"doc_id {kind}, row long, text_key binary, bands array<long>, signature binary, bag binary")
    signed = save(signed, "signatures")
    keys = save(signed.select("doc_id", "text_key"), "keys")
    copies = save(signed.groupBy("text_key").agg(F.min("row").alias("node"), F.count("*").alias("n")), "copies")
    banded = copies.select(F.col("node").alias("row")).join(signed.select("row", "bands"), "row").select("row", F.explode("bands").alias("band"))
    # First each text with the leaders of its bands, and of these its likeliest only, which gathers most of a large group.
    pairs = save(_candidates(banded), "pairs")
    used = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    bags = save(signed.select("row", "signature", "bag").join(used, "row", "left_semi"), "bags")
    likely = _likely(pairs, bags)
    best = [likely.groupBy(x).agg(F.max(F.struct("estimate", y))[y].alias(y)).select("a", "b") for x, y in ("ab", "ba")]
    links = _checked(best[0].union(best[1]).distinct(), bags)
    # Then all texts of a band that are still in different classes.
    known = banded.join(components(links).withColumnRenamed("node", "row"), "row", "left").withColumn("label", F.coalesce("label", "row"))
    known = save(known, "known")
    discard(signed, pairs)
    merged = components(_links_between(known, bags)).select(F.col("node").alias("label"), F.col("label").alias("class_id"))
    labels = known.select(F.col("row").alias("node"), "label").distinct().join(merged, "label", "left")
    classes = copies.join(labels, "node").select("text_key", "n", F.coalesce("class_id", "label").alias("class_id"))
    classes = save(classes, "classes")
    discard(known, bags)
    sizes = save(classes.groupBy("class_id").agg(F.sum("n").alias("n_copies")), "class-sizes")
    return keys.join(classes.select("text_key", "class_id").join(sizes, "class_id"), "text_key").select("doc_id", "class_id", "n_copies")


def near_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_classes(spark.read.parquet(f"{root}/documents.parquet"))


def keep_one(spark: SparkSession, docs: DataFrame, root: str = "") -> DataFrame:
    """One document of each class, with all its columns."""
    rows = save(docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct(*docs.columns).alias("own")), "rows")
    first = near_classes(rows.select("doc_id", "own.text")).groupBy("class_id").agg(F.min("doc_id").alias("doc_id"))
    return rows.join(first, "doc_id", "left_semi").select("own.*")
