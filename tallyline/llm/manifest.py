"""Hash trees over a table: one root vouches for every row, and any row can be proved against it.

Rows are leaves. Within each group they ascend by key, and every run of
``fanout`` consecutive nodes has one parent, up to the group's root; the roots
of all groups form a last tree. Each level is a self-join: the first node of a
run (slot 0) looks up its siblings by their computed indices and emits the
parent. With two nodes a run, the one sibling is the index XOR 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import save
from tallyline.operators.rownum import row_numbers

FANOUT = 16
#: The columns of documents that a leaf covers.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values: ``-`` for null, else the UTF-8 byte count, a colon and the value."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def refold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings on a path, level by level and left to right, as one text."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


def _parent(at: Column, fanout: int) -> Column:
    return ((at - at % fanout) / fanout).cast("long")


def _runs(nodes: DataFrame, fanout: int) -> DataFrame:
    """Runs of sibling nodes with their parent's place and hash; ``nodes`` has columns tree, size, at and hash."""
    offsets = F.sequence(F.col("at"), F.col("at") + (fanout - 1))
    heads = nodes.where(F.col("at") % fanout == 0).select("tree", "size", F.col("at").alias("head"), F.explode(offsets).alias("at"))
    slots = F.sort_array(F.collect_list(F.struct("at", "hash")))["hash"]
    runs = heads.join(nodes.drop("size"), ["tree", "at"]).groupBy("tree", "size", "head").agg(slots.alias("run"))
    return runs.select(
        "tree", F.ceil(F.col("size") / fanout).alias("size"), _parent(F.col("head"), fanout).alias("at"), "run",
        F.sha2(F.array_join("run", ""), 256).alias("hash"),
    )


def _levels(nodes: DataFrame, most: int, fanout: int) -> list[DataFrame]:
    """The runs of every level over trees of up to ``most`` nodes; a tree that is down to one node has none."""
    levels = []
    while most > 1:
        levels.append(save(_runs(nodes.where("size > 1"), fanout), "tree-level"))
        nodes, most = levels[-1].drop("run"), -(-most // fanout)
    return levels


def _step(at: Column, run: Column, fanout: int) -> Column:
    """What stands left and right of a node in its run, as a path of one step."""
    slot = (at % fanout).cast("int")
    left, right = F.slice(run, F.lit(1), slot), F.slice(run, slot + 2, F.lit(fanout))
    return F.array(F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")))


def _climb(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Add to every node the ``path`` to the root; ``tops`` has the path from each tree's own root upwards."""
    if not levels:
        return nodes.join(tops, "tree")
    runs = _climb(levels[0].select("tree", "at", "run"), levels[1:], tops.select("tree", "path"), fanout)
    runs = runs.select("tree", F.col("at").alias("parent"), F.col("run").alias("beside"), F.col("path").alias("above"))
    up = nodes.withColumn("parent", _parent(F.col("at"), fanout)).join(runs, ["tree", "parent"], "left").join(tops, "tree")
    path = F.when(F.col("beside").isNull(), F.col("path")).otherwise(F.concat(_step(F.col("at"), F.col("beside"), fanout), "above"))
    return up.withColumn("path", path).drop("parent", "beside", "above")


def prove(leaves: DataFrame, key: str, group: str, carry: Sequence[str] = (), fanout: int = FANOUT) -> DataFrame:
    """The manifest of a table that has a column ``leaf``: ``key``, ``leaf``, ``subroot``, ``root``, ``path`` and ``carry``.

    ``path`` holds the hashes left and right of each node from the leaf up to
    the root. Groups are ordered by value with null first, and a null key comes
    first in its group. Rows with equal keys are leaves of their own, ordered
    by hash. An empty table has an empty manifest. Columns that are not named
    are left out.
    """
    carried = [f"carried_{i}" for i in range(len(carry))]
    named = leaves.select(F.col(group).alias("group"), F.col(key).alias("key"), "leaf", *[F.col(c).alias(name) for c, name in zip(carry, carried, strict=True)])
    rows = save(row_numbers(named, ["group", "key", "leaf"], "row"), "leaves")
    groups = rows.groupBy("group").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    trees = save(row_numbers(groups, ["first"], "tree").withColumnRenamed("group", "its"), "trees")
    most, n_trees = trees.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    placed = rows.join(trees, F.col("group").eqNullSafe(F.col("its"))).withColumn("at", F.col("row") - F.col("first"))
    placed = save(placed.select("tree", "size", "at", "key", "leaf", *carried), "placed-leaves")

    nodes = placed.select("tree", "size", "at", F.col("leaf").alias("hash"))
    levels = _levels(nodes, most, fanout)
    roots = nodes.where("size = 1").select("tree", "hash")
    for level in levels:
        roots = roots.unionByName(level.where("size = 1").select("tree", "hash"))
    roots = roots.select(F.lit(0).alias("tree"), F.lit(n_trees).alias("size"), F.col("tree").alias("at"), "hash")
    upper = _levels(roots, n_trees, fanout)
    root = (upper[-1] if upper else roots).select("hash").first()
    end = leaves.sparkSession.range(1).select(F.lit(0).alias("tree"), F.array().cast(PATH).alias("path"))
    tops = _climb(roots, upper, end, fanout).select(F.col("at").alias("tree"), F.col("hash").alias("subroot"), "path")
    proved = _climb(placed, levels, save(tops, "subroots"), fanout)
    named = [F.col(c).alias(name) for c, name in zip(carried, carry, strict=True)]
    return proved.select(F.col("key").alias(key), "leaf", "subroot", F.lit(root and root.hash).cast("string").alias("root"), "path", *named)


def check(manifest: DataFrame, key: str, received: str) -> DataFrame:
    """Fold the ``received`` hash of every row up to the root and say whether it fits the manifest."""
    folded = manifest.withColumn("folded_root", refold(F.col(received), F.col("path")))
    proof = F.sha2(siblings(F.col("path")), 256).alias("proof_sha256")
    return folded.select(key, "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
