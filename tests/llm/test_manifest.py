"""Hash trees against a plain recomputation of every leaf, root and proof."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tallyline.llm import manifest

SHAPE = "doc_id long, source string, lang string, n_chars long, text string, leaf_no string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def folded(nodes, fanout):
    """The root of a list of hashes, and for each its siblings level by level."""
    proofs, spans = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for k in range(0, len(nodes), fanout):
            run = nodes[k : k + fanout]
            for slot in range(len(run)):
                for leaf in spans[k + slot]:
                    proofs[leaf] += run[:slot] + run[slot + 1 :]
            parents.append(digest(*run))
            merged.append(sum(spans[k : k + fanout], []))
        nodes, spans = parents, merged
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for g in order:
        members = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees.append((members, *folded([leaf_of(r) for r in members], fanout)))
    root, above = folded([t[1] for t in trees], fanout)
    return sorted(
        (str(r[0]), leaf_of(r), subroot, root, digest(*proof, *above[i]))
        for i, (members, subroot, proofs) in enumerate(trees) for r, proof in zip(members, proofs, strict=True)
    )


@pytest.mark.parametrize("fanout", [2, 16])
def test_every_proof_leads_to_the_root(spark, fanout):
    rows = [(i, "ab"[i % 2], "en", i, f"Text {i}", "x") for i in range(70)]
    rows += [(100 + i, f"s{i}", None, None, None, "x") for i in range(17)]
    rows += [(7, None, "é", 3, "Ünï", "x"), (None, None, None, None, "", "x"), (5, "", "en", 1, "twice", "x"), (5, "", "en", 1, "twice", "x")]
    covered = [F.col(c) for c in manifest.COVERED]
    changed = [F.lower("text") if c == "text" else F.col(c) for c in manifest.COVERED]
    docs = spark.createDataFrame(rows, SHAPE).withColumns({"leaf": manifest.leaf_hash(covered), "seen": manifest.leaf_hash(changed)})
    proved = manifest.prove(docs, "doc_id", "source", ["seen"], fanout)
    got = manifest.check(proved, "doc_id", "leaf").collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == expected(rows, fanout)
    assert all(r.verified and r.folded_root == r.root for r in got)
    intact = {r[0] for r in rows if r[4] is None or r[4] == r[4].lower()}
    assert {r.doc_id for r in manifest.check(proved, "doc_id", "seen").collect() if r.verified} == intact


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, None)]])
def test_tables_without_siblings(spark, rows):
    docs = spark.createDataFrame(rows, SHAPE).withColumn("leaf", manifest.leaf_hash([F.col(c) for c in manifest.COVERED]))
    got = manifest.check(manifest.prove(docs, "doc_id", "source"), "doc_id", "leaf").collect()
    assert [(r.leaf, r.subroot, r.root, r.proof_sha256) for r in got] == [(leaf_of(r), leaf_of(r), leaf_of(r), digest()) for r in rows]
