"""Collocations against a brute-force count over made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from tallyline.llm import phrases

SHAPE = "doc_id long, text string, lang string, phrase string, times long"


def brute_force(rows, least, listed, absorbed):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    wanted = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}

    def inside(p, q):
        return p[0] == q[0] and len(q) > len(p) and any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q)))

    found = {}
    for p, a in wanted.items():
        if any(inside(p, q) and 100 * b >= absorbed * a for q, b in wanted.items()):
            continue
        cuts = []
        for k in range(1, len(p) - 1):
            left, right = counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]
            cuts.append((1000 * a * totals[p[0]] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return {
        (lang, rank, text.decode(), -a, left, right, totals[lang], -score)
        for lang, rows in found.items() for rank, (score, a, text, left, right) in enumerate(sorted(rows)[:listed], 1)
    }


@pytest.mark.parametrize(("least", "listed", "absorbed"), [(4, 1000, 100), (6, 25, 80)])
def test_counts_and_ranks_equal_brute_force(spark, least, listed, absorbed):
    draw = np.random.default_rng(least)
    words = ["the", "New", "york", "Été", "x\x00y", "ß", "new", "city", "of", "a"]
    gaps = [" ", "  ", "\t", " ", " ", " ", ". ", "\n", ",", " "]
    rows = []
    for i in range(60):
        text = "".join(f"{words[w]}{gaps[g]}" for w, g in zip(draw.integers(0, 10, 40), draw.integers(0, 10, 40), strict=True))
        rows.append((i, text + ("far and wide again " if i % 3 else "aa aa aa aa aa aa aa"), [None, "en", "und", "fr"][i % 4], "x", 1))
    rows += [(99, None, "en", None, None), (98, "", None, None, None), (97, " .\n", "de", None, None), (1, "new york " * 3000, "en", None, None)]
    got = {tuple(r) for r in phrases.collocations(spark.createDataFrame(rows, SHAPE), least, listed, absorbed).collect()}
    assert got == brute_force(rows, least, listed, absorbed)


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SHAPE)).count() == 0
