"""Phrase mining against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from posmart.llm import phrases


def brute(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    lower = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            counts["und" if lang is None else lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * f[p] >= 80 * f[p[i:i + k]]}
        scored = []
        for p in found - covered:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(n for p, n in f.items() if len(p) == 1)
        out += [(lang, rank + 1, p.decode(), -a, left, right, total, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up(n: int) -> list[tuple]:
    """Made-up texts of few words, so that many phrases repeat and many scores are equal."""
    rng = random.Random(n)
    words = ["a", "B", "new", "York", "ÉTÉ", "été", "🧿", "x\xa0y", "-", "of"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]
    rows = [(rng.choice(["en", "en", "fr", "und", None]), "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(1, 60))))
            for _ in range(n)]
    return rows + [("en", None), (None, ""), ("en", " \t "), ("en", "new york new york new york"), ("de", "of of of of of of")] + [("en", "in the city of light")] * 12


@pytest.mark.parametrize("fraction", [0.0, 0.3, 1.0])
def test_equals_full_counts_whatever_the_sample(spark, fraction):
    rows = made_up(200)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, size int").repartition(4)
    got = phrases.collocations(phrases.count_phrases(docs, 10, fraction=fraction), 40)
    assert sorted(map(tuple, got.collect())) == brute(rows, 10, 40)


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    text = b"one two, three four. " * 50
    monkeypatch.setattr(phrases, "SLICE", 100)
    parts = list(phrases._parts(text))
    assert b"".join(parts) == text
    assert len(parts) > 5
    assert all(p.rstrip()[-1:] in b".," for p in parts)
    assert list(phrases._parts(b"w" * 1000)) == [b"w" * 1000]


def test_scores_beyond_64_bits(spark):
    n = 5 * 10**17
    counts = spark.createDataFrame([("en", 0, "", 4 * n), ("en", 1, "a", n), ("en", 1, "b", n + 1), ("en", 2, "a b", n - 1)],
                                   "lang string, size int, phrase string, n long")
    assert [tuple(r) for r in phrases.collocations(counts, 5).collect()] == [
        ("en", 1, "a b", n - 1, n, n + 1, 4 * n, 2000000 * (n - 1) // (2 * n + 1))]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(phrases.count_phrases(docs, 2), 5).collect() == []
