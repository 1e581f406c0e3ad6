"""Token alignment against a plain version that walks through both token lists."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from posmart.llm import queries
from posmart.llm.align import align_documents, aligner, byte_ends, score_links

# Made up for the test: special tokens' names, bytes without a piece, space in every place.
TEXTS = [None, "", " ", "a", "a ", "  a  b ", "\n", "a \n b", "é🧿 x", "<|endoftext|> x </s>", "a▁b", "ﬁ Ⅳ é", "　x　y",
         "日本語の テキスト", "haha" * 900, "\x1c a\x1f b", "12345 67", "don't it's", "the cat sat on the mat", "The cat sat, the Cat sat."]


@pytest.fixture(scope="module")
def models() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(text: str | None, models: tuple[str, str]) -> tuple[int, int, list, Counter]:
    """Tokens of both, groups, and links of one text."""
    known = aligner(*models)
    if not text:
        return 0, 0, [], Counter()
    a, b = known.a.encode(" " + text, add_special_tokens=False).ids, known.b.encode(text)
    sides = [[known.a_bytes[k] for k in a], [known.b_bytes[k] for k in b]]
    if any(b"".join(s) != (" " + text).encode() for s in sides):
        return 0, 0, [], Counter()
    ends = [np.cumsum([len(t) for t in s]).tolist() for s in sides]
    groups, links, start = [], Counter(), 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        x, y = ([k for k, e in zip(ids, e_list, strict=True) if start < e <= end] for ids, e_list in zip((a, b), ends, strict=True))
        groups.append((x, y))
        links.update((p, q) for p in x for q in y)
        start = end
    return len(a), len(b), groups, links


def expected(rows: list[tuple], models: tuple[str, str]) -> list[tuple]:
    found = [(i, *plain(t, models)) for i, t in rows]
    counts = Counter(pair for *_, links in found for pair in links)
    best: Counter = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    out = []
    for i, n_a, n_b, groups, links in found:
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((i, n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if counts[p] == best[p[0]]),
                    sum(n * counts[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return sorted(out)


def test_query_equals_the_plain_version(spark, scratch, models):
    rng = random.Random(3)
    letters = "ab  \n\té🧿'1▁日ü -/"  # made up: letters that the two tokenizers cut differently
    rows = list(enumerate(TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(300)] + ["again and again"] * 4))
    spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pairs string").repartition(3) \
        .write.parquet(f"{scratch}/documents.parquet")
    got = queries.aligned_tokens(spark, scratch)
    assert sorted(map(tuple, got.collect())) == expected(rows, models)


def test_rare_pairs_count_like_common_ones(spark, models):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    aligned, size = align_documents(docs, *models), len(aligner(*models).b_bytes)
    few, all_ = (sorted(map(tuple, score_links(aligned, size, n).select("id", "n_best", "count_sum").collect())) for n in (20, 1 << 19))
    assert few == all_
    assert few == [(r[0], r[5], r[6]) for r in expected(list(enumerate(TEXTS)), models)]


def test_empty_table(spark, models):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(align_documents(docs, *models), 32000).collect() == []


def test_ends_inside_a_character_follow_from_bytes():
    # One letter, then three tokens of 2, 1 and 1 bytes that share one character, then a space.
    assert byte_ends(np.array([0, 1, 1, 1, 5]), np.array([1, 5, 5, 5, 6]), np.array([1, 2, 1, 1, 1])).tolist() == [1, 3, 4, 5, 6]
    # The same character as byte pieces whose spans are empty until the last one.
    assert byte_ends(np.array([0, 1, 1, 1, 1]), np.array([1, 1, 1, 1, 5]), np.array([1] * 5)).tolist() == [1, 2, 3, 4, 5]
