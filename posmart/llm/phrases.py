"""Phrases that often occur as such, found with a sample and exact counts.

A sample of the documents proposes frequent phrases.  One pass over all documents then
counts every word, and every longer phrase whose two parts without the last and without
the first word were proposed: the proposed phrases and their negative border.  If a border
phrase turns out frequent, phrases around it may have been left out, so further passes
count what the phrases known by then allow, until nothing new is frequent.

These passes count hashes, as most border phrases occur only once or twice.  The last one
counts the frequent phrases by their text, so the result is exact even if hashes collide;
the sample only decides how many passes it takes.  Sets of phrases go to the tasks as bit
maps of fixed size.  A chance hit in one has another phrase counted and changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posmart.llm.tables import written
from posmart.llm.words import mix

LONGEST = 4
SLICE = 1 << 21  # bytes of text that are worked on at once
BITS = 26  # a bit map has 2 ** BITS bits
_ENDS = re.compile(rb"[.,;:!?\n\x0b\f\r]")
_BREAK = b"\xff"  # stands for the end of a piece; no UTF-8 text holds it
_TO_BREAK = bytes.maketrans(b".,;:!?\n\x0b\f\r", _BREAK * 10)


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about a slice, cut where a piece ends."""
    at = 0
    while len(text) - at > SLICE:
        end = _ENDS.search(text, at + SLICE)
        if end is None:
            break
        yield text[at:end.end()]
        at = end.end()
    yield text[at:]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined to about a slice each, with that language."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for part in _parts(text.as_py() or b""):
                held.setdefault(group, []).append(part)
                sizes[group] = sizes.get(group, 0) + len(part)
                if sizes[group] >= SLICE:
                    yield group, b"\n".join(held.pop(group))
                    sizes[group] = 0
        for group, texts in held.items():
            yield group, b"\n".join(texts)


class _Words:
    """The words of a slice, a number for each (0 between pieces), and their hashes."""

    def __init__(self, group: str, text: bytes):
        self.words = np.array([_BREAK, *text.lower().translate(_TO_BREAK).replace(_BREAK, b" \xff ").split(), _BREAK], dtype=object)
        self.codes, self.distinct = pd.factorize(self.words)
        self.hashes = _word_hashes(group, self.distinct)[self.codes]


def _word_hashes(group: str, words) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(group.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases with one more word at their end."""
    return mix(phrases * np.uint64(0x9E3779B97F4A7C15) + words)


def _bit(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """A bit for each value of ``hash``: a fixed number of rows reaches Spark's driver."""
    place = F.shiftrightunsigned("hash", 64 - BITS)
    rows = (hashes.select(F.shiftright(place, 6).alias("slot"), place.bitwiseAND(63).cast("int").alias("place"))
            .groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, place))").alias("bits")).toArrow())
    out = np.zeros(1 << (BITS - 6), dtype=np.int64)
    out[rows["slot"].to_numpy()] = rows["bits"].to_numpy()
    return out.view(np.uint64)


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each phrase that can be a part of another occurs, by its hash."""
    for group, text in _slices(batches):
        words = _Words(group, text)
        at = np.flatnonzero(words.codes)
        hashes = words.hashes[at]
        for size in range(1, LONGEST):
            yield _hash_counts(hashes, size)
            goes_on = words.codes[at + size] != 0
            at = at[goes_on]
            hashes = _longer(hashes[goes_on], words.hashes[at + size])


def _hash_counts(hashes: np.ndarray, size: int) -> pa.RecordBatch:
    """Counted hashes; the last bit says that a phrase is too long to be part of another."""
    found, n = np.unique(hashes & ~np.uint64(1) | np.uint64(size == LONGEST), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])


def _reached(words: _Words, maps: list) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each size from 2 on: the places of phrases whose shorter parts are all in the last
    of ``maps``, which of them an earlier map allows as well, and their hashes."""
    at = np.flatnonzero(words.codes)
    hashes = words.hashes.copy()  # of the phrases that begin at each place
    reached = np.ones((len(maps), len(at)), dtype=bool)
    for size in range(2, LONGEST + 1):
        inside = np.zeros((len(maps), len(hashes)), dtype=bool)
        for k, bits in enumerate(maps):
            inside[k, at] = reached[k] & _bit(hashes[at], bits.value)
        both = inside[:, at] & inside[:, at + 1]
        at, reached = at[both[-1]], both[:, both[-1]]
        hashes[at] = _longer(hashes[at], words.hashes[at + size - 1])
        yield size, at, reached[:-1].any(axis=0), hashes[at]


def _hashed(maps: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts by hash what the last of ``maps`` allows and the passes with earlier ones have
    not counted.  The first pass also counts words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, text in _slices(batches):
            words = _Words(group, text)
            if len(maps) == 1:
                yield _hash_counts(words.hashes[words.codes != 0], 1)
            for size, _, before, hashes in _reached(words, maps):
                yield _hash_counts(hashes[~before], size)

    return run


def _named(known) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts by text the phrases that are in ``known``, and all words of a language."""
    def rows(group: str, size: int, phrases: list[bytes], n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([group] * len(n), pa.string()), pa.array(np.full(len(n), size, dtype=np.int32)), pa.array(phrases, pa.binary()),
             pa.array(n.astype(np.int64))], ["lang", "size", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, text in _slices(batches):
            words = _Words(group, text)
            at = np.flatnonzero(words.codes)
            yield rows(group, 0, [b""], np.array([len(at)]))
            for size, begins, hashes in [(1, at, words.hashes[at]), *((s, b, h) for s, b, _, h in _reached(words, [known]))]:
                held = _bit(hashes, known.value)
                _, first, n = np.unique(hashes[held], return_index=True, return_counts=True)
                yield rows(group, size, [b" ".join(words.words[b:b + size]) for b in begins[held][first].tolist()], n)

    return run


def count_phrases(docs: DataFrame, least: int, group_column: str = "lang", text_column: str = "text",
                  no_group: str = "und", fraction: float = 0.05) -> DataFrame:
    """``lang, size, phrase, n``: every phrase of 1 to 4 words that occurs ``least`` times or
    more in a language, and a row of size 0 with the number of all its words.

    A-Z are lower-cased.  Texts are split into pieces at ``. , ; : ! ?`` and line ends, and
    pieces into words at spaces and tabs; phrases lie within one piece, and overlapping
    ones count.  A NULL language is ``no_group``; NULL and blank texts add nothing;
    repeated rows count each time; an empty table gives no rows.  ``fraction`` of the
    documents are sampled.
    """
    texts = docs.select(F.coalesce(F.col(group_column).cast("string"), F.lit(no_group)).alias("lang"),
                        F.col(text_column).cast("binary").alias("text"))
    context = docs.sparkSession.sparkContext
    proposed = (texts.sample(fraction, seed=11).mapInArrow(_sampled, "hash long, n long")
                .groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1"))
    maps, passes = [context.broadcast(_bit_map(proposed))], []
    while True:
        counted = texts.mapInArrow(_hashed(maps), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        passes.append(written(counted.where(F.col("n") >= least).select("hash")))
        found = reduce(DataFrame.unionByName, passes)
        parts = _bit_map(found.where("hash & 1 = 0"))
        if not (parts & ~maps[-1].value).any():
            break
        maps.append(context.broadcast(parts))
    named = texts.mapInArrow(_named(context.broadcast(_bit_map(found))), "lang string, size int, phrase binary, n long")
    return written(named.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
                   .where((F.col("n") >= least) | (F.col("size") == 0)).withColumn("phrase", F.col("phrase").cast("string")))


def collocations(counts: DataFrame, top: int, covered: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``counts`` comes from :func:`count_phrases`.  A phrase found ``a`` times is cut into two
    parts found ``l`` and ``r`` times, where ``2000000 * a / (l + r)``, rounded down, is least
    (of equal ones at the first place); that is its score.  Phrases are left out if a longer
    one around them has at least ``covered`` percent of their occurrences.  Equal scores are
    ordered by ``a``, then by phrase.  ``n`` is the number of words of the language.
    """
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    parts = counts.where(F.col("size").between(1, LONGEST - 1)).select("lang", "phrase", "n")

    def part(name: str, count: str) -> DataFrame:
        return parts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    def joined(start, length) -> F.Column:
        return F.array_join(F.slice("words", start, length), " ")

    cut = (phrases.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
           .select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
           .join(part("head", "l"), ["lang", "head"]).join(part("rest", "r"), ["lang", "rest"]))
    score = F.expr("cast(2000000 * cast(a AS decimal(19, 0)) AS decimal(28, 0)) div (cast(l AS decimal(19, 0)) + r)")
    scored = (cut.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("c"))
              .select("lang", "phrase", "c.score", "c.a", "c.l", "c.r"))

    inner = (phrases.where("size > 2").select("lang", "size", "a", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
             .select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
             .groupBy("lang", joined(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    left = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.expr(f"around IS NULL OR 100 * cast(around AS decimal(19, 0)) < {covered} * cast(a AS decimal(19, 0))"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    totals = counts.where("size = 0").select("lang", "n")
    return left.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
