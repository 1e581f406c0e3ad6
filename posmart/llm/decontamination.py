"""Benchmark items that leaked into training documents, edited copies included.

Items are compared word by word (A-Z lower-cased, ASCII punctuation and white space
separate words).  Wherever a document holds three words in a row of an item, the text
around them is a candidate.  Candidates that hold too few of the item's words to reach
the threshold in any order are left out; a Smith-Waterman alignment of the whole item
scores the others, with changed, missing and added words.  Of items with only a few words
just whole copies count, as any text shares some words in a row with them.  Items are taken in blocks of
bounded size and each block goes over all documents, so texts are never shuffled and
neither table needs to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.llm.tables import written
from posmart.llm.words import hash_words, mix, text_bytes

NGRAM = 3
SHORT_ITEM = 8  # words; shorter items must be copied whole
BLOCK_WORDS = 1_000_000
CANDIDATES = 1_000_000  # looked at together
MATCH, MISMATCH, GAP = 2, -1, -1


def _ngrams(words: np.ndarray, n: int = NGRAM) -> np.ndarray:
    out = np.zeros(max(0, len(words) - n + 1), dtype=np.uint64)
    for k in range(n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:k + len(out)]
    return mix(out)


def _hits(words: np.ndarray, keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the text's n-grams are among the sorted keys, and which keys those are."""
    found = _ngrams(words, n)
    near = np.zeros(1 << 20, dtype=bool)
    near[keys >> np.uint64(44)] = True
    few = np.flatnonzero(near[found >> np.uint64(44)])
    at = np.minimum(np.searchsorted(keys, found[few]), len(keys) - 1)
    same = keys[at] == found[few]
    return few[same], at[same]


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best local alignment of each item with its window: score, and the window's
    words from ``start`` up to ``end`` that it covers.  All pairs advance together, one
    diagonal of the score matrix at a time."""
    m, n = max(map(len, items)), max(map(len, windows))
    a, b = np.zeros((len(items), m), np.uint64), np.ones((len(items), n), np.uint64)
    for k, (x, y) in enumerate(zip(items, windows, strict=True)):
        a[k, :len(x)], b[k, :len(y)] = x, y
    shape = (len(items), m + 1)
    before, last = np.zeros(shape, np.int32), np.zeros(shape, np.int32)
    begun, begins = np.zeros(shape, np.int32), np.zeros(shape, np.int32)
    best, start, end = (np.zeros(len(items), np.int32) for _ in range(3))
    every = np.arange(len(items))
    for d in range(2, m + n + 1):  # cells (i, d - i)
        i = np.arange(max(1, d - n), min(m, d - 1) + 1)
        j = d - i
        diagonal = before[:, i - 1] + np.where(a[:, i - 1] == b[:, j - 1], MATCH, MISMATCH)
        origin = np.where(before[:, i - 1] > 0, begun[:, i - 1], j - 1)
        up, left = last[:, i - 1] + GAP, last[:, i] + GAP
        score = np.maximum(np.maximum(diagonal, 0), np.maximum(up, left))
        origin = np.where(score == diagonal, origin, np.where(score == up, begins[:, i - 1], begins[:, i]))
        before, begun = last, begins
        last, begins = np.zeros(shape, np.int32), np.zeros(shape, np.int32)
        last[:, i], begins[:, i] = score, origin
        top = score.argmax(axis=1)
        better = score[every, top] > best
        best[better] = score[every, top][better]
        start[better], end[better] = origin[every, top][better], j[top][better]
    return best, start, end


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and words of the items, at most about ``BLOCK_WORDS`` words at a time."""
    ids, items, size = [], [], 0
    for row in benchmark.select(id_column, text_column).distinct().toLocalIterator():
        words, _ = hash_words(*text_bytes(pa.array([row[1]], pa.string())), punctuation=True)
        if row[0] is None or not len(words):
            continue
        ids.append(row[0])
        items.append(words)
        size += len(words)
        if size >= BLOCK_WORDS:
            yield ids, items
            ids, items, size = [], [], 0
    if ids:
        yield ids, items


def _of_item(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that tell the words of one item from the same words of another."""
    return mix(words + (owner.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))


def _seeds(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of the items in order, the item and place of each, and the sorted
    hashes of the items' own words.  An item of fewer than ``NGRAM`` words is one n-gram."""
    words, sizes = np.concatenate(items), np.array([len(x) for x in items])
    owner = np.repeat(np.arange(len(items)), sizes)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = np.minimum(sizes, NGRAM)[owner]
    each = [np.flatnonzero((width == n) & (place + n <= sizes[owner])) for n in range(1, NGRAM + 1)]
    inside = np.concatenate(each)
    grams = np.concatenate([_ngrams(words, n)[at] for n, at in enumerate(each, 1) if len(at)])
    order = np.argsort(grams, kind="stable")
    return grams[order], owner[inside][order], place[inside][order], np.unique(_of_item(words, owner))


def _highest(words: np.ndarray, low: np.ndarray, high: np.ndarray, owner: np.ndarray, own: np.ndarray) -> np.ndarray:
    """A score that no alignment of each item with its window exceeds: that of the
    window's best stretch if every word that the item has anywhere were a match."""
    at = low[:, None] + np.arange((high - low).max())
    hashes = _of_item(words[np.minimum(at, len(words) - 1)], owner[:, None])
    held = (own[np.minimum(np.searchsorted(own, hashes), len(own) - 1)] == hashes) & (at < high[:, None])
    sums = np.zeros((len(at), at.shape[1] + 1), dtype=np.int64)
    np.cumsum(np.where(held, MATCH, max(MISMATCH, GAP)), axis=1, out=sums[:, 1:])
    return (sums - np.minimum.accumulate(sums, axis=1)).max(axis=1)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5,
               id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``id, item_id, score, first_word, end_word`` for every document and item it holds.

    ``score`` is the alignment's score as a share of a perfect copy's (1.0), at least
    ``threshold``; the two word positions say where the copy lies.  Items of fewer than
    ``SHORT_ITEM`` words are only found whole, wherever their words follow each other: leave
    one-word answers out of ``benchmark`` if that isn't wanted.  Texts without words and NULL
    item ids match nothing, nor do copies of longer items without three unchanged words in a row.  Repeated rows give repeated results.  An
    empty table on either side gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind, item_kind = texts.schema["id"].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    schema = f"id {kind}, item_id {item_kind}, score double, first_word long, end_word long"
    context, found = docs.sparkSession.sparkContext, None
    for ids, items in _blocks(benchmark, item_column, item_text):
        block = context.broadcast((*_seeds(items), ids, items))
        matches = texts.mapInArrow(_matcher(block, threshold), schema)
        found = matches if found is None else found.unionByName(matches)
    return written(found) if found is not None else docs.sparkSession.createDataFrame([], schema)


def _matcher(block: Broadcast, threshold: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, owners, places, own, ids, items = block.value
        keys, lowest = np.unique(seeds, return_index=True)
        many = np.diff(np.append(lowest, len(seeds)))
        sizes = np.array([len(x) for x in items])
        needed = np.where(sizes < SHORT_ITEM, 1.0, threshold)
        for batch in batches:
            words, first = hash_words(*text_bytes(batch.column(1)), punctuation=True)
            seen = []
            for n in np.unique(np.minimum(sizes, NGRAM)):
                hits, found = _hits(words, keys, int(n))
                rows = np.searchsorted(first, hits, side="right") - 1
                inside = hits + n <= first[rows + 1]
                seen.append((hits[inside], found[inside], rows[inside]))
            hits, found, rows = (np.concatenate(x) for x in zip(*seen, strict=True))
            best: dict[tuple[int, int], tuple] = {}
            # Common n-grams have many owners, so hits are spread over their owners in parts.
            parts = np.cumsum(many[found]) // CANDIDATES
            for some in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(parts)) + 1):
                key, n = found[some], many[found[some]]
                of = np.repeat(lowest[key] - np.cumsum(n) + n, n) + np.arange(n.sum())
                row, owner, begin = np.repeat(rows[some], n), owners[of], np.repeat(hits[some], n) - places[of]
                # One window for all seeds of an item that put it at about the same place.
                size = sizes[owner]
                candidates = np.unique(np.column_stack([row, owner, begin // np.maximum(8, size // 2)]), axis=0, return_index=True)[1]
                candidates = candidates[np.argsort(size[candidates], kind="stable")]
                slack = size // 2 + 4
                low = np.maximum(first[row], begin - slack)
                high = np.minimum(first[row + 1], begin + size + slack)
                likely = [part[_highest(words, low[part], high[part], owner[part], own) / (MATCH * size[part]) >= needed[owner[part]]]
                          for part in np.split(candidates, range(512, len(candidates), 512)) if len(part)]
                candidates = np.concatenate([candidates[:0], *likely])
                for k in range(0, len(candidates), 512):
                    part = candidates[k:k + 512]
                    score, start, end = align([items[o] for o in owner[part]], [words[a:b] for a, b in zip(low[part], high[part], strict=True)])
                    for c, s, b, e in zip(part, score / (MATCH * size[part]), start, end, strict=True):
                        pair = (int(row[c]), int(owner[c]))
                        if s >= needed[owner[c]] and (pair not in best or s > best[pair][0]):
                            shift = int(low[c] - first[row[c]])
                            best[pair] = (float(s), int(b) + shift, int(e) + shift)
            pairs = list(best)
            if not pairs:
                continue
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([r for r, _ in pairs])),
                 pa.array([ids[o] for _, o in pairs]),
                 *(pa.array([best[p][c] for p in pairs], t) for c, t in enumerate((pa.float64(), pa.int64(), pa.int64())))],
                names=["id", "item_id", "score", "first_word", "end_word"])

    return match
