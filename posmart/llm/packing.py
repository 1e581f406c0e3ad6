"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence.  Pieces that fill a sequence
stand alone; the rest is a bin-packing problem for a grouping genetic algorithm.  The
pieces are dealt into blocks, and several islands evolve packings of the same block.  A
child takes over whole well-filled bins of a second parent, drops its own bins that
held one of their pieces, and puts the displaced pieces back where they fit best.
Between epochs each island's best packing moves on to the next island.  Bins that end
up well filled are final; the pieces of all others are dealt into new blocks and packed
again, so that what blocks leave over meets.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.llm.tables import written
from posmart.llm.tokens import tokenizer

BLOCK = 2048
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 6


def cut_documents(docs: DataFrame, path: str, length: int = 1024, end_token: int = 2,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, piece, start, length, ids`` and ``ids_crc32`` for each piece of each document.

    A document's ids are its text's tokens under the tokenizer in ``path`` and then
    ``end_token``, so a NULL or empty text has one.  Only documents longer than
    ``length`` are cut: all pieces but the first then have exactly that length.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                counts, ids = tokenizer(path).encode(part.column(1), ids=True)
                stops = np.cumsum(counts)
                ids = np.insert(ids, stops, end_token)
                sizes = counts + 1
                begins = np.cumsum(sizes) - sizes
                many = -(-sizes // length)
                row = np.repeat(np.arange(len(sizes)), many)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
                head = (sizes - 1) % length + 1
                start = np.where(piece == 0, 0, head[row] + (piece - 1) * length)
                size = np.where(piece == 0, head[row], length)
                edges = np.append(begins[row] + start, len(ids)).astype(np.int32)
                raw = ids.astype("<u4")
                crc = np.array([zlib.crc32(raw[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size),
                     pa.ListArray.from_arrays(pa.array(edges), pa.array(ids.astype(np.int32))), pa.array(crc)],
                    names=["id", "piece", "start", "length", "ids", "ids_crc32"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(pieces, f"id {kind}, piece int, start long, length long, ids array<int>, ids_crc32 long")


Packing = list[list[int]]


def _best_fit(items: np.ndarray, sizes: np.ndarray, bins: Packing, length: int) -> Packing:
    """Add items to a packing, in the given order, each to the bin that it fills best."""
    room = [length - int(sizes[b].sum()) for b in bins]
    free = sorted((r, k) for k, r in enumerate(room) if r > 0)
    for item in items.tolist():
        size = int(sizes[item])
        at = bisect_left(free, (size, -1))
        if at < len(free):
            left, k = free.pop(at)
            bins[k].append(item)
        else:
            left, k = length, len(bins)
            bins.append([item])
        if left > size:
            insort(free, (left - size, k))
    return bins


def _fitness(bins: Packing, sizes: np.ndarray, length: int) -> tuple[int, float]:
    """Fewer bins are better, then unequal fill: what is left lies in few bins."""
    return -len(bins), sum((int(sizes[b].sum()) / length) ** 2 for b in bins)


def _child(one: Packing, two: Packing, sizes: np.ndarray, length: int, rng: np.random.Generator) -> Packing:
    """``one`` with well-filled bins of ``two`` put in whole."""
    full = [b for b in two if sizes[b].sum() >= 0.995 * length]
    given = [full[k] for k in rng.permutation(len(full))[:max(1, len(full) // 3)]] if full else []
    taken = np.zeros(len(sizes), dtype=bool)
    taken[[i for b in given for i in b]] = True
    kept, displaced = [list(b) for b in given], []
    for b in one:
        if taken[b].any() or sizes[b].sum() < 0.98 * length:
            displaced += [i for i in b if not taken[i]]
        else:
            kept.append(list(b))
    moved = np.array(displaced, dtype=np.int64)
    return _best_fit(moved[np.argsort(-sizes[moved] * rng.uniform(0.97, 1, len(moved)))], sizes, kept, length)


def evolve(sizes: np.ndarray, length: int, seed: int, elites: list[Packing] = ()) -> Packing:
    """The best packing that a population finds, starting from best-fit packings and ``elites``."""
    rng = np.random.default_rng(seed)
    bound = -(-int(sizes.sum()) // length)
    people = [list(map(list, e)) for e in elites]
    while len(people) < POPULATION:
        noise = rng.uniform(0.9, 1, len(sizes)) if people else 1.0
        people.append(_best_fit(np.argsort(-sizes * noise, kind="stable"), sizes, [], length))
        if len(people[-1]) == bound:
            return people[-1]
    people.sort(key=lambda b: _fitness(b, sizes, length), reverse=True)
    for _ in range(GENERATIONS):
        if len(people[0]) == bound:
            break
        one, two = rng.choice(POPULATION, 2, replace=False)
        people[-1] = _child(people[one], people[two], sizes, length, rng)
        people.sort(key=lambda b: _fitness(b, sizes, length), reverse=True)
    return people[0]


def _epoch(length: int, epoch: int):
    """One island's epoch: its pieces come with the packings that it starts from."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows.drop_duplicates("row").sort_values("row", ignore_index=True)
        sizes = own["length"].to_numpy()
        elites = []
        if epoch:
            for _, packing in rows.groupby("from"):
                packing = packing.sort_values("row")["bin"].to_numpy()
                order = np.argsort(packing, kind="stable")
                elites.append([b.tolist() for b in np.split(order, np.flatnonzero(np.diff(packing[order])) + 1)])
        block, island = int(rows["block"].iloc[0]), int(rows["island"].iloc[0])
        best = evolve(sizes, length, block * 1009 + island * 101 + epoch, elites)
        out = own[["block", "island", "row", "length"]].copy()
        bins, offsets = np.empty(len(own), dtype=np.int64), np.empty(len(own), dtype=np.int64)
        room = np.empty(len(own), dtype=np.int64)
        for b in best:
            bins[b] = own["row"].to_numpy()[b].min()
            offsets[b] = np.cumsum(sizes[b]) - sizes[b]
            room[b] = length - sizes[b].sum()
        return out.assign(bin=bins, offset=offsets, room=room, bins=len(best))

    return run


def pack_pieces(pieces: DataFrame, length: int = 1024, rounds: int = 3) -> DataFrame:
    """``row``, ``sequence_id`` and ``offset`` for pieces given as ``row`` (a unique
    number) and ``length`` (1 to ``length``).  No sequence holds more than ``length``
    tokens, and offsets run from 0 without gaps.  No pieces give no rows."""
    schema = "block long, island int, row long, length long, bin long, offset long, room long, bins long"
    done = pieces.where(F.col("length") >= length).select("row", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = written(pieces.where(F.col("length") < length).select("row", "length"))
    for turn in range(rounds):
        blocks = -(-left.count() // BLOCK)
        if not blocks:
            break
        dealt = left.withColumn("block", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(blocks)))
        islands = dealt.select("*", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"))
        for epoch in range(EPOCHS):
            packed = written(islands.groupBy("block", "island").applyInPandas(_epoch(length, epoch), schema))
            # The best packing of each island stays and also moves to the next one.
            islands = packed.select(
                "block", "row", "length", "bin", F.col("island").alias("from"),
                F.explode(F.array("island", F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("island"))
        best = packed.groupBy("block").agg(F.min(F.struct("bins", "island")).alias("best"))
        packed = written(packed.join(best, "block").where(F.col("island") == F.col("best.island"))
                         .select("row", "length", "bin", "offset", "room"))
        final = (F.col("room") <= length // 256) | F.lit(turn == rounds - 1 or blocks == 1)
        done = done.unionByName(packed.where(final).select("row", F.col("bin").alias("sequence_id"), "offset"))
        left = packed.where(~final).select("row", "length")
    return done


def pack_documents(docs: DataFrame, path: str, length: int = 1024, keep: tuple[str, ...] = ("ids_crc32",)) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    ``keep`` names what to carry besides ``id, piece, start, length``: ``ids`` for the
    tokens themselves, ``ids_crc32`` to check tokens that are made again on reading."""
    cut = cut_documents(docs, path, length)
    pieces = written(cut.select(F.monotonically_increasing_id().alias("row"), "id", "piece", "start", "length", *keep))
    return pieces.join(pack_pieces(pieces, length), "row").drop("row")
