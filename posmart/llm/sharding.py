"""Shards of nearly equal bytes that keep the order of a key, by histogram sort.

The boundaries between shards are found before any row moves.  Every pass counts the
exact bytes and rows below probe keys, over all partitions, and the probes close in on
each boundary until the bytes below it are within tolerance.  Then the rows are exchanged
once.  Shards consist of several ranges, and each range is sorted by a task of its own;
the counts also say how many rows lie before a range.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from posmart.llm.tables import written

PROBE_BITS = 12  # every pass splits an open cell into at most 2 ** PROBE_BITS parts, or one more
TIE_BITS = 31  # a row's place is its key followed by so many random bits
SMALLEST = -(1 << 63)


def _below(bounds: list[int], low: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at or below the place of a row, by halving."""
    if not bounds:
        return F.lit(low)
    half = len(bounds) // 2
    key, tie = bounds[half] >> TIE_BITS, bounds[half] % (1 << TIE_BITS)
    if key >= 1 << 63:  # above every row
        return _below(bounds[:half], low)
    before = F.col("key") < key
    if tie:
        before = before | ((F.col("key") == key) & (F.col("tie") < tie))
    return F.when(before, _below(bounds[:half], low)).otherwise(_below(bounds[half + 1:], low + half + 1))


def find_boundaries(sizes: DataFrame, parts: int, tolerance: float = 0.001) -> tuple[list[int], list[int]]:
    """The first place of each range but the first, and the rows before every range.

    ``sizes`` has ``key`` (long), ``tie`` (``TIE_BITS`` random bits) and ``size``.  A place is
    a key followed by its tie, as one number.  The bytes below a boundary miss its equal
    share by at most ``tolerance`` of one range, or else by what can't be split: one row, or
    the share of a repeated key's rows that one probe among their ties covers."""
    low, high, total = sizes.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if total is None:
        return [], [0]
    found: dict[int, tuple[int, int]] = {}  # a boundary's place and the rows below it
    shift, before = max(0, (high - low).bit_length() - PROBE_BITS), None
    # Cells with open boundaries: bytes and rows below each, and the boundaries.
    cells = {0: (0, 0, list(range(1, parts)))}
    while cells:
        in_key = shift >= 0  # else the keys are exact, and their rows' ties are split
        bits = TIE_BITS + shift if in_key else TIE_BITS - PROBE_BITS
        rows = sizes if before is None else sizes.where(F.shiftright("key", before).isin(list(cells)))
        parent = F.lit(0) if before is None else F.shiftright("key", before)
        part = F.shiftright("key", shift) if in_key else F.shiftright("tie", bits)
        counted: dict[int, list] = {cell: [] for cell in cells}
        for row in rows.groupBy(parent.alias("cell"), part.alias("part")).agg(F.sum("size").alias("size"), F.count("size").alias("rows")).collect():
            counted[row["cell"]].append((row["part"], row["size"], row["rows"]))
        open_cells: dict[int, tuple[int, int, list[int]]] = {}
        for cell, (size, number, boundaries) in cells.items():
            inside = sorted(counted[cell])
            bytes_below = list(accumulate((p[1] for p in inside), initial=size))
            rows_below = list(accumulate((p[2] for p in inside), initial=number))
            for k in boundaries:
                target = total * k / parts
                at = min(bisect_right(bytes_below, target), len(inside)) - 1  # the part that holds the boundary
                near = at if target - bytes_below[at] <= bytes_below[at + 1] - target else at + 1
                if abs(bytes_below[near] - target) <= tolerance * total / parts or not in_key or (shift == 0 and inside[at][2] == 1):
                    place = inside[at][0] + near - at
                    found[k] = ((place if in_key else (cell << PROBE_BITS) + place) << bits, rows_below[near])
                else:
                    open_cells.setdefault(inside[at][0], (bytes_below[at], rows_below[at], []))[2].append(k)
        cells, before = open_cells, shift
        shift = max(0, shift - PROBE_BITS) if shift else -1
    cuts = [found[k] for k in sorted(found)]
    return [c[0] for c in cuts], [0, *(c[1] for c in cuts)]


def shard(docs: DataFrame, shards: int = 16, ranges: int = 8, key_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``: the row's place in its shard, from 0.

    ``size`` is the text's UTF-8 bytes and one more.  Keys rise from shard to shard and
    within one; any long is fine, and NULL keys come first, as the smallest one.  Rows that
    share a key are in random order, so that a boundary can fall among them and a very
    common key fills several shards.  Columns of ``docs`` that are named like a new one are
    replaced.  Use more ``ranges`` per shard for larger tables: each is sorted by one task.
    """
    kept = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    # Stored with their random bits, so that counting and exchange see the same rows.
    rows = written(docs.select(
        F.struct(*kept).alias("row"), F.coalesce(F.col(key_column).cast("long"), F.lit(SMALLEST)).alias("key"),
        (F.coalesce(F.octet_length(text_column), F.lit(0)) + 1).cast("long").alias("size"),
        F.floor(F.rand() * (1 << TIE_BITS)).cast("int").alias("tie")))
    cuts, before = find_boundaries(rows.select("key", "tie", "size"), shards * ranges)
    first = [before[min(k // ranges * ranges, len(before) - 1)] for k in range(len(before))]
    place = F.row_number().over(Window.partitionBy("range").orderBy("key", "tie"))
    skipped = F.get(F.array(*[F.lit(b - f) for b, f in zip(before, first, strict=True)]), F.col("range"))
    return (rows.withColumn("range", _below(cuts))
            .select("row.*", "size", (F.col("range") / ranges).cast("int").alias("shard"), (place - 1 + skipped).cast("long").alias("slot")))
