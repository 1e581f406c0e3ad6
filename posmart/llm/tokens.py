"""Token counts and ids of whole texts through a compiled finite-state tokenizer.

A byte-level BPE tokenizer first splits a text into pieces and then merges bytes within
each piece.  Here the splitting pattern is a deterministic transducer over character
classes (``_transitions``).  A text is cut into short chunks; all chunks advance
together, each as a map from every state to the one it leads to.  Few different maps
exist, so all their products are tabulated.  A parallel prefix scan composes the chunks'
maps into the state in which every chunk starts, and a last pass emits the transitions that begin a piece.  Each of these carries the
tokens of its piece, taken from a table that is compiled as pieces are first seen.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from posmart.llm.words import SLICE, mix, text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 256
SLOTS = 1 << 22
POOL = 1 << 24

# Character classes, and the symbols that they become once the next characters are known.
OTHER, LETTER, NUMBER, SPACE, WHITE, END = range(6)
SHORT, LONG, LAST_SPACE, LAST_WHITE = 6, 7, 8, 9  # 's and 're begin; white space before a visible character
IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_WHITE, ONE_MORE, TWO_MORE, CLOSED = range(8)


@lru_cache(1)
def _classes() -> np.ndarray:
    out = np.zeros(sys.maxunicode + 2, dtype=np.uint8)
    for cp in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(cp))[0]
        if kind in "LN":
            out[cp] = LETTER if kind == "L" else NUMBER
    out[[cp for cp in (*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]] = WHITE
    out[0x20], out[sys.maxunicode + 1] = SPACE, END
    return out


@lru_cache(1)
def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a piece begins, for ``state * 16 + symbol``."""
    to = np.full((8, 16), CLOSED, dtype=np.uint8)
    begins = np.ones((8, 16), dtype=bool)
    for symbol, run in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS)):
        to[:, symbol] = run
        begins[[run, AFTER_SPACE], symbol] = False
    for symbol, state in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        to[:, symbol] = state
        to[[IN_OTHERS, AFTER_SPACE], symbol] = IN_OTHERS
        begins[[IN_OTHERS, AFTER_SPACE], symbol] = False
    to[ONE_MORE, LETTER], to[TWO_MORE, LETTER] = CLOSED, ONE_MORE
    begins[[ONE_MORE, TWO_MORE], LETTER] = False
    to[:, [SPACE, WHITE]] = IN_WHITE
    begins[IN_WHITE, [SPACE, WHITE]] = False
    to[:, LAST_SPACE] = AFTER_SPACE
    return to.ravel(), begins.ravel()


@lru_cache(1)
def _maps() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maps of states that symbols give one after the other: the map that follows
    ``map * 16 + symbol``, the product of ``first * 256 + second``, and the state that
    each leads to from ``CLOSED``.  Map 0 changes nothing."""
    to = _transitions()[0].reshape(8, 16)
    known, found = {tuple(range(8)): 0}, [tuple(range(8))]
    after = []
    for one in found:  # grows while it runs
        for symbol in range(16):
            then = tuple(int(to[s, symbol]) for s in one)
            if then not in known:
                known[then] = len(found)
                found.append(then)
            after.append(known[then])
    product = np.zeros((256, 256), dtype=np.uint8)
    for i, one in enumerate(found):
        for k, two in enumerate(found):
            product[i, k] = known[tuple(two[s] for s in one)]
    return np.array(after, dtype=np.uint8), product.ravel(), np.array([m[CLOSED] for m in found], dtype=np.uint8)


def _symbols(points: np.ndarray) -> np.ndarray:
    kinds = _classes()[points]
    visible = np.append(kinds[1:] < SPACE, False)
    out = kinds.copy()
    out[(kinds == SPACE) & visible] = LAST_SPACE
    out[(kinds == WHITE) & visible] = LAST_WHITE
    quotes = np.flatnonzero(points[:-2] == 0x27)
    a, b = points[quotes + 1], points[quotes + 2]
    out[quotes[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT
    for x, y in ("re", "ve", "ll"):
        out[quotes[(a == ord(x)) & (b == ord(y))]] = LONG
    return out


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Where pieces begin in code points, in which texts end with the code ``END`` stands for."""
    to, begins = _transitions()
    chunks = -(-len(points) // CHUNK)
    symbols = np.full(chunks * CHUNK, END, dtype=np.uint8)
    symbols[:len(points)] = _symbols(points)
    columns = np.ascontiguousarray(symbols.reshape(chunks, CHUNK).T)
    after, product, leads = _maps()
    maps = np.zeros(chunks, dtype=np.uint16)
    for column in columns:
        maps = after[maps * 16 + column].astype(np.uint16)
    reach = 1
    while reach < chunks:  # prefix scan: each map after those of all earlier chunks
        maps[reach:] = product[maps[:-reach] * 256 + maps[reach:]]
        reach *= 2
    state = np.concatenate([[CLOSED], leads[maps[:-1]]]).astype(np.uint8)
    out = np.empty((CHUNK, chunks), dtype=bool)
    for k, column in enumerate(columns):
        at = state * 16 + column
        out[k], state = begins[at], to[at]
    return np.flatnonzero(out.T.ravel()[:len(points)])


class CompiledTokenizer:
    """Encodes Arrow text columns as the tokenizer stored in ``path`` does."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        plain = model["type"] == "BPE" and not stored["normalizer"] and merged == sorted(merged)
        if not plain or stored["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False,
                                                    "trim_offsets": True, "use_regex": True}:
            raise ValueError(f"{path} isn't a byte-level BPE tokenizer with ranks in the order of its ids")
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        ranks = {bytes(byte[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("compiled", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special, self.newline = special, ranks[b"\n"]
        self.power = np.full(SLICE + 1, 0x9E3779B97F4A7C15, dtype=np.uint64)
        self.power[0] = 1
        self.power = np.multiply.accumulate(self.power)
        self.inverse = np.full(SLICE + 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), dtype=np.uint64)
        self.inverse[0] = 1
        self.inverse = np.multiply.accumulate(self.inverse)
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(SLOTS, dtype=np.uint64)
        self.first, self.count = np.zeros(SLOTS, dtype=np.int32), np.zeros(SLOTS, dtype=np.int32)
        self.pool, self.used = np.zeros(POOL, dtype=np.int32), 0

    def _compile(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of new pieces, one after the other, and how many each has.  A line
        break keeps pieces apart, so all that aren't white space are encoded at once."""
        white = [k for k, p in enumerate(pieces) if p.isspace()]
        odd = {k: self.encoding.encode_ordinary(pieces[k]) for k in white}
        ids = self.encoding.encode_to_numpy("\n".join("x" if k in odd else p for k, p in enumerate(pieces))).astype(np.int32)
        breaks = np.flatnonzero(ids == self.newline)
        counts = np.diff(np.concatenate([[-1], breaks, [len(ids)]])) - 1
        parts = np.split(np.delete(ids, breaks), np.cumsum(counts)[:-1]) if odd else []
        for k, own in odd.items():
            parts[k], counts[k] = np.array(own, dtype=np.int32), len(own)
        return np.concatenate(parts) if odd else np.delete(ids, breaks), counts

    def _encode(self, texts: list[str], ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """Tokens in each text, and all their ids in order if asked for."""
        joined = "".join(t + "\0" for t in texts)
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).copy()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        points[ends] = sys.maxunicode + 1
        starts = piece_starts(points)
        stops = np.append(starts[1:], len(points))
        real = points[starts] != sys.maxunicode + 1
        starts, stops = starts[real], stops[real]
        sums = np.zeros(len(points) + 1, dtype=np.uint64)
        np.cumsum((points + np.uint64(1)) * self.power[:len(points)], out=sums[1:])
        keys = mix((sums[stops] - sums[starts]) * self.inverse[starts]) | np.uint64(1)
        slots = (keys >> np.uint64(42)).astype(np.int64)
        first, count = self.first[slots], self.count[slots]
        missing = np.flatnonzero(self.keys[slots] != keys)
        if len(missing):
            _, one, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            one = missing[one]
            new, counts = self._compile([joined[a:b] for a, b in zip(starts[one].tolist(), stops[one].tolist(), strict=True)])
            if self.used + len(new) > POOL:  # start a new table; this batch uses the old one once more
                pool = np.concatenate([self.pool, new])
                first[missing], count[missing] = (np.cumsum(counts) - counts + POOL)[back], counts[back]
                self._clear()
                return self._result(pool, first, count, starts, ends, ids)
            at = np.cumsum(counts) - counts + self.used
            self.pool[self.used:self.used + len(new)] = new
            self.used += len(new)
            self.keys[slots[one]], self.first[slots[one]], self.count[slots[one]] = keys[one], at, counts
            first[missing], count[missing] = at[back], counts[back]
        return self._result(self.pool, first, count, starts, ends, ids)

    @staticmethod
    def _result(pool, first, count, starts, ends, ids):
        total = np.concatenate([[0], np.cumsum(count)])
        tokens = np.diff(np.concatenate([[0], total[np.searchsorted(starts, ends)]]))
        return tokens, pool[np.repeat(first - total[:-1], count) + np.arange(total[-1])] if ids else None

    def encode(self, column: pa.Array, ids: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Tokens in each text of the column, and all ids in order if asked for."""
        column = column.cast(pa.string())
        data, offsets = text_bytes(column)
        special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        marked = np.zeros(len(column), dtype=bool)
        for token in self.special:
            marked |= pc.match_substring(column, token).fill_null(False).to_numpy(zero_copy_only=False)
        counts, found = np.zeros(len(column), dtype=np.int64), []
        batch, rows, size = [], [], 0

        def flush() -> None:
            nonlocal batch, rows, size
            if batch:
                n, own = self._encode(batch, ids)
                np.add.at(counts, rows, n)
                found.append(own)
            batch, rows, size = [], [], 0

        for row in range(len(column)):
            text = data[offsets[row]:offsets[row + 1]].tobytes().decode()
            at = 0
            for hit in [*special.finditer(text), None] if marked[row] else [None]:
                end = hit.start() if hit else len(text)
                while at < end:
                    # A piece always ends between a letter or digit and a space.
                    cut = end
                    if end - at >= SLICE // 2:
                        edge = re.compile(r"[A-Za-z0-9](?= )").search(text, at + SLICE // 4, end)
                        cut = edge.end() if edge else end
                    if size + cut - at + 1 >= SLICE:
                        flush()
                    if cut - at + 1 >= SLICE:  # no space anywhere in it
                        own = self.encoding.encode_to_numpy(text[at:cut]).astype(np.int32)
                        counts[row] += len(own)
                        found.append(own)
                    else:
                        batch.append(text[at:cut])
                        rows.append(row)
                        size += cut - at + 1
                    at = cut
                if hit:
                    flush()
                    counts[row] += 1
                    found.append(np.array([self.special[hit[0]]], dtype=np.int32))
                    at = hit.end()
        flush()
        return counts, np.concatenate([*found, np.zeros(0, np.int32)]) if ids else None


@lru_cache(2)
def tokenizer(path: str) -> CompiledTokenizer:
    """The compiled tokenizer of this Python process."""
    return CompiledTokenizer(path)


def token_count(text: Column | str, path: str) -> Column:
    """How many tokens the byte-level BPE tokenizer stored in ``path`` makes of a text.

    The file must be at the same path on every executor.  Special tokens are neither
    added nor escaped: where a text spells one, it counts as that token.  NULL and empty
    texts have no tokens.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(tokenizer(path).encode(texts)[0])

    return count(text)
