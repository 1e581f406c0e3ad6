"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers are run on distinct words: neither has a token that goes on from a word
into the space after it, so a word's tokens are the same wherever it stands.  The
character offsets of the byte-level tokenizer and the byte spans of the sentence-piece
one give coarse cuts.  Where several tokens share one character, or are single bytes
without a span of their own, the decoded bytes say where each one ends.  Places where
tokens of both end divide a text into groups; all tokens of a group are linked with one
another.

How often an id pair is linked is counted over all documents.  The commonest pairs, a
fixed number of them, go to every task; documents are shuffled only with the rest, where
no pair is common enough to overload a task.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.llm.tables import written

CACHED_WORDS = 200_000  # the words kept by a worker: up to twice as many
CHUNK = 512  # words that are tokenised in one call
COMMON_PAIRS = 1 << 19  # id pairs that are sent to every task
_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
_CROSSES = re.compile("[^▁]▁")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>\Z")


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones for
    themselves, all others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def byte_ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, from coarse spans and the sizes of the decoded tokens.

    A token ends inside a character if the next one begins before its end or if its own
    span is empty; it is then placed by the bytes since the last sure end."""
    total = np.cumsum(sizes)
    unsure = ends == begins
    unsure[:-1] |= begins[1:] < ends[:-1]
    sure = np.maximum.accumulate(np.where(unsure, 0, np.arange(1, len(ends) + 1)))
    shift = np.concatenate([[0], ends - total])
    return total + shift[sure]


class Aligner:
    """Aligns texts; words seen lately are remembered with their links."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        letters = _byte_letters()
        names = self.a.get_vocab(with_added_tokens=True)
        self.a_bytes = np.full(max(names.values()) + 1, b"", dtype=object)
        for name, k in names.items():
            self.a_bytes[k] = bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode()
        pieces = [self.b.id_to_piece(k) for k in range(self.b.vocab_size())]
        self.b_bytes = np.full(len(pieces), b"", dtype=object)
        for k, piece in enumerate(pieces):
            byte = _BYTE.match(piece)
            self.b_bytes[k] = bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()
        self.words_stand_alone = not any(_CROSSES.search(p) for p in pieces)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        self.width = max(len(self.a_bytes), len(pieces))
        self.names = np.array([f"{k}{end}" for end in ",|;" for k in range(self.width)], dtype=object)
        self.code = np.int32 if len(self.a_bytes) * len(pieces) < 1 << 31 else np.int64
        self.new: dict[str, tuple] = {}
        self.old: dict[str, tuple] = {}

    def _learn(self, words: list[str]) -> None:
        """Tokenise ``words`` as one text and remember what each holds.  If the text isn't
        given back exactly, its halves are tried, down to the word at fault."""
        text = "".join(words)
        data = text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        a = np.array(found.ids, dtype=np.int64)
        pieces = [(p.id, p.begin, p.end) for p in self.b.encode(text[1:], return_type="proto").pieces]
        b = np.array(pieces, dtype=np.int64).reshape(-1, 3)
        if b"".join(self.a_bytes[a]) != data or b"".join(self.b_bytes[b[:, 0]]) != data:
            if len(words) == 1:
                self.new[text] = None
            else:
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            return
        spans = np.fromiter(itertools.chain.from_iterable(found.offsets), np.int64, 2 * len(a)).reshape(-1, 2)
        if len(data) > len(text):  # from characters to bytes
            points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
            spans = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])[spans]
        a_ends = byte_ends(spans[:, 0], spans[:, 1], self.a_sizes[a])
        b_ids, b_ends = b[:, 0], byte_ends(b[:, 1] + 1, b[:, 2] + 1, self.b_sizes[b[:, 0]])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)

        # All tokens group by group, first those of one side and then those of the other.
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        side, ids = side[order], np.concatenate([a, b_ids])[order]
        last = np.append(side[1:] != side[:-1], True)
        texts = self.names[ids + self.width * (last * (1 + (side & 1)))].tolist()

        # Distinct ids of each group with their counts, and every pair of them.
        ak, an = np.unique(a_group * len(self.a_bytes) + a, return_counts=True)
        bk, bn = np.unique(b_group * len(self.b_bytes) + b_ids, return_counts=True)
        group = ak // len(self.a_bytes)
        many = np.bincount(bk // len(self.b_bytes), minlength=len(cuts))
        times = many[group]
        left = np.repeat(np.arange(len(ak)), times)
        right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + (np.cumsum(many) - many)[group[left]]
        codes = (ak[left] % len(self.a_bytes) * len(self.b_bytes) + bk[right] % len(self.b_bytes)).astype(self.code)
        links = an[left] * bn[right]

        stops = np.searchsorted(cuts, np.cumsum([len(w.encode()) for w in words])) + 1  # groups up to each word's end
        token, pair = np.searchsorted(side, 2 * stops), np.searchsorted(group[left], stops)
        n_a, n_b = np.searchsorted(a_group, stops), np.searchsorted(b_group, stops)
        code_bytes, link_bytes, width = codes.tobytes(), links.tobytes(), codes.itemsize
        sizes = np.diff(n_a + (n_b << 32), prepend=0).tolist()  # both in one number
        t = p = 0
        for word, size, t_end, p_end in zip(words, sizes, token.tolist(), pair.tolist(), strict=True):
            self.new[word] = size, "".join(texts[t:t_end]), code_bytes[width * p:width * p_end], link_bytes[8 * p:8 * p_end]
            t, p = t_end, p_end

    def align(self, texts: list[str | None]) -> list[tuple]:
        """``n_a, n_b, n_groups, groups``, and the distinct id pairs with their links, for each text."""
        split = [(_CUT.split(" " + t) if self.words_stand_alone else [" " + t]) if t else [] for t in texts]
        if len(self.new) > CACHED_WORDS:
            self.old, self.new = self.new, {}
        missing = []
        for word in set(itertools.chain.from_iterable(split)):
            if word not in self.new:
                if word in self.old:
                    self.new[word] = self.old[word]
                else:
                    missing.append(word)
        joined = [w for w in missing if not w[-1].isspace()]
        for k in range(0, len(joined), CHUNK):
            self._learn(joined[k:k + CHUNK])
        for word in missing:  # space at the end would run into the next word's
            if word[-1].isspace():
                self._learn([word])
        out = []
        for words in split:
            known = list(map(self.new.__getitem__, words))
            if not known or None in known:
                out.append((0, 0, 0, "", np.zeros(0, self.code), np.zeros(0, np.int64)))
                continue
            sizes, names, codes, links = zip(*known, strict=True)
            size = sum(sizes)
            codes, at = np.unique(np.frombuffer(b"".join(codes), dtype=self.code), return_inverse=True)
            links = np.bincount(at, np.frombuffer(b"".join(links), dtype=np.int64)).astype(np.int64)
            names = "".join(names)[:-1]
            out.append((size & 0xFFFFFFFF, size >> 32, names.count("|"), names, codes, links))
        return out


@lru_cache(1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    return Aligner(byte_path, piece_path)


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row for each document: ``id, n_a, n_b, n_groups, groups, pairs, links``.

    ``byte_path`` names a byte-level tokenizer file (A) and ``piece_path`` a sentence-piece
    model (B), which puts a space before the text; A gets that space too.  ``groups`` lists
    the token ids as ``a1,a2|b1;a3|b2``.  ``pairs`` holds the distinct linked pairs, each as
    A's id times B's vocabulary size plus B's id, and ``links`` how often each is linked.

    Strings of special tokens are plain text.  NULL and empty texts, and texts that the
    tokens of A or B don't give back exactly, have no tokens: zeros, an empty text and
    empty lists.  Ids may be NULL or repeated; other columns are left out.
    """
    code = aligner(byte_path, piece_path).code

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                part = batch.slice(at, 256)
                at += part.num_rows
                n_a, n_b, n_groups, groups, pairs, links = zip(
                    *aligner(byte_path, piece_path).align(part.column(1).to_pylist()), strict=True)
                stops = pa.array(np.cumsum([0, *map(len, pairs)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(stops, pa.array(np.concatenate(pairs))),
                     pa.ListArray.from_arrays(stops, pa.array(np.concatenate(links)))],
                    ["id", "n_a", "n_b", "n_groups", "groups", "pairs", "links"])

    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = "int" if code == np.int32 else "long"
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                f"groups string, pairs array<{kind}>, links array<long>")


def score_links(aligned: DataFrame, pieces: int, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of its lists.

    A pair's count is the number of documents that hold it linked.  ``n_best`` is the number
    of a document's links whose count no other pair with the same A id exceeds, ``count_sum``
    the sum of the counts over its links.  ``pieces`` is the size of B's vocabulary.
    """
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()))
    each = rows.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("times"))))
    counts = written(each.groupBy("pair").agg(F.count("row").alias("n")))
    token = F.expr(f"pair div {pieces}")
    most = counts.groupBy(token.alias("token")).agg(F.max("n").alias("most"))
    marked = written(counts.withColumn("token", token).join(most, "token")
                     .select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")))

    # The least power of two that few enough pairs reach.
    sizes = dict(marked.groupBy(F.floor(F.log2("n")).alias("size")).count().collect())
    least, held = 63, 0
    while least and held + sizes.get(least - 1, 0) <= common_pairs:
        least -= 1
        held += sizes.get(least, 0)
    common = marked.where(F.col("n") >= 1 << min(least, 62))
    rare = marked.where(F.col("n") < 1 << min(least, 62))
    sums = [F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    scored = (each.join(F.broadcast(common), "pair").groupBy("row").agg(*sums)
              .unionByName(each.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(rare, "pair").groupBy("row").agg(*sums))
              .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    n_links = F.aggregate("links", F.lit(0).cast("long"), lambda total, n: total + n)
    return (rows.withColumn("n_links", n_links).drop("pairs", "links").join(scored, "row", "left")
            .drop("row").fillna(0, ["n_best", "count_sum"]))
