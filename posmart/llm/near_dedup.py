"""Near-duplicate documents by an inverted join of MinHash signatures.

Each document's set of word shingles is sketched as ``COORDINATES`` minima, packed
with their coordinate into 32-bit marks.  Documents are posted under their marks and
those that meet in a posting list have their collisions counted: at a similarity of
0.8 two signatures agree in 51 of 64 marks on average and in fewer than ``MATCHES``
about once in ten million pairs.  Two documents that agree in ``MATCHES`` marks share
one of the first ``COORDINATES - MATCHES + 1`` in any common order, so only that prefix
is posted, rarest marks first: marks of text that thousands of documents share are
skipped unless a document has little else.  Every link is confirmed on the full sets.

Large groups are never expanded into pairs.  Documents with equal sets are one class
with one posting.  Each class is first compared only with its lists' pivots: the
documents with the most common marks and shingles, which sit in the middle of a group
of copies.  Links found there are joined into components, and only documents of
different components still have to meet.  All that two of them share are marks and
shingles that several components hold, so a document with too few of these for the
smallest document of its list leaves it.  The rest meet in two ways.  Those with a rare shingle in common
are found by it.  All others share common shingles only, and both must hold enough of
those: near a group's middle such documents are already in its component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posmart.llm.components import connected_components
from posmart.llm.tables import written
from posmart.llm.words import hash_words, mix, shingles, text_bytes

COORDINATES = 64
MATCHES = 33
PREFIX = COORDINATES - MATCHES + 1
RARE = 32  # documents that may hold a shingle by which they are paired; commoner ones are counted
FREQUENCY_BUCKETS = 1 << 18  # size of the table of mark frequencies, whatever the input


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = hash_words(*text_bytes(texts))
    return [np.unique(shingles(hashes[a:b], words)) for a, b in zip(first[:-1], first[1:], strict=True)]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of marks for each non-empty set: the coordinate in the low bits, the
    smallest rehashed shingle above them."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.random.default_rng(7).integers(1, 1 << 63, (COORDINATES, 2), dtype=np.uint64)
    out = np.empty((len(sets), COORDINATES), dtype=np.uint32)
    for k, (flip, factor) in enumerate(keys):
        least = np.minimum.reduceat((values ^ flip) * (factor | np.uint64(1)), starts)
        out[:, k] = (mix(least) >> np.uint64(32)).astype(np.uint32) & np.uint32(0xFFFFFFC0) | np.uint32(k)
    return out.view(np.int32)


def _sketch(words: int):
    @F.arrow_udf("n long, same long, marks array<int>")
    def sketch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, words)
        full = [s for s in sets if len(s)]
        counts = np.array([len(s) for s in sets], dtype=np.int64)
        same = np.array([int(mix(s).sum(dtype=np.uint64)) for s in sets], dtype=np.uint64).view(np.int64)
        marks = np.concatenate([minima(full[i:i + 256]) for i in range(0, len(full), 256)]) if full else np.zeros(0, np.int32)
        offsets = np.concatenate([[0], np.cumsum((counts > 0) * COORDINATES)]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(counts), pa.array(same), pa.ListArray.from_arrays(pa.array(offsets), pa.array(marks.ravel()))],
            ["n", "same", "marks"])

    return sketch.asNondeterministic()


def _prefix(frequencies):
    @F.arrow_udf("common double, marks array<int>")
    def prefix(marks: pa.Array) -> pa.Array:
        rows = marks.flatten().to_numpy().reshape(-1, COORDINATES)
        seen = frequencies.value[rows % FREQUENCY_BUCKETS]
        rare = np.take_along_axis(rows, np.lexsort((rows, seen), axis=1)[:, :PREFIX], axis=1)
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * PREFIX)
        return pa.StructArray.from_arrays(
            [pa.array(np.log1p(seen).sum(axis=1)), pa.ListArray.from_arrays(offsets, pa.array(rare.ravel()))], ["common", "marks"])

    return prefix.asNondeterministic()


def _shingles(words: int):
    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, words)
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)))

    return hashes.asNondeterministic()


def _compare(words: int):
    @F.arrow_udf("both long, either long")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        sets = list(zip(shingle_sets(a, words), shingle_sets(b, words), strict=True))
        both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in sets], dtype=np.int64)
        total = np.array([len(x) + len(y) for x, y in sets], dtype=np.int64)
        return pa.StructArray.from_arrays([pa.array(both), pa.array(total - both)], ["both", "either"])

    return compare.asNondeterministic()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` for every document.

    Documents are linked when their sets of distinct ``words``-word shingles (white
    space separates words, A-Z are lower-cased) have a Jaccard similarity of at least
    ``similarity``, which must be 0.8 or more; a shorter text's whole sequence is its
    only shingle.  ``component_id`` is the smallest id that links lead to, the
    document's own included.  NULL and blank texts have no shingles and no links.  Rows
    with a NULL id have no links and a NULL component.  Rows that repeat an id are the
    same document.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spark = docs.sparkSession
    sketches = written(texts.select("id", _sketch(words)("text").alias("s")).select("id", "s.*"))
    classes = written(sketches.where("n > 0 AND id IS NOT NULL").groupBy("same", "n")
                      .agg(F.min(F.struct("id", "marks")).alias("m"))
                      .select("same", "n", F.col("m.id").alias("rep"), "m.marks"))

    counted = (classes.select(F.explode("marks").alias("mark"))
               .groupBy(F.pmod("mark", F.lit(FREQUENCY_BUCKETS)).alias("bucket")).count().toArrow())
    table = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64)
    table[counted["bucket"].to_numpy()] = counted["count"].to_numpy()
    frequencies = spark.sparkContext.broadcast(table)
    postings = written(classes.select("rep", "n", _prefix(frequencies)("marks").alias("p"))
                       .select("rep", "n", "p.common", F.explode("p.marks").alias("mark")))
    lists = postings.groupBy("mark").count().where("count > 1").select("mark")
    rows = written(postings.join(lists, "mark").withColumn("label", F.col("rep")))
    percent = round(similarity * 100)

    def reach(shared: Column, n: Column) -> Column:
        """``percent`` times the size of the largest set that one of ``n`` shingles can be similar to by ``shared`` ones."""
        return (100 + percent) * shared - percent * n

    def still_open(rows: DataFrame, held: DataFrame, enough: Column) -> tuple[DataFrame, DataFrame]:
        """The rows of documents that share ``enough`` parts (marks or shingles) with other
        components to be similar to one in their list, and the parts that are so shared."""
        lists = rows.groupBy("mark").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.min("n").alias("least")).where("x != y")
        rows = rows.select("mark", "rep", "n", "common", "label").join(lists.select("mark", "least"), "mark")
        held = held.select("rep", "part").join(rows.select("rep", "label").distinct(), "rep")
        holders = held.groupBy("part").agg(F.count("rep").alias("holders"), F.min("label").alias("x"), F.max("label").alias("y"))
        held = written(held.join(holders.where("x != y").select("part", "holders"), "part"))
        counts = held.groupBy("rep").agg(F.count("part").alias("shared"), F.count_if(F.col("holders") > RARE).alias("often"))
        return written(rows.join(counts, "rep").where(enough)), held

    def sizes_fit(a: str, b: str) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    by_marks = F.col("shared") >= MATCHES
    by_shingles = reach(F.col("shared"), F.col("n")) >= percent * F.col("least")
    rows, held = still_open(rows, classes.select("rep", F.explode("marks").alias("part")), by_marks)
    kept = written(texts.join(rows.select(F.col("rep").alias("id")).distinct(), "id"))

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs whose full sets are similar."""
        left, right = (kept.select(F.col("id").alias(c), F.col("text").alias("t" + c)) for c in "ab")
        return written(pairs.join(left, "a").join(right, "b").select("a", "b", _compare(words)("ta", "tb").alias("c"))
                       .where(f"100 * c.both >= {percent} * c.either").select("a", "b"))

    def with_pivots(rows: DataFrame) -> DataFrame:
        """Links between each list's documents and the one with the most common parts."""
        pivots = rows.groupBy("mark").agg(F.max(F.struct("common", F.col("shared") + F.col("often"), "rep", "n", "label")).alias("pivot"))
        pairs = rows.join(pivots, "mark").where((F.col("label") != F.col("pivot.label")) & sizes_fit("n", "pivot.n"))
        return similar(pairs.select(F.col("pivot.rep").alias("a"), F.col("rep").alias("b")).distinct())

    def labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
        groups = connected_components(links).select(F.col("node").alias("rep"), "root")
        return rows.join(groups, "rep", "left").withColumn("label", F.coalesce("root", "rep"))

    first = with_pivots(rows)
    rows, _ = still_open(labelled(rows, first), held, by_marks)
    held = written(kept.join(rows.select(F.col("rep").alias("id")).distinct(), "id")
                   .select(F.col("id").alias("rep"), F.explode(_shingles(words)("text")).alias("part")))
    rows, held = still_open(rows, held, by_shingles)
    first = first.unionByName(with_pivots(rows))  # of other components; shingles tell a group's middle more exactly than marks
    rows = labelled(rows, first)
    for _ in range(2):  # whoever leaves a list takes shingles along that others counted on
        rows, held = still_open(rows, held, by_shingles)

    sizes = rows.groupBy("rep").agg(F.min("n").alias("n"), F.max("often").alias("often"))
    rare = written(held.where(F.col("holders") <= RARE).join(sizes, "rep"))
    left, right = (rare.select("part", *[F.col(x).alias(x + c) for x in ("rep", "label", "n", "often")]) for c in "ab")
    by_rare = (left.join(right, "part").where((F.col("labela") < F.col("labelb")) & sizes_fit("na", "nb"))
               .groupBy(F.col("repa").alias("a"), F.col("repb").alias("b"), "na", "nb", "oftena", "oftenb").count()
               .where(reach(F.least("oftena", "oftenb") + F.col("count"), F.col("na")) >= percent * F.col("nb")).select("a", "b"))

    # One of two documents of different components is outside the list's main component.
    rows = rows.withColumn("reach", reach(F.col("often"), F.col("n"))).where(F.col("reach") >= percent * F.col("least"))
    main = rows.groupBy("mark").agg(F.max_by("label", "reach").alias("main"), F.min("label").alias("x"), F.max("label").alias("y"))
    rows = written(rows.join(main.where("x != y").select("mark", "main"), "mark"))
    left, right = (rows.select("mark", "main", *[F.col(x).alias(x + c) for x in ("rep", "label", "n", "reach")]) for c in "ab")
    by_common = (left.where("labela != main").join(right.drop("main"), "mark")
                 .where(((F.col("labelb") == F.col("main")) | (F.col("labela") < F.col("labelb"))) & sizes_fit("na", "nb")
                        & (F.col("reacha") >= percent * F.col("nb")) & (F.col("reachb") >= percent * F.col("na")))
                 .select(F.col("repa").alias("a"), F.col("repb").alias("b")))

    pairs = by_rare.unionByName(by_common).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = first.unionByName(similar(pairs))
    groups = connected_components(links)
    ids = groups.join(groups.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
    named = classes.join(ids, classes["rep"] == ids["node"], "left").select(
        "same", "n", F.coalesce("component", "rep").alias("component"))
    return (sketches.join(named, ["same", "n"], "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates; of rows that
    repeat an id one stays, and rows with a NULL id all do."""
    found = near_duplicates(docs, id_column, text_column, words, similarity)
    dropped = found.where("id != component_id").select(F.col("id").alias(id_column)).distinct()
    left = docs.join(dropped, id_column, "left_anti")
    repeated = docs.groupBy(id_column).count().where(f"count > 1 AND `{id_column}` IS NOT NULL").select(id_column)
    return (left.join(repeated, id_column, "left_anti")
            .unionByName(left.join(repeated, id_column, "left_semi").dropDuplicates([id_column]))).select(*docs.columns)
