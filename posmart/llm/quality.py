"""Quality rules for documents, as column expressions only.

Plain counts catch short and repetitive texts.  Beyond them, a text is judged by how much
more likely its n-grams are in trusted text than in the raw corpus: both are multinomials
over hashed words and pairs of neighbouring words' endings, estimated from a bounded sample of trusted documents
and from every document.  The log-likelihood ratio is divided by the number of n-grams,
so long and short texts meet the same threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posmart.llm.tables import once, written

BUCKETS = 1 << 14
WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words that lie in a run of ``window`` words found more than once in the text."""
    def covered(places: Column) -> Column:
        # Places of repeated runs in order: each covers its run up to where the next begins.
        return F.aggregate(F.array_sort(places), F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")),
                           lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(p - s["last"], F.lit(window))).alias("n")))["n"]

    def repeats(runs: Column) -> Column:
        pairs = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = once(pairs, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs),
                      covered(F.transform(F.filter(same, lambda x: x.isNotNull()), lambda x: x["i"]))).otherwise(0)

    runs = F.transform(F.sequence(F.lit(0), F.size(words) - window),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))
    return F.when(F.size(words) > window, once(runs, repeats)).otherwise(0).cast("long")


def grams(words: Column) -> Column:
    """Hash buckets of all words, then of the last two characters of each word and the next."""
    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")

    ends = F.transform(words, lambda w: F.right(w, F.lit(2)))
    return F.concat(F.transform(words, lambda w: bucket(w)), once(ends, lambda e: F.transform(e, lambda w, i: bucket(w, F.get(e, i + 1)))))


def ratio_weights(docs: DataFrame, labels: DataFrame, trusted: int = 6000) -> DataFrame:
    """One row with ``weights``: the log-likelihood ratio of every bucket, in order.

    Trusted text is a sample of at most ``trusted`` documents labelled as good, chosen by a
    hash of their id; the raw multinomial counts every document."""
    def counts(texts: DataFrame, name: str) -> DataFrame:
        return texts.select(F.explode(grams(words_of(F.col("text")))).alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))

    good = (labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted))
    target = counts(docs.join(F.broadcast(good), "doc_id", "left_semi"), "t")
    both = (docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
            .join(counts(docs, "r"), "bucket", "left").join(target, "bucket", "left").fillna(0, ["r", "t"]))
    # A bucket's raw share counts as so much trusted text: unseen n-grams aren't held to be impossible.
    total = both.agg(F.collect_list(F.struct("bucket", "r", "t")).alias("rows"), F.sum("r").alias("R"), F.sum("t").alias("T"))
    prior = F.lit(float(BUCKETS))

    def weight(x: Column) -> Column:
        raw = (x["r"] + 0.5) / (F.col("R") + BUCKETS / 2)
        return F.log((x["t"] + prior * raw) / (F.col("T") + prior) / raw)

    return written(total.select(F.transform(F.array_sort("rows"), weight).alias("weights")))


def judge(docs: DataFrame, labels: DataFrame, threshold: float = -0.25) -> DataFrame:
    """Counts, ``score`` and ``kept`` for every document.

    ``base_failed`` marks texts of fewer than 10 words and those with over a fifth of their
    words in repeated runs of five.  Others are kept if their mean log-likelihood ratio is at
    least ``threshold``.  A NULL text has no words.  Without labels all ratios are 0.
    Repeated rows are each judged; an empty table gives no rows.
    """
    weights = ratio_weights(docs, labels).scalar()
    text = F.coalesce("text", F.lit(""))
    length = F.length(text)
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE, "")) > 0)

    def measure(words: Column) -> Column:
        score = F.aggregate(grams(words), F.lit(0.0), lambda s, g: s + F.get(F.col("weights"), g))
        return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"),
                        (score / F.greatest(2 * F.size(words), F.lit(1))).alias("score"))

    measured = docs.select("doc_id", "text", weights.alias("weights")).select("doc_id", once(words_of(F.col("text")), measure).alias("m"),
                           F.length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
                           (length - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                           once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    failed = F.expr("m.n_words < 10 OR 100 * m.n_repeat_words > 20 * m.n_words")
    return measured.select("doc_id", "m.n_words", "word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words",
                           failed.alias("base_failed"), (~failed & (F.col("m.score") >= threshold)).alias("kept"), "m.score")
