"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other.  Each model is a logistic regression
over the words and word beginnings that tell its category apart, and over the
probabilities of all earlier categories.  For training, those come from models that
haven't seen the row (out-of-fold), so later models learn how far earlier ones can be
trusted on new text.  The chain is fitted on a bounded sample of labelled rows and then
scores every document, whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from posmart.llm.words import hash_words, mix, text_bytes

FEATURES = 512
FOLDS = 3
STEPS = 150
HEAD = 5  # bytes of a word's beginning


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all texts (words, then word beginnings), and each one's row."""
    data, offsets = text_bytes(texts)
    words, first = hash_words(data, offsets, punctuation=True)
    heads, _ = hash_words(data, offsets, punctuation=True, head=HEAD)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    return np.concatenate([words, heads + np.uint64(1)]).view(np.int64), np.concatenate([rows, rows])


@F.arrow_udf(ArrayType(LongType()))
def feature_set(texts: pa.Array) -> pa.Array:
    """The distinct features of each text."""
    found, rows = _features(texts)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
    offsets = np.searchsorted(rows[new], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found[new]))


@dataclass
class Linear:
    """One logistic regression: sorted feature hashes, their weights, the weights of
    earlier categories and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    chained: np.ndarray
    intercept: float

    def probability(self, found: np.ndarray, rows: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """For rows with the given features (any order, repeats count once)."""
        margin = self.intercept + earlier @ self.chained
        if len(self.keys) and len(found):
            near = np.zeros(1 << 16, dtype=bool)
            near[self.keys.view(np.uint64) >> np.uint64(48)] = True
            few = near[found.view(np.uint64) >> np.uint64(48)]
            found, rows = found[few], rows[few]
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            hit = self.keys[at] == found
            pairs = np.unique(rows[hit] * len(self.keys) + at[hit])
            np.add.at(margin, pairs // len(self.keys), self.weights[pairs % len(self.keys)])
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _fit(found: np.ndarray, rows: np.ndarray, earlier: np.ndarray, target: np.ndarray, used: np.ndarray) -> Linear:
    """A model of ``target`` over the rows in ``used``; one half for every text if these
    rows are all of one class, as they tell nothing apart."""
    if len(np.unique(target[used])) < 2:
        return Linear(np.zeros(0, np.int64), np.zeros(0), np.zeros(earlier.shape[1]), 0.0)
    keep = used[rows]
    found, rows = found[keep], rows[keep]
    vocabulary, column, seen = np.unique(found, return_inverse=True, return_counts=True)
    positive = np.bincount(column, weights=target[rows], minlength=len(vocabulary))
    p, n = target[used].sum(), used.sum()
    lean = np.log((positive + 0.5) / (p + 1)) - np.log((seen - positive + 0.5) / (n - p + 1))
    best = np.argsort(-np.abs(lean) * np.sqrt(seen) * (seen >= 3), kind="stable")[:FEATURES]
    place = np.full(len(vocabulary), -1)
    place[np.sort(best)] = np.arange(len(best))
    where = np.cumsum(used) - 1
    x = np.zeros((int(n), len(best)), dtype=np.float32)
    hit = place[column] >= 0
    x[where[rows[hit]], place[column[hit]]] = 1
    x = np.hstack([x, earlier[used].astype(np.float32), np.ones((int(n), 1), dtype=np.float32)])
    y, w = target[used].astype(np.float32), np.zeros(x.shape[1], dtype=np.float32)
    step = 4 / max(1.0, float((x * x).sum(axis=1).mean()))
    velocity = np.zeros_like(w)
    share = np.where(y == 1, 0.5 / max(1, p), 0.5 / max(1, n - p)).astype(np.float32)  # both classes weigh the same
    for _ in range(STEPS):
        ahead = w + 0.9 * velocity
        slope = x.T @ (share * (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y)) + 1e-5 * ahead
        velocity = 0.9 * velocity - step * slope
        w = w + velocity
    k = len(best)
    return Linear(vocabulary[np.sort(best)], w[:k].astype(float), w[k:-1].astype(float), float(w[-1]))


def fit_chain(labelled: DataFrame, categories: list[str], text_column: str = "text") -> list[Linear]:
    """A model for each category, in order, from a bounded table of labelled texts.

    ``categories`` name its 0/1 columns; rows with a NULL label are left out.  The rows'
    features are collected to fit the models, so callers bound the table.
    """
    rows = labelled.dropna(subset=categories).select(feature_set(text_column).alias("f"), *categories).toArrow()
    lists = rows["f"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, dtype=np.int64)
    found, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(rows)), sizes)
    # Copies of a text have the same features, so they share a fold.
    alike = np.zeros(len(rows), dtype=np.uint64)
    np.add.at(alike, owner, mix(found.view(np.uint64)))
    fold = (mix(alike) % np.uint64(FOLDS)).astype(int)
    earlier, chain = np.zeros((len(rows), 0)), []
    for name in categories:
        target = rows[name].to_numpy().astype(float)
        chain.append(_fit(found, owner, earlier, target, fold >= 0))
        out = np.zeros(len(rows))
        for k in range(FOLDS):
            model = _fit(found, owner, earlier, target, fold != k)
            out[fold == k] = model.probability(found, owner, earlier)[fold == k]
        earlier = np.column_stack([earlier, out])
    return chain


def chain_probabilities(text: Column | str, chain: list[Linear], categories: list[str]) -> Column:
    """A struct with the probability of each category.  NULL and empty texts get what the
    models give a text without words."""
    @F.arrow_udf(", ".join(f"`{c}` double" for c in categories))
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), 1024):
            part = texts.slice(at, 1024)
            found, rows = _features(part)
            known = np.zeros((len(part), 0))
            for model in chain:
                known = np.column_stack([known, model.probability(found, rows, known)])
            parts.append(known)
        done = np.concatenate(parts) if parts else np.zeros((0, len(chain)))
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(done[:, k])) for k in range(len(chain))], categories)

    return score.asNondeterministic()(text)


# Terms that mark a toxic text as an attack on a person, and as contempt.
INSULTS = ("idiot", "moron", "loser", "clown")
CONTEMPT = ("scum", "trash", "pathetic", "worthless", "disgusting", "stupid")
CATEGORIES = ["insult", "contempt", "toxic"]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, chosen by a hash of their id, with the
    three categories.  The labels only say toxic or not; the first two categories are
    toxic texts that use a term of their list."""
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def uses(terms: tuple[str, ...]) -> Column:
        has = F.coalesce(F.col("text"), F.lit("")).rlike(r"(?i)\b(" + "|".join(terms) + r")\b")
        return (has & (F.col("toxic") == 1)).cast("int")

    return texts.select("text", uses(INSULTS).alias("insult"), uses(CONTEMPT).alias("contempt"), "toxic")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with a column ``toxicity``: a struct of the three probabilities.

    Without labels of both classes ``toxic`` is 0.5 for every text, which callers should
    not reject on.
    """
    chain = fit_chain(labelled_sample(docs, labels), CATEGORIES)
    return docs.withColumn("toxicity", chain_probabilities("text", chain, CATEGORIES))
