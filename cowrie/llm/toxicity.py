"""Toxicity scores from character n-grams.

A text is the set of its character n-grams, hashed to a fixed number of
buckets.  Each n-gram is scaled by its naive Bayes log-count ratio: how much
more often toxic training texts hold it than others.  A logistic regression on
these scaled features gives the score.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.llm.sampling import LONG_CHARS, fold
from cowrie.llm.tables import read_table

#: Labelled documents of each class that the classifier is fitted on.
SAMPLE_DOCUMENTS = 2000
#: Bytes in an n-gram, and bits of a bucket number.
SIZES, BUCKET_BITS = (4, 6, 8), 20
#: Odd constant near 2^64 over the golden ratio, for multiplicative hashing.
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Training texts that must hold an n-gram, and the least size of its log-count
#: ratio, for it to be a feature.
MIN_TEXTS, MIN_RATIO = 10, 1.5
#: Ridge penalty, and steps of the fit.
PENALTY, STEPS = 1.0, 1000


def buckets(text: str | None) -> np.ndarray:
    """Buckets of all n-grams in a text, lower-cased and with a space at either
    end.  NULL counts as empty."""
    raw = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint64)
    found = []
    for size in SIZES:
        count = max(len(raw) - size + 1, 0)
        code = np.zeros(count, np.uint64)
        for i in range(size):
            code = (code << np.uint64(8)) | raw[i : i + count]
        found.append((code ^ np.uint64(size)) * MIXER >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int32)


def ngrams(text: str | None) -> np.ndarray:
    """The distinct buckets of a text."""
    return np.unique(buckets(text))


class ToxicityModel:
    """Weight of each bucket; the score is a logistic function of their sum."""

    def __init__(self, toxic: Sequence[np.ndarray], other: Sequence[np.ndarray]):
        self.weights, self.bias = np.zeros(1 << BUCKET_BITS), 0.0
        if not len(toxic) or not len(other):
            self.bias = 5.0 if len(toxic) else -5.0
            return
        counts = [np.bincount(np.concatenate(x), minlength=1 << BUCKET_BITS) for x in (toxic, other)]
        ratio = np.log((counts[0] + 1) / (len(toxic) + 2)) - np.log((counts[1] + 1) / (len(other) + 2))
        ratio[(counts[0] + counts[1] < MIN_TEXTS) | (np.abs(ratio) < MIN_RATIO)] = 0
        rows = [x[ratio[x] != 0] for x in (*toxic, *other)]
        column, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        value = ratio[column]
        label = np.arange(len(rows)) < len(toxic)
        weight, self.bias = self._fit(column, owner, value, label)
        self.weights = weight * ratio

    @staticmethod
    def _fit(column, owner, value, label) -> tuple[np.ndarray, float]:
        # Accelerated gradient descent on the penalized logistic loss.  The step
        # follows from the largest squared norm of a row.
        weight = ahead = np.zeros(1 << BUCKET_BITS)
        bias = ahead_bias = 0.0
        n = len(label)
        largest = np.bincount(owner, value**2, minlength=n).max() + 1
        step = 1 / (0.25 * largest + PENALTY / n)
        for i in range(STEPS):
            margin = np.bincount(owner, value * ahead[column], minlength=n) + ahead_bias
            error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label
            slope = np.bincount(column, value * error[owner], minlength=len(weight)) / n + PENALTY / n * ahead
            moved, moved_bias = ahead - step * slope, ahead_bias - step * error.mean()
            push = i / (i + 3)
            ahead, ahead_bias = moved + push * (moved - weight), moved_bias + push * (moved_bias - bias)
            weight, bias = moved, moved_bias
        return weight, bias

    def score(self, text: str | None) -> float:
        found = buckets(text)
        weighty = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.weights[weighty].sum() + self.bias, -500, 500))))


def learn(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit the classifier on documents (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``toxic`` 0 or 1) marks, at most ``sample_documents`` of each
    class, chosen by a hash of the id.  Rows with a NULL label, id or text and
    texts of over 20,000 characters are left out."""
    marked = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [
        marked.where(F.col("toxic") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
        for value in (1, 0)
    ]

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([ngrams(t).tobytes() for t in texts], dtype=object)

    # The right side has at most two samples' rows, so broadcasting it is safe.
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .where(F.length("text") <= LONG_CHARS)
        .select("toxic", features("text").alias("ngrams"))
        .toPandas()
    )
    toxic, other = (
        [np.frombuffer(packed, np.int32) for packed in rows.loc[rows["toxic"] == value, "ngrams"]] for value in (1, 0)
    )
    return ToxicityModel(toxic, other)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic likelier) and ``predicted`` (1 from
    0.5 on) to documents, judged by their whole ``text`` alone.  NULL and empty
    texts get the score of a text without known n-grams.  With labels of one
    class only, every score leans to that class."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", scored("text")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score of every row of ``documents``.  A fifth of the rows is
    held out of training, to measure accuracy on."""
    docs = read_table(spark, location, "documents")
    labels = read_table(spark, location, "labels")
    model = learn(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    held_out = (fold(F.col("doc_id"), 5) == 0).alias("held_out")
    return score(docs.select("doc_id", "text", held_out), model).drop("text")
