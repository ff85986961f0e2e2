"""Toxicity scores by logistic regression on hashed word n-grams, trained with FTRL-proximal.

Features are single words, neighbouring pairs and pairs that skip one word,
hashed into a fixed number of weights. Per-coordinate learning rates let rare
insults learn fast; the L1 term keeps all other weights at exactly zero, so
the model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_BITS = 20
#: The model is fitted on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
EPOCHS = 6
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.0
BIAS = 0

_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: The bias of a model that has seen no labels.
UNLEARNED = -30.0


def hashed(text: str | None) -> np.ndarray:
    """The feature of every word, pair and skip pair of a whole text."""
    words = (text or "").encode("utf-8").translate(_LETTERS).split()
    one = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    pairs = one[:-1] * np.uint64(0x9E3779B1) + one[1:]
    skips = one[:-2] * np.uint64(0x85EBCA77) + one[2:] + np.uint64(1)
    mixed = np.concatenate([one, pairs, skips]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def features(text: str | None) -> np.ndarray:
    """The distinct features of a text; the bias is always among them."""
    return np.union1d(hashed(text), [BIAS])


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def train_ftrl(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after one FTRL-proximal pass per epoch over the examples in their order."""
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    l1 = np.full(1 << HASH_BITS, L1)
    l1[BIAS] = 0.0  # it carries the base rate

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1[at] - z[at]
        return np.where(np.abs(z[at]) <= l1[at], 0.0, shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(epochs):
        for at, label in examples:
            w = weights(at)
            g = sigmoid(w.sum()) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(slice(None))


def score_text(text: str | None, weights: np.ndarray) -> float:
    """The probability under ``weights``; only features that have one need to be told apart."""
    seen = hashed(text)
    seen = np.unique(seen[weights[seen] != 0])
    return sigmoid(weights[seen[seen != BIAS]].sum() + weights[BIAS])


def toxicity_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> np.ndarray:
    """Weights learned from ``labels(doc_id, toxic)`` joined with their documents.

    Labels without an id or a value are left out; an id labelled twice
    counts as toxic if any label says so. Without labelled documents nothing
    is known to be toxic, and every text scores next to 0.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna().groupBy("id").agg(
        F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").groupBy(
        "id", "label").agg(F.min("text").alias("text"))

    def train(batch: pd.DataFrame) -> pd.DataFrame:
        rows = batch.assign(order=[crc32(str(i).encode()) for i in batch["id"]]).sort_values(["order", "id"])
        w = train_ftrl([(features(t), y) for t, y in zip(rows["text"], rows["label"])])
        at = np.flatnonzero(w)
        return pd.DataFrame({"feature": at, "weight": w[at]})

    found = sample.groupBy().applyInPandas(train, "feature long, weight double").collect()
    w = np.zeros(1 << HASH_BITS)
    w[BIAS] = 0 if found else UNLEARNED
    for feature, weight in found:
        w[feature] = weight
    return w


def toxicity_score(weights: np.ndarray, text: Column, spark) -> Column:
    """The probability, 0 to 1, that a text is toxic; null counts as the empty text."""
    at = np.flatnonzero(weights)
    compact = spark.sparkContext.broadcast((at, weights[at]))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = np.zeros(1 << HASH_BITS)
        own[compact.value[0]] = compact.value[1]
        for texts in batches:
            yield pd.Series([score_text(t, own) for t in texts], dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns as they are."""
    weights = toxicity_model(docs, labels, text=text)
    scored = docs.select(F.struct("*").alias("doc"), toxicity_score(weights, F.col(text), docs.sparkSession).alias("score"))
    return scored.where(F.col("score") < threshold).select("doc.*")
