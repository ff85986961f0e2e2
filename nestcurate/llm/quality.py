"""Quality rules for documents: fixed limits, then gradient-boosted trees over document statistics.

The trees are grown on labelled documents with the usual histogram splits.
For statistics that only ever speak against a text, such as repeated words,
a higher value can never raise the score. A grown forest is a set of numpy
arrays with one entry per node, through which a whole batch of documents
descends at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: Statistics the trees see, each with the sign of its allowed effect on quality: -1 only lowers it, 0 is free.
FEATURES = {
    "words": 0, "word_length": 0, "symbol_rate": -1, "duplicate_line_rate": -1, "repeated_word_rate": -1,
    "distinct_rate": 0, "capital_rate": 0, "digit_rate": 0, "line_length": 0, "ended_line_rate": 0, "top_word_rate": -1,
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: The trees are grown on at most this many labelled documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 12_000
TREES, DEPTH, BINS, RATE, LEAST_WEIGHT = 60, 3, 32, 0.2, 3.0
#: Documents are rejected only when the trees give them less than this chance of being good.
LEAST_QUALITY = 0.3


def repeated_words(coded: np.ndarray) -> int:
    """Words inside windows of ``WINDOW`` words that occur twice or more, the first occurrence included."""
    if len(coded) <= WINDOW:
        return 0
    runs, width = coded.astype(np.int64), 1
    while width < WINDOW:  # number the runs of 2, then 4, then 8 words: equal numbers mean equal runs
        runs = np.unique(runs[:-width] * (runs.max() + 1) + runs[width:], return_inverse=True)[1]
        width *= 2
    edges = np.zeros(len(coded) + 1, dtype=np.int64)
    at = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges[at] += 1
    edges[at + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def statistics(text: str | None) -> list[float]:
    """``COUNTS`` and then ``FEATURES`` of a whole text; null has no words."""
    text = text or ""
    words = text.encode("utf-8").split()  # bytes split at ASCII white space only
    number: dict[bytes, int] = {}
    coded = np.fromiter((number.setdefault(w, len(number)) for w in words), dtype=np.int64, count=len(words))
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    duplicates = len(lines) - len(set(lines))
    repeated = repeated_words(coded)
    n, c, m = max(len(words), 1), max(chars, 1), max(len(lines), 1)
    ascii_text = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    capitals = int(((ascii_text >= 65) & (ascii_text <= 90)).sum())
    digits = int(((ascii_text >= 48) & (ascii_text <= 57)).sum())
    ended = sum(line.rstrip()[-1:] in (".", "!", "?") for line in lines)
    return [len(words), chars, symbols, duplicates, repeated,
            np.log1p(len(words)), chars / n, symbols / c, duplicates / m, repeated / n, len(number) / n,
            capitals / c, digits / c, np.log1p(chars / m), ended / m, np.bincount(coded).max() / n if words else 0.0]


@dataclass
class Forest:
    """Complete binary trees: node ``i`` has the children ``2i + 1`` and ``2i + 2``; the last level holds values."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_split(binned, rows, g, h, signs, low, high):
    """The feature and bin with the largest gain among splits whose two values keep the constraints."""
    best = (1e-6, 0, BINS, None)
    for f, sign in enumerate(signs):
        left_g = np.cumsum(np.bincount(binned[rows, f], g[rows], BINS))
        left_h = np.cumsum(np.bincount(binned[rows, f], h[rows], BINS))
        right_g, right_h = left_g[-1] - left_g, left_h[-1] - left_h
        left, right = np.clip(-left_g / (left_h + 1), low, high), np.clip(-right_g / (right_h + 1), low, high)
        gain = left_g ** 2 / (left_h + 1) + right_g ** 2 / (right_h + 1) - left_g[-1] ** 2 / (left_h[-1] + 1)
        gain[(left_h < LEAST_WEIGHT) | (right_h < LEAST_WEIGHT) | (sign * (right - left) < 0)] = 0
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (gain[at], f, at, sign * (left[at] + right[at]) / 2 if sign else None)
    return best[1:]


def grow(x: np.ndarray, y: np.ndarray, signs: list[int]) -> Forest:
    """A forest that predicts ``y`` (0 or 1), monotonic in every feature with a sign."""
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f], "left") for f in range(x.shape[1])], axis=1)
    rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    inner = 2 ** DEPTH - 1
    forest = Forest(np.zeros((TREES, inner), dtype=np.int64), np.full((TREES, inner), np.inf),
                    np.zeros((TREES, inner + 1)), float(np.log(rate / (1 - rate))))
    total = np.full(len(x), forest.base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        g, h = p - y, p * (1 - p)
        nodes = {0: (np.arange(len(x)), -np.inf, np.inf)}
        for i in range(inner):
            rows, low, high = nodes.pop(i)
            f, at, middle = _best_split(binned, rows, g, h, signs, low, high)
            goes_right = binned[rows, f] > at
            if at < BINS - 1:
                forest.feature[t, i], forest.threshold[t, i] = f, cuts[at, f]
            left, right = (low, high), (low, high)
            if middle is not None:  # below a constrained split both sides stay on their side of its middle
                middle *= signs[f]
                left, right = ((low, middle), (middle, high)) if signs[f] > 0 else ((middle, high), (low, middle))
            nodes[2 * i + 1], nodes[2 * i + 2] = (rows[~goes_right], *left), (rows[goes_right], *right)
        for i, (rows, low, high) in nodes.items():
            value = RATE * float(np.clip(-g[rows].sum() / (h[rows].sum() + 1), low, high)) if len(rows) else 0.0
            forest.value[t, i - inner] = value
            total[rows] += value
    return forest


def text_statistics(text: Column) -> Column:
    """``statistics`` as an array column."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[float(v) for v in statistics(t)] for t in texts], dtype=object)

    return of(text)


def quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> Forest | None:
    """A forest grown on ``labels(doc_id, quality)`` and their documents; none without labelled documents.

    An id labelled twice counts as good only if all its labels say so.
    """
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).dropna().groupBy("id").agg(
        F.min("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    sample = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").groupBy(
        "id", "label").agg(F.min("text").alias("text")).select("id", "label", text_statistics(F.col("text")).alias("x")).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values("id")
    x = np.stack(sample["x"].to_numpy())[:, len(COUNTS):]
    return grow(x, sample["label"].to_numpy(dtype=float), list(FEATURES.values()))


def quality_verdict(forest: Forest | None, text: Column, spark) -> Column:
    """A struct of ``COUNTS``, ``base_failed``, the forest's ``score`` and ``kept``.

    Texts that fail a fixed limit are not kept whatever their score; without
    a forest the limits alone decide.
    """
    shared = spark.sparkContext.broadcast(forest)
    schema = ", ".join([*(f"{c} long" for c in COUNTS), "base_failed boolean", "score double", "kept boolean"])

    @F.pandas_udf(f"struct<{schema.replace(' ', ':').replace(',:', ',')}>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            x = np.array([statistics(t) for t in texts]).reshape(-1, len(COUNTS) + len(FEATURES))
            out = pd.DataFrame(x[:, :len(COUNTS)].astype(np.int64), columns=list(COUNTS))
            out["base_failed"] = (out["n_words"] < LEAST_WORDS) | (
                100 * out["n_repeat_words"] > MOST_REPEATED_PERCENT * out["n_words"])
            out["score"] = shared.value.scores(x[:, len(COUNTS):]) if shared.value else 1.0
            out["kept"] = ~out["base_failed"] & (out["score"] >= LEAST_QUALITY)
            yield out

    return judge(text)
