"""Mixing documents to target shares by iterative proportional fitting.

Tokens are counted per cell of source, language and topic. The table is
raked: its weights are scaled to the target shares of one dimension after
the other until all marginals agree. The ratio of raked to present tokens
is a cell's calibration factor, and documents are sampled, or repeated, in
that proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestcurate.sources.tables import shared_dir

#: The level of documents without a value.
NONE = "(none)"

#: Topics are clusters of hashed word frequencies.
TOPICS = 8
TOPIC_DIMENSIONS = 64


def word_profile(text: str | None) -> np.ndarray:
    """Square-root frequencies of hashed words, of length one; its last entry is the number of words."""
    words = (text or "").encode("utf-8").lower().split()
    hashes = np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) % TOPIC_DIMENSIONS
    shares = np.bincount(hashes, minlength=TOPIC_DIMENSIONS) / max(len(words), 1)
    return np.append(np.sqrt(shares), len(words))


def topic_centres(docs: DataFrame, text: str, seed: int = 7) -> np.ndarray:
    """K-means centres of the word profiles of all distinct texts; empty if no text has words."""

    @F.pandas_udf("array<float>")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([word_profile(t)[:-1].astype(np.float32) for t in texts], dtype=object)

    # Texts of equal profile count once, however often they are copied.
    profiles = docs.select(F.col(text).alias("text")).where(F.length(F.trim("text")) > 0).select(
        profile("text").alias("profile")).distinct().persist()
    try:
        few = [r[0] for r in profiles.limit(TOPICS + 1).collect()]
        if len(few) <= TOPICS:  # each is a topic of its own
            return np.array(sorted(few)).reshape(-1, TOPIC_DIMENSIONS)
        features = profiles.select(array_to_vector("profile").alias("features"))
        return np.array(KMeans(k=TOPICS, seed=seed, maxIter=15).fit(features).clusterCenters())
    finally:
        profiles.unpersist()


def topic_and_tokens(docs: DataFrame, text: str) -> Column:
    """A struct of the nearest topic, null without words, and the number of words."""
    shared = docs.sparkSession.sparkContext.broadcast(topic_centres(docs, text))

    @F.pandas_udf("struct<topic:string,tokens:long>")
    def assign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        centres = shared.value
        for texts in batches:
            profiles = np.array([word_profile(t) for t in texts]).reshape(-1, TOPIC_DIMENSIONS + 1)
            tokens = profiles[:, -1].astype(np.int64)
            if len(centres):
                nearest = (profiles[:, :-1] @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
            else:
                nearest = np.zeros(len(tokens), dtype=np.int64)
            yield pd.DataFrame({"topic": np.where(tokens > 0, nearest.astype(str), None), "tokens": tokens})

    return assign(F.col(text))


def target_shares(cells: DataFrame, dimension: str, exponent: float, wanted: dict[str, float] | None = None) -> DataFrame:
    """The ``target`` share of every level of a dimension, summing to one.

    Shares of the corpus are raised to ``exponent``: below 1 it lifts small
    levels and damps large ones. Levels in ``wanted`` get the share given
    there, and the others divide what is left.
    """
    levels = cells.groupBy(dimension).agg(F.sum("share").alias("share"))
    named = F.lit(None).cast("double")
    for level, weight in (wanted or {}).items():
        named = F.when(F.col(dimension) == level, float(weight)).otherwise(named)
    raised = levels.select(dimension, named.alias("named"), F.pow("share", F.lit(exponent)).alias("raised"))
    sums = raised.agg(F.sum("named"), F.sum(F.when(F.col("named").isNull(), F.col("raised")))).first()
    given, others = sums[0] or 0.0, sums[1] or 0.0
    left = max(1 - given, 0.0) if others else 0.0
    return raised.select(dimension, (F.coalesce("named", F.col("raised") * (left / (others or 1.0))) / ((given + left) or 1.0)).alias("target"))


def rake(share: np.ndarray, levels: list[np.ndarray], targets: list[np.ndarray], tolerance: float = 1e-9, rounds: int = 1000) -> np.ndarray:
    """The factor of each cell that brings every dimension's token shares to its target.

    ``levels`` and ``targets`` give, for each dimension, every cell's level
    and that level's target. Ends when a round changes no factor by more than
    ``tolerance``, or after ``rounds``: targets that rule each other out are
    then met as nearly as found.
    """
    numbered = [np.unique(level, return_inverse=True)[1] for level in levels]
    factor = np.ones(len(share))
    for _ in range(rounds):
        before = factor
        for level, target in zip(numbered, targets):
            present = np.bincount(level, weights=factor * share)[level]
            factor = factor * np.divide(target, present, out=np.zeros(len(share)), where=present > 0)
        if np.abs(factor - before).max() <= tolerance * before.max():
            break
    return factor


def cell_factors(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """The levels of every cell and its ``factor``.

    One task fits all cells, as numbers only: 56 bytes for a cell of three dimensions.
    """
    dimensions = list(targets)
    numbers = cells
    for i, d in enumerate(dimensions):
        numbers = numbers.join(targets[d].withColumnRenamed("target", f"target{i}"), d)
    codes = [F.xxhash64(d).alias(f"level{i}") for i, d in enumerate(dimensions)]
    names = [f"level{i}" for i in range(len(dimensions))]

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        factor = rake(table["share"].to_numpy(), [table[n].to_numpy() for n in names],
                      [table[f"target{i}"].to_numpy() for i in range(len(names))])
        return table[names].assign(factor=factor)

    fitted = numbers.select(*codes, "share", *[f"target{i}" for i in range(len(names))]).groupBy().applyInPandas(
        fit, ", ".join([*(f"{n} long" for n in names), "factor double"]))
    return cells.select(*dimensions, *codes).join(fitted, names).select(*dimensions, "factor")


def mix(docs: DataFrame, dimensions: dict[str, Column], tokens: Column, exponent: float, keep: float, seed: int = 0,
        identity: tuple[str, ...] = ("doc_id", "text"), targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Every row of ``docs`` with its calibration ``factor`` and how many ``copies`` of it the mix holds.

    ``dimensions`` name the columns to rake; the targets of their levels are
    the corpus's own shares tempered by ``exponent``, or the shares that
    ``targets`` gives by dimension and level. Nulls are a level of their own.
    The mix has about ``keep`` times the tokens of the corpus: a document is
    expected ``keep`` times its factor times, so one of a rare level may be
    repeated. The draw depends on a hash of ``identity`` and the seed: equal
    rows are treated alike. Documents without tokens weigh nothing and stay.
    The result has ``doc`` (the row), ``tokens``, the dimensions, ``factor``,
    ``probability`` (of being in the mix at all), ``selected`` and ``copies``.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("doc"), tokens.alias("tokens"),
                       *[F.coalesce(c.cast("string"), F.lit(NONE)).alias(d) for d, c in dimensions.items()])
    counted = rows.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").checkpoint()
    total = counted.agg(F.sum("tokens")).first()[0] or 1
    cells = counted.select(*dimensions, (F.col("tokens") / total).alias("share"))
    wanted = {d: target_shares(cells, d, exponent, (targets or {}).get(d)).checkpoint() for d in dimensions}
    factors = cell_factors(cells, wanted).checkpoint()
    draw = F.pmod(F.xxhash64(*[F.col("doc")[c] for c in identity], F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    expected = F.when(F.col("tokens") > 0, F.col("factor") * keep).otherwise(1.0)
    return rows.join(factors, list(dimensions), "left").select(
        "doc", "tokens", *dimensions, F.coalesce("factor", F.lit(1.0)).alias("factor"), F.coalesce(expected, F.lit(1.0)).alias("expected"),
    ).select("doc", "tokens", *dimensions, "factor", F.least("expected", F.lit(1.0)).alias("probability"),
             (F.floor("expected") + (draw < F.col("expected") - F.floor("expected")).cast("int")).cast("int").alias("copies"),
             ).withColumn("selected", F.col("copies") > 0)


def in_mix(mixed: DataFrame) -> DataFrame:
    """The documents of a ``mix``, each as often as it is in there."""
    return mixed.where("selected").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mix_corpus(docs: DataFrame, exponent: float, keep: float, seed: int = 0,
               targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """``mix`` over source, language and topic of documents with the columns doc_id, text, source and lang."""
    marked = docs.select("*", topic_and_tokens(docs, "text").alias("__profile"))
    mixed = mix(marked, {"source": F.col("source"), "lang": F.col("lang"), "topic": F.col("__profile.topic")},
                F.col("__profile.tokens"), exponent, keep, seed, targets=targets)
    return mixed.withColumn("doc", F.struct(*[F.col("doc")[c].alias(c) for c in docs.columns]))
