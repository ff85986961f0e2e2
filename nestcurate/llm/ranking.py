"""Ranked lexical search by sorted access alone: the best documents of every query, with exact scores.

Each batch of documents is a part of the index with impact-sorted lists of
its own: for every query term its documents, those first to whose score it
adds most. All lists of a query are read from the top, down to an impact that
falls from round to round. What was read of a document is the lower bound of
its score; the upper bound adds, for every term not met yet, the impact at
which that list stands. Documents whose upper bound is below the k-th best
lower bound are out. Reading ends when the bounds of all others have met, so
membership, ties and scores are final. The best of all parts are then ranked
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestcurate.llm.decontamination import words
from nestcurate.sources.tables import shared_dir

#: Characters of query text that one search holds in memory; more queries are searched in blocks.
BLOCK_CHARS = 4_000_000
#: Every round reads down to this fraction of the last impact.
FALL = 4
#: Candidates of one query are first ranked in so many groups.
SALTS = 64
#: A term's impact saturates with its count; long documents need more of it. Scores are whole numbers.
UNIT, COUNT_UNIT, LENGTH_UNIT, LENGTH_SHARE = 10**9, 1000, 8, 75


@dataclass
class Queries:
    """Queries over a shared vocabulary: each has its terms and how often it repeats them."""

    number: dict[bytes, int] = field(default_factory=dict)
    terms: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def add(self, text: str | None) -> None:
        coded = [self.number.setdefault(w, len(self.number)) for w in words(text)]
        self.terms.append(np.unique(np.array(coded, dtype=np.int64), return_counts=True))


def best_scores(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents with a score of ``least`` or more that are among the ``k`` best or tie with the last of them.

    ``lists`` holds ``(documents, impacts)`` per term, impacts falling. The
    documents come back in order of their numbers, with their scores.
    """
    lower = np.zeros(documents, dtype=np.int64)
    met = np.zeros((len(lists), documents), dtype=bool)
    alive = np.ones(documents, dtype=bool)
    read = [0] * len(lists)
    height = max((impacts[0] for _, impacts in lists if len(impacts)), default=0)
    while True:
        height //= FALL
        ahead = np.zeros(len(lists), dtype=np.int64)
        for t, (holders, impacts) in enumerate(lists):
            end = len(impacts) - np.searchsorted(impacts[::-1], height, side="left")
            part = slice(read[t], end)
            new = holders[part]
            kept = alive[new]
            new = new[kept]
            lower[new] += impacts[part][kept]
            met[t, new] = True
            read[t] = end
            ahead[t] = impacts[end] if end < len(impacts) else 0
        left = np.flatnonzero(alive)
        threshold = max(least, np.partition(lower[left], -k)[-k] if len(left) >= k else 0)
        upper = lower[left] + ahead @ ~met[:, left]
        left, upper = left[upper >= threshold], upper[upper >= threshold]
        alive[:] = False
        alive[left] = True
        if (upper == lower[left]).all():
            return left, lower[left]


def _postings(docs: DataFrame, queries: Queries) -> DataFrame:
    """Per document its number of terms, and of the query terms in it their numbers and counts."""
    number = docs.sparkSession.sparkContext.broadcast(queries.number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = number.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                found = words(text.as_py())
                own, times = np.unique(np.array([n for w in found if (n := known(w)) is not None], dtype=np.int32), return_counts=True)
                sizes.append(len(found))
                terms.append(own)
                counts.append(times)
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, kind), pa.array(counts, kind)], ["key", "size", "terms", "counts"])

    return docs.mapInArrow(count, T.StructType([
        docs.schema["key"], T.StructField("size", T.LongType()),
        T.StructField("terms", T.ArrayType(T.IntegerType())), T.StructField("counts", T.ArrayType(T.IntegerType()))]))


def _search(postings: DataFrame, queries: Queries, k: int) -> DataFrame:
    """``(query, key, score)``: the best documents of every part of the index, by number of the query."""
    documents, terms = postings.agg(
        F.coalesce(F.sum(F.when(F.col("size") > 0, 1)), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = F.floor(1000 * F.ln((2 * F.lit(documents) + 2) / (2 * F.col("count") + 1))).cast("long")
    weights = np.zeros(len(queries.number), dtype=np.int64)
    for term, value in held.select("term", weight).toLocalIterator():  # at most the words of one block of queries
        weights[term] = value
    shared = postings.sparkSession.sparkContext.broadcast((queries.terms, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        best = np.zeros((len(wanted), k), dtype=np.int64)  # the scores to beat, from earlier batches
        for batch in batches:
            batch = batch.take(pc.array_sort_indices(batch.column(0)))  # ties go by key, null last
            sizes = batch.column(1).to_numpy()
            term = batch.column(2).flatten().to_numpy(zero_copy_only=False)
            count = batch.column(3).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            document = np.repeat(np.arange(len(sizes)), pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False))
            length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // max(terms, 1)
            impact = weights[term] * (UNIT * count // (COUNT_UNIT * count + LENGTH_UNIT * length[document]))
            order = np.lexsort((-impact, term))
            term, document, impact = term[order], document[order], impact[order]
            begins = np.searchsorted(term, np.arange(len(weights) + 1))
            found = []
            for query, (own, times) in enumerate(wanted):
                lists = [(document[begins[t]:begins[t + 1]], impact[begins[t]:begins[t + 1]] * n) for t, n in zip(own, times)]
                which, scores = best_scores(lists, len(sizes), k, max(best[query].min(), 1))
                top = np.lexsort((which, -scores))[:k]
                best[query] = np.sort(np.concatenate([best[query], scores[top]]))[-k:]
                found.append((np.full(len(top), query), which[top], scores[top]))
            query, which, scores = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), batch.column(0).take(pa.array(which)), pa.array(scores)],
                                             ["query", "key", "score"])

    return postings.mapInArrow(search, T.StructType([
        T.StructField("query", T.IntegerType()), postings.schema["key"], T.StructField("score", T.LongType())]))


def top_documents(docs: DataFrame, queries: DataFrame, k: int, key: str = "doc_id", text: str = "text",
                  query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """For each query its ``k`` best documents: ``query_key``, ``rank`` from 1, ``key`` and ``score``.

    Only scores above 0 count, so a query without words, or whose words no document has,
    gives no rows. Equal scores rank by ascending key, null last. Texts are read whole; null has no
    words. Rows that repeat a query count as one; two texts of one query key
    are ranked apart, and so is each row of a repeated document.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    asked = queries.select(F.col(query_key).alias("name"), F.col(query_text).alias("text")).distinct()
    parts = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    ranked = []
    for part in range(parts):
        block = Queries()
        names = []
        for name, content in asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect():
            block.add(content)
            names.append((len(names), name))
        if not names:
            continue
        postings = _postings(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), block).checkpoint()
        found = _search(postings, block, k)
        order = [F.col("score").desc(), F.col("key").asc_nulls_last()]
        salt = F.pmod(F.xxhash64("key"), F.lit(SALTS))
        first = found.withColumn("rank", F.row_number().over(Window.partitionBy("query", salt).orderBy(*order))).where(F.col("rank") <= k)
        last = first.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
        named = spark.createDataFrame(names, T.StructType([T.StructField("query", T.IntegerType()), asked.schema["name"]]))
        ranked.append(last.join(named, "query").select(
            F.col("name").alias(query_key), "rank", F.col("key").alias(key), "score"))
    if not ranked:
        kinds = T.StructType([queries.schema[query_key], T.StructField("rank", T.IntegerType()), docs.schema[key], T.StructField("score", T.LongType())])
        return spark.createDataFrame([], kinds)
    result = ranked[0]
    for more in ranked[1:]:
        result = result.union(more)
    return result
