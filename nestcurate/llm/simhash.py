"""Near-duplicate documents by SimHash, with candidates filtered by the pigeonring principle.

A fingerprint's 64 bits form a ring of ``limit + 1`` segments. If two
fingerprints differ in at most ``limit`` bits, some segment starts a chain
whose first ``l`` segments together differ in at most ``l * limit /
(limit + 1)`` bits, for every ``l``. The first segment is then equal and the
second differs in one bit at most, so one half of it is equal too: the
first segment with either half is the key under which candidates meet. Only
candidates that stay within the budget all along the chain are compared in
full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nestcurate.operators.graph import components
from nestcurate.sources.tables import shared_dir

HASH_SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text: the majority of its shingles' hash bits."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of ``text`` over word shingles; null and wordless texts give zero."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(x, shingle) for x in texts], dtype="int64")

    return of(text)


def _segments(limit: int) -> list[tuple[int, int]]:
    """First bit and width of each segment, from the highest bit."""
    edges = [round(64 * i / (limit + 1)) for i in range(limit + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << (64 - first - width)


def _chains(limit: int) -> list[tuple[list[int], list[int]]]:
    """For each start: the masks of its two keys, and of its first 1, 2, ... segments."""
    cut = _segments(limit)
    found = []
    for start in range(len(cut)):
        ring = [cut[(start + i) % len(cut)] for i in range(len(cut))]
        prefixes = [reduce(int.__or__, (_mask(*s) for s in ring[:n])) for n in range(1, len(ring) + 1)]
        first, width = ring[1]
        halves = [_mask(first, width // 2), _mask(first + width // 2, width - width // 2)]
        found.append(([prefixes[0] | half for half in halves], prefixes))
    return found


def links(prints: DataFrame, limit: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect all ``prints(fp, copies)`` within ``limit`` bits of each other.

    ``fp`` is distinct. Where many fingerprints share a key, the one with
    the most copies is their hub: those near enough link to it, and pairs
    with one hub in common, being connected already, are not listed again.
    """
    chains = _chains(limit)
    keys = F.array(*[
        F.struct(F.lit(i * 2 + j).alias("slot"), F.col("fp").bitwiseAND(_signed(mask)).alias("bits"))
        for i, (masks, _) in enumerate(chains) for j, mask in enumerate(masks)
    ])
    placed = prints.select("fp", "copies", F.explode(keys).alias("key")).select("fp", "copies", "key.*")

    def near(a: str, b: str) -> Column:
        differ = F.col(a).bitwiseXOR(F.col(b))
        chain = F.floor(F.col("slot") / 2).cast("int") + 1
        budgets = []
        for n in range(2, limit + 1):
            masks = F.array(*[_signed(prefixes[n - 1]) for _, prefixes in chains])
            budgets.append(F.bit_count(differ.bitwiseAND(F.element_at(masks, chain))) <= n * limit // (limit + 1))
        return reduce(Column.__and__, budgets, F.lit(True)) & (F.bit_count(differ) <= limit)

    shared = placed.groupBy("slot", "bits").agg(
        F.count("*").alias("n"), F.max_by("fp", F.struct("copies", "fp")).alias("hub")).where("n > 1")
    crowded = placed.join(shared.select("slot", "bits", "hub"), ["slot", "bits"])
    member = crowded.select(
        "slot", "bits", "fp", F.when(near("fp", "hub"), F.col("hub")).otherwise(F.col("fp")).alias("hub")).checkpoint()
    left = member.select("slot", "bits", F.col("fp").alias("a"), F.col("hub").alias("hub_a"))
    right = member.select("slot", "bits", F.col("fp").alias("b"), F.col("hub").alias("hub_b"))
    apart = left.join(right, ["slot", "bits"]).where((F.col("a") < F.col("b")) & (F.col("hub_a") != F.col("hub_b")))
    to_hub = member.where("fp <> hub").select(F.col("fp").alias("a"), F.col("hub").alias("b"))
    return to_hub.union(apart.where(near("a", "b")).select("a", "b")).distinct()


def near_duplicates(prints: DataFrame, limit: int) -> DataFrame:
    """``prints(doc_id, fp)`` with ``component_id``, the smallest doc_id reachable over linked fingerprints.

    Documents of one fingerprint are always together. A null doc_id never
    names a component that has another; rows are kept as often as given.
    """
    shared_dir(prints.sparkSession)
    distinct = prints.groupBy("fp").agg(F.count("*").alias("copies"), F.min("doc_id").alias("least")).checkpoint()
    joined = components(links(distinct, limit), "a", "b").select(F.col("node").alias("fp"), "component").checkpoint()
    smallest = joined.join(distinct, "fp").groupBy("component").agg(F.min("least").alias("component_id"))
    linked = joined.join(smallest, "component").select("fp", "component_id")
    named = distinct.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(named, "fp")


def drop_near_duplicates(docs: DataFrame, shingle: int, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of every group the document with the smallest id stays.

    Repeated rows of that document count as one. Documents without an id
    stay only where their whole group has none, as one row.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp"))
    prints = marked.select("doc_id", "fp").checkpoint()
    # A group's document may have repeated rows with other fingerprints of the group: the smallest stands for it.
    kept = near_duplicates(prints, limit).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy(
        "component_id").agg(F.min("fp").alias("fp"))
    id_key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    keys = kept.select(F.coalesce(F.col("component_id").cast("string"), F.lit("")).alias("id_key"), "fp")
    return (
        marked.withColumn("id_key", id_key)
        .join(keys, ["id_key", "fp"], "left_semi")
        .dropDuplicates(["id_key", "fp"])
        .select("doc.*")
    )
