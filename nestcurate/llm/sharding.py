"""Sharding by histogram sort: splitters are found by counting, then rows move to their shards.

A sort key spreads the documents. The wanted splitters are the keys below
which exactly 1/n, 2/n, ... of all bytes lie. Every round counts the bytes
between evenly spaced candidate boundaries, keeps for each splitter the gap
that holds its target, and probes only inside that gap next time. Once all
splitters are within tolerance each row knows its shard. Rows are numbered in
slices of the key range, and a last exchange brings each shard together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestcurate.sources.tables import shared_dir

#: Sort keys have 60 bits; every round of probes settles PROBE_BITS of them.
KEY_BITS = 60
PROBE_BITS = 10
#: Rows of a shard are numbered in slices of the key range, this many over the whole range.
SLICE_BITS = 14


def sort_key(*columns: Column) -> Column:
    """A hash of the columns as a key of ``KEY_BITS`` bits, spread evenly whatever the values are."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


@dataclass
class _Gap:
    """Where a splitter still may lie: keys from ``low``, ``bits`` wide, with ``below`` bytes before them."""

    target: float
    low: int = 0
    bits: int = KEY_BITS
    below: int = 0
    found: int | None = None


def _probe(keys: DataFrame, gaps: list[_Gap]) -> dict[int, list[tuple[int, int, int]]]:
    """Bytes and rows between neighbouring probes inside every open gap, by the gap's lower key."""
    bits = gaps[0].bits
    step = max(bits - PROBE_BITS, 0)
    lows = sorted({g.low for g in gaps})
    inside = keys if bits == KEY_BITS else keys.where(F.shiftright("key", bits).isin([x >> bits for x in lows]))
    counted = inside.groupBy(F.shiftright("key", step).alias("probe")).agg(F.sum("size"), F.count("*")).collect()
    found: dict[int, list[tuple[int, int, int]]] = {x: [] for x in lows}
    for probe, size, rows in sorted(map(tuple, counted)):
        start = probe << step
        found[start >> bits << bits].append((start, size, rows))
    return found


def splitters(keys: DataFrame, shards: int, tolerance: float = 1e-4) -> list[int]:
    """The ``shards - 1`` keys that cut the bytes of ``keys(key, size)`` into equal parts.

    A splitter is settled when the bytes below it miss its target by at most
    ``tolerance`` of a shard, or when one key holds the target, and then lies
    on the nearer side of that key. At most ``shards * 2**PROBE_BITS`` counts
    come back per round.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    gaps = [_Gap(total * i / shards) for i in range(1, shards)]
    while open_gaps := [g for g in gaps if g.found is None]:
        counts = _probe(keys, open_gaps)
        for g in open_gaps:
            step, below, last = max(g.bits - PROBE_BITS, 0), g.below, g.low
            for start, size, rows in counts[g.low]:
                if below + size >= g.target:
                    break
                below, last = below + size, start + (1 << step)
            else:
                g.found = last
                continue
            before, after = g.target - below, below + size - g.target
            if min(before, after) <= tolerance * total / shards or rows == 1 or step == 0:
                g.found = start if before <= after else start + (1 << step)
            else:
                g.low, g.bits, g.below = start, step, below
    return [g.found for g in gaps]


def histogram_shards(docs: DataFrame, key: Column, size: Column, shards: int) -> DataFrame:
    """The rows of ``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``, gapless from 0 in every shard.

    Shards hold nearly equal sums of ``size``: each splitter is off by half
    a row at most. ``key`` comes from ``sort_key``; rows of one key stay in
    one shard. Each shard is one partition in the order of its slots, so it is
    written as files of its own. Null sizes count as 0, columns of ``docs`` named ``shard`` or
    ``slot`` are replaced, and an empty table stays empty.
    """
    shared_dir(docs.sparkSession)
    keys = docs.select(key.alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size")).checkpoint()
    cuts = F.array(*[F.lit(x).cast("long") for x in splitters(keys, shards)])
    key_slice = F.shiftright("key", KEY_BITS - SLICE_BITS).alias("slice")

    def shard_of(of: str) -> Column:
        return F.size(F.filter(cuts, lambda cut: cut <= F.col(of))).alias("shard")

    # A shard's slices are numbered apart, each from the count of rows in the slices before it.
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.groupBy(shard_of("key"), key_slice).count().select(
        "shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    placed = docs.select(F.struct("*").alias("doc"), key.alias("key")).select("*", shard_of("key"), key_slice)
    in_slice = Window.partitionBy("shard", "slice").orderBy("key")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return (
        placed.withColumn("at", F.row_number().over(in_slice))
        .join(F.broadcast(starts), ["shard", "slice"])  # at most 2**SLICE_BITS + shards rows
        .select(*kept, "shard", (F.col("start") + F.col("at") - 1).alias("slot"))
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("slot")
    )
