"""A Merkle manifest: one hash for a whole dataset, and for every row the proof that it belongs to it.

Each group of rows has a tree of its own, and the groups' roots are the
leaves of a last tree. Nodes stand in order; every ``FANOUT`` consecutive ones
are a run and hash into one parent. Within windows of whole runs, lag and lead
at fixed offsets, masked by a node's slot and its run's length, give each node
its siblings, and the first node of every run hashes the parent. So a level
costs one exchange of digests, and no group is ever in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestcurate.sources.tables import shared_dir

FANOUT = 8
#: Nodes in one window: several whole runs.
WINDOW = FANOUT ** 3
PATH = "array<struct<left:string,right:string>>"
#: ``monotonically_increasing_id`` counts the rows of a partition in this many bits.
ROW_BITS = 33


def hashed(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the texts one after the other."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """A leaf: the hash of the values, each as its UTF-8 length and text, so that no two rows read alike."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return hashed(*map(framed, values))


def _placed(leaves: DataFrame) -> DataFrame:
    """``leaves(row, group, key, digest)`` as nodes: ``tree`` (numbers in order of the groups), ``pos`` in it and its ``size``.

    Rows are sorted by range, so a large group lies in many partitions; a
    position is the row's place in its partition plus the group's rows in
    earlier partitions.
    """
    order = ["group", "key", "digest"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", ROW_BITS).alias("part")
    all_parts = Window.partitionBy("group")
    before = all_parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = ordered.groupBy("group", part).agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        F.col("group").alias("of"), "part", F.min("first").over(all_parts).alias("tree"),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(all_parts).alias("size"))
    return ordered.select("*", part).join(
        spans, ["part"]).where(F.col("group").eqNullSafe(F.col("of"))).select(
        "row", "tree", (F.col("at") + F.col("shift")).alias("pos"), "size", "digest")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees from their leaves up, each node with its siblings, and one top node per tree."""
    levels = []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    slot = F.col("pos") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("pos") + slot)
    window = Window.partitionBy("tree", F.expr(f"pos div {WINDOW}")).orderBy("pos")
    none = F.lit("")
    left = F.concat(*[F.when(slot >= k, F.lag("digest", k).over(window)).otherwise(none) for k in range(FANOUT - 1, 0, -1)])
    right = F.concat(*[F.when(slot + k < length, F.lead("digest", k).over(window)).otherwise(none) for k in range(1, FANOUT)])
    while largest > 1:
        level = nodes.select("*", left.alias("left"), right.alias("right")).checkpoint()
        levels.append(level)
        # A tree that has come down to one node keeps it.
        nodes = level.where(slot == 0).select(
            "tree", F.expr(f"pos div {FANOUT}").alias("pos"), F.ceil(F.col("size") / FANOUT).alias("size"),
            F.when(F.col("size") == 1, F.col("digest")).otherwise(hashed("digest", "right")).alias("digest"))
        largest = -(-largest // FANOUT)
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame, facts: list[str]) -> DataFrame:
    """The leaves with the siblings on their way up, followed by those that ``tops(tree, pos, path)`` have; ``facts`` of a top go along."""
    def step(above: DataFrame, level: DataFrame) -> DataFrame:
        parent = above.select(F.col("tree").alias("of"), F.col("pos").alias("parent"), F.col("path").alias("rest"), *facts)
        own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(PATH))
        return level.join(parent, (F.col("tree") == F.col("of")) & (F.expr(f"pos div {FANOUT}") == F.col("parent"))).select(
            *[c for c in ("row", "tree", "pos", "digest") if c in level.columns], F.concat(own, "rest").alias("path"), *facts)

    return reduce(step, reversed(levels), tops)


def manifest(rows: DataFrame, leaf: Column, group: Column, key: Column) -> DataFrame:
    """For every row ``row`` (a struct of its columns), ``leaf``, ``subroot`` (of its group), ``root`` and ``path``.

    Groups stand in ascending order, null first, and so do the keys in a
    group; rows with one key are ordered by their leaves. ``path`` holds, from the leaf
    up to the root, the digests left and right of it in each run. Any column may be
    null, repeated rows each have a leaf, and an empty table has no root and
    gives no rows.
    """
    shared_dir(rows.sparkSession)
    leaves = rows.select(F.struct("*").alias("row"), group.alias("group"), key.alias("key"), leaf.alias("digest")).checkpoint()
    levels, tops = _climb(_placed(leaves))
    subroots = tops.select(F.struct(*tops.columns).alias("row"), F.lit(0).alias("group"), F.col("tree").alias("key"), "digest")
    upper, root = _climb(_placed(subroots))
    start = root.select(*root.columns, F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    joined = _descend(upper, start, ["root"]).select(
        "row.*", F.col("row.digest").alias("subroot"), "path", "root")
    return _descend(levels, joined, ["subroot", "root"]).select("row", F.col("digest").alias("leaf"), "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path; it differs from the true one if the row was altered."""
    return F.aggregate(path, leaf, lambda node, step: hashed(step["left"], node, step["right"]))


def proof_digest(path: Column) -> Column:
    """One hash over all siblings of a path, from the leaf's to the root's, left to right."""
    return hashed(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))
