"""Where a pattern matches in a text: start and end in code points, with native functions only.

Spark extracts matches but not their places. The texts between the matches
come from ``split``; the running total of the lengths of both gives every
place, and the text before a match is its context.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Running totals are built in blocks, as a growing array is copied at each step; the blocks' totals are built likewise.
BLOCK = 32
#: Characters kept of the text on either side of a match.
CONTEXT = 32


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once, however often ``result`` names it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def running_totals(values: Column, levels: int = 2) -> Column:
    """The sums of the first 1, 2, ... elements of an array of ints; ``levels`` says how often blocks are put in blocks."""

    def sums(part: Column) -> Column:
        grown = F.aggregate(part, F.array(F.lit(0)), lambda seen, x: F.concat(seen, F.array(F.element_at(seen, -1) + x)))
        return F.slice(grown, F.lit(2), F.size(part))

    def in_blocks(every: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(every), F.lit(BLOCK))
        return given(F.transform(starts, lambda at: sums(F.slice(every, at, F.lit(BLOCK)))), joined)

    def joined(blocks: Column) -> Column:
        ends = running_totals(F.transform(blocks, lambda block: F.element_at(block, -1)), levels - 1)
        return given(ends, lambda ends: F.flatten(F.transform(blocks, lambda block, i: F.when(i == 0, block).otherwise(
            F.transform(block, lambda x: x + F.get(ends, i - 1))))))

    known = F.coalesce(values, F.array().cast("array<int>"))
    if not levels:
        return given(known, sums)
    return given(known, lambda every: F.when(F.size(every) <= BLOCK, sums(every)).otherwise(in_blocks(every)))


def with_spans(docs: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """``docs`` with one array column per pattern, named by its key: start, end, value, before, after.

    Matches are leftmost and don't overlap, as a regular-expression search
    finds them one after the other. A null text is empty.
    """
    kinds = list(patterns)
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.select("*", *[F.regexp_extract_all(body, F.lit(patterns[k]), F.lit(0)).alias(f"__{k}") for k in kinds])
    parted = found.select("*", *[
        F.when(F.size(f"__{k}") > 0, F.split(body, patterns[k])).otherwise(F.array().cast("array<string>")).alias(f"__{k}_gaps")
        for k in kinds])
    placed = parted.select("*", *[
        F.zip_with(F.slice(f"__{k}_gaps", F.lit(1), F.size(f"__{k}")), f"__{k}", lambda gap, value: F.length(gap) + F.length(value))
        .alias(f"__{k}_steps") for k in kinds])
    ended = placed.select("*", *[running_totals(F.col(f"__{k}_steps")).alias(f"__{k}_ends") for k in kinds])

    def spans(k: str) -> Column:
        ends, gaps = F.col(f"__{k}_ends"), F.col(f"__{k}_gaps")
        return F.transform(f"__{k}", lambda value, i: F.struct(
            (F.get(ends, i) - F.length(value)).alias("start"),
            F.get(ends, i).alias("end"),
            value.alias("value"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after"),
        )).alias(k)

    return ended.select(*[F.col(c) for c in docs.columns if c not in kinds], *[spans(k) for k in kinds])


def labelled(kinds: dict[str, Column]) -> Column:
    """Spans of several kinds in one array, by start and then in the order of ``kinds``."""

    def named(rank: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    return F.array_sort(F.concat(*[named(rank, kind, spans) for rank, (kind, spans) in enumerate(kinds.items())]))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
