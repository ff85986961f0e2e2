"""Benchmark passages in training documents, found by suffix arrays over the training text.

Every batch of documents is a shard with a suffix array of its own: the
positions of its words, sorted by the words that follow. Each suffix of each
benchmark item is looked up by binary search, which gives all places where
its next words occur verbatim. Only places where a match begins or ends are
listed, however often a passage repeats, and both give the longest matches. Words that no benchmark item has cannot be part of a match, so they
end a suffix and are not sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestcurate.sources.tables import shared_dir

#: Characters of benchmark text that one search holds in memory; larger benchmarks are searched in blocks.
BLOCK_CHARS = 32_000_000

#: Lower-cases A-Z and blanks every ASCII character but letters and digits. Bytes over 127 are parts of words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

MATCHES = "array<struct<item_id:string,item_start:int,start:int,length:int>>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


@dataclass
class Suffixes:
    """The suffixes of some benchmark items, cut to a window, as sortable keys over a shared vocabulary."""

    vocabulary: dict[bytes, int]
    rows: np.ndarray  # the words of each window, 0 after its end
    length: np.ndarray  # words in the window
    before: np.ndarray  # the item's word before the window and the one after it; EDGE at the item's ends
    after: np.ndarray
    item: np.ndarray  # index into ids
    start: np.ndarray  # first word in the item
    ids: list[str | None]
    window: int


#: Stands for the end of an item, which no word equals.
EDGE = 0xFFFFFFFF


def _keys(rows: np.ndarray, last: np.ndarray | int) -> np.ndarray:
    """Rows of word numbers, each with a last number behind it, as byte strings that sort like the rows."""
    wide = np.empty((len(rows), rows.shape[1] + 1), dtype=">u4")
    wide[:, :-1], wide[:, -1] = rows, last
    return wide.view(f"S{4 * wide.shape[1]}").ravel()


def benchmark_suffixes(items: list[tuple[str | None, str | None]], window: int) -> Suffixes:
    """All windows of ``window`` words of the items; a shorter item is one window, an empty one has none."""
    vocabulary: dict[bytes, int] = {}
    rows, length, before, after, item, start = [], [], [], [], [], []
    for k, (_, text) in enumerate(items):
        coded = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text)]
        size = min(window, len(coded))
        for at in range(len(coded) - size + 1 if coded else 0):
            rows.append(coded[at:at + size] + [0] * (window - size))
            length.append(size)
            before.append(coded[at - 1] if at else EDGE)
            after.append(coded[at + size] if at + size < len(coded) else EDGE)
            item.append(k)
            start.append(at)
    numbers = [np.array(x, dtype=np.int64) for x in (length, before, after, item, start)]
    return Suffixes(vocabulary, np.array(rows, dtype=np.uint32).reshape(-1, window), *numbers, [i for i, _ in items], window)


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges ``first`` to ``first + count``, and the range of each."""
    which = np.repeat(np.arange(len(count)), count)
    return np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count), which


def _ends(wanted: Suffixes, rows: np.ndarray, beside: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row and a wanted window that are equal while the words beside them differ.

    Rows are sorted with the word beside them as last key, so the pairs of a
    window are its range of equal rows without the range that also
    continues: pairs inside a longer match are never listed.
    """
    keys = _keys(rows, beside)
    suffix_array = np.argsort(keys, kind="stable")
    keys = keys[suffix_array]
    short = np.where(np.arange(wanted.window) < wanted.length[:, None], wanted.rows, np.uint32(EDGE))
    low = np.searchsorted(keys, _keys(wanted.rows, 0), "left")
    high = np.searchsorted(keys, _keys(short, EDGE), "right")
    same = _keys(wanted.rows, own)
    inner = np.where(own == EDGE, high, np.searchsorted(keys, same, "left"))
    outer = np.where(own == EDGE, high, np.searchsorted(keys, same, "right"))
    place, which = _spread(np.concatenate([low, outer]), np.concatenate([inner - low, high - outer]))
    return suffix_array[place], which % len(low)


def search(texts: list[str | None], wanted: Suffixes) -> list[list[dict]]:
    """The longest verbatim matches of the wanted suffixes in each text."""
    found: list[list[dict]] = [[] for _ in texts]
    if not len(wanted.length):
        return found
    number = wanted.vocabulary.get
    coded, begins, at = [np.zeros(1, dtype=np.uint32)], np.zeros(len(texts), dtype=np.int64), 1
    for k, text in enumerate(texts):
        own = [number(w, 0) for w in words(text)]
        begins[k] = at
        at += len(own) + 1
        coded.append(np.array([*own, 0], dtype=np.uint32))  # a match never crosses texts
    shard = np.concatenate([*coded, np.zeros(wanted.window, dtype=np.uint32)])
    # Positions whose run of known words is long enough for the shortest window.
    breaks = np.flatnonzero(shard == 0)
    places = np.flatnonzero(shard)
    run = breaks[np.searchsorted(breaks, places)] - places
    places, run = places[run >= wanted.length.min()], run[run >= wanted.length.min()]
    if not len(places):
        return found
    depth = np.arange(wanted.window)
    rows = np.where(depth < run[:, None], shard[places[:, None] + depth], 0)
    left, opening = _ends(wanted, rows, shard[places - 1], wanted.before)
    if not len(left):
        return found
    right, closing = _ends(wanted, rows, shard[places + wanted.window], wanted.after)

    def in_order(at: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Matches of one item at one distance between its words and the text's don't overlap.
        by = np.lexsort((places[at], places[at] - wanted.start[window], wanted.item[window]))
        return places[at[by]], window[by]

    # So the first end on such a diagonal belongs to its first beginning, and so on.
    (heads, opening), (tails, closing) = in_order(left, opening), in_order(right, closing)
    lengths = tails - heads + wanted.length[closing]
    document = np.searchsorted(begins, heads, "right") - 1
    for head, w, length, d in zip(heads, opening, lengths, document):
        found[d].append({"item_id": wanted.ids[wanted.item[w]], "item_start": int(wanted.start[w]),
                         "start": int(head - begins[d]), "length": int(length)})
    return found


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark in parts of about ``BLOCK_CHARS``, so that a large one is never in memory at once."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // BLOCK_CHARS + 1
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()]


def _searcher(wanted: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(MATCHES)
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(search(list(texts), wanted.value), dtype=object)

    return matches


def verbatim_matches(docs: DataFrame, text: str, benchmark: DataFrame, window: int = 10,
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc`` (each row of ``docs``) and ``matches``, its longest common passages with benchmark items.

    A match has at least ``window`` words; shorter items match as a whole.
    Null texts and null items have no words, and an empty benchmark has no
    matches. ``matches`` holds item_id (as text), the first word in the item
    and in the document, and the number of words. A benchmark of several
    blocks is searched block by block, each time over all documents, and
    what was found is stored before the next block is loaded.
    """
    shared_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    found, held = docs.select(F.struct("*").alias("doc")), None
    for items in _blocks(benchmark, item_id, item_text):
        if held is not None:
            found = found.checkpoint()
            held.destroy()
        held = context.broadcast(benchmark_suffixes(items, window))
        matches = _searcher(held)(F.col("doc")[text])
        found = found.select("doc", (F.concat("matches", matches) if "matches" in found.columns else matches).alias("matches"))
    return found


def words_hit(matches: Column) -> Column:
    """How many document words lie inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))
    return F.aggregate(
        spans, none,
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(seen["end"], span["start"]))).alias("hit")),
        lambda seen: seen["hit"])


def word_count(text: Column) -> Column:
    """Number of words as the search counts them; null has none."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0)))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark passage occurs; all columns stay as they are."""
    found = verbatim_matches(docs, text, benchmark, window)
    return found.where(F.size("matches") == 0).select("doc.*")
