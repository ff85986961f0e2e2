"""Keep one row per key by an ordering, with map-side reduction before the shuffle.

``max_by``/``min_by`` aggregate partially inside every task, so a key that
holds a third of all rows still sends one candidate per task across the
network instead of all its rows, unlike a window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestcurate.operators.nested import col_of


def _order(order: Sequence[Column | str]) -> Column:
    return F.struct(*[col_of(o) if isinstance(o, str) else o for o in order])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (compared left to right).

    ``order`` must be non-null for a deterministic choice. Output columns are
    ``columns`` (default: all), in that order.
    """
    cols = list(columns) if columns is not None else df.columns
    payload = F.struct(*[col_of(c) for c in cols if c not in keys])
    agg = df.groupBy(*[col_of(k) for k in keys]).agg(F.max_by(payload, _order(order)).alias("__r"))
    return agg.select(*[col_of(c) if c in keys else F.col("__r").getField(c).alias(c) for c in cols])
