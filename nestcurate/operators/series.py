"""Time-series operators: trailing time windows, runs, gaps and interpolation.

Windows are never partitioned by an entity alone when the input is raw
observations: one area may hold a third of all rows. Trailing windows are
computed inside (entity, time bucket) partitions, with the previous bucket's
rows copied in as context, so each task sees at most two buckets of one
entity. Gap and run measures work on data first reduced to one row per
entity and hour or day, which is bounded by the time span, not the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def ntz_micros(c: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ wall time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def ntz_from_micros(c: Column) -> Column:
    return F.timestamp_add("MICROSECOND", c, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def ntz_hour(c: Column) -> Column:
    """A TIMESTAMP_NTZ wall time truncated to its hour, still TIMESTAMP_NTZ (``date_trunc`` would not be)."""
    m = ntz_micros(c)
    return ntz_from_micros(m - F.pmod(m, F.lit(HOUR_MICROS)))


def trailing_sum(
    df: DataFrame, entity: str, ts: str, value: str, span_micros: int, out: str
) -> DataFrame:
    """Sum of ``value`` over rows of the same entity with ``ts - span < t <= ts``.

    Exact: a row's window lies in its own bucket or the one before, and every
    bucket partition holds both. Bucket length equals the span.
    """
    t = ntz_micros(F.col(ts))
    bucket = F.floor(t / F.lit(span_micros))
    base = df.withColumn("__t", t).withColumn("__b", bucket)
    own = base.withColumn("__ctx", F.lit(False))
    ctx = base.withColumn("__b", F.col("__b") + 1).withColumn("__ctx", F.lit(True))
    both = own.unionByName(ctx)
    w = Window.partitionBy(entity, "__b").orderBy("__t").rangeBetween(-(span_micros - 1), 0)
    return (
        both.withColumn(out, F.sum(F.col(value).cast("double")).over(w))
        .where(~F.col("__ctx"))
        .drop("__t", "__b", "__ctx")
    )


def runs(df: DataFrame, entity: str, day: str) -> DataFrame:
    """Label maximal runs of consecutive calendar days per entity: adds ``__run``.

    The input must hold at most one row per (entity, day).
    """
    w = Window.partitionBy(entity).orderBy(day)
    return df.withColumn("__run", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))


def gap_summary(hours: DataFrame, entity: str, hour: str) -> DataFrame:
    """Per entity: first and last hour, expected, present and missing hours, longest gap.

    ``hours`` holds distinct (entity, hour) pairs; ``hour`` may be an instant
    or a wall time, and hours are compared in microseconds.
    """
    h = F.col(hour)
    micros = ntz_micros(h) if dict(hours.dtypes)[hour] == "timestamp_ntz" else F.unix_micros(h)
    w = Window.partitionBy(entity).orderBy("__m")
    stepped = hours.withColumn("__m", micros).withColumn("__next", F.lead("__m").over(w))
    gap = F.coalesce((F.col("__next") - F.col("__m")) / F.lit(HOUR_MICROS) - 1, F.lit(0))
    return stepped.groupBy(entity).agg(
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
        ((F.max("__m") - F.min("__m")) / F.lit(HOUR_MICROS) + 1).cast("bigint").alias("hours_expected"),
        F.count(F.lit(1)).alias("hours_present"),
        F.max(gap).cast("bigint").alias("longest_gap_hours"),
    ).withColumn("hours_missing", F.col("hours_expected") - F.col("hours_present"))


def interpolate_hours(values: DataFrame, entity: str, hour: str, value: str, max_span_hours: int) -> DataFrame:
    """Fill missing hours between two known hours at most ``max_span_hours`` apart, linearly.

    ``values`` holds one (entity, hour, value) row per known hour. Returns the
    known rows with ``imputed`` false plus the filled ones with ``imputed`` true.
    """
    w = Window.partitionBy(entity).orderBy(hour)
    nxt = values.withColumn("__nh", F.lead(hour).over(w)).withColumn("__nv", F.lead(value).over(w))
    span = F.timestamp_diff("HOUR", F.col(hour), F.col("__nh"))
    gaps = nxt.where((span > 1) & (span <= max_span_hours)).select(
        entity, hour, value, "__nh", "__nv", span.alias("__span"),
        F.explode(F.sequence(F.lit(1), span - 1)).alias("__k"),
    )
    filled = gaps.select(
        entity,
        F.timestamp_add("HOUR", F.col("__k"), F.col(hour)).alias(hour),
        (F.col(value) + (F.col("__nv") - F.col(value)) * F.col("__k") / F.col("__span")).alias(value),
        F.lit(True).alias("imputed"),
    )
    known = values.select(entity, hour, F.col(value).cast("double").alias(value), F.lit(False).alias("imputed"))
    return known.unionByName(filled)
