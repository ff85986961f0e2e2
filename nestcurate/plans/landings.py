"""Named queries about the landed raw rows themselves: cadence, lateness, places, samples.

``fn(spark, tables_dir)`` each; the SQL constants state their results in DuckDB.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestcurate.functions.casts import lenient_cast
from nestcurate.functions.text import utc_hour
from nestcurate.operators import series
from nestcurate.operators.graph import bipartite_components
from nestcurate.operators.nested import explode_paths
from nestcurate.plans import duck
from nestcurate.sources.tables import load
from nestcurate.weather import schema as W
from nestcurate.weather.curate import curate_with_lineage
from nestcurate.weather.documents import current_documents
from nestcurate.weather.observations import deduped_observations

AREA_NAMES_DOCUMENT = T.StructType([
    T.StructField("nearest_area", T.ArrayType(T.StructType([T.StructField("areaName", W.VALUE_ARRAY)])))
])


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "wx_raw")


def missing_fetch_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: hourly landings expected between its first and last, landed, missing, longest gap."""
    raw = _raw(spark, tables_dir).where(F.col("location_id").isNotNull())
    hours = raw.select("location_id", utc_hour(F.col("event_time")).alias("hour")).distinct()
    g = series.gap_summary(hours, "location_id", "hour")
    return g.select("location_id", "first_hour", "last_hour", "hours_expected",
                    F.col("hours_present").alias("hours_landed"), "hours_missing", "longest_gap_hours")


MISSING_FETCH_HOURS_SQL = """
WITH h AS (SELECT DISTINCT location_id, date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour
           FROM wx_raw WHERE location_id IS NOT NULL),
n AS (SELECT *, lead(hour) OVER (PARTITION BY location_id ORDER BY hour) AS nxt FROM h)
SELECT location_id, timezone('UTC', min(hour)) AS first_hour, timezone('UTC', max(hour)) AS last_hour,
  CAST(date_diff('hour', min(hour), max(hour)) + 1 AS BIGINT) AS hours_expected,
  count(*) AS hours_landed,
  CAST(date_diff('hour', min(hour), max(hour)) + 1 - count(*) AS BIGINT) AS hours_missing,
  CAST(coalesce(max(date_diff('hour', hour, nxt) - 1), 0) AS BIGINT) AS longest_gap_hours
FROM n GROUP BY location_id"""


def late_landings(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Per fetch date: landings, those more than an hour late, and the longest delay in seconds."""
    raw = _raw(spark, tables_dir)
    micros = F.unix_micros("landed_at") - F.unix_micros("event_time")
    return raw.groupBy("fetch_date").agg(
        F.count_distinct("land_id").alias("landed"),
        F.count_distinct(F.when(micros > threshold_seconds * 1_000_000, F.col("land_id"))).alias("late"),
        F.floor(F.max(micros) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


LATE_LANDINGS_SQL = """
SELECT fetch_date, count(DISTINCT land_id) AS landed,
  count(DISTINCT land_id) FILTER (WHERE landed_at > event_time + INTERVAL 1 HOUR) AS late,
  CAST(max(floor(date_diff('microsecond', event_time, landed_at) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM wx_raw GROUP BY fetch_date"""


def location_area_pairs(raw: DataFrame) -> DataFrame:
    """Per current document with a location: each distinct reported area name, with its event time."""
    docs = current_documents(raw, AREA_NAMES_DOCUMENT, keep=("land_id", "location_id", "event_time"))
    rows = explode_paths(docs.where(F.col("location_id").isNotNull()), [("a", "doc.nearest_area"), ("n", "a.areaName")])
    return rows.select("land_id", "location_id", "event_time",
                       F.col("n").getField("value").alias("areaName")).where(F.col("areaName").isNotNull())


def location_area_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which area names each location's documents report, in how many documents and when."""
    pairs = location_area_pairs(_raw(spark, tables_dir))
    return pairs.groupBy("location_id", "areaName").agg(
        F.count_distinct("land_id").alias("docs"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


LOCATION_AREA_MAP_SQL = "WITH " + duck.CURRENT_DOCS + f""",
a AS (SELECT d.land_id, d.location_id, d.event_time, t.a FROM docs d,
      unnest({duck.arr("d.j->'nearest_area'")}) AS t(a) WHERE d.location_id IS NOT NULL),
n AS (SELECT x.land_id, x.location_id, x.event_time, t.n->>'value' AS areaName FROM a x,
      unnest({duck.arr("x.a->'areaName'")}) AS t(n))
SELECT location_id, areaName, count(DISTINCT land_id) AS docs, min(event_time) AS first_event, max(event_time) AS last_event
FROM n WHERE areaName IS NOT NULL GROUP BY location_id, areaName"""


EARTH_RADIUS_KM = 6371.0
POSITION_DOCUMENT = T.StructType([
    T.StructField("nearest_area", T.ArrayType(T.StructType([T.StructField("latitude", W.S), T.StructField("longitude", W.S)])))
])


def great_circle_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Distance in km between two positions in degrees, on a sphere; exactly 0 for equal ones."""
    def half_chord(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    part = half_chord(lat, to_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half_chord(lon, to_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))  # rounding may pass 1


def location_distances(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Per location with a configured position: how far from it its current documents' first areas lie.

    Documents are first counted per location and position, so a location
    that is polled all the time sends few rows to the join. Locations without documents stay.
    """
    docs = current_documents(raw, POSITION_DOCUMENT, keep=("location_id",))
    area = F.get(F.col("doc.nearest_area"), 0)
    reported = docs.select("location_id", lenient_cast(area["latitude"], "double").alias("lat"),
                           lenient_cast(area["longitude"], "double").alias("lon")).where("lat IS NOT NULL AND lon IS NOT NULL")
    places = reported.groupBy("location_id", "lat", "lon").count()
    configured = locations.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("location_id", "query", "latitude", "longitude")
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return configured.join(places, "location_id", "left").withColumn("km", km).groupBy("location_id", "query").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("docs"),
        (F.sum(F.col("km") * F.col("count")) / F.sum("count")).alias("mean_km"), F.max("km").alias("max_km"))


def location_resolution_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the areas that each location's documents report lie from its configured position."""
    return location_distances(_raw(spark, tables_dir), load(spark, tables_dir, "wx_locations"))


def location_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations linked through chains of shared reported area names, as groups."""
    pairs = location_area_map(spark, tables_dir).select(
        "location_id", F.when(F.col("areaName") != "", F.col("areaName")).alias("areaName")
    )
    comp = bipartite_components(pairs, "location_id", "areaName")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select("location_id", F.col("component").alias("group_id"), "group_size")


def sample_raw_per_location(spark: SparkSession, tables_dir: str, k: int = 5, seed: int | None = None,
                            salt_buckets: int = 64) -> DataFrame:
    """Up to ``k`` distinct landings per location, each equally likely.

    Every land_id gets a random rank from a seeded hash, so copies share it.
    A stratum is split into ``salt_buckets`` by land_id; each bucket keeps its
    ``k`` lowest ranks, and the stratum keeps the ``k`` lowest of those. The
    ``k`` lowest of a stratum are always among its buckets' ``k`` lowest, so
    the result is exact while no task holds a whole hot stratum.
    """
    s = random.SystemRandom().randrange(1 << 31) if seed is None else seed
    raw = _raw(spark, tables_dir).select("land_id", "location_id", "raw_key", "event_time")
    ranked = raw.withColumn("__r", F.xxhash64(F.col("land_id"), F.lit(s))).withColumn(
        "__b", F.pmod(F.hash(F.col("land_id")), F.lit(salt_buckets)))
    w1 = Window.partitionBy("location_id", "__b").orderBy("__r")
    cand = ranked.withColumn("__d", F.dense_rank().over(w1)).where(F.col("__d") <= k).dropDuplicates(["land_id"])
    w2 = Window.partitionBy("location_id").orderBy("__r", "land_id")
    return cand.withColumn("__n", F.row_number().over(w2)).where(F.col("__n") <= k).select(
        "land_id", "location_id", "raw_key", "event_time")


def approx_distinct_areas_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting areas per local date (HyperLogLog++, 1% relative error)."""
    cur = curate_with_lineage(_raw(spark, tables_dir), ())
    rows = cur.where(F.col("localObsDate").isNotNull() & F.col("areaName").isNotNull())
    return rows.groupBy("localObsDate").agg(
        F.greatest(F.approx_count_distinct("areaName", 0.01), F.lit(1)).alias("areas"))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of temperature per area (Greenwald-Khanna)."""
    obs = deduped_observations(_raw(spark, tables_dir)).where(F.col("temp_C").isNotNull())
    q = F.percentile_approx("temp_C", [0.5, 0.9], 10000)
    g = obs.groupBy("areaName").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return g.select("areaName", "n", F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90"))


def approx_heavy_hitter_locations(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Locations holding at least ``share`` of the landed rows, with their counts.

    Counts are grouped with map-side partial aggregation, so they are exact
    at the cost of one small shuffle of (location, partial count) pairs.
    """
    raw = _raw(spark, tables_dir).where(F.col("location_id").isNotNull())
    counts = raw.groupBy("location_id").agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = counts.agg(F.sum("estimated_rows")).first()[0] or 0
    return counts.where(F.col("estimated_rows") >= F.lit(share * total)).select(
        "location_id", "estimated_rows", (F.col("estimated_rows") / F.lit(float(total) or 1.0)).alias("share"))
