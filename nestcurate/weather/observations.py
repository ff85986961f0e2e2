"""Analyses of curated observations: one row per area and time, summaries, checks, series.

All of them start from ``dedupe`` (or the curated rows with their landing
time) and are written as aggregations and bounded windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestcurate.operators import series
from nestcurate.weather import schema as W
from nestcurate.weather.curate import curate_with_lineage

# Compass sectors of 22.5 degrees, clockwise from north.
SECTOR_NAMES = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]

# Inclusive plausible ranges per column.
PLAUSIBLE_RANGES = [
    ("humidity", 0, 100), ("cloudcover", 0, 100), ("uvIndex", 0, 20), ("winddirDegree", 0, 360),
    ("temp_C", -90, 60), ("FeelsLikeC", -90, 60), ("pressure", 850, 1100),
    ("windspeedKmph", 0, 400), ("visibility", 0, 100), ("precipMM", 0, 500),
]

KM_TO_MILES = 0.621371


def _prefer(landed: Column, id_: Column, index: Column, country: Column, region: Column) -> Column:
    """Ordering for ``min_by``: latest landing, larger id, smaller index, smaller country, region.

    Nulls sort first inside a struct, which puts null texts first as required.
    """
    return F.struct(
        (-F.unix_micros(landed)).alias("l"), (-id_).alias("i"), index.alias("x"),
        country.alias("c"), region.alias("r"),
    )


def dedupe(curated: DataFrame) -> DataFrame:
    """One row per (areaName, localObsTimeStamp): the most recently landed document's row.

    ``curated`` carries ``landed_at``. The choice is a ``min_by`` aggregate, so
    map tasks reduce each key to one candidate before the shuffle.
    """
    keyed = curated.where(F.col("areaName").isNotNull() & F.col("localObsTimeStamp").isNotNull())
    payload = F.struct(*[F.col(c) for c in W.CURATED_COLUMNS if c not in ("areaName", "localObsTimeStamp")])
    order = _prefer(F.col("landed_at"), F.col("id"), F.col("index"), F.col("country"), F.col("region"))
    best = keyed.groupBy("areaName", "localObsTimeStamp").agg(F.min_by(payload, order).alias("__r"))
    return best.select(*[
        F.col(c) if c in ("areaName", "localObsTimeStamp") else F.col("__r").getField(c).alias(c)
        for c in W.CURATED_COLUMNS
    ])


def deduped_observations(raw: DataFrame) -> DataFrame:
    return dedupe(curate_with_lineage(raw, ("landed_at",)))


def daily_summary(obs: DataFrame) -> DataFrame:
    """Per (areaName, localObsDate): count, temperature extremes and mean, rain, wind, humidity."""
    return obs.where(F.col("localObsDate").isNotNull()).groupBy("areaName", "localObsDate").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("temp_C").alias("min_temp_C"),
        F.max("temp_C").alias("max_temp_C"),
        F.avg("temp_C").alias("avg_temp_C"),
        F.sum(F.col("precipMM").cast("double")).alias("total_precipMM"),
        F.max("windspeedKmph").alias("max_windspeedKmph"),
        F.avg("humidity").alias("avg_humidity"),
    )


def monthly_climate(daily: DataFrame) -> DataFrame:
    """Per (areaName, month): days, mean daily extremes, total rain and wet days (>= 1 mm)."""
    return daily.groupBy("areaName", F.trunc("localObsDate", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("max_temp_C").alias("mean_max_temp_C"),
        F.avg("min_temp_C").alias("mean_min_temp_C"),
        F.sum("total_precipMM").alias("total_precipMM"),
        F.count_if(F.col("total_precipMM") >= 1.0).alias("wet_days"),
    )


def rolling_precip(obs: DataFrame, hours: int = 24) -> DataFrame:
    """Trailing ``hours`` precipitation total at every observation of every area."""
    base = obs.select("areaName", "localObsTimeStamp", "precipMM")
    out = series.trailing_sum(base, "areaName", "localObsTimeStamp", "precipMM",
                              hours * series.HOUR_MICROS, "precip_24h")
    return out.select("areaName", "localObsTimeStamp", "precip_24h")


def heat_waves(daily: DataFrame, threshold: int = 30, min_days: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_days`` consecutive days with max_temp_C >= ``threshold``."""
    hot = daily.where(F.col("max_temp_C") >= threshold).select("areaName", "localObsDate", "max_temp_C")
    labelled = series.runs(hot, "areaName", "localObsDate")
    spells = labelled.groupBy("areaName", "__run").agg(
        F.min("localObsDate").alias("start_date"),
        F.max("localObsDate").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("max_temp_C").alias("peak_temp_C"),
    )
    return spells.where(F.col("days") >= min_days).drop("__run")


def wettest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` area-days with the largest total rain, ranked 1..k (top-k, no global sort)."""
    ranked = daily.where(F.col("total_precipMM").isNotNull()).select(
        "areaName", "localObsDate", "total_precipMM", F.round("total_precipMM", 3).alias("__r")
    )
    top = ranked.orderBy(F.col("__r").desc(), F.col("areaName").asc(), F.col("localObsDate").asc()).limit(k)
    w = Window.orderBy(F.col("__r").desc(), F.col("areaName").asc(), F.col("localObsDate").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "areaName", "localObsDate", "total_precipMM")


def wind_rose(obs: DataFrame) -> DataFrame:
    """Observations and mean wind speed per area and 22.5-degree compass sector."""
    x = F.pmod(F.col("winddirDegree"), F.lit(360))
    sector = F.pmod(F.floor((x + F.lit(11.25)) / F.lit(22.5)), F.lit(16)).cast("int")
    names = F.array(*[F.lit(n) for n in SECTOR_NAMES])
    return (
        obs.where(F.col("winddirDegree").isNotNull())
        .withColumn("sector", sector)
        .groupBy("areaName", "sector")
        .agg(F.count(F.lit(1)).alias("observations"), F.avg("windspeedKmph").alias("avg_windspeedKmph"))
        .select("areaName", "sector", F.get(names, F.col("sector")).alias("sector_name"),
                "observations", "avg_windspeedKmph")
    )


def region_rollup(obs: DataFrame) -> DataFrame:
    """Counts and mean temperature per area, region, country and overall (ROLLUP)."""
    g = obs.rollup("country", "region", "areaName").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temp_C").alias("avg_temp_C"),
        (F.grouping("country") + F.grouping("region") + F.grouping("areaName")).cast("int").alias("level"),
    )
    return g.select("country", "region", "areaName", "level", "observations", "avg_temp_C")


def _rule(name: str, expected: Column, actual: Column, tolerance: float, *inputs: Column) -> Column:
    present = F.lit(True)
    for c in inputs:
        present = present & c.isNotNull()
    broken = present & (F.abs(actual - expected) > F.lit(tolerance))
    return F.when(broken, F.struct(F.lit(name).alias("rule"), expected.alias("expected"), actual.alias("actual")))


def unit_violations(obs: DataFrame) -> DataFrame:
    """Observations whose metric and imperial values disagree, one row per broken rule."""
    def d(c: str) -> Column:
        return F.col(c).cast("double")

    rules = F.array(
        _rule("temp", d("temp_C") * 9 / 5 + 32, d("temp_F"), 1.5, F.col("temp_C"), F.col("temp_F")),
        _rule("feels_like", d("FeelsLikeC") * 9 / 5 + 32, d("FeelsLikeF"), 1.5, F.col("FeelsLikeC"), F.col("FeelsLikeF")),
        _rule("wind", d("windspeedKmph") * KM_TO_MILES, d("windspeedMiles"), 1.5,
              F.col("windspeedKmph"), F.col("windspeedMiles")),
        _rule("visibility", d("visibility") * KM_TO_MILES, d("visibilityMiles"), 1.5,
              F.col("visibility"), F.col("visibilityMiles")),
        _rule("precip", d("precipMM") / 25.4, d("precipInches"), 0.1, F.col("precipMM"), F.col("precipInches")),
    )
    exploded = obs.select("areaName", "localObsTimeStamp", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("v"))
    return exploded.select("areaName", "localObsTimeStamp", "v.rule", "v.expected", "v.actual")


def range_violations(obs: DataFrame) -> DataFrame:
    """Values outside their plausible range, one row per (observation, column)."""
    checks = F.array(*[
        F.when(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")))
        for c, lo, hi in PLAUSIBLE_RANGES
    ])
    exploded = obs.select("areaName", "localObsTimeStamp", F.explode(F.filter(checks, lambda r: r.isNotNull())).alias("v"))
    return exploded.select("areaName", "localObsTimeStamp", "v.column_name", "v.value")


def latest_per_area(obs: DataFrame) -> DataFrame:
    """The most recent observation of every area, all columns."""
    payload = F.struct(*[F.col(c) for c in W.CURATED_COLUMNS if c != "areaName"])
    best = obs.groupBy("areaName").agg(F.max_by(payload, F.col("localObsTimeStamp")).alias("__r"))
    return best.select(*[F.col(c) if c == "areaName" else F.col("__r").getField(c).alias(c) for c in W.CURATED_COLUMNS])


def observation_gaps(obs: DataFrame) -> DataFrame:
    """Per area: hourly completeness of the series and its longest gap in hours."""
    hours = obs.select("areaName", series.ntz_hour(F.col("localObsTimeStamp")).alias("hour")).distinct()
    g = series.gap_summary(hours, "areaName", "hour")
    return g.select("areaName", "first_hour", "last_hour", "hours_expected",
                    F.col("hours_present").alias("hours_observed"), "hours_missing", "longest_gap_hours")


def hourly_temperature(obs: DataFrame) -> DataFrame:
    """Mean non-null temp_C per area and local hour (hours without a value are absent)."""
    return (
        obs.where(F.col("temp_C").isNotNull())
        .groupBy("areaName", series.ntz_hour(F.col("localObsTimeStamp")).alias("hour"))
        .agg(F.avg("temp_C").alias("temp_C"))
    )


def filled_hours(obs: DataFrame, max_span_hours: int = 6) -> DataFrame:
    """Gap-filled hourly temperatures: short gaps interpolated and marked imputed."""
    return series.interpolate_hours(hourly_temperature(obs), "areaName", "hour", "temp_C", max_span_hours)


def area_dimension(curated: DataFrame) -> DataFrame:
    """Latest attributes of each area, with its observation count and span.

    ``curated`` carries ``landed_at``. One ``min_by`` aggregate per area.
    """
    rows = curated.where(F.col("areaName").isNotNull())
    ts = F.col("localObsTimeStamp")
    order = F.struct(
        ts.isNull().alias("n"), (-series.ntz_micros(ts)).alias("t"),
        _prefer(F.col("landed_at"), F.col("id"), F.col("index"), F.col("country"), F.col("region")).alias("p"),
    )
    attrs = F.struct("region", "country", "latitude", "longitude", "population")
    g = rows.groupBy("areaName").agg(
        F.min_by(attrs, order).alias("__a"),
        F.count(F.lit(1)).alias("observations"),
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_seen"),
    )
    return g.select("areaName", "__a.region", "__a.country", "__a.latitude", "__a.longitude", "__a.population",
                    "observations", "first_seen", "last_seen")


def attribute_history(curated: DataFrame) -> DataFrame:
    """Slowly changing history of each area's attributes, one row per run of equal values.

    Runs are found inside each area's days first. Only their first rows are
    then compared across the days of an area, so no task sorts all its rows.
    """
    attrs = ["region", "country", "latitude", "longitude", "population"]
    order = [F.col(c).asc_nulls_first() for c in ("localObsTimeStamp", "id", "index", "country", "region")]

    def run_starts(rows: DataFrame, *keys: Column | str) -> DataFrame:
        before = F.lag(F.struct(*attrs)).over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn("__before", before).where(
            F.col("__before").isNull() | ~F.col("__before").eqNullSafe(F.struct(*attrs))).drop("__before")

    rows = curated.where(F.col("areaName").isNotNull() & F.col("localObsTimeStamp").isNotNull()).select(
        "areaName", *attrs, "localObsTimeStamp", "id", "index")
    starts = run_starts(run_starts(rows, "areaName", F.to_date("localObsTimeStamp")), "areaName")
    return starts.select(
        "areaName", *attrs, F.col("localObsTimeStamp").alias("valid_from"),
        F.lead("localObsTimeStamp").over(Window.partitionBy("areaName").orderBy(*order)).alias("valid_to"),
    )


def hourly_profile(obs: DataFrame) -> DataFrame:
    """Each area's daily cycle: observations, mean temperature and mean rain per local hour of day."""
    return obs.groupBy("areaName", F.hour("localObsTimeStamp").alias("local_hour")).agg(
        F.count("*").alias("observations"), F.avg("temp_C").alias("mean_temp_C"), F.avg("precipMM").alias("mean_precipMM"))
