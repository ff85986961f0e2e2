"""Named queries over curated observations: ``fn(spark, tables_dir)``.

They all derive from the current raw documents, deduplicated to one row per
area and local observation time where the analysis needs a clean series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcurate.plans import duck
from nestcurate.sources.tables import load
from nestcurate.weather import observations as O
from nestcurate.weather.curate import curate_with_lineage


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "wx_raw")


def _dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.deduped_observations(_raw(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.daily_summary(_dedup(spark, tables_dir))


LANDED = duck.CURATED + """,
landed AS (SELECT DISTINCT land_id, landed_at FROM wx_raw),
cl AS (SELECT c.*, l.landed_at AS _landed FROM curated c JOIN landed l ON c.id = l.land_id)"""

DEDUP = LANDED + """,
dedup AS (
  SELECT * EXCLUDE (_landed, _rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY areaName, localObsTimeStamp
      ORDER BY _landed DESC, id DESC, "index" ASC, country ASC NULLS FIRST, region ASC NULLS FIRST) AS _rn
    FROM cl WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL)
  WHERE _rn = 1
)"""

DAILY = DEDUP + """,
daily AS (
  SELECT areaName, localObsDate, count(*) AS observations, min(temp_C) AS min_temp_C, max(temp_C) AS max_temp_C,
    avg(temp_C) AS avg_temp_C, sum(CAST(precipMM AS DOUBLE)) AS total_precipMM,
    max(windspeedKmph) AS max_windspeedKmph, avg(humidity) AS avg_humidity
  FROM dedup WHERE localObsDate IS NOT NULL GROUP BY areaName, localObsDate
)"""


def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One curated row per area and local time, from the most recently landed document."""
    return _dedup(spark, tables_dir)


DEDUPE_OBSERVATIONS_SQL = "WITH " + DEDUP + "\nSELECT * FROM dedup"


def daily_area_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and local date: count, temperature extremes and mean, rain, peak wind, humidity."""
    return _daily(spark, tables_dir)


DAILY_AREA_SUMMARY_SQL = "WITH " + DAILY + "\nSELECT * FROM daily"


def monthly_area_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and month: mean daily extremes, total rain and wet days."""
    return O.monthly_climate(_daily(spark, tables_dir))


MONTHLY_AREA_CLIMATE_SQL = "WITH " + DAILY + """
SELECT areaName, CAST(date_trunc('month', localObsDate) AS DATE) AS month, count(*) AS days,
  avg(max_temp_C) AS mean_max_temp_C, avg(min_temp_C) AS mean_min_temp_C,
  sum(total_precipMM) AS total_precipMM, count(*) FILTER (WHERE total_precipMM >= 1.0) AS wet_days
FROM daily GROUP BY ALL"""


def rolling_24h_precip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour rain total at every observation."""
    return O.rolling_precip(_dedup(spark, tables_dir))


ROLLING_24H_PRECIP_SQL = "WITH " + DEDUP + """
SELECT a.areaName, a.localObsTimeStamp,
  (SELECT sum(CAST(b.precipMM AS DOUBLE)) FROM dedup b WHERE b.areaName = a.areaName
     AND b.localObsTimeStamp > a.localObsTimeStamp - INTERVAL 24 HOUR
     AND b.localObsTimeStamp <= a.localObsTimeStamp) AS precip_24h
FROM dedup a"""


def heat_wave_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive days reaching 30 degrees in an area."""
    return O.heat_waves(_daily(spark, tables_dir))


HEAT_WAVE_SPELLS_SQL = "WITH " + DAILY + """,
hot AS (SELECT areaName, localObsDate, max_temp_C,
  localObsDate - CAST(row_number() OVER (PARTITION BY areaName ORDER BY localObsDate) AS INTEGER) AS grp
  FROM daily WHERE max_temp_C >= 30)
SELECT areaName, min(localObsDate) AS start_date, max(localObsDate) AS end_date, CAST(count(*) AS INTEGER) AS days,
  max(max_temp_C) AS peak_temp_C
FROM hot GROUP BY areaName, grp HAVING count(*) >= 3"""


def top_wettest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten wettest area-days."""
    return O.wettest_days(_daily(spark, tables_dir))


TOP_WETTEST_DAYS_SQL = "WITH " + DAILY + """
SELECT CAST(row_number() OVER (ORDER BY round(total_precipMM, 3) DESC, areaName, localObsDate) AS INTEGER) AS rank,
  areaName, localObsDate, total_precipMM
FROM daily WHERE total_precipMM IS NOT NULL
QUALIFY rank <= 10"""


def wind_direction_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind rose: observations and mean speed per area and compass sector."""
    return O.wind_rose(_dedup(spark, tables_dir))


WIND_DIRECTION_HISTOGRAM_SQL = "WITH " + DEDUP + f""",
s AS (SELECT *, CAST(floor((((winddirDegree % 360) + 360) % 360 + 11.25) / 22.5) AS INTEGER) % 16 AS sector
      FROM dedup WHERE winddirDegree IS NOT NULL)
SELECT areaName, sector, [{", ".join(f"'{n}'" for n in O.SECTOR_NAMES)}][sector + 1] AS sector_name,
  count(*) AS observations, avg(windspeedKmph) AS avg_windspeedKmph
FROM s GROUP BY areaName, sector"""


def country_region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation counts and mean temperature from area up to region, country and overall."""
    return O.region_rollup(_dedup(spark, tables_dir))


COUNTRY_REGION_ROLLUP_SQL = "WITH " + DEDUP + """
SELECT country, region, areaName,
  CAST(grouping(country) + grouping(region) + grouping(areaName) AS INTEGER) AS level,
  count(*) AS observations, avg(temp_C) AS avg_temp_C
FROM dedup GROUP BY ROLLUP (country, region, areaName)"""


def unit_consistency_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations whose paired metric and imperial values disagree."""
    return O.unit_violations(_dedup(spark, tables_dir))


def _unit_sql() -> str:
    rules = [
        ("temp", "CAST(temp_C AS DOUBLE) * 9 / 5 + 32", "temp_F", 1.5, ["temp_C", "temp_F"]),
        ("feels_like", "CAST(FeelsLikeC AS DOUBLE) * 9 / 5 + 32", "FeelsLikeF", 1.5, ["FeelsLikeC", "FeelsLikeF"]),
        ("wind", f"CAST(windspeedKmph AS DOUBLE) * {O.KM_TO_MILES}", "windspeedMiles", 1.5,
         ["windspeedKmph", "windspeedMiles"]),
        ("visibility", f"CAST(visibility AS DOUBLE) * {O.KM_TO_MILES}", "visibilityMiles", 1.5,
         ["visibility", "visibilityMiles"]),
        ("precip", "CAST(precipMM AS DOUBLE) / 25.4", "precipInches", 0.1, ["precipMM", "precipInches"]),
    ]
    parts = [
        f"SELECT areaName, localObsTimeStamp, '{n}' AS rule, {e} AS expected, CAST({a} AS DOUBLE) AS actual "
        f"FROM dedup WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)} AND abs(CAST({a} AS DOUBLE) - ({e})) > {t}"
        for n, e, a, t, cols in rules
    ]
    return "WITH " + DEDUP + "\n" + "\nUNION ALL\n".join(parts)


UNIT_CONSISTENCY_VIOLATIONS_SQL = _unit_sql()


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation values outside physically plausible ranges."""
    return O.range_violations(_dedup(spark, tables_dir))


RANGE_VIOLATIONS_SQL = "WITH " + DEDUP + "\n" + "\nUNION ALL\n".join(
    f"SELECT areaName, localObsTimeStamp, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM dedup "
    f"WHERE {c} IS NOT NULL AND ({c} < {lo} OR {c} > {hi})"
    for c, lo, hi in O.PLAUSIBLE_RANGES
)


def area_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's daily cycle: mean temperature and rain per local hour of day."""
    return O.hourly_profile(_dedup(spark, tables_dir))


AREA_HOURLY_PROFILE_SQL = "WITH " + DEDUP + """
SELECT areaName, CAST(hour(localObsTimeStamp) AS INTEGER) AS local_hour, count(*) AS observations,
  avg(temp_C) AS mean_temp_C, avg(precipMM) AS mean_precipMM
FROM dedup GROUP BY ALL"""


def latest_observation_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current conditions board: the latest observation of every area."""
    return O.latest_per_area(_dedup(spark, tables_dir))


LATEST_OBSERVATION_PER_AREA_SQL = "WITH " + DEDUP + """
SELECT * FROM dedup QUALIFY row_number() OVER (PARTITION BY areaName ORDER BY localObsTimeStamp DESC) = 1"""


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: completeness of the hourly series and its longest gap."""
    return O.observation_gaps(_dedup(spark, tables_dir))


OBSERVATION_GAPS_SQL = "WITH " + DEDUP + """,
h AS (SELECT DISTINCT areaName, date_trunc('hour', localObsTimeStamp) AS hour FROM dedup),
n AS (SELECT *, lead(hour) OVER (PARTITION BY areaName ORDER BY hour) AS nxt FROM h)
SELECT areaName, min(hour) AS first_hour, max(hour) AS last_hour,
  CAST(date_diff('hour', min(hour), max(hour)) + 1 AS BIGINT) AS hours_expected,
  count(*) AS hours_observed,
  CAST(date_diff('hour', min(hour), max(hour)) + 1 - count(*) AS BIGINT) AS hours_missing,
  CAST(coalesce(max(date_diff('hour', hour, nxt) - 1), 0) AS BIGINT) AS longest_gap_hours
FROM n GROUP BY areaName"""


def area_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest region, country, position and population of each area, with its span."""
    return O.area_dimension(curate_with_lineage(_raw(spark, tables_dir), ("landed_at",)))


AREA_DIMENSION_SQL = "WITH " + LANDED + """,
best AS (
  SELECT * FROM cl WHERE areaName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY areaName ORDER BY localObsTimeStamp DESC NULLS LAST, _landed DESC, id DESC,
    "index" ASC, country ASC NULLS FIRST, region ASC NULLS FIRST) = 1
),
agg AS (SELECT areaName, count(*) AS observations, min(localObsTimeStamp) AS first_seen, max(localObsTimeStamp) AS last_seen
        FROM cl WHERE areaName IS NOT NULL GROUP BY areaName)
SELECT b.areaName, b.region, b.country, b.latitude, b.longitude, b.population, a.observations, a.first_seen, a.last_seen
FROM best b JOIN agg a ON a.areaName = b.areaName"""


def area_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each area's attributes (slowly changing history)."""
    return O.attribute_history(curate_with_lineage(_raw(spark, tables_dir), ("landed_at",)))


AREA_ATTRIBUTE_CHANGES_SQL = "WITH " + duck.CURATED + """,
o AS (
  SELECT *, row_number() OVER (PARTITION BY areaName ORDER BY localObsTimeStamp ASC NULLS FIRST, id ASC NULLS FIRST,
    "index" ASC NULLS FIRST, country ASC NULLS FIRST, region ASC NULLS FIRST) AS rn
  FROM curated WHERE areaName IS NOT NULL AND localObsTimeStamp IS NOT NULL
),
p AS (
  SELECT *, lag(struct_pack(region, country, latitude, longitude, population)) OVER (PARTITION BY areaName ORDER BY rn) AS prev
  FROM o
),
s AS (SELECT * FROM p WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(region, country, latitude, longitude, population))
SELECT areaName, region, country, latitude, longitude, population, localObsTimeStamp AS valid_from,
  lead(localObsTimeStamp) OVER (PARTITION BY areaName ORDER BY rn) AS valid_to
FROM s"""


def fill_missing_hours_interpolated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperature per area with gaps of up to six hours interpolated and marked."""
    return O.filled_hours(_dedup(spark, tables_dir))


FILL_MISSING_HOURS_INTERPOLATED_SQL = "WITH " + DEDUP + """,
v AS (SELECT areaName, date_trunc('hour', localObsTimeStamp) AS hour, avg(temp_C) AS temp_C
      FROM dedup WHERE temp_C IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(hour) OVER (PARTITION BY areaName ORDER BY hour) AS nh,
             lead(temp_C) OVER (PARTITION BY areaName ORDER BY hour) AS nv FROM v),
g AS (SELECT areaName, hour, temp_C, nh, nv, date_diff('hour', hour, nh) AS span FROM n
      WHERE date_diff('hour', hour, nh) BETWEEN 2 AND 6),
f AS (SELECT areaName, hour + k * INTERVAL 1 HOUR AS hour, temp_C + (nv - temp_C) * k / span AS temp_C, true AS imputed
      FROM g, range(1, span) AS r(k))
SELECT areaName, hour, CAST(temp_C AS DOUBLE) AS temp_C, false AS imputed FROM v
UNION ALL SELECT areaName, hour, temp_C, imputed FROM f"""


__all__ = ["F"]
