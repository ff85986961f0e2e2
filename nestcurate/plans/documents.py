"""Named queries that split, rejoin and trim the current documents: ``fn(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestcurate.operators.nested import col_of, join_frames
from nestcurate.plans import duck
from nestcurate.sources.tables import load
from nestcurate.weather import schema as W
from nestcurate.weather import tables as WT


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "wx_raw")


def condition_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current_condition array as a child table keyed by document, nested arrays as keys."""
    return WT.split_documents(_raw(spark, tables_dir))["root_current_condition"]


CONDITION_TABLE_SQL = "WITH " + duck.CURRENT_DOCS + f""",
cond AS (
  SELECT d.land_id, t.ci - 1 AS ci, t.c FROM docs d,
  unnest({duck.arr("d.j->'current_condition'")}) WITH ORDINALITY AS t(c, ci)
)
SELECT land_id AS id, CAST(ci AS INTEGER) AS "index",
  {", ".join(f"c->>'{f}' AS current_condition_val_{f}" for f in W.CONDITION_SCALARS)},
  {", ".join(f"CASE WHEN json_type(c->'{a}') IS NOT NULL AND json_type(c->'{a}') <> 'NULL' THEN land_id || '/' || ci END AS current_condition_val_{a}" for a in W.CONDITION_ARRAYS)}
FROM cond"""


def description_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each condition's weatherDesc array as a grandchild table keyed ``land_id/condition``."""
    return WT.split_documents(_raw(spark, tables_dir))["root_current_condition.val.weatherDesc"]


DESCRIPTION_TABLE_SQL = "WITH " + duck.FLAT_TEXT + """
SELECT land_id || '/' || ci AS id, CAST(di AS INTEGER) AS "index", dsc->>'value' AS current_condition_val_weatherDesc_val_value
FROM descs"""


def area_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest_area array as a child table, its name, country, region and link arrays as keys."""
    return WT.split_documents(_raw(spark, tables_dir))["root_nearest_area"]


AREA_TABLE_SQL = "WITH " + duck.FLAT_TEXT + f"""
SELECT land_id AS id, CAST(ai AS INTEGER) AS "index",
  {", ".join(f"a->>'{f}' AS nearest_area_val_{f}" for f in W.AREA_SCALARS)},
  {", ".join(f"CASE WHEN json_type(a->'{x}') IS NOT NULL AND json_type(a->'{x}') <> 'NULL' THEN land_id || '/' || ai END AS nearest_area_val_{x}" for x in W.AREA_ARRAYS)}
FROM area"""


def relationalize_rejoin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows rebuilt from the split tables by equi-joins alone (keys only, no positions)."""
    t = WT.split_documents(_raw(spark, tables_dir), sep=".", store=True)
    root = t["root"].select("land_id", "current_condition", "nearest_area")
    cond = t["root_current_condition"]
    desc = t["root_current_condition.val.weatherDesc"]
    area = t["root_nearest_area"]
    names = t["root_nearest_area.val.areaName"]
    countries = t["root_nearest_area.val.country"]
    regions = t["root_nearest_area.val.region"]
    flat_cond = join_frames(cond, desc, "current_condition.val.weatherDesc", "id", "root_current_condition")
    flat_area = join_frames(
        join_frames(join_frames(area, names, "nearest_area.val.areaName", "id", "a"),
                    countries, "nearest_area.val.country", "id", "b"),
        regions, "nearest_area.val.region", "id", "c")
    joined = join_frames(join_frames(root, flat_cond, "current_condition", "root_current_condition.id", "root"),
                         flat_area, "nearest_area", "a.id", "d")
    cc = "current_condition.val."
    return joined.select(
        col_of("index").cast("int").alias("index"),
        col_of(cc + "localObsDateTime").alias("localObsDateTime"),
        *[col_of(cc + m).alias(m) for m in W.CONDITION_MEASURES],
        col_of("nearest_area.val.areaName.val.value").alias("areaName"),
        col_of("nearest_area.val.region.val.value").alias("region"),
        col_of("nearest_area.val.country.val.value").alias("country"),
        *[col_of("nearest_area.val." + f).alias(f) for f in W.AREA_SCALARS],
    )


RELATIONALIZE_REJOIN_SQL = "WITH " + duck.FLAT_TEXT + "\nSELECT * EXCLUDE (id) FROM flat"


def drop_unused_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current document as JSON without the fields the curated table never uses."""
    return WT.drop_unused(_raw(spark, tables_dir))


def flatten_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast days and their hourly entries as typed rows."""
    return WT.forecast_rows(_raw(spark, tables_dir)).drop("reported_temp_C", "reported_at")


FLATTEN_FORECASTS_SQL = "WITH " + duck.CURRENT_DOCS + f""",
d AS (SELECT x.land_id, x.j, t.di - 1 AS di, t.d FROM docs x, unnest({duck.arr("x.j->'weather'")}) WITH ORDINALITY AS t(d, di)),
h AS (SELECT y.*, t.hi - 1 AS hi, t.h FROM d y, unnest({duck.arr("y.d->'hourly'")}) WITH ORDINALITY AS t(h, hi))
SELECT land_id AS id, CAST(di AS INTEGER) AS day, CAST(hi AS INTEGER) AS hour_index,
  CASE WHEN regexp_full_match(d->>'date', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(d->>'date' AS DATE) END AS forecast_date,
  CAST(floor({duck.int_of("h->>'time'")} / 100) AS INTEGER) AS hour,
  {duck.int_of("h->>'tempC'")} AS tempC, {duck.int_of("h->>'chanceofrain'")} AS chanceofrain,
  {duck.float_of("h->>'precipMM'")} AS precipMM, {duck.int_of("h->>'windspeedKmph'")} AS windspeedKmph,
  h->'weatherDesc'->0->>'value' AS weatherDesc,
  j->'nearest_area'->0->'areaName'->0->>'value' AS areaName
FROM h"""
