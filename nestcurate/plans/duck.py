"""Building blocks of the DuckDB statements that say what the named queries return.

Each named query that can be stated in SQL has a top-level constant beside
its code; these helpers spell out the shared parts (current documents,
lenient casts, wall-time parsing) once, as SQL text.
"""

from __future__ import annotations

MEASURES = [
    "FeelsLikeC", "FeelsLikeF", "cloudcover", "humidity", "precipInches", "precipMM",
    "pressure", "pressureInches", "temp_C", "temp_F", "uvIndex", "visibility",
    "visibilityMiles", "winddirDegree", "windspeedKmph", "windspeedMiles",
]
FLOAT_MEASURES = {"precipInches", "precipMM"}
LOCAL_TIME_RE = "^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])$"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def int_of(x: str, typ: str = "INTEGER") -> str:
    t = trim_ws(x)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {typ}) END)"


def float_of(x: str) -> str:
    t = trim_ws(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS FLOAT) END)")


def ts_of(x: str) -> str:
    def part(i: int) -> str:
        return f"CAST(regexp_extract({x}, '{LOCAL_TIME_RE}', {i}) AS INTEGER)"

    h24 = f"(({part(4)} % 12) + CASE WHEN upper(regexp_extract({x}, '{LOCAL_TIME_RE}', 6)) = 'PM' THEN 12 ELSE 0 END)"
    return (
        f"(CASE WHEN regexp_matches({x}, '{LOCAL_TIME_RE}') AND {part(4)} BETWEEN 1 AND 12 AND {part(5)} <= 59 "
        f"THEN try(make_timestamp({part(1)}, {part(2)}, {part(3)}, {h24}, {part(5)}, 0)) END)"
    )


def arr(x: str) -> str:
    """A JSON value as a list of JSON values when it is an array, else null."""
    return f"(CASE WHEN json_type({x}) = 'ARRAY' THEN CAST({x} AS JSON[]) END)"


CURRENT_ROWS = """
cur AS (
  SELECT * FROM wx_raw
  QUALIFY row_number() OVER (PARTITION BY raw_key ORDER BY landed_at DESC, land_id DESC) = 1
)"""

CURRENT_DOCS = CURRENT_ROWS + """,
docs AS (
  SELECT land_id, raw_key, location_id, event_time, landed_at, fetch_date, try_cast(body AS JSON) AS j,
    row_number() OVER () AS _rid
  FROM cur
  WHERE try(json_valid(body)) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
)"""

FLAT_TEXT = CURRENT_DOCS + f""",
cond AS (
  SELECT d.land_id, d._rid, t.ci - 1 AS ci, t.c FROM docs d,
  unnest({arr("d.j->'current_condition'")}) WITH ORDINALITY AS t(c, ci)
),
descs AS (
  SELECT x.land_id, x._rid, x.ci, t.di - 1 AS di, x.c, t.dsc FROM cond x,
  unnest({arr("x.c->'weatherDesc'")}) WITH ORDINALITY AS t(dsc, di)
),
area AS (
  SELECT d.land_id, d._rid, t.ai - 1 AS ai, t.a FROM docs d,
  unnest({arr("d.j->'nearest_area'")}) WITH ORDINALITY AS t(a, ai)
),
names AS (
  SELECT x.*, t.ni - 1 AS ni, t.n FROM area x, unnest({arr("x.a->'areaName'")}) WITH ORDINALITY AS t(n, ni)
),
countries AS (
  SELECT x.*, t.coi - 1 AS coi, t.co FROM names x, unnest({arr("x.a->'country'")}) WITH ORDINALITY AS t(co, coi)
),
regions AS (
  SELECT x.*, t.ri - 1 AS ri, t.r FROM countries x, unnest({arr("x.a->'region'")}) WITH ORDINALITY AS t(r, ri)
),
flat AS (
  SELECT x.land_id AS id, CAST(y.ri AS INTEGER) AS "index",
    x.c->>'localObsDateTime' AS localObsDateTime,
    {", ".join(f"x.c->>'{m}' AS {m}" for m in MEASURES)},
    y.n->>'value' AS areaName, y.r->>'value' AS region, y.co->>'value' AS country,
    y.a->>'latitude' AS latitude, y.a->>'longitude' AS longitude, y.a->>'population' AS population
  FROM descs x JOIN regions y ON x._rid = y._rid
)"""


def typed_select(src: str = "flat") -> str:
    cols = [
        "id", '"index"',
        f"{ts_of('localObsDateTime')} AS localObsTimeStamp",
        f"CAST({ts_of('localObsDateTime')} AS DATE) AS localObsDate",
    ]
    for m in MEASURES:
        cols.append(f"{float_of(m) if m in FLOAT_MEASURES else int_of(m)} AS {m}")
    cols += [
        "areaName", "region", "country",
        f"{float_of('latitude')} AS latitude", f"{float_of('longitude')} AS longitude",
        f"{int_of('population', 'BIGINT')} AS population",
    ]
    return f"SELECT {', '.join(cols)} FROM {src}"


CURATED = FLAT_TEXT + f""",
curated AS ({typed_select()})"""
