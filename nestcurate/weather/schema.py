"""Declared shapes of the weather document and of the curated observation table.

Every leaf of the document is read as text; typing happens in the mapping, so
a value the service sends as a JSON number is kept as its decimal text.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: The field in which the JSON reader leaves text that did not fit.
CORRUPT = "_corrupt_record"

S = T.StringType()

# A list of {"value": ...} wrappers, the service's shape for names and descriptions.
VALUE_ARRAY = T.ArrayType(T.StructType([T.StructField("value", S)]))

# The sixteen measures of a current condition, in curated column order.
CONDITION_MEASURES = [
    "FeelsLikeC", "FeelsLikeF", "cloudcover", "humidity", "precipInches", "precipMM",
    "pressure", "pressureInches", "temp_C", "temp_F", "uvIndex", "visibility",
    "visibilityMiles", "winddirDegree", "windspeedKmph", "windspeedMiles",
]

# Every scalar field a current condition has carried, drift included, in sorted order.
CONDITION_SCALARS = [
    "FeelsLikeC", "FeelsLikeF", "cloudcover", "humidity", "localObsDateTime",
    "observation_time", "precipInches", "precipMM", "pressure", "pressureInches",
    "temp_C", "temp_F", "uvIndex", "visibility", "visibilityMiles", "weatherCode",
    "winddir16Point", "winddirDegree", "windGustKmph", "windspeedKmph", "windspeedMiles",
]
CONDITION_ARRAYS = ["weatherDesc", "weatherIconUrl"]

AREA_SCALARS = ["latitude", "longitude", "population"]
AREA_ARRAYS = ["areaName", "country", "region", "weatherUrl"]

HOURLY_SCALARS = ["time", "tempC", "tempF", "chanceofrain", "precipMM", "windspeedKmph"]
DAY_SCALARS = ["date", "maxtempC", "mintempC", "avgtempC", "sunHour", "totalSnow_cm", "uvIndex"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


CONDITION = _struct(
    [(f, S) for f in CONDITION_SCALARS] + [(f, VALUE_ARRAY) for f in CONDITION_ARRAYS]
)
AREA = _struct([(f, VALUE_ARRAY) for f in ("areaName", "country")]
               + [(f, S) for f in AREA_SCALARS]
               + [(f, VALUE_ARRAY) for f in ("region", "weatherUrl")])
REQUEST = _struct([("query", S), ("type", S)])
ASTRONOMY = _struct([("moon_phase", S), ("sunrise", S), ("sunset", S)])
HOURLY = _struct([(f, S) for f in HOURLY_SCALARS] + [("weatherDesc", VALUE_ARRAY)])
DAY = _struct([("astronomy", T.ArrayType(ASTRONOMY))] + [(f, S) for f in DAY_SCALARS]
              + [("hourly", T.ArrayType(HOURLY))])

# The whole document as the service sends it.
DOCUMENT = _struct([
    ("current_condition", T.ArrayType(CONDITION)),
    ("nearest_area", T.ArrayType(AREA)),
    ("request", T.ArrayType(REQUEST)),
    ("weather", T.ArrayType(DAY)),
])

# Only what the curated table needs: parsing against it prunes everything else.
CURATION_DOCUMENT = _struct([
    ("current_condition", T.ArrayType(_struct(
        [("localObsDateTime", S)] + [(f, S) for f in CONDITION_MEASURES]
        + [("weatherDesc", VALUE_ARRAY)]))),
    ("nearest_area", T.ArrayType(_struct(
        [("areaName", VALUE_ARRAY), ("country", VALUE_ARRAY), ("region", VALUE_ARRAY)]
        + [(f, S) for f in AREA_SCALARS]))),
])

FORECAST_DOCUMENT = _struct([
    ("current_condition", T.ArrayType(_struct([("localObsDateTime", S), ("temp_C", S)]))),
    ("nearest_area", T.ArrayType(_struct([("areaName", VALUE_ARRAY)]))),
    ("weather", T.ArrayType(_struct([
        ("date", S),
        ("hourly", T.ArrayType(_struct(
            [(f, S) for f in ("time", "tempC", "chanceofrain", "precipMM", "windspeedKmph")]
            + [("weatherDesc", VALUE_ARRAY)]))),
    ]))),
])


# The curated observation table: (source path in the flat rows, target, type).
CURATED_MAPPING: list[tuple[str, str, str]] = (
    [("id", "id", "long"), ("index", "index", "int"),
     ("localObsDateTime", "localObsTimeStamp", "timestamp"),
     ("localObsDateTime", "localObsDate", "date_of_timestamp")]
    + [(m, m, "float" if m in ("precipInches", "precipMM") else "int") for m in CONDITION_MEASURES]
    + [("areaName", "areaName", "string"), ("region", "region", "string"),
       ("country", "country", "string"), ("latitude", "latitude", "float"),
       ("longitude", "longitude", "float"), ("population", "population", "long")]
)

CURATED = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("index", T.IntegerType()),
     T.StructField("localObsTimeStamp", T.TimestampNTZType()), T.StructField("localObsDate", T.DateType())]
    + [T.StructField(m, T.FloatType() if m in ("precipInches", "precipMM") else T.IntegerType())
       for m in CONDITION_MEASURES]
    + [T.StructField("areaName", S), T.StructField("region", S), T.StructField("country", S),
       T.StructField("latitude", T.FloatType()), T.StructField("longitude", T.FloatType()),
       T.StructField("population", T.LongType())]
)
CURATED_COLUMNS = [f.name for f in CURATED.fields]
PARTITION_KEYS = ["areaName", "localObsDate"]

# Raw landed rows.
RAW = T.StructType([
    T.StructField("land_id", T.LongType()), T.StructField("raw_key", S),
    T.StructField("location_id", T.LongType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("body", S), T.StructField("landed_at", T.TimestampType()),
    T.StructField("fetch_date", T.DateType()),
])
