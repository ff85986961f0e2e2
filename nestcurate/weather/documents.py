"""From landed raw rows to parsed current documents and their flat rows.

A landed row is current when it is the last put of its ``raw_key``: latest
``landed_at``, ties to the larger ``land_id``. Only then is its body checked:
a document is a body that parses as exactly one JSON object.

Bodies are parsed against a declared schema *before* the per-key shuffle, so
the exchange carries only the fields a query needs, never whole bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestcurate.operators.dedupe import latest_per_key
from nestcurate.operators.nested import explode_paths
from nestcurate.operators.schema import type_text
from nestcurate.weather import schema as W

JSON_OBJECT_START = r"^[ \t\r\n]*\{"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_whole(body: Column, schema: T.StructType) -> Column:
    """``struct(body, end, corrupt)``: the text read against ``schema``; ``end`` is true only if it is one JSON value.

    The text is read as a member of an object whose last member must be
    reached: anything after the value then breaks the parse, while a value of
    an unexpected type only makes its own field null. ``corrupt`` holds the
    text when anything in it did not fit.
    """
    whole = T.StructType([T.StructField("body", schema), T.StructField("end", T.BooleanType()), T.StructField(W.CORRUPT, W.S)])
    return F.from_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":true}')), whole, STRICT)


def with_document(rows: DataFrame, schema: T.StructType, body: str = "body", name: str = "doc") -> DataFrame:
    """``rows`` with the document in ``body`` read against ``schema``: null unless the text is exactly one JSON object.

    One parse reads almost every body. It gives up a whole array for one
    element of another type, so a body with anything that did not fit is read
    again value by value, where a wrong element is null and costs only itself.
    That reading refuses repeated keys; a body that has both keeps the first reading.
    """
    read = rows.withColumn("__read", read_whole(F.col(body), schema))
    by_value = F.try_variant_get(F.try_parse_json(body), "$", type_text(schema))
    whole, first = F.col("__read.end") & F.col(body).rlike(JSON_OBJECT_START), F.col("__read.body")
    document = F.when(whole, F.when(F.col("__read")[W.CORRUPT].isNull(), first).otherwise(F.coalesce(by_value, first)))
    return read.withColumn(name, document).drop("__read")


def only_objects(rows: DataFrame, body: str = "body") -> DataFrame:
    """The rows whose ``body`` is exactly one JSON object, whatever its fields."""
    return rows.where(F.col(body).rlike(JSON_OBJECT_START) & read_whole(F.col(body), T.StructType([]))["end"])


def current_rows(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per ``raw_key`` its last put, every stored column kept; bodies unchecked."""
    cols = columns or raw.columns
    return latest_per_key(raw, ["raw_key"], ["landed_at", "land_id"], cols)


def current_documents(
    raw: DataFrame,
    schema: T.StructType = W.CURATION_DOCUMENT,
    keep: tuple[str, ...] = ("land_id", "location_id", "event_time", "landed_at", "fetch_date"),
) -> DataFrame:
    """Current documents parsed against ``schema``: ``keep`` columns plus ``doc``.

    The parse happens before the shuffle, on every landed row; the shuffle then
    moves only the parsed fields the schema asks for.
    """
    base = list(dict.fromkeys(["raw_key", "landed_at", "land_id", *keep]))
    parsed = with_document(raw.select(*base, "body"), schema).drop("body")
    latest = latest_per_key(parsed, ["raw_key"], ["landed_at", "land_id"], [*base, "doc"])
    return latest.where(F.col("doc").isNotNull()).select(*keep, "doc")


def parsed_rows(raw: DataFrame, schema: T.StructType = W.CURATION_DOCUMENT,
                keep: tuple[str, ...] = ("land_id",)) -> DataFrame:
    """Every landed row (no choice per key) parsed, keeping only JSON objects."""
    return with_document(raw.select(*keep, "body"), schema).where(F.col("doc").isNotNull()).select(*keep, "doc")


# ----------------------------------------------------------------- flat rows (text)
CONDITION_STEPS = [("c", "doc.current_condition"), ("d", "c.weatherDesc")]
AREA_STEPS = [("a", "doc.nearest_area"), ("n", "a.areaName"), ("co", "a.country"), ("r", "a.region")]


def _condition_cols() -> list[Column]:
    return [F.col("c").getField(f).alias(f) for f in ["localObsDateTime", *W.CONDITION_MEASURES]]


def _area_cols() -> list[Column]:
    return [
        F.col("n").getField("value").alias("areaName"),
        F.col("r").getField("value").alias("region"),
        F.col("co").getField("value").alias("country"),
        *[F.col("a").getField(f).alias(f) for f in W.AREA_SCALARS],
    ]


def flatten_conditions(docs: DataFrame) -> DataFrame:
    """One row per (condition, description) of each document, fields as text."""
    rows = explode_paths(docs, CONDITION_STEPS)
    return rows.select(
        F.col("land_id").alias("id"),
        F.col("c_pos").cast("int").alias("index"),
        F.col("d_pos").cast("int").alias("desc_index"),
        *_condition_cols(),
        F.col("d").getField("value").alias("weatherDesc"),
    )


def flatten_areas(docs: DataFrame) -> DataFrame:
    """One row per (area, name, country, region) combination of each document, as text."""
    rows = explode_paths(docs, AREA_STEPS)
    return rows.select(
        F.col("land_id").alias("id"),
        F.col("a_pos").cast("int").alias("index"),
        F.col("n_pos").cast("int").alias("name_index"),
        F.col("co_pos").cast("int").alias("country_index"),
        F.col("r_pos").cast("int").alias("region_index"),
        F.col("n").getField("value").alias("areaName"),
        F.col("co").getField("value").alias("country"),
        F.col("r").getField("value").alias("region"),
        *[F.col("a").getField(f).alias(f) for f in W.AREA_SCALARS],
    )


FLAT_TEXT_COLUMNS = ["id", "index", "localObsDateTime", *W.CONDITION_MEASURES,
                     "areaName", "region", "country", *W.AREA_SCALARS]


def flatten_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every condition-description row paired with every area combination of its document.

    Six chained generators inside one task per input split: no join, no
    shuffle. ``index`` is the region element's position.
    """
    rows = explode_paths(docs, CONDITION_STEPS + AREA_STEPS)
    return rows.select(
        F.col("land_id").alias("id"),
        F.col("r_pos").cast("int").alias("index"),
        *_condition_cols(),
        *_area_cols(),
        *[F.col(k) for k in keep],
    )
