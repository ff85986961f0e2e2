"""The flagship transformation: landed raw rows to the typed 26-column observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from nestcurate.operators.mapping import apply_mapping
from nestcurate.weather import schema as W
from nestcurate.weather.documents import current_documents, flatten_documents, parsed_rows


def type_observations(flat: DataFrame) -> DataFrame:
    """Apply the curated mapping to text flat rows."""
    return apply_mapping(flat, W.CURATED_MAPPING)


def curate_documents(docs: DataFrame) -> DataFrame:
    """Parsed documents (``land_id``, ``doc``) to curated rows: flatten, parse time, cast."""
    return type_observations(flatten_documents(docs))


def curate_observations(raw: DataFrame) -> DataFrame:
    """Current documents of the landed rows as the curated observation table.

    One row per condition x description x area x name x country x region;
    ``id`` is the document's ``land_id`` and ``index`` the region position.
    One shuffle (the per-key choice of the current put, after parsing only
    the needed fields); everything after it runs inside the same tasks.
    """
    return curate_documents(current_documents(raw, W.CURATION_DOCUMENT, keep=("land_id",)))


def curate_every_row(raw: DataFrame) -> DataFrame:
    """Curate each landed row on its own, replays and later puts included (no shuffle)."""
    return curate_documents(parsed_rows(raw, W.CURATION_DOCUMENT, keep=("land_id",)))


def curate_with_lineage(raw: DataFrame, extras: tuple[str, ...] = ("landed_at", "location_id", "event_time")) -> DataFrame:
    """The curated table plus columns of each row's landed document (no join back needed)."""
    from nestcurate.operators.mapping import mapped_column

    docs = current_documents(raw, W.CURATION_DOCUMENT, keep=("land_id", *extras))
    flat = flatten_documents(docs, keep=extras)
    return flat.select(*[mapped_column(s, t, ty, flat) for s, t, ty in W.CURATED_MAPPING], *extras)


def curate_with_measures(raw: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """The curated table plus further whole-number fields of each row's current_condition element."""
    conditions = W.CURATION_DOCUMENT["current_condition"].dataType.elementType
    wider = T.StructType([*conditions, *[T.StructField(m, T.StringType()) for m in measures]])
    schema = T.StructType([T.StructField("current_condition", T.ArrayType(wider)), W.CURATION_DOCUMENT["nearest_area"]])
    flat = flatten_documents(current_documents(raw, schema, keep=("land_id",)), keep=tuple(f"c.{m}" for m in measures))
    return apply_mapping(flat, [*W.CURATED_MAPPING, *[(m, m, "int") for m in measures]])
