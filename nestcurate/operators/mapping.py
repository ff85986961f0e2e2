"""Select, rename and cast in one step, discarding everything else."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestcurate.functions.casts import lenient_cast, local_date, parse_local_timestamp
from nestcurate.operators.nested import col_of, unquote


def mapped_column(source: str, target: str, type_name: str, df: DataFrame):
    name = unquote(source)
    if name not in df.columns:
        # A source column that is absent becomes a typed null.
        base_type = {"date_of_timestamp": "date", "long": "bigint"}.get(type_name, type_name)
        return F.lit(None).cast("timestamp_ntz" if base_type == "timestamp" else base_type).alias(target)
    c = col_of(name)
    if type_name == "date_of_timestamp":
        return local_date(parse_local_timestamp(c.cast("string"))).alias(target)
    if type_name in ("long", "int", "integer", "bigint") and dict(df.dtypes)[name] in ("bigint", "int"):
        return c.cast("bigint" if type_name in ("long", "bigint") else "int").alias(target)
    return lenient_cast(c, type_name).alias(target)


def apply_mapping(df: DataFrame, mappings: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One ``select`` of lenient casts: ``(source, target, type)`` per output column.

    ``type`` is int, long, float, double, string, date, timestamp (wall time
    ``yyyy-MM-dd h:mm a`` read as TIMESTAMP_NTZ) or ``date_of_timestamp`` (the
    date of such a wall time). Bad text becomes null, never an error.
    """
    return df.select(*[mapped_column(s, t, ty, df) for s, t, ty in mappings])
