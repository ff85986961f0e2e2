"""Nested-data reshaping: flatten structs, split arrays into joinable tables, rejoin.

Everything here is a schema walk that emits native column expressions and
generators. No operator shuffles; each child table is a lazy chain of
``posexplode`` over its parent, so a caller that uses several tables of one
split should persist the input first.

Naming for the split tables: the root table is ``<name>``; the table for the
array at path ``p`` is ``<name>_<p>``, where an element is addressed as
``<p>.val`` and nested arrays extend the path (``nearest_area.val.areaName``).
In a parent the array column keeps its name and holds the key of its child
rows: the document key for a top-level array, ``<parent id>/<parent index>``
below that.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VAL = "val"


def quote(name: str) -> str:
    """Backtick-quote a column name that may hold dots."""
    return "`" + name.replace("`", "``") + "`"


def unquote(name: str) -> str:
    """Strip one level of backticks, as drop lists are often written quoted."""
    if len(name) >= 2 and name[0] == "`" and name[-1] == "`":
        return name[1:-1].replace("``", "`")
    return name


def col_of(name: str) -> Column:
    return F.col(quote(name))


def _flatten_struct_cols(c: Column, dtype: T.DataType, name: str, sep: str) -> list[Column]:
    if isinstance(dtype, T.StructType):
        out: list[Column] = []
        for f in dtype.fields:
            out += _flatten_struct_cols(c.getField(f.name), f.dataType, name + sep + f.name, sep)
        return out
    return [c.alias(name)]


def flatten_structs(df: DataFrame, sep: str = ".") -> DataFrame:
    """Lift struct fields, at any depth, to top-level columns named ``a<sep>b``.

    Arrays are left as they are. One ``select``; no data moves.
    """
    cols: list[Column] = []
    for f in df.schema.fields:
        cols += _flatten_struct_cols(col_of(f.name), f.dataType, f.name, sep)
    return df.select(*cols)


@dataclass
class _Array:
    path: str  # dotted source path, ".val" between array levels
    column: Column  # the array, evaluated on the parent frame
    dtype: T.ArrayType
    key: Column  # key of its child rows, evaluated on the parent frame


def _split_value(
    c: Column, dtype: T.DataType, path: str, key: Column, sep: str
) -> tuple[list[Column], list[Column], list[_Array]]:
    """Columns for one value: (scalar columns, array-key columns, arrays to split)."""
    out_name = path.replace(".", sep)
    if isinstance(dtype, T.StructType):
        scalars: list[Column] = []
        keys: list[Column] = []
        arrays: list[_Array] = []
        for f in dtype.fields:
            s, k, a = _split_value(c.getField(f.name), f.dataType, path + "." + f.name, key, sep)
            scalars += s
            keys += k
            arrays += a
        return scalars, keys, arrays
    if isinstance(dtype, T.ArrayType):
        key_col = F.when(c.isNotNull(), key.cast("string") if _nested(path) else key).alias(out_name)
        return [], [key_col], [_Array(path, c, dtype, key)]
    return [c.alias(out_name)], [], []


def _nested(path: str) -> bool:
    return ("." + VAL + ".") in ("." + path + ".") or path.endswith("." + VAL)


def _child(frame: DataFrame, arr: _Array, name: str, sep: str, out: dict[str, DataFrame], keep_empty: bool) -> None:
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = frame.select(arr.key.alias("id"), explode(arr.column).alias("index", "__v"))
    if keep_empty:
        exploded = exploded.where(F.col("id").isNotNull())
    elem_path = arr.path + "." + VAL
    child_key = F.concat(F.col("id").cast("string"), F.lit("/"), F.col("index").cast("string"))
    scalars, keys, arrays = _split_value(F.col("__v"), arr.dtype.elementType, elem_path, child_key, sep)
    out[name + "_" + arr.path] = exploded.select("id", "index", *scalars, *keys)
    for a in arrays:
        _child(exploded, a, name, sep, out, keep_empty)


def relationalize(
    df: DataFrame, key: str, name: str = "root", sep: str = ".", keep_empty: bool = False
) -> dict[str, DataFrame]:
    """Split a nested frame into a root table and one table per array path, at any depth.

    ``key`` must identify a row of ``df``. Child tables carry ``id`` (the key
    of their parent) and ``index`` (zero-based position). Empty, null or
    missing arrays give no child rows unless ``keep_empty``.
    """
    scalars: list[Column] = []
    keys: list[Column] = []
    arrays: list[_Array] = []
    for f in df.schema.fields:
        if f.name == key:
            continue
        s, k, a = _split_value(col_of(f.name), f.dataType, f.name, col_of(key), sep)
        scalars += s
        keys += k
        arrays += a
    tables: dict[str, DataFrame] = {name: df.select(col_of(key), *scalars, *keys)}
    for a in arrays:
        _child(df, a, name, sep, tables, keep_empty)
    return tables


def join_frames(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_name: str = "left", how: str = "inner"
) -> DataFrame:
    """Equi-join keeping both keys; clashing left columns get ``<left_name>.`` as a prefix."""
    clash = set(left.columns) & set(right.columns)
    renamed = left.select(*[col_of(c).alias(f"{left_name}.{c}" if c in clash else c) for c in left.columns])
    lk = f"{left_name}.{left_key}" if left_key in clash else left_key
    return renamed.join(right, renamed[quote(lk)] == right[quote(right_key)], how)


def explode_paths(df: DataFrame, steps: list[tuple[str, str]], keep_empty: bool = False) -> DataFrame:
    """Chain one generator per array path: each step is ``(alias, path)``.

    A path starts at a column of ``df`` or at the alias of an earlier step, so
    ``[("c", "current_condition"), ("d", "c.weatherDesc")]`` yields one row per
    condition and description. Each alias gets ``<alias>_pos`` too. Empty, null
    or missing arrays drop the row unless ``keep_empty``. No shuffle: the rows
    of one input row never leave its task.
    """
    out = df
    for alias, path in steps:
        head, *rest = path.split(".")
        c = col_of(head)
        for part in rest:
            c = c.getField(part)
        kept = [col_of(n) for n in out.columns]
        # posexplode_outer plus a null filter keeps the parse below a single expression.
        out = out.select(*kept, F.posexplode_outer(c).alias(f"{alias}_pos", alias))
        if not keep_empty:
            out = out.where(F.col(f"{alias}_pos").isNotNull())
    return out


def _drop_in(c: Column, dtype: T.DataType, parts: list[str]) -> Column:
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: _drop_in(x, dtype.elementType, parts))
    if not isinstance(dtype, T.StructType):
        return c
    head = parts[0].removesuffix("[]")
    if head not in dtype.fieldNames():
        return c
    if len(parts) == 1:
        return c.dropFields(quote(head)) if len(dtype.fields) > 1 else F.lit(None).cast(T.StructType([]))
    child = dtype[head].dataType
    return c.withField(quote(head), _drop_in(c.getField(head), child, parts[1:]))


def drop_fields(df: DataFrame, paths: list[str]) -> DataFrame:
    """Remove fields at any depth. ``a.b`` reaches into structs, ``a[].b`` into arrays.

    A name written in backticks is one literal name, dots included; a path
    that is absent changes nothing.
    """
    out = df
    for raw in paths:
        p = raw.strip()
        if p.startswith("`") and p.endswith("`"):
            if unquote(p) in out.columns:
                out = out.drop(unquote(p))
            continue
        parts = p.split(".")
        head = parts[0].removesuffix("[]")
        if head not in out.columns:
            continue
        if len(parts) == 1:
            out = out.drop(head)
            continue
        dtype = out.schema[head].dataType
        out = out.withColumn(head, _drop_in(col_of(head), dtype, parts[1:]))
    return out
