"""Schema discovery over JSON text columns: value paths, inferred types, drift and evolution.

Each task reads its documents once and walks them with an explicit stack, so
any depth is covered. What leaves a task is one row per path and kind found
in a batch, never the values, so the aggregation after it is small. Paths
join field names with ``.``; ``[]`` follows an array for its elements, e.g.
``current_condition[].weatherDesc[].value``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nestcurate.functions.json_text import read_object
from nestcurate.functions.text import utc_date
from nestcurate.operators.nested import quote

OBJECT, ARRAY, NULL = "object", "array", "null"
KINDS = {dict: OBJECT, list: ARRAY, str: "string", bool: "boolean", int: "number", float: "number", type(None): NULL}


FOUND = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("fractional", T.BooleanType()),
    T.StructField("within", T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()), T.StructField("kind", T.StringType())]))),
    T.StructField("docs", T.LongType()), T.StructField("found", T.LongType()),
])


def paths_in(document: dict) -> dict[tuple[str | None, str], list]:
    """``(path, kind) -> [values, any fraction, containers above]`` of one document, whose own path is None."""
    found: dict[tuple[str | None, str], list] = {}
    todo = [(None, document, ())]
    while todo:
        path, value, within = todo.pop()
        kind = KINDS[type(value)]
        entry = found.setdefault((path, kind), [0, False, within])
        entry[0] += 1
        entry[1] |= type(value) is float
        if kind in (OBJECT, ARRAY):
            inside = within if path is None else (*within, (path, kind))
            if kind == ARRAY:
                todo.extend((f"{path}[]", item, inside) for item in value)
            else:
                todo.extend((name if path is None else f"{path}.{name}", item, inside) for name, item in value.items())
    return found


def value_paths(rows: DataFrame, body: str, keep: list[str]) -> DataFrame:
    """The paths found in the JSON objects of column ``body``, one row per ``keep`` values, path and kind.

    ``docs`` counts the documents with such a value and ``found`` the values;
    ``fractional`` tells whether a number among them has a fraction or an
    exponent. ``within`` lists the containers above the path with the kind
    each must have. The row with a null path stands for the documents
    themselves. Other bodies are ignored.
    """
    def text(name: str | None) -> str | None:
        return None if name is None else name.encode("utf-8", "replace").decode("utf-8")

    def walk(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            total: dict[tuple, list] = {}
            for content, *kept in batch.itertuples(index=False, name=None):
                document = read_object(content, parse_int=len)  # of a whole number only the kind matters
                if document is None:
                    continue
                for (path, kind), (values, fraction, within) in paths_in(document).items():
                    entry = total.setdefault((*kept, path, kind), [False, within, 0, 0])
                    entry[0] |= fraction
                    entry[2] += 1
                    entry[3] += values
            yield pd.DataFrame(
                [(*key[:-2], text(key[-2]), key[-1], fraction, [{"path": text(p), "kind": k} for p, k in within], docs, values)
                 for key, (fraction, within, docs, values) in total.items()],
                columns=[*keep, *FOUND.names])

    found = T.StructType([*[rows.schema[k] for k in keep], *FOUND.fields])
    return rows.select(body, *keep).mapInPandas(walk, found).groupBy(*keep, "path", "kind").agg(
        F.bool_or("fractional").alias("fractional"), F.min("within").alias("within"),
        F.sum("docs").alias("docs"), F.sum("found").alias("found"))


def merged_types(paths: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``(path, data_type, within)`` under the merge rules, before the ancestor check; apart for each value of ``by``.

    Nulls add nothing and a path seen only as null is string; whole numbers
    with fractions give double; any other mix gives string.
    """
    by = by or []
    g = paths.where(F.col("path").isNotNull()).groupBy(*by, "path").agg(
        F.collect_set(F.when(F.col("kind") != NULL, F.col("kind"))).alias("kinds"),
        F.bool_or("fractional").alias("fractional"),
        F.min("within").alias("within"),
    )
    only = F.when(F.size("kinds") == 1, F.get("kinds", F.lit(0)))
    dtype = (
        F.when(only == OBJECT, F.lit("struct"))
        .when(only == ARRAY, F.lit("array"))
        .when(only == "boolean", F.lit("boolean"))
        .when(only == "number", F.when(F.col("fractional"), F.lit("double")).otherwise(F.lit("bigint")))
        .otherwise(F.lit("string"))
    )
    return g.select(*by, "path", dtype.alias("data_type"), "within")


def consistent(types: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Keep paths whose every ancestor was typed as the container its path implies."""
    by = by or []
    need = types.select(*by, "path", F.explode("within").alias("a")).select(
        *by, "path", F.col("a.path").alias("ap"), F.when(F.col("a.kind") == OBJECT, "struct").otherwise("array").alias("ak"))
    have = types.select(*by, F.col("path").alias("ap"), F.col("data_type").alias("at"))
    bad = need.join(have, [*by, "ap"]).where("ak <> at").select(*by, "path").distinct()
    return types.join(bad, [*by, "path"], "left_anti")


def infer_paths(paths: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Field paths and their inferred types, element markers (``x[]``) left out; apart for each value of ``by``."""
    t = consistent(merged_types(paths, by), by)
    return t.where(~F.col("path").endswith("[]")).select(*(by or []), "path", "data_type")


# ------------------------------------------------------------------ stored summary
#: What crawls have found: when each path first had a kind of value, and up to which landing time each crawl read.
SUMMARY = T.StructType([*FOUND.fields[:4], T.StructField("first_date", T.DateType()), T.StructField("until", T.TimestampType())])


def crawl(landed: DataFrame, folder: str, body: str = "body", landed_at: str = "landed_at") -> DataFrame:
    """Extend the summary of paths stored in ``folder`` by the documents landed since the last crawl; return it.

    Only those documents are walked. A summary has one row per path, kind of value and
    whether it had a fraction, with the date on which it was first seen, so it stays as
    small as the schema. Without new documents nothing is written. Rows with an earlier
    landing time than the last crawl reached are not looked at again.
    """
    spark = landed.sparkSession
    spark.createDataFrame([], SUMMARY).write.mode("ignore").parquet(folder)
    stored = spark.read.schema(SUMMARY).parquet(folder)
    until = stored.agg(F.max("until")).first()[0]
    # Rows of the last moment may have come after the crawl; reading some twice does no harm.
    new = landed if until is None else landed.where(F.col(landed_at) >= F.lit(until))
    reached = new.agg(F.max(landed_at)).first()[0]
    what = ["path", "kind", "fractional"]
    if reached is not None:
        walked = value_paths(new.select(body, utc_date(landed_at).alias("first_date")), body, ["first_date"]).groupBy(*what).agg(
            F.min("within").alias("within"), F.min("first_date").alias("first_date"))
        known = stored.select(*[F.col(c).alias(f"known_{c}") for c in what])
        # The document row, whose path is null, is always added: it says how far this crawl has read.
        added = walked.join(known, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in what], "left_anti") if until else walked
        marker = spark.createDataFrame([(None, OBJECT, False, [], None, reached)], SUMMARY)
        rows = added.withColumn("until", F.lit(None).cast("timestamp")).select(*SUMMARY.names)
        if reached != until or not rows.isEmpty():
            rows.unionByName(marker).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(SUMMARY).parquet(folder).groupBy(*what).agg(
        F.min("within").alias("within"), F.min("first_date").alias("first_date"))


def type_history(summary: DataFrame) -> DataFrame:
    """``(crawl_date, path, old_type, new_type)``: the dates on which a path appeared or changed its type."""
    dates = summary.agg(F.array_sort(F.collect_set("first_date")).alias("dates"))  # dates on which anything was new
    so_far = summary.join(F.broadcast(dates)).select(
        "path", "kind", "fractional", "within",
        F.explode(F.filter("dates", lambda d: d >= F.col("first_date"))).alias("crawl_date"))
    types = infer_paths(so_far, ["crawl_date"])
    before = F.lag("data_type").over(Window.partitionBy("path").orderBy("crawl_date"))
    return types.select("crawl_date", "path", before.alias("old_type"), F.col("data_type").alias("new_type")).where(
        ~F.col("old_type").eqNullSafe(F.col("new_type")))


# ------------------------------------------------------------------ schema objects
_LEAF = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(),
         "boolean": T.BooleanType(), "int": T.IntegerType(), "float": T.FloatType()}


def struct_from_paths(rows: list[tuple[str, str]]) -> T.StructType:
    """Build a Spark schema from ``(path, data_type)`` pairs (a schema-sized list, not data)."""
    types = dict(rows)

    def children(prefix: str) -> T.StructType:
        names = sorted({
            p[len(prefix):] for p in types
            if p.startswith(prefix) and "." not in p[len(prefix):] and "[]" not in p[len(prefix):]
        })
        return T.StructType([T.StructField(n, type_for(prefix + n)) for n in names])

    def type_for(path: str) -> T.DataType:
        t = types[path].lower()
        if t == "struct":
            # An object that was always empty has no fields to give; its text is kept.
            return children(path + ".") if any(p.startswith(path + ".") for p in types) else T.StringType()
        if t == "array":
            if any(p.startswith(path + "[].") for p in types):
                return T.ArrayType(children(path + "[]."))
            return T.ArrayType(T.StringType())
        return _LEAF.get(t, T.StringType())

    return children("")


def paths_of_type(dtype: T.DataType, prefix: str = "") -> list[tuple[str, str]]:
    """``(path, type name)`` for every field of a Spark type, in the path notation above."""
    out: list[tuple[str, str]] = []
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            p = f"{prefix}.{f.name}" if prefix else f.name
            out.append((p, _name(f.dataType)))
            out += paths_of_type(f.dataType, p)
    elif isinstance(dtype, T.ArrayType):
        out += paths_of_type(dtype.elementType, prefix + "[]") if isinstance(dtype.elementType, (T.StructType, T.ArrayType)) else []
    return out


def _name(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StructType):
        return "struct"
    if isinstance(dtype, T.ArrayType):
        return "array"
    return dtype.simpleString()


def type_text(dtype: T.DataType) -> str:
    """A Spark type as SQL text, every field name quoted."""
    if isinstance(dtype, T.StructType):
        return f"struct<{', '.join(f'{quote(f.name)}: {type_text(f.dataType)}' for f in dtype.fields)}>"
    if isinstance(dtype, T.ArrayType):
        return f"array<{type_text(dtype.elementType)}>"
    return dtype.simpleString()


def catalog_struct(spark: SparkSession, columns: list[tuple[str, str]]) -> T.StructType:
    """A stored catalog column list ``(name, Hive type text)`` as a Spark schema."""
    ddl = ", ".join(f"`{n}` {t}" for n, t in columns)
    return spark.createDataFrame([], ddl).schema


NUMERIC = {"bigint", "int", "double", "float", "smallint", "tinyint"}


def conformed_type(old: str | None, new: str | None) -> str:
    """The stored type after a change: added paths take the new type, retyped ones widen."""
    if old is None:
        return new or "string"
    if new is None or old.lower() == new.lower():
        return old
    return "double" if old.lower() in NUMERIC and new.lower() in NUMERIC else "string"


def schema_changes(stored: DataFrame, found: DataFrame) -> DataFrame:
    """``(path, change, old_type, new_type)`` for paths added, removed or retyped."""
    s = stored.select("path", F.col("data_type").alias("old_type"))
    f = found.select("path", F.col("data_type").alias("new_type"))
    j = s.join(f, "path", "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(F.lower("old_type") != F.lower("new_type"), F.lit("retyped"))
    )
    return j.select("path", change.alias("change"), "old_type", "new_type").where(F.col("change").isNotNull())
