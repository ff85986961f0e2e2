"""Nested reshaping on small documents built here, including odd shapes."""

from collections import Counter

from nestcurate.operators.nested import (
    drop_fields,
    explode_paths,
    flatten_structs,
    join_frames,
    relationalize,
)
from nestcurate.weather import schema as W
from nestcurate.weather.documents import flatten_documents, with_document

# Made-up documents: two descriptions and two regions, an empty description list,
# a missing area list, and a body that is not an object.
BODIES = [
    (1, '{"current_condition":[{"temp_C":"5","weatherDesc":[{"value":"Sunny"},{"value":"Sunny"}]}],'
        '"nearest_area":[{"areaName":[{"value":"A"}],"country":[{"value":"C"}],"region":[{"value":"R1"},{"value":"R2"}],'
        '"latitude":"1.5","longitude":"2","population":"10"}]}'),
    (2, '{"current_condition":[{"temp_C":"6","weatherDesc":[]}],"nearest_area":[{"areaName":[{"value":"B"}],'
        '"country":[{"value":"C"}],"region":[{"value":"R"}]}]}'),
    (3, '{"current_condition":[{"temp_C":"7","weatherDesc":[{"value":"Rain"}]}]}'),
    (4, '[{"current_condition":[]}]'),
]


def _docs(spark):
    raw = spark.createDataFrame(BODIES, "land_id long, body string")
    return with_document(raw, W.CURATION_DOCUMENT).where("doc IS NOT NULL").select("land_id", "doc")


def test_flatten_multiplies_repeats_and_drops_empty_branches(spark):
    rows = flatten_documents(_docs(spark)).collect()
    assert sorted((r["id"], r["index"], r["region"]) for r in rows) == [(1, 0, "R1"), (1, 0, "R1"), (1, 1, "R2"), (1, 1, "R2")]


def test_keep_empty_keeps_branches_with_nulls(spark):
    out = explode_paths(_docs(spark), [("c", "doc.current_condition"), ("d", "c.weatherDesc")], keep_empty=True)
    assert sorted(r["land_id"] for r in out.collect()) == [1, 1, 2, 3]


def test_relationalize_rejoin_equals_direct_flattening(spark):
    docs = _docs(spark)
    nested = docs.select("land_id", "doc.current_condition", "doc.nearest_area")
    t = relationalize(nested, "land_id")
    cond = join_frames(t["root_current_condition"], t["root_current_condition.val.weatherDesc"],
                       "current_condition.val.weatherDesc", "id", "c")
    area = join_frames(join_frames(join_frames(t["root_nearest_area"], t["root_nearest_area.val.areaName"],
                                               "nearest_area.val.areaName", "id", "a"),
                                   t["root_nearest_area.val.country"], "nearest_area.val.country", "id", "b"),
                       t["root_nearest_area.val.region"], "nearest_area.val.region", "id", "r")
    joined = join_frames(join_frames(t["root"], cond, "current_condition", "c.id", "root"), area, "nearest_area", "a.id", "x")
    rejoined = Counter((r["current_condition.val.temp_C"], r["nearest_area.val.region.val.value"], r["index"])
                       for r in joined.collect())
    direct = Counter((r["temp_C"], r["region"], r["index"]) for r in flatten_documents(docs).collect())
    assert rejoined == direct


def test_child_keys_link_nested_arrays(spark):
    nested = _docs(spark).select("land_id", "doc.current_condition")
    t = relationalize(nested, "land_id", sep="_")
    cond = {r["id"]: r["current_condition_val_weatherDesc"] for r in t["root_current_condition"].collect()}
    assert cond == {1: "1/0", 2: "2/0", 3: "3/0"}
    desc = sorted((r["id"], r["index"]) for r in t["root_current_condition.val.weatherDesc"].collect())
    assert desc == [("1/0", 0), ("1/0", 1), ("3/0", 0)]


def test_flatten_structs_and_drop_fields(spark):
    df = spark.createDataFrame([((1, (2, 3)), [(4, 5)])], "s struct<a:int,b:struct<c:int,d:int>>, arr array<struct<x:int,y:int>>")
    assert flatten_structs(df, "_").columns == ["s_a", "s_b_c", "s_b_d", "arr"]
    out = drop_fields(df, ["s.b.c", "arr[].y", "missing", "`not.there`"])
    assert out.schema.simpleString() == "struct<s:struct<a:int,b:struct<d:int>>,arr:array<struct<x:int>>>"
