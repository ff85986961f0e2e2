"""Components against a brute-force closure; stratified samples by their guarantees."""

from collections import defaultdict

from pyspark.sql import functions as F

from nestcurate.operators.graph import bipartite_components
from nestcurate.plans.landings import sample_raw_per_location
from oracle import tables_dir


def _brute(edges):
    by_area = defaultdict(set)
    for loc, area in edges:
        if area is not None:
            by_area[area].add(loc)
    comp = {loc: loc for loc, _ in edges}
    changed = True
    while changed:
        changed = False
        for locs in by_area.values():
            m = min(comp[x] for x in locs)
            for x in locs:
                if comp[x] != m:
                    comp[x], changed = m, True
    return comp


def test_components_match_brute_force(spark):
    # A chain 1-a-2-b-3, a pair 4-c-5, a loner 6 with no usable name, and a repeated edge.
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "c"), (6, None), (1, "a")]
    df = spark.createDataFrame(edges, "location_id long, areaName string")
    got = {r["location_id"]: r["component"] for r in bipartite_components(df, "location_id", "areaName").collect()}
    assert got == _brute(edges)


def test_a_long_chain_is_one_component(spark):
    edges = [(i, str(i)) for i in range(300)] + [(i + 1, str(i)) for i in range(300)]
    df = spark.createDataFrame(edges, "location_id long, areaName string")
    got = {r["location_id"]: r["component"] for r in bipartite_components(df, "location_id", "areaName").collect()}
    assert got == dict.fromkeys(range(301), 0)


def test_sample_takes_min_k_distinct_per_stratum(spark):
    folder = tables_dir("sf0.01")
    sample = sample_raw_per_location(spark, folder, seed=11)
    raw = spark.read.parquet(f"{folder}/wx_raw.parquet")
    sizes = {r[0]: r[1] for r in raw.groupBy("location_id").agg(F.count_distinct("land_id")).collect()}
    got = defaultdict(list)
    for r in sample.collect():
        got[r["location_id"]].append(r["land_id"])
    assert set(got) == set(sizes)
    for loc, ids in got.items():
        assert len(ids) == len(set(ids)) == min(5, sizes[loc])
