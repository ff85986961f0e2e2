"""Live rounds, key migration, recovery, distances and the forecast table on small made-up tables."""

import datetime as dt
import hashlib
import json
import time
import uuid

import pyarrow as pa

from nestcurate.plans import  landings
from nestcurate.weather import schema as W

NOON = dt.datetime(2024, 3, 1, 12)


def document(area=None, lat="0", lon="0", **fields):
    place = {"areaName": [{"value": area}], "country": [{}], "region": [{}], "latitude": lat, "longitude": lon}
    return json.dumps({"current_condition": [{"temp_C": "1", "weatherDesc": [{}]}], "nearest_area": [place], **fields})


def landed(spark, *rows):
    """Rows of ``(land_id, key, location, minute landed, body)``."""
    return spark.createDataFrame(
        [(i, key, place, NOON, body, NOON + dt.timedelta(minutes=minute), NOON.date()) for i, key, place, minute, body in rows], W.RAW)


def triples(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_distances_from_the_configured_position(spark):
    raw = landed(spark, (1, "a", 1, 0, document("x", "0", "90")), (2, "b", 1, 0, document("x", " 0.0 ", "0")), (3, "c", 1, 0, document("x", "n/a", "0")),
                 (4, "d", 2, 0, document("x", "48.8566", "2.3522")), (5, "e", None, 0, document("x")), (6, "f", 4, 0, document("x")))
    locations = spark.createDataFrame([(1, "p", 0.0, 0.0), (2, "q", 51.5074, -0.1278), (3, "none", 1.0, 1.0), (4, "unset", None, 1.0)],
                                      "location_id long, query string, latitude double, longitude double")
    got = {r["location_id"]: r for r in landings.location_distances(raw, locations).collect()}
    quarter = 6371 * 3.141592653589793 / 2
    assert set(got) == {1, 2, 3}
    assert got[1]["docs"] == 2 and abs(got[1]["max_km"] - quarter) < 1e-6 and abs(got[1]["mean_km"] - quarter / 2) < 1e-6
    assert abs(got[2]["max_km"] - 343.6) < 0.5  # London to Paris
    assert tuple(got[3])[1:] == ("none", 0, None, None)
