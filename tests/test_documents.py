"""Schema discovery, quarantine and duplicate detection on small documents with known results."""

import datetime as dt
import json
import uuid

from nestcurate.operators import schema as S
from nestcurate.plans import documents

MOMENT = dt.datetime(2024, 11, 1)


def landed(spark, tmp_path, bodies):
    """A folder whose landed table holds one object per body."""
    rows = [(i, f"k{i}", 1, MOMENT, body, MOMENT, MOMENT.date()) for i, body in enumerate(bodies)]
    columns = ("land_id long, raw_key string, location_id long, event_time timestamp, body string, "
               "landed_at timestamp, fetch_date date")
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "wx_raw.parquet"))
    return str(tmp_path)


def pairs(df):
    return {tuple(row) for row in df.collect()}


AREA = '"nearest_area": [{"areaName": [{"value": "A"}], "country": [{"value": "C"}], "region": [{"value": "R"}]}, "stray"]'


def condition(temp, stray=""):
    return f'{{"temp_C": "{temp}", "humidity": 7, "weatherDesc": [{{"value": "d"}}]{stray}}}'


def test_unused_fields_go_whatever_the_document_holds(spark, tmp_path):
    bodies = ['{"weather": [1], "request": 2, "a": 1.50, "a": 12345678901234567890123, "b": {"weather": null}}',
              '{"current_condition": [{"weatherIconUrl": [], "x": "é"}, 5], "nearest_area": {"weatherUrl": 1}, "n": 1e2}', "[1]", "{}"]
    rows = dict(pairs(documents.drop_unused_fields(spark, landed(spark, tmp_path, bodies))))
    assert {key: json.loads(doc) for key, doc in rows.items()} == {
        0: {"a": 12345678901234567890123, "b": {"weather": None}},
        1: {"current_condition": [{"x": "é"}, 5], "nearest_area": {"weatherUrl": 1}, "n": 100}, 3: {}}


def landed_on(day, *bodies):
    """Landed rows of one day in March 2024, one object per body."""
    moment = dt.datetime(2024, 3, day, 5)
    return [(day * 100 + i, f"k{day}-{i}", 1, moment, body, moment, moment.date()) for i, body in enumerate(bodies)]


ROW = ("land_id long, raw_key string, location_id long, event_time timestamp, body string, "
       "landed_at timestamp, fetch_date date")
