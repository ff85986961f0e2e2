"""A stream split into batches, stopped and restarted, ends where one batch run ends."""

import datetime as dt
import json
from nestcurate.streaming import current
from nestcurate.weather import schema as W
from nestcurate.weather.observations import deduped_observations
from oracle import tables_dir


def put(number, key, minute, *reports):
    """A landed row whose document reports ``(area, hour, temperature)``; without reports its body is malformed."""
    documents = [{"localObsDateTime": f"2024-03-31 {hour}:00 PM", "temp_C": temp, "weatherDesc": [{}]} for _, hour, temp in reports]
    areas = [{"areaName": [{"value": area}], "country": [{}], "region": [{}]} for area, _, _ in reports]
    body = json.dumps({"current_condition": documents, "nearest_area": areas}) if reports else "{broken"
    landed = dt.datetime(2024, 4, 1, 12, minute)
    return number, f"weather_data_raw/{key}/2024-03-31T12:00:00Z.json", 1, landed, body, landed, landed.date()


def test_a_later_put_withdraws_what_its_object_reported(spark, tmp_path):
    first = put(1, "a", 1, ("X", 1, "10"))
    batches = [
        [first, put(2, "b", 0, ("X", 1, "20"))],
        [put(3, "a", 3)],  # malformed: the other document's observation takes the place
        [put(4, "b", 2, ("Y", 2, "30")), first],  # nothing is left for X; a replay changes nothing
        [put(5, "a", 2, ("X", 1, "50"))],  # landed before the malformed put, so it does not count
        [put(6, "c", 9, ("", 1, "60"), ("Y", 2, "70"))],
    ]
    expected = [{("X", 10)}, {("X", 20)}, {("Y", 30)}, {("Y", 30)}, {("Y", 60), ("Y", 70), ("", 60), ("", 70)}]
    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    for batch, rows in zip(batches, expected):
        spark.createDataFrame(batch, W.RAW).coalesce(1).write.mode("append").parquet(src)
        current.keep_current(spark, src, out, ck)
        got = current.read_current(spark, out)
        want = deduped_observations(spark.read.schema(W.RAW).parquet(src))
        assert got.columns == want.columns and sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
        assert {(r["areaName"], r["temp_C"]) for r in got.collect()} == rows


def test_current_observations_do_not_depend_on_order_or_batches(spark, tmp_path):
    raw = spark.read.parquet(f"{tables_dir('sf0.001')}/wx_raw.parquet")
    src, out, ck = (str(tmp_path / name) for name in ("src", "out", "ck"))
    for part in raw.randomSplit([1.0] * 4, seed=8):
        part.coalesce(1).write.mode("append").parquet(src)
    current.keep_current(spark, src, out, ck, max_files=3)
    assert len(list((tmp_path / "out" / "current").glob("batch=*"))) == 2
    assert sorted(map(str, current.read_current(spark, out).collect())) == sorted(map(str, deduped_observations(raw).collect()))
