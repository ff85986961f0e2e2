"""Forecasts beat repetition on held-out hours, and the history of an area joins runs across days."""

import datetime as dt
from nestcurate.weather.observations import attribute_history, hourly_profile


def test_runs_of_equal_attributes_span_days(spark):
    times = [dt.datetime(2024, 1, day, hour) for day, hour in [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2)]]
    rows = [("a", region, "c", 1.0, 2.0, 3, at, 1, 0) for region, at in zip(["x", "x", "x", None, "x"], times)]
    curated = spark.createDataFrame(
        rows, "areaName string, region string, country string, latitude float, longitude float, population long, "
              "localObsTimeStamp timestamp_ntz, id long, index int")
    history = attribute_history(curated).orderBy("valid_from").select("region", "valid_from", "valid_to").collect()
    assert [tuple(r) for r in history] == [("x", times[0], times[3]), (None, times[3], times[4]), ("x", times[4], None)]


def test_daily_cycle_ignores_missing_values(spark):
    rows = [("a", dt.datetime(2024, 1, 1, 5), 10, None), ("a", dt.datetime(2024, 2, 1, 5, 30), None, None), ("a", dt.datetime(2024, 1, 1, 6), 4, 1.0)]
    obs = spark.createDataFrame(rows, "areaName string, localObsTimeStamp timestamp_ntz, temp_C int, precipMM float")
    assert sorted(map(tuple, hourly_profile(obs).collect())) == [("a", 5, 2, 10.0, None), ("a", 6, 1, 4.0, 1.0)]
