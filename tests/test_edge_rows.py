"""Rows at the edges: unnamed areas in stored partitions, odd bodies, and values just past a limit."""

import datetime as dt

from pyspark.sql import functions as F

from nestcurate.functions.casts import parse_local_timestamp
from nestcurate.plans.landings import late_landings
from nestcurate.weather import schema as W

DAY = dt.date(2024, 3, 2)


def observations(spark, areas, hour, day=DAY):
    rows = [(i, area, dt.datetime(day.year, day.month, day.day, hour), day) for i, area in enumerate(areas)]
    some = spark.createDataFrame(rows, "id long, areaName string, localObsTimeStamp timestamp_ntz, localObsDate date")
    return some.select(*[F.col(f.name) if f.name in some.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in W.CURATED.fields])


def test_a_time_followed_by_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2024-01-01 1:05 PM",), ("2024-01-01 1:05 PM\n",)], "t string")
    assert [r[0] for r in df.select(parse_local_timestamp("t")).collect()] == [dt.datetime(2024, 1, 1, 13, 5), None]


def test_half_a_second_past_the_hour_is_late(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, start, start + dt.timedelta(seconds=3600), start.date()), (2, start, start + dt.timedelta(seconds=3600.5), start.date())]
    spark.createDataFrame(rows, "land_id long, event_time timestamp, landed_at timestamp, fetch_date date").write.parquet(
        str(tmp_path / "wx_raw.parquet"))
    assert [tuple(r)[1:] for r in late_landings(spark, str(tmp_path)).collect()] == [(2, 1, 3600)]
