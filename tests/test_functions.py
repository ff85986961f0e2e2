import datetime as dt

from pyspark.sql import functions as F

from nestcurate.functions import as_float, as_int, as_long, parse_local_timestamp


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_local_time_accepts_one_or_two_digit_hours_and_any_case(spark):
    got = _one(spark, parse_local_timestamp, ["2022-06-25 9:05 PM", "2022-06-25 09:05 PM", "2022-06-25 9:05 pm"])
    assert got == [dt.datetime(2022, 6, 25, 21, 5)] * 3


def test_local_time_midnight_and_noon(spark):
    got = _one(spark, parse_local_timestamp, ["2022-06-25 12:00 AM", "2022-06-25 12:00 PM"])
    assert got == [dt.datetime(2022, 6, 25, 0, 0), dt.datetime(2022, 6, 25, 12, 0)]


def test_local_time_rejects_invalid_text(spark):
    bad = ["2022-06-25 13:05 PM", "2022-06-25 00:05 AM", "2022-02-30 9:05 PM", "2022-6-5 9:05 PM", "",
           "n/a", " 2022-06-25 9:05 PM", "2022-06-25 9:05 PM ", None]
    assert _one(spark, parse_local_timestamp, bad) == [None] * len(bad)


def test_local_time_ignores_session_zone_even_in_a_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Australia/Melbourne")
        got = _one(spark, parse_local_timestamp, ["2022-10-02 2:30 AM"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2022, 10, 2, 2, 30)]


def test_lenient_int_and_long(spark):
    vals = [" 12 ", "+5", "-7", "29.92", "1e3", "", "3000000000", "abc", None]
    assert _one(spark, as_int, vals) == [12, 5, -7, None, None, None, None, None, None]
    assert _one(spark, as_long, vals) == [12, 5, -7, None, None, None, 3000000000, None, None]


def test_lenient_float(spark):
    got = _one(spark, as_float, ["1e3", " 0.125 ", "-2.5", ".5", "1.", "abc", "", "NaN", "Infinity"])
    assert got == [1000.0, 0.125, -2.5, 0.5, 1.0, None, None, None, None]
