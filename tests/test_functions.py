"""Column functions on edge-case text; the values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    duration_minutes,
    exact_cents,
    exact_double,
    exact_int,
    parse_fixed,
    parse_lenient,
    rounded_ratio,
    truncated_int,
    utc_date,
)

TRUNCATED = [
    ("2.50", 2), (".70", 0), ("-0.50", 0), ("-7.80", -7), ("17", 17), ("17.", 17), (" 9.50 ", 9),
    ("+5", 5), ("-.5", 0), ("0", 0), ("8894306.69", 8894306), ("99999999999.5", None), ("1e2", None),
    (".", None), ("", None), ("abc", None), ("trip_distance", None), ("1.2.3", None), (None, None),
    ("37096980\u2028", None), ("12\x85", None),
]
CENTS = [
    ("12.35", "12.35"), ("12.3", "12.30"), ("17", "17.00"), (".70", "0.70"), (" 9.50 ", "9.50"),
    ("-0.30", "-0.30"), ("12.345", None), ("1e2", None), ("", None), ("total_amount", None), (None, None),
]
INTS = [("1", 1), ("2", 2), (" 6 ", 6), ("-3", -3), ("1.0", None), ("VendorID", None), (None, None)]
DOUBLES = [("-73.98174285888672", -73.98174285888672), ("0", 0.0), ("40.75", 40.75), ("NaN", None),
           ("1e5", None), ("x", None)]


def _column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("fn,cases", [(truncated_int, TRUNCATED), (exact_int, INTS), (exact_double, DOUBLES)])
def test_number_text(spark, fn, cases):
    assert _column(spark, [c[0] for c in cases], fn) == [c[1] for c in cases]


def test_cents_keep_two_decimals(spark):
    got = _column(spark, [c[0] for c in CENTS], exact_cents)
    assert [None if g is None else str(g) for g in got] == [c[1] for c in CENTS]


FIXED = [
    ("2016-03-01 08:00:00", dt.datetime(2016, 3, 1, 8, 0, 0)),
    ("2016-02-29 23:59:59", dt.datetime(2016, 2, 29, 23, 59, 59)),
    ("2016-02-30 09:05:00", None), ("0000-00-00 00:00:00", None), ("2016-03-01 24:00:00", None),
    ("2016-03-01 23:59:60", None), ("2016-03-03T14:00:00", None), ("2016-03-15 14:17:30.000", None),
    ("2016-3-5 8:04:7", None), ("2016-03-26", None), (" 2016-03-01 08:00:00", None), ("N/A", None),
    ("31/03/2016 10:15", None), ("2016-03-01 08:00:00\n", None), (None, None),
]
LENIENT = [
    ("2016-03-01 08:00:00", dt.datetime(2016, 3, 1, 8, 0, 0)),
    ("2016-03-03T14:00:00", dt.datetime(2016, 3, 3, 14, 0, 0)),
    ("2016-03-15 14:17:30.000", dt.datetime(2016, 3, 15, 14, 17, 30)),
    ("2016-03-25 22:16:07.5", dt.datetime(2016, 3, 25, 22, 16, 7, 500000)),
    ("2016-03-23 21:23:32.250", dt.datetime(2016, 3, 23, 21, 23, 32, 250000)),
    ("2016-03-23 21:23:32.000001", dt.datetime(2016, 3, 23, 21, 23, 32, 1)),
    ("2016-3-5 8:04:7", dt.datetime(2016, 3, 5, 8, 4, 7)),
    ("2016-03-26", dt.datetime(2016, 3, 26)),
    (" 2016-03-01 08:00:00 ", dt.datetime(2016, 3, 1, 8, 0, 0)),
    ("2016-02-30 09:05:00", None), ("0000-00-00 00:00:00", None), ("2016-03-01 23:59:60", None),
    ("2016-03-01 08:00", None), ("2016-03", None), ("2016", None), ("2016-03-01 08:00:00.1234567", None),
    ("not-a-time", None), ("31/03/2016 10:15", None), (None, None),
]


@pytest.mark.parametrize("fn,cases", [(parse_fixed, FIXED), (parse_lenient, LENIENT)])
def test_timestamps_are_utc_wall_clock_in_any_session_zone(spark, fn, cases):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(c[0],) for c in cases], "v string")
            got = [r[0] for r in df.select(F.unix_micros(fn(F.col("v")))).collect()]
            want = [
                None if c[1] is None
                else (c[1] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
                for c in cases
            ]
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_dates_and_durations(spark):
    rows = [
        ("2016-03-01 23:50:00", "2016-03-02 00:05:00"),  # over midnight: dated by pickup
        ("2016-03-13 01:55:00", "2016-03-13 03:05:00"),  # US clock-change night: 70 minutes in UTC
        ("2016-03-02 10:00:00", "2016-03-02 09:55:00"),  # negative
        ("2016-03-02 10:00:00.9", "2016-03-02 10:00:01.1"),  # fractions dropped first: one second
        (None, "2016-03-02 09:55:00"),
    ]
    df = spark.createDataFrame(rows, "p string, d string").select(
        parse_lenient("p").alias("p"), parse_lenient("d").alias("d")
    )
    got = df.select(utc_date("p").alias("day"), duration_minutes("p", "d").alias("m")).collect()
    assert [(str(r.day) if r.day else None, r.m) for r in got] == [
        ("2016-03-01", 15.0), ("2016-03-13", 70.0), ("2016-03-02", -5.0), ("2016-03-02", 1 / 60), (None, None)
    ]


def test_rounding_is_half_up_on_exact_ratios(spark):
    cases = [(1005, 1000, 2, 1.01), (2, 3, 3, 0.667), (1, 8, 2, 0.13), (-1, 8, 2, -0.13), (59, 4, 2, 14.75),
             (370, 3, 3, 123.333), (10**15 + 1, 2, 0, 5 * 10**14 + 1.0)]
    df = spark.createDataFrame([(n, d) for n, d, _, _ in cases], "n long, d long")
    for (n, d, k, want), row in zip(cases, df.collect()):
        got = spark.createDataFrame([row], "n long, d long").select(
            rounded_ratio(F.col("n"), F.col("d"), k)
        ).first()[0]
        assert got == want, (n, d, k)
