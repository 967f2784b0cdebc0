"""Corrected records replace the trips they are close to; all trips are made up."""

import datetime as dt
from decimal import Decimal

from strata.plans.corrections import load_corrections
from strata.schema import COORDINATE_COLUMNS

SCHEMA = "VendorID int, pickup_ts timestamp, dropoff_ts timestamp, " + ", ".join(f"{c} double" for c in COORDINATE_COLUMNS) + ", total_amount decimal(18,2)"
START = dt.datetime(2016, 3, 1, 12)


def _trip(name, seconds=0, lon=-73.98, lat=40.75, vendor=1, days=0):
    """``name`` is the amount, by which the tests tell trips apart."""
    begin = START + dt.timedelta(days=days, seconds=seconds)
    return (vendor, begin, begin + dt.timedelta(minutes=10), lon, lat, -73.9, 40.7, Decimal(name))


def test_close_records_are_replaced_and_others_stay(spark, tmp_path):
    old = [
        _trip(1), _trip(1), _trip(2, seconds=60), _trip(3, seconds=61), _trip(4, lon=-73.98049), _trip(5, lon=-73.9806), _trip(6, vendor=2),
        _trip(7, lon=None), _trip(8, vendor=None), _trip(9, days=1), _trip(10, lon=None, days=2),
    ]
    new = [_trip(100), _trip(101, days=1, seconds=-60), _trip(102, lon=None, days=2, seconds=5), _trip(103, days=1, seconds=30)]
    daily = load_corrections(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), str(tmp_path))
    replaced = sorted(int(r.total_amount) for r in spark.read.parquet(f"{tmp_path}/replaced").collect())
    assert replaced == [1, 1, 2, 4, 9, 10]
    stored = sorted(int(r.total_amount) for r in spark.read.parquet(f"{tmp_path}/trips").collect())
    assert stored == [3, 5, 6, 7, 8, 100, 101, 102, 103]
    figures = {r.trip_date.day: (r.trip_count, r.total_revenue, r.replaced_count) for r in daily.collect()}
    assert figures == {1: (6, 129.0, 4), 2: (2, 204.0, 1), 3: (1, 102.0, 1)}


def test_without_corrections_nothing_changes(spark, tmp_path):
    old = spark.createDataFrame([_trip(1)], SCHEMA)
    assert [tuple(r)[1:] for r in load_corrections(old, old.limit(0), str(tmp_path)).collect()] == [(1, 1.0, 0)]
