"""Traffic reports on small made-up trips, against counting by hand."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.functions.areas import map_area
from strata.operators import traffic
from strata.plans import traffic as reports
from strata.plans.traffic import clean_trips, date_range_estimates, with_areas
from strata.plans.tables import taxi_trips


def test_areas_follow_the_written_decimals(spark):
    rows = {
        ("-73.98", "40.75"): (-73.98, 40.75), ("-73.981", "40.759"): (-73.99, 40.75), (" -73.98000000000000001 ", ".5"): (-73.99, 0.5),
        ("0", "40.1"): (None, None), ("-73.9", None): (None, None), ("180.001", "1"): (None, None), ("180", "-90"): (180, -90),
        ("x", "1"): (None, None), ("-0.001", "0.001"): (-0.01, 0),
    }
    df = spark.createDataFrame(list(rows), "lon string, lat string")
    lon, lat = map_area(F.col("lon"), F.col("lat"))
    found = {(r.lon, r.lat): tuple(None if v is None else float(v) for v in (r.x, r.y)) for r in df.select("*", lon.alias("x"), lat.alias("y")).collect()}
    assert found == rows


def _moment(text):
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize("trips,expected", [
    ([("2016-03-01 23:50:00", "2016-03-02 00:10:00"), ("2016-03-02 00:05:00", "2016-03-02 00:06:00")],
     [("2016-03-01", 1, "2016-03-01 23:50:00"), ("2016-03-02", 2, "2016-03-02 00:05:00")]),
    # one ends as the next begins; one ends exactly at midnight
    ([("2016-03-01 10:00:00", "2016-03-01 10:30:00"), ("2016-03-01 10:30:00", "2016-03-02 00:00:00")],
     [("2016-03-01", 1, "2016-03-01 10:00:00")]),
    # the peak of a day is carried over midnight
    ([("2016-03-01 23:59:59.5", "2016-03-02 00:00:00.000001")] * 2, [("2016-03-01", 2, "2016-03-01 23:59:59.5"), ("2016-03-02", 2, "2016-03-02 00:00:00")]),
    ([], []),
])
def test_trips_under_way_at_once(spark, trips, expected):
    df = spark.createDataFrame([tuple(map(_moment, t)) for t in trips], "pickup_ts timestamp, dropoff_ts timestamp")
    rows = [(str(r.service_date), r.peak_count, r.peak_start) for r in traffic.peak_under_way(df).orderBy("service_date").collect()]
    assert rows == [(day, count, _moment(at)) for day, count, at in expected]


def test_estimates_stay_within_their_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    raw = with_areas(taxi_trips(spark, tables), 3)
    trips = clean_trips(raw, "pickup_ts", "total_amount", carry=("pickup_area_lon", "pickup_area_lat")).collect()
    by_day = defaultdict(list)
    for r in trips:
        by_day[r.pickup_ts.date()].append(r)
    found = date_range_estimates(spark, tables).collect()
    assert {r.range_end for r in found} == set(by_day)
    for r in found:
        rows = [t for i in range(7) for t in by_day.get(r.range_end - dt.timedelta(i), ())]
        places = {(t.pickup_area_lon, t.pickup_area_lat) for t in rows if t.pickup_area_lon is not None}
        fares = [float(t.total_amount) for t in rows]
        assert r.trip_count == len(rows) and abs(r.place_count - len(places)) <= 0.05 * len(places)
        assert max(sum(f < r.typical_total for f in fares), sum(f > r.typical_total for f in fares)) <= 0.51 * len(rows)


def test_exact_medians(spark):
    seconds = {"a": [60, 90, 600], "b": [60, 90], "c": [7], None: [1, 1, 2, 5]}
    rows = [(k, s / 60, 1) for k, group in seconds.items() for s in group]
    df = spark.createDataFrame(rows, "area string, trip_duration_min double, total_amount int")
    found = {r.area: r.median_duration_min for r in traffic.area_flows(df, ["area"]).collect()}
    assert found == {k: pytest.approx(statistics.median(s) / 60) for k, s in seconds.items()}


def test_small_groups_are_made_coarser_or_withheld(spark):
    groups = spark.createDataFrame(
        [("a", 1, 3, 1.0), ("a", 2, 2, 1.0), ("a", None, 7, 1.0), ("b", 1, 4, 1.0), ("c", 1, 5, 1.0), (None, 1, 1, 1.0)],
        "place string, hour int, trip_count long, revenue double",
    )
    shown = traffic.publish_groups(groups, [["place", "hour"], ["place"], []], 5).collect()
    assert sorted(map(tuple, shown), key=str) == [(1, "a", None, 7, 1.0), (1, "c", 1, 5, 1.0), (2, "a", None, 5, 2.0), (3, None, None, 5, 2.0)]


def test_repeated_records_do_not_lift_a_trip_over_the_limit(spark, odd_tables, tmp_path):
    trips = taxi_trips(spark, odd_tables)
    again = trips.union(trips.withColumn("source_file", F.lit("made up for the test.csv")))
    again.write.parquet(str(tmp_path / "taxi_trips.parquet"))
    once, twice = (sorted(map(str, reports.public_trip_release(spark, t).collect())) for t in (odd_tables, str(tmp_path)))
    assert once == twice


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_better_than_the_week_before(spark, data_root, size):
    hours = reports.hourly_demand_forecast(spark, f"{data_root}/{size}").collect()
    assert [h.pickup_hour for h in hours] == [dt.datetime(2016, 3, 25) + dt.timedelta(hours=i) for i in range(168)]
    error = lambda name: sum(abs(h[name] - h.actual_count) for h in hours)
    assert error("forecast_count") <= 0.9 * error("week_before_count")


def test_forecast_is_learned_from_earlier_trips_alone(spark, odd_tables):
    clean = clean_trips(taxi_trips(spark, odd_tables), "pickup_ts")
    first = reports.FORECAST_FROM
    forecast = lambda trips: [round(h.forecast_count, 9) for h in traffic.hourly_forecast(trips, first).collect()]
    assert forecast(clean) == forecast(clean.where(F.col("pickup_ts") < F.lit("2016-03-25").cast("timestamp")))
    assert forecast(clean.limit(0)) == [0] * 168
