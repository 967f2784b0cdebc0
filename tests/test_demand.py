"""Hourly demand over made-up trips that arrive in turns, with a batch repeated after a stop."""

import datetime as dt

from strata.schema import SOURCE_FILE, TRIP_COLUMNS, raw_trip_schema
from strata.streaming import demand, jobs

MONTH = dt.date(2016, 3, 1), dt.date(2016, 3, 31)


def _trip(pickup, lon="-73.981", amount="5.00"):
    end = (dt.datetime.fromisoformat(pickup) + dt.timedelta(minutes=5)).strftime("%Y-%m-%d %H:%M:%S")
    values = {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": end, "trip_distance": "1.0", "total_amount": amount}
    values |= {"pickup_longitude": lon, "pickup_latitude": "40.75"}
    return tuple(values.get(c) for c in TRIP_COLUMNS) + ("x",)


TURNS = [
    # a clock of 2030 closes nothing, and neither does the last moment at which the first hour is open
    [_trip("2016-03-01 10:20:00"), _trip("2030-01-01 00:00:00"), _trip("2016-03-02 11:00:00")],
    [_trip("2016-03-01 10:40:00"), _trip("2016-03-01 10:40:00", lon="0"), _trip("2016-03-02 11:00:01"), _trip("2016-03-01 10:00:00", amount="-1")],
    [_trip("2016-03-01 10:59:59"), _trip("2016-03-01 11:00:00"), _trip("2030-01-01 00:30:00")],
]


def test_late_trips_are_kept_apart(spark, tmp_path):
    root, schema = f"{tmp_path}/demand", raw_trip_schema().add(SOURCE_FILE, "string")

    def run():
        demand.start_hourly_demand(jobs.trip_row_stream(spark, f"{tmp_path}/in"), root, f"{tmp_path}/checkpoint", *MONTH).awaitTermination()
        return {(str(r.pickup_hour), float(r.pickup_area_lon or 0)): tuple(r)[3:] for r in demand.hourly_demand(spark, root).collect()}

    for turn in TURNS:
        spark.createDataFrame(turn, schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        found = run()
    expected = {
        ("2016-03-01 10:00:00", -73.99): (3, 2, 1), ("2016-03-01 10:00:00", 0): (1, 1, 0), ("2016-03-01 11:00:00", -73.99): (1, 1, 0),
        ("2016-03-02 11:00:00", -73.99): (2, 2, 0), ("2030-01-01 00:00:00", -73.99): (2, 2, 0),
    }
    assert found == expected
    assert [str(r.pickup_ts) for r in demand.late_trips(spark, root).collect()] == ["2016-03-01 10:59:59"]
    (tmp_path / "checkpoint" / "commits" / "2").unlink()  # as if the job had stopped before the last batch was committed
    (tmp_path / "checkpoint" / "commits" / ".2.crc").unlink(missing_ok=True)
    assert run() == expected
