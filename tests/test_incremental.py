"""Deliveries loaded one at a time, in any order, again, and after a failure half-way."""

from collections import Counter

import pytest
from oracle import assert_matches, rows_of
from pyspark.sql import functions as F

from strata.operators import reports
from strata.plans import incremental
from strata.plans.tables import taxi_trips
from strata.schema import SOURCE_FILE
from strata.sources import parquet


def _deliveries(spark, tables):
    trips = taxi_trips(spark, tables)
    names = sorted(r[0] for r in trips.select(SOURCE_FILE).distinct().collect())
    return {name: trips.where(F.col(SOURCE_FILE) == name) for name in names}


def _tables(spark, root):
    schemas = incremental.stored_schemas(spark)
    return {
        name: Counter(rows_of(parquet.read_layer(spark, incremental.table_paths(root)[name], schemas[name])))
        for name in ("clean", "quarantine", "daily")
    }


def _files(root, name):
    return {p: p.stat().st_mtime_ns for p in (root / name).rglob("*.parquet")}


@pytest.fixture(scope="module")
def loaded(spark, odd_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    for delivery in _deliveries(spark, odd_tables).values():
        incremental.load_delivery(spark, delivery, str(root))
    return root


def test_equals_one_load_of_all_distinct_trips(spark, odd_tables, loaded):
    assert_matches(incremental.stored_daily(spark, str(loaded)), odd_tables, incremental.INCREMENTAL_DELIVERY_LOAD_SQL, ordered=True)
    tables = _tables(spark, str(loaded))
    assert set(tables["clean"].values()) == set(tables["quarantine"].values()) == {1}
    distinct = taxi_trips(spark, odd_tables).drop(SOURCE_FILE).distinct().count()
    assert len(tables["clean"]) + len(tables["quarantine"]) == distinct


def test_the_order_of_files_does_not_matter(spark, odd_tables, loaded, tmp_path):
    for delivery in reversed(_deliveries(spark, odd_tables).values()):
        incremental.load_delivery(spark, delivery, str(tmp_path))
    assert _tables(spark, str(tmp_path)) == _tables(spark, str(loaded))


def test_delivering_a_file_again_writes_nothing(spark, odd_tables, loaded):
    before = {name: _files(loaded, name) for name in ("clean", "quarantine", "daily")}
    incremental.load_delivery(spark, list(_deliveries(spark, odd_tables).values())[0], str(loaded))
    assert {name: _files(loaded, name) for name in before} == before


def test_other_dates_stay_untouched_and_a_failed_load_is_completed(spark, odd_tables, loaded, tmp_path, monkeypatch):
    first = list(_deliveries(spark, odd_tables).values())[0]
    day = F.coalesce(F.col("tpep_pickup_datetime").startswith("2016-03-17"), F.lit(False))
    incremental.load_delivery(spark, first.where(~day), str(tmp_path))
    before = _files(tmp_path, "daily")

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "renew_daily", lambda *args: 1 / 0)  # stops after the trips were stored
        with pytest.raises(ZeroDivisionError):
            incremental.load_delivery(spark, first.where(day), str(tmp_path))
    assert _files(tmp_path, "daily") == before
    incremental.load_delivery(spark, first.where(day), str(tmp_path))
    added = {p.parent.name for p in _files(tmp_path, "daily").keys() - before.keys()}
    assert added == {"trip_date=2016-03-17"} and before.items() <= _files(tmp_path, "daily").items()

    schema = incremental.stored_schemas(spark)["clean"]
    clean = parquet.read_layer(spark, incremental.table_paths(str(tmp_path))["clean"], schema)
    assert rows_of(incremental.stored_daily(spark, str(tmp_path))) == rows_of(reports.daily_summary(clean))


def test_waiting_deliveries_are_judged_at_once_and_stored_in_turn(spark, odd_tables, loaded, tmp_path, monkeypatch):
    trips, judged, stored = taxi_trips(spark, odd_tables), [], []
    tag, replace = incremental.quality.tag_novice, incremental._replace_daily
    incremental.stored_schemas(spark)
    monkeypatch.setattr(incremental.quality, "tag_novice", lambda *args, **kw: judged.append(1) or tag(*args, **kw))
    monkeypatch.setattr(incremental, "_replace_daily", lambda *args: stored.append(1) or replace(*args))
    names = incremental.load_deliveries(spark, trips, str(tmp_path))
    assert names == sorted(_deliveries(spark, odd_tables)) and len(judged) == 1 and len(stored) == len(names) + 1
    assert _tables(spark, str(tmp_path)) == _tables(spark, str(loaded))
    before = {name: _files(tmp_path, name) for name in ("clean", "quarantine", "daily", "brought")}
    incremental.load_deliveries(spark, trips, str(tmp_path))
    assert {name: _files(tmp_path, name) for name in before} == before


def test_a_failed_load_of_waiting_deliveries_is_completed(spark, odd_tables, loaded, tmp_path, monkeypatch):
    trips, replace, calls = taxi_trips(spark, odd_tables), incremental._replace_daily, []
    with monkeypatch.context() as broken:  # stops after the trips of the second delivery were stored
        broken.setattr(incremental, "_replace_daily", lambda *args: calls.append(1) or (replace(*args) if len(calls) < 3 else 1 / 0))
        with pytest.raises(ZeroDivisionError):
            incremental.load_deliveries(spark, trips, str(tmp_path))
    incremental.load_deliveries(spark, trips, str(tmp_path))
    assert _tables(spark, str(tmp_path)) == _tables(spark, str(loaded))


def test_an_empty_delivery_is_fine(spark, odd_tables, tmp_path):
    incremental.load_delivery(spark, taxi_trips(spark, odd_tables).limit(0), str(tmp_path))
    assert incremental.stored_daily(spark, str(tmp_path)).collect() == []


def test_a_delivery_can_be_taken_back(spark, odd_tables, tmp_path):
    deliveries = _deliveries(spark, odd_tables)
    first, *others = deliveries
    for name in others:
        incremental.load_delivery(spark, deliveries[name], str(tmp_path), name)
    without = _tables(spark, str(tmp_path))
    incremental.load_delivery(spark, deliveries[first], str(tmp_path), first)
    complete, before = _tables(spark, str(tmp_path)), _files(tmp_path, "clean")
    incremental.take_back(spark, "never-delivered.csv", str(tmp_path))
    assert _files(tmp_path, "clean") == before

    incremental.take_back(spark, first, str(tmp_path))
    assert _tables(spark, str(tmp_path)) == without != complete
    lost = {row[-1] for row in complete["clean"].keys() - without["clean"].keys()}
    after = _files(tmp_path, "clean")
    assert {p.parent.name.split("=")[1] for p in before.keys() - after.keys()} == lost
    incremental.take_back(spark, first, str(tmp_path))
    assert _files(tmp_path, "clean") == after

    incremental.load_delivery(spark, deliveries[first], str(tmp_path), first)
    assert _tables(spark, str(tmp_path)) == complete


def test_taking_back_is_completed_after_a_failure(spark, odd_tables, tmp_path, monkeypatch):
    deliveries = _deliveries(spark, odd_tables)
    for name, delivery in deliveries.items():
        incremental.load_delivery(spark, delivery, str(tmp_path), name)
    with monkeypatch.context() as broken:
        broken.setattr(incremental, "renew_daily", lambda *args: 1 / 0)  # stops after trips were removed
        with pytest.raises(ZeroDivisionError):
            incremental.take_back(spark, min(deliveries), str(tmp_path))
    for name in deliveries:
        incremental.take_back(spark, name, str(tmp_path))
    assert not any(_tables(spark, str(tmp_path)).values())
