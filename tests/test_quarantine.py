"""Releasing quarantined trips when a rule is retired."""

from collections import Counter

import pytest
from oracle import rows_of
from pyspark.sql import functions as F

from strata.plans import incremental, quarantine
from strata.plans.tables import taxi_trips
from strata.sources import parquet


def _table(spark, root, name):
    return parquet.read_layer(spark, incremental.table_paths(root)[name], incremental.stored_schemas(spark)[name])


def _files(root):
    return {p: p.stat().st_mtime_ns for n in ("clean", "quarantine", "daily") for p in (root / n).rglob("*.parquet")}


def test_each_trip_stays_in_one_table_and_a_failed_run_is_completed(spark, odd_tables, tmp_path, monkeypatch):
    root, trips = str(tmp_path), taxi_trips(spark, odd_tables)
    quarantine.store_split(spark, trips, root)
    code = F.array_contains("invalid_reasons", "total_amount_lt_0")
    held = _table(spark, root, "quarantine")
    alone, more = held.where(code & (F.size("invalid_reasons") == 1)).count(), held.where(code & (F.size("invalid_reasons") > 1)).count()
    clean, failing = _table(spark, root, "clean").count(), held.count()
    assert alone and more and clean + failing == trips.count()

    with monkeypatch.context() as broken:
        broken.setattr(quarantine, "renew_daily", lambda *args: 1 / 0)  # stops after trips became clean
        with pytest.raises(ZeroDivisionError):
            quarantine.retire_rules(spark, root, quarantine.RETIRED)
    quarantine.retire_rules(spark, root, quarantine.RETIRED)
    rest = _table(spark, root, "quarantine")
    assert (_table(spark, root, "clean").count(), rest.count()) == (clean + alone, failing - alone)
    assert rest.where(code | (F.size("invalid_reasons") == 0)).count() == 0
    ids = Counter(r[0] for n in ("clean", "quarantine") for r in rows_of(_table(spark, root, n).select("record_id")))
    assert set(ids.values()) == {1}

    before = _files(tmp_path)
    quarantine.retire_rules(spark, root, quarantine.RETIRED)
    assert _files(tmp_path) == before


def test_retiring_every_rule_empties_the_quarantine(spark, odd_tables, tmp_path):
    root, trips = str(tmp_path), taxi_trips(spark, odd_tables)
    quarantine.store_split(spark, trips, root)
    reasons = _table(spark, root, "quarantine").select(F.explode("invalid_reasons")).distinct()
    quarantine.retire_rules(spark, root, [r[0] for r in reasons.collect()])
    assert _table(spark, root, "quarantine").count() == 0 and _table(spark, root, "clean").count() == trips.count()
    assert sum(r["trip_count"] for r in incremental.stored_daily(spark, root).collect()) == trips.count()
