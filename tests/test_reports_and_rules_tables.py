import os
from collections import Counter

import pytest
from oracle import duck_result, rows_of

from strata.operators.rules import RuleSetError
from strata.plans import basic, rulesets


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_invalid_sample_is_repeatable_and_drawn_from_invalid_rows(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    first = rows_of(basic.invalid_sample(spark, tables))
    again = rows_of(basic.invalid_sample(spark, tables))
    invalid = Counter(rows_of(basic.invalid_rows(spark, tables).select(
        "pickup_ts", "dropoff_ts", "trip_duration_min", "trip_distance", "total_amount", "invalid_reason",
        "payment_type")))
    assert first == again
    assert len(first) == min(30, sum(invalid.values()))
    assert not Counter(first) - invalid
    assert all(r[5] is not None for r in first)


def test_invalid_sample_of_fewer_rows_shows_them_all(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    assert len(rows_of(basic.invalid_sample(spark, tables, n=5000))) == basic.invalid_rows(spark, tables).count()


def test_rule_table_validation(spark, data_root):
    tables = os.path.join(data_root, "odd")
    report = {(r.rule_set, r.rule_order): (r.name, r.problem, r.set_valid)
              for r in rulesets.rule_set_validation(spark, tables).collect()}
    _, rows = duck_result(tables, "SELECT DISTINCT rule_set, rule_order FROM dq_rules")
    assert set(report) == set(rows)
    by_set = {}
    for (rule_set, _), (_, problem, valid) in report.items():
        by_set.setdefault(rule_set, set()).add(valid)
        if rule_set != "broken":
            assert problem is None
    assert by_set == {"basic": {True}, "novice": {True}, "coords": {True}, "broken": {False}}
    broken = [p for (s, _), (_, p, _) in report.items() if s == "broken"]
    assert broken.count(None) == 1
    assert sorted(p for p in broken if p) == [
        "blank_condition", "duplicate_name", "duplicate_name", "not_boolean", "unknown_column"
    ]


def test_invalid_rule_set_is_rejected_before_reading_trips(spark, data_root, tmp_path):
    import shutil

    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copy(os.path.join(data_root, "sf0.001", "dq_rules.parquet"), tables / "dq_rules.parquet")
    # No taxi_trips table exists here: the rule set must fail first.
    with pytest.raises(RuleSetError):
        rulesets.declarative_rules(spark, str(tables), "broken")


def test_basic_rule_table_reproduces_the_coded_rules(spark, data_root):
    tables = os.path.join(data_root, "odd")
    from_table = rows_of(rulesets.declarative_rules(spark, tables, "basic").select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "first_reason", "verdict"))
    coded = rows_of(basic.first_failure_reason(spark, tables).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "invalid_reason", "is_valid_trip"))
    assert Counter(from_table) == Counter(coded)
