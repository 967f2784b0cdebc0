"""Rule engine semantics; the rows and rules are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from strata.operators import rules
from strata.operators.rules import REJECT, REQUIRE, Rule, RuleSetError

SCHEMA = "id int, x int, y string"
ROWS = [(1, 5, "a"), (2, -1, "b"), (3, None, "c"), (4, 0, None)]


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _by_id(df, *cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_require_and_reject_semantics(spark, frame):
    rule_set = [
        Rule("positive", "x > 0", REQUIRE, "not_positive"),
        Rule("y_missing", "y IS NULL", REJECT),
        Rule("x_zero", "x = 0", REJECT),
    ]
    out = rules.apply_rules(frame, rule_set, flags=True)
    got = _by_id(out, "positive", "y_missing", "x_zero", "failed_reasons", "first_reason", "verdict")
    assert got == {
        1: (True, True, True, [], None, True),
        2: (False, True, True, ["not_positive"], "not_positive", False),
        3: (None, True, True, [], None, None),  # undecided: a NULL require, nothing failed
        4: (False, False, False, ["not_positive", "y_missing", "x_zero"], "not_positive", False),
    }


def test_empty_rule_set_passes_every_row(frame):
    got = _by_id(rules.apply_rules(frame, []), "failed_reasons", "first_reason", "verdict")
    assert list(got.values()) == [([], None, True)] * len(ROWS)


def test_failure_counts_include_rules_that_never_fail(frame):
    rule_set = [Rule("positive", "x > 0", REQUIRE, "p"), Rule("never", "id > 100", REJECT, "n")]
    got = [tuple(r) for r in rules.failure_counts(frame, rule_set).collect()]
    assert got == [(1, "p", 2, 1), (2, "n", 0, 0)]


def test_validation_reports_every_problem(spark, frame):
    rule_set = [
        Rule("dup", "x > 0"),
        Rule(" DUP ", "x > 1"),
        Rule("kind", "x > 0", "maybe"),
        Rule("blank", "  "),
        Rule("unknown", "z > 0"),
        Rule("number", "x + 1"),
        Rule("broken", "x >"),
        Rule("fine", "y = 'a'"),
    ]
    with pytest.raises(RuleSetError) as raised:
        rules.validate_rules(spark, rule_set, frame.schema)
    assert raised.value.problems == {
        "dup": "duplicate_name", " DUP ": "duplicate_name", "kind": "bad_kind", "blank": "blank_condition",
        "unknown": "unknown_column", "number": "not_boolean", "broken": "unparsable_condition",
    }


def test_names_resolve_ignoring_case(spark, frame):
    rules.validate_rules(spark, [Rule("upper", "X > 0 AND Y IS NOT NULL")], frame.schema)


def test_rule_table_report_and_loading(spark):
    table = spark.createDataFrame(
        [
            ("good", 2, "b", "reject", "x < 0", "neg"),
            ("good", 1, "a", "require", "x IS NOT NULL", "missing"),
            ("good", 1, "a", "require", "x IS NOT NULL", "missing"),  # an exact copy is read once
            ("bad", 1, "same", "require", "x > 0", "r1"),
            ("bad", 2, "Same", "require", "x > 0", "r2"),
        ],
        "rule_set string, rule_order int, name string, kind string, condition string, reason_code string",
    )
    loaded = rules.rules_from_table(table, "good")
    assert [(r.name, r.kind, r.code) for r in loaded] == [("a", REQUIRE, "missing"), ("b", REJECT, "neg")]
    schema = spark.createDataFrame([], SCHEMA).schema
    report = {(r.rule_set, r.rule_order): (r.problem, r.set_valid)
              for r in rules.rule_table_report(spark, table, schema).collect()}
    assert report == {
        ("good", 1): (None, True), ("good", 2): (None, True),
        ("bad", 1): ("duplicate_name", False), ("bad", 2): ("duplicate_name", False),
    }


def test_column_conditions_work_like_sql(frame):
    as_sql = rules.apply_rules(frame, [Rule("p", "x > 0")])
    as_col = rules.apply_rules(frame, [Rule("p", F.col("x") > 0)])
    assert _by_id(as_sql, "verdict") == _by_id(as_col, "verdict")


def test_conditions_that_give_no_boolean_per_row(spark, frame):
    conditions = {
        "x > 0": None, "x >": "unparsable_condition", "z > 0": "unknown_column", "x": "not_boolean", "no_such_function(x)": "not_boolean",
        "max(x) > 0": "not_boolean", "explode(array(true))": "not_boolean", "count(*) over () > 1": "not_boolean",
    }
    assert {c: rules.condition_problem(spark, frame.schema, c) for c in conditions} == conditions
