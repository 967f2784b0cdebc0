"""Table-driven quality rules: apply, validate and count rule sets of ``dq_rules``.

A rule set is read from the rule table and validated on the driver before any
trip is read; applying it is then one projection over the typed trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators import conform, rules
from strata.plans import trip_sql as q
from strata.plans.tables import read_table, taxi_trips
from strata.schema import SOURCE_FILE, raw_trip_schema


def _typed(raw: DataFrame, rule_set: str) -> DataFrame:
    """Typing for a rule set: the basic set uses basic typing, any other exact typing."""
    if rule_set == "basic":
        typed = conform.with_fixed_times(conform.standardize_truncating(raw))
    else:
        typed = conform.with_lenient_times(conform.standardize_exact(raw))
    return conform.with_duration(typed)


def known_schema(spark: SparkSession, rule_set: str = "novice") -> T.StructType:
    """Columns a condition may name: the typed trip columns, source_file, the
    parsed times and the duration."""
    empty = spark.createDataFrame([], raw_trip_schema().add(SOURCE_FILE, T.StringType(), True))
    return _typed(empty, rule_set).schema


def load_rule_set(spark: SparkSession, tables_dir: str, rule_set: str) -> list[rules.Rule]:
    """Read and validate one rule set; raises ``RuleSetError`` when invalid."""
    rule_list = rules.rules_from_table(read_table(spark, tables_dir, "dq_rules"), rule_set)
    rules.validate_rules(spark, rule_list, known_schema(spark, rule_set))
    return rule_list


def declarative_rules(spark: SparkSession, tables_dir: str, rule_set: str = "novice") -> DataFrame:
    """Apply a rule set of ``dq_rules`` to typed trips.

    Per row: raw time texts, failed_reasons (codes of failed rules in order),
    first_reason and the three-valued verdict. An invalid set raises before any
    trip is read; an empty set passes every row.
    """
    rule_list = load_rule_set(spark, tables_dir, rule_set)
    typed = _typed(taxi_trips(spark, tables_dir), rule_set)
    applied = rules.apply_rules(typed, rule_list)
    return applied.select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "failed_reasons", "first_reason", "verdict"
    )


DECLARATIVE_RULES_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, invalid_reasons AS failed_reasons,
       invalid_reasons[1] AS first_reason, is_valid AS verdict
FROM novice_tagged
"""


def rule_set_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per rule of ``dq_rules`` with its first problem and set validity."""
    report = rules.rule_table_report(spark, read_table(spark, tables_dir, "dq_rules"), known_schema(spark))
    return report.orderBy("rule_set", "rule_order")


def coordinate_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule of the ``coords`` set: rows failing it and rows it cannot judge."""
    rule_list = load_rule_set(spark, tables_dir, "coords")
    typed = _typed(taxi_trips(spark, tables_dir), "coords")
    return rules.failure_counts(typed, rule_list).select("reason_code", "failed_count", "unknown_count")


# The coords rules of the rule table, restated over exact-typed coordinates.
_COORDS = (
    ("pickup_not_located", 'lon_p <> 0 AND lat_p <> 0'),
    ("dropoff_not_located", 'lon_d <> 0 AND lat_d <> 0'),
    ("unknown_rate_code", 'rate BETWEEN 1 AND 6'),
)
COORDINATE_RULE_COUNTS_SQL = f"""
WITH t AS (
  SELECT {q.exact_double_sql('"pickup_longitude"')} AS lon_p, {q.exact_double_sql('"pickup_latitude"')} AS lat_p,
         {q.exact_double_sql('"dropoff_longitude"')} AS lon_d, {q.exact_double_sql('"dropoff_latitude"')} AS lat_d,
         {q.exact_int_sql('"RatecodeID"')} AS rate
  FROM taxi_trips)
{" UNION ALL ".join(
    f"SELECT '{code}' AS reason_code, count(*) FILTER (WHERE NOT ({cond})) AS failed_count, "
    f"count(*) FILTER (WHERE ({cond}) IS NULL) AS unknown_count FROM t"
    for code, cond in _COORDS
)}
"""
