"""Reference SQL (DuckDB dialect) stating what the trip queries compute.

These statements are independent restatements of the typing, parsing and rule
semantics over a ``taxi_trips`` view. They are not used to run the jobs; the
tests run them in DuckDB over the same tables and compare with the Spark
results. The common table expressions below are shared building blocks.
"""

from __future__ import annotations

from strata.operators.trip_rules import BASIC_RULES, NOVICE_RULES
from strata.schema import CODE_COLUMNS, COORDINATE_COLUMNS, DISTANCE_COLUMN, MONEY_COLUMNS, TRIP_COLUMNS


def _stripped(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def truncated_int_sql(c: str) -> str:
    sign = rf"regexp_extract({c}, '^\s*([+-]?)', 1)"
    whole = rf"regexp_extract({c}, '^\s*[+-]?([0-9]*)', 1)"
    return (
        rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') "
        rf"THEN TRY_CAST({sign} || CASE WHEN {whole} = '' THEN '0' ELSE {whole} END AS INTEGER) END"
    )


def exact_int_sql(c: str) -> str:
    return rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST({_stripped(c)} AS INTEGER) END"


def exact_cents_sql(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?([0-9]+(\.[0-9]{{0,2}})?|\.[0-9]{{1,2}})\s*') "
        rf"THEN TRY_CAST({_stripped(c)} AS DECIMAL(18,2)) END"
    )


def exact_double_sql(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') "
        rf"THEN TRY_CAST({_stripped(c)} AS DOUBLE) END"
    )


def fixed_ts_sql(c: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        rf"AND substr({c}, 18, 2) < '60' THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )


def lenient_ts_sql(c: str) -> str:
    date = rf"regexp_extract({c}, '([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})', 1)"
    clock = rf"regexp_extract({c}, '[ T]([0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}})', 1)"
    second = rf"regexp_extract({c}, ':([0-9]{{1,2}})(\.[0-9]*)?\s*$', 1)"
    fraction = rf"regexp_extract({c}, '\.([0-9]{{1,6}})', 1)"
    micros = rf"CAST(rpad(CASE WHEN {fraction} = '' THEN '0' ELSE {fraction} END, 6, '0') AS BIGINT)"
    return (
        rf"CASE WHEN regexp_full_match({c}, '\s*[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}"
        rf"([ T][0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}(\.[0-9]{{1,6}})?)?\s*') "
        rf"AND coalesce(TRY_CAST(CASE WHEN {clock} = '' THEN NULL ELSE {second} END AS INTEGER), 0) < 60 "
        rf"THEN try_strptime({date} || ' ' || CASE WHEN {clock} = '' THEN '00:00:00' ELSE {clock} END, "
        rf"'%Y-%m-%d %H:%M:%S') + to_microseconds({micros}) END"
    )


def whole_seconds_sql(ts: str) -> str:
    return f"CAST(floor(epoch_us({ts}) / 1000000) AS BIGINT)"


def duration_sql(start: str, end: str) -> str:
    return f"CAST({whole_seconds_sql(end)} - {whole_seconds_sql(start)} AS DOUBLE) / 60.0"


def _quoted(c: str) -> str:
    return f'"{c}"'


def typed_columns_sql(kind: str) -> str:
    out = []
    for c in TRIP_COLUMNS:
        q = _quoted(c)
        if kind == "truncating" and (c in CODE_COLUMNS or c in MONEY_COLUMNS or c == DISTANCE_COLUMN):
            out.append(f"{truncated_int_sql(q)} AS {q}")
        elif kind == "exact" and c in CODE_COLUMNS:
            out.append(f"{exact_int_sql(q)} AS {q}")
        elif kind == "exact" and (c in MONEY_COLUMNS or c == DISTANCE_COLUMN):
            out.append(f"{exact_cents_sql(q)} AS {q}")
        elif kind == "exact" and c in COORDINATE_COLUMNS:
            out.append(f"{exact_double_sql(q)} AS {q}")
        else:
            out.append(q)
    return ",\n       ".join(out)


def _fails_sql(rule) -> str:
    cond = rule.condition
    if rule.kind == "require":
        return f"coalesce(NOT ({cond}), false)"
    return f"coalesce(({cond}), false)"


def _reason_list_sql(rules) -> str:
    items = ", ".join(f"CASE WHEN {_fails_sql(r)} THEN '{r.code}' END" for r in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


_BASIC_FLAGS = ",\n       ".join(f"({r.condition}) AS {r.name}" for r in BASIC_RULES)
_BASIC_FIRST = " ".join(f"WHEN NOT {r.name} THEN '{r.code}'" for r in BASIC_RULES)
_BASIC_VERDICT = " AND ".join(r.name for r in BASIC_RULES)
_TRIP_LIST = ", ".join(_quoted(c) for c in TRIP_COLUMNS)

# Goes first in a WITH clause: the statements after it see each different record once.
DISTINCT_TRIPS_CTE = f"taxi_trips AS (SELECT DISTINCT {_TRIP_LIST}, '' AS source_file FROM main.taxi_trips)"

# Basic investigation table (31 columns) over taxi_trips, the delivered file
# name standing in as the row's lineage.
BASIC_TAGGED_CTE = f"""
basic_typed AS (
  SELECT {typed_columns_sql("truncating")},
       source_file AS _source_file,
       {fixed_ts_sql('"tpep_pickup_datetime"')} AS pickup_ts,
       {fixed_ts_sql('"tpep_dropoff_datetime"')} AS dropoff_ts
  FROM taxi_trips
),
basic_timed AS (
  SELECT *, CAST(pickup_ts AS DATE) AS pickup_date,
         {duration_sql("pickup_ts", "dropoff_ts")} AS trip_duration_min
  FROM basic_typed
),
basic_flagged AS (
  SELECT *,
       {_BASIC_FLAGS}
  FROM basic_timed
),
basic_tagged AS (
  SELECT *, ({_BASIC_VERDICT}) AS is_valid_trip,
         CASE {_BASIC_FIRST} END AS invalid_reason
  FROM basic_flagged
)"""

# Novice tagged table over taxi_trips: exact typing, lenient times, all reasons.
NOVICE_TAGGED_CTE = f"""
novice_typed AS (
  SELECT {typed_columns_sql("exact")},
       source_file,
       {lenient_ts_sql('"tpep_pickup_datetime"')} AS pickup_ts,
       {lenient_ts_sql('"tpep_dropoff_datetime"')} AS dropoff_ts
  FROM taxi_trips
),
novice_timed AS (
  SELECT *, {duration_sql("pickup_ts", "dropoff_ts")} AS trip_duration_min FROM novice_typed
),
novice_listed AS (
  SELECT *, {_reason_list_sql(NOVICE_RULES)} AS invalid_reasons FROM novice_timed
),
novice_tagged AS (
  SELECT *, len(invalid_reasons) = 0 AS is_valid FROM novice_listed
)"""

BASIC_COLUMNS = (
    f"{_TRIP_LIST}, _source_file, pickup_ts, dropoff_ts, pickup_date, trip_duration_min, "
    + ", ".join(r.name for r in BASIC_RULES)
    + ", is_valid_trip, invalid_reason"
)
NOVICE_COLUMNS = f"{_TRIP_LIST}, source_file, pickup_ts, dropoff_ts, trip_duration_min"


def round_half_up_sql(numerator: str, denominator: str, places: int) -> str:
    scale = 10**places
    return (
        f"CAST((CAST({numerator} AS HUGEINT) * {2 * scale} + ({denominator})) // (2 * ({denominator})) AS DOUBLE)"
        f" / {float(scale)}"
    )
