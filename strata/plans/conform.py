"""Typing and time-parsing reports over delivered trips.

Each function takes a Spark session and a table folder holding ``taxi_trips``
and returns a DataFrame; each ``*_SQL`` constant states the same result in
DuckDB SQL over a ``taxi_trips`` view, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import conform
from strata.plans import trip_sql as q
from strata.plans.tables import taxi_trips


def standardize_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered trips with the twelve numeric columns cut to integers (basic typing)."""
    return conform.standardize_truncating(taxi_trips(spark, tables_dir))


STANDARDIZE_TYPES_SQL = f"""
SELECT {q.typed_columns_sql("truncating")}, source_file FROM taxi_trips
"""


def standardize_types_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered trips typed exactly: int codes, decimal(18,2) money, double coordinates."""
    return conform.standardize_exact(taxi_trips(spark, tables_dir))


STANDARDIZE_TYPES_EXACT_SQL = f"""
SELECT {q.typed_columns_sql("exact")}, source_file FROM taxi_trips
"""


def parse_timestamp_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered trips plus pickup and drop-off parsed with the one fixed pattern."""
    return conform.with_fixed_times(taxi_trips(spark, tables_dir))


PARSE_TIMESTAMP_FORMAT_SQL = f"""
SELECT *, {q.fixed_ts_sql('"tpep_pickup_datetime"')} AS pickup_ts,
       {q.fixed_ts_sql('"tpep_dropoff_datetime"')} AS dropoff_ts
FROM taxi_trips
"""


def parse_timestamp_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered trips plus pickup and drop-off parsed leniently."""
    return conform.with_lenient_times(taxi_trips(spark, tables_dir))


PARSE_TIMESTAMP_LENIENT_SQL = f"""
SELECT *, {q.lenient_ts_sql('"tpep_pickup_datetime"')} AS pickup_ts,
       {q.lenient_ts_sql('"tpep_dropoff_datetime"')} AS dropoff_ts
FROM taxi_trips
"""


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup text, fixed-pattern pickup time and its UTC calendar date."""
    df = conform.with_event_date(conform.with_fixed_times(taxi_trips(spark, tables_dir)))
    return df.select("tpep_pickup_datetime", "pickup_ts", "pickup_date")


EVENT_DATE_SQL = f"""
SELECT tpep_pickup_datetime, pickup_ts, CAST(pickup_ts AS DATE) AS pickup_date
FROM (SELECT tpep_pickup_datetime, {q.fixed_ts_sql('"tpep_pickup_datetime"')} AS pickup_ts FROM taxi_trips)
"""


def duration_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and leniently parsed times with the signed duration in minutes."""
    df = conform.with_duration(conform.with_lenient_times(taxi_trips(spark, tables_dir)))
    return df.select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "pickup_ts", "dropoff_ts", "trip_duration_min"
    )


DURATION_MINUTES_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pickup_ts, dropoff_ts,
       {q.duration_sql("pickup_ts", "dropoff_ts")} AS trip_duration_min
FROM (SELECT *, {q.lenient_ts_sql('"tpep_pickup_datetime"')} AS pickup_ts,
             {q.lenient_ts_sql('"tpep_dropoff_datetime"')} AS dropoff_ts FROM taxi_trips)
"""
