"""Storage round trips: overwrite, date-partitioned and compact writes, layer scans.

Each function writes into a new folder under the session's shared checkpoint
folder and returns what reading the stored table back gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import reports
from strata.plans import basic
from strata.plans import trip_sql as q
from strata.plans.tables import taxi_trips, work_dir
from strata.sources import parquet

DATE_KEY = basic.DATE_KEY


def parquet_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``taxi_trips`` twice to one location; the second write replaces the first."""
    trips = taxi_trips(spark, tables_dir)
    path = work_dir(spark, "overwrite")
    parquet.overwrite(trips, path)
    parquet.overwrite(trips, path)
    return parquet.read_layer(spark, path, trips.schema)


PARQUET_OVERWRITE_SQL = "SELECT * FROM taxi_trips"


def _stored_investigation(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_dir(spark, "investigation")
    parquet.overwrite_partitioned(basic.tagged_trips(spark, tables_dir), path, DATE_KEY)
    return basic.stored_investigation(spark, path)


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basic investigation table stored by pickup date and read back with
    its written schema (pickup_date recovered from directory names, last)."""
    return _stored_investigation(spark, tables_dir)


_LAST_DATE = q.BASIC_COLUMNS.replace(" pickup_date,", "") + ", pickup_date"
PARQUET_SCAN_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT {_LAST_DATE} FROM basic_tagged
"""


def partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored per pickup-date directory of the investigation table."""
    stored = _stored_investigation(spark, tables_dir)
    return parquet.partition_inventory(stored, DATE_KEY).select(DATE_KEY, "row_count").orderBy(DATE_KEY)


PARTITIONED_WRITE_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT pickup_date, count(*) AS row_count FROM basic_tagged GROUP BY pickup_date ORDER BY pickup_date
"""


def compact_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows per date directory of the stored rounded daily metrics."""
    path = work_dir(spark, "compact")
    daily = reports.daily_metrics_rounded(basic.tagged_trips(spark, tables_dir), DATE_KEY, valid="is_valid_trip")
    parquet.overwrite_one_file_per_key(daily, path, DATE_KEY)
    stored = parquet.read_layer(spark, path, basic.gold_schema())
    return parquet.partition_inventory(stored, DATE_KEY).orderBy(DATE_KEY)


COMPACT_WRITE_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT pickup_date, CAST(1 AS BIGINT) AS file_count, CAST(1 AS BIGINT) AS row_count
FROM basic_tagged WHERE is_valid_trip GROUP BY pickup_date ORDER BY pickup_date
"""
