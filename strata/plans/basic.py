"""The basic variant: staged bronze, silver and gold jobs, and its reports.

The staged jobs each read only what the previous stage stored, so any stage can
be rerun alone after a stop, and every write replaces its whole table:

1. ``bronze_ingest``: delivered CSV files as text, tagged with file lineage.
2. ``silver_clean``: typing (integers, fractions cut), fixed-pattern times,
   pickup date, duration, five rule flags, verdict and first reason; all rows
   go to the investigation table and valid rows to the clean table, both stored
   by pickup date. The clean table is filtered from the stored investigation
   table, so tagging runs once.
3. ``gold_load``: rounded daily metrics from the stored clean table, one small
   file per pickup-date directory.

The report functions take a session and a table folder holding ``taxi_trips``
(whose ``source_file`` stands in for the lineage column) and return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators import quality, reports
from strata.operators.trip_rules import BASIC_FLAGS
from strata.plans import trip_sql as q
from strata.plans.tables import taxi_trips
from strata.schema import LINEAGE_COLUMN, TRIP_COLUMNS, raw_trip_schema
from strata.sources import csv, parquet

DATE_KEY = "pickup_date"


# ------------------------------------------------------------------ staged jobs


def bronze_schema() -> T.StructType:
    return raw_trip_schema().add(LINEAGE_COLUMN, T.StringType(), True)


def investigation_columns(spark: SparkSession) -> list[str]:
    """Column order of the investigation table as tagged (pickup_date after the times)."""
    return quality.tag_basic(spark.createDataFrame([], bronze_schema())).columns


def investigation_schema(spark: SparkSession) -> T.StructType:
    """Schema of the stored investigation and clean tables (pickup_date last)."""
    tagged = quality.tag_basic(spark.createDataFrame([], bronze_schema()))
    return parquet.partitioned_schema(tagged, DATE_KEY)


def gold_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("trip_count", T.LongType(), False),
            T.StructField("total_revenue", T.LongType(), True),
            T.StructField("avg_total_amount", T.DoubleType(), True),
            T.StructField("avg_trip_distance", T.DoubleType(), True),
            T.StructField("avg_trip_duration", T.DoubleType(), True),
            T.StructField(DATE_KEY, T.DateType(), True),
        ]
    )


def bronze_ingest(spark: SparkSession, source: str, bronze_path: str) -> DataFrame:
    """Store delivered CSV files (a path, glob or folder) as the bronze table.

    Every field is kept as text, malformed records are kept (short rows padded
    with NULL), and ``_source_file`` records each row's file. Returns the
    stored table.
    """
    raw = csv.read_permissive(spark, source, TRIP_COLUMNS, lineage=LINEAGE_COLUMN)
    parquet.overwrite(raw, bronze_path)
    return parquet.read_layer(spark, bronze_path, bronze_schema())


def silver_clean(
    spark: SparkSession, bronze_path: str, investigation_path: str, clean_path: str
) -> DataFrame:
    """Store the investigation (all rows) and clean (valid rows) tables by date.

    Rows with an undecided verdict are in the investigation table only.
    Returns the stored investigation table.
    """
    bronze = parquet.read_layer(spark, bronze_path, bronze_schema())
    tagged = quality.tag_basic(bronze, lineage=LINEAGE_COLUMN)
    parquet.overwrite_partitioned(tagged, investigation_path, DATE_KEY)
    schema = investigation_schema(spark)
    stored = parquet.read_layer(spark, investigation_path, schema)
    # The stored table is already laid out by date, so the clean rows are
    # written without a second shuffle.
    parquet.overwrite_partitioned(quality.valid_rows(stored, stored=True), clean_path, DATE_KEY, cluster=False)
    return stored


def gold_load(spark: SparkSession, clean_path: str, gold_path: str) -> DataFrame:
    """Store rounded daily metrics of the stored clean table, one file per date.

    Returns the stored gold table ordered by date.
    """
    clean = parquet.read_layer(spark, clean_path, investigation_schema(spark))
    parquet.overwrite_one_file_per_key(reports.daily_metrics_rounded(clean), gold_path, DATE_KEY)
    stored = parquet.read_layer(spark, gold_path, gold_schema())
    return stored.select(DATE_KEY, *[c for c in gold_schema().fieldNames() if c != DATE_KEY]).orderBy(
        DATE_KEY
    )


def staged_run(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Run bronze, silver and gold in order under ``root``; returns the gold table.

    Tables: ``bronze``, ``silver/investigation``, ``silver/clean``, ``gold``.
    Rerunning the whole job, or any stage alone, leaves every table as after
    one uninterrupted run.
    """
    paths = layer_paths(root)
    bronze_ingest(spark, source, paths["bronze"])
    silver_clean(spark, paths["bronze"], paths["investigation"], paths["clean"])
    return gold_load(spark, paths["clean"], paths["gold"])


def layer_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {
        "bronze": f"{root}/bronze",
        "investigation": f"{root}/silver/investigation",
        "clean": f"{root}/silver/clean",
        "gold": f"{root}/gold",
    }


# ---------------------------------------------------------------------- reports


def tagged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basic investigation table over ``taxi_trips`` (not stored)."""
    return quality.tag_basic(taxi_trips(spark, tables_dir), lineage="source_file")


def rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw times, truncated distance and total, duration and the five basic flags."""
    return tagged_trips(spark, tables_dir).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount",
        "trip_duration_min", *BASIC_FLAGS,
    )


RULE_FLAGS_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount,
       trip_duration_min, {", ".join(BASIC_FLAGS)}
FROM basic_tagged
"""


def row_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw times, the five basic flags and their three-valued AND ``is_valid_trip``."""
    return tagged_trips(spark, tables_dir).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", *BASIC_FLAGS, "is_valid_trip"
    )


ROW_VALIDITY_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, {", ".join(BASIC_FLAGS)}, is_valid_trip
FROM basic_tagged
"""


def first_failure_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw times, the basic verdict and the code of the first failed rule."""
    return tagged_trips(spark, tables_dir).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "is_valid_trip", "invalid_reason"
    )


FIRST_FAILURE_REASON_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, is_valid_trip, invalid_reason
FROM basic_tagged
"""


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investigation rows whose basic verdict is true (31 columns)."""
    return quality.valid_rows(tagged_trips(spark, tables_dir))


VALID_ROWS_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT {q.BASIC_COLUMNS} FROM basic_tagged WHERE is_valid_trip
"""


def invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Investigation rows whose basic verdict is false (31 columns)."""
    return quality.invalid_rows(tagged_trips(spark, tables_dir))


INVALID_ROWS_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT {q.BASIC_COLUMNS} FROM basic_tagged WHERE NOT is_valid_trip
"""


def daily_metrics_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded daily metrics over basic clean trips."""
    return reports.daily_metrics_rounded(tagged_trips(spark, tables_dir), DATE_KEY, valid="is_valid_trip")


_SECONDS = "CAST(round(trip_duration_min * 60) AS BIGINT)"
DAILY_METRICS_ROUNDED_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT pickup_date, count(*) AS trip_count, CAST(sum(total_amount) AS BIGINT) AS total_revenue,
       {q.round_half_up_sql("sum(total_amount)", "count(*)", 2)} AS avg_total_amount,
       {q.round_half_up_sql("sum(trip_distance)", "count(*)", 3)} AS avg_trip_distance,
       {q.round_half_up_sql(f"sum({_SECONDS})", "60 * count(*)", 3)} AS avg_trip_duration
FROM basic_tagged WHERE is_valid_trip
GROUP BY pickup_date ORDER BY pickup_date
"""


def first_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic invalid trips per first failure reason, most frequent first."""
    return reports.reason_frequencies(tagged_trips(spark, tables_dir), false_verdict="is_valid_trip")


FIRST_REASON_COUNTS_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT invalid_reason, count(*) AS count FROM basic_tagged WHERE NOT is_valid_trip
GROUP BY invalid_reason ORDER BY count DESC, invalid_reason
"""


def invalid_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic invalid trips per pickup date, unparsed pickups in one NULL group."""
    return reports.rows_by_date(tagged_trips(spark, tables_dir), DATE_KEY, false_verdict="is_valid_trip")


INVALID_ROWS_BY_DAY_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT pickup_date, count(*) AS count FROM basic_tagged WHERE NOT is_valid_trip
GROUP BY pickup_date ORDER BY pickup_date NULLS FIRST
"""


def clean_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the basic clean table."""
    return reports.row_count(tagged_trips(spark, tables_dir), valid="is_valid_trip")


CLEAN_ROW_COUNT_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT count(*) AS row_count FROM basic_tagged WHERE is_valid_trip
"""


def invalid_sample(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """Up to ``n`` basic invalid trips for inspection, the same rows on every run."""
    return reports.inspection_sample(tagged_trips(spark, tables_dir), n, false_verdict="is_valid_trip")


def basic_verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per basic verdict: true, false and undecided (NULL)."""
    return reports.verdict_counts(tagged_trips(spark, tables_dir))


BASIC_VERDICT_COUNTS_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT is_valid_trip, count(*) AS row_count FROM basic_tagged GROUP BY is_valid_trip
"""


def quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date: rows seen, valid, invalid, undecided and the valid share."""
    return reports.quality_by_date(tagged_trips(spark, tables_dir), DATE_KEY)


QUALITY_BY_DAY_SQL = f"""
WITH {q.BASIC_TAGGED_CTE}
SELECT pickup_date, count(*) AS total_rows,
       count(*) FILTER (WHERE is_valid_trip) AS valid_rows,
       count(*) FILTER (WHERE NOT is_valid_trip) AS invalid_rows,
       count(*) FILTER (WHERE is_valid_trip IS NULL) AS unknown_rows,
       CAST(count(*) FILTER (WHERE is_valid_trip) AS DOUBLE) / count(*) AS valid_share
FROM basic_tagged GROUP BY pickup_date ORDER BY pickup_date NULLS FIRST
"""


def stored_investigation(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored basic investigation or clean table back."""
    return parquet.read_layer(spark, path, investigation_schema(spark))
