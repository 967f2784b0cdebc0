"""The novice variant: single-run job from landed CSV files to six tables, and
its reports.

``full_run`` reads every CSV directly in one folder strictly (failing before
any write on a missing folder or a malformed record), stores the records
unchanged as bronze, splits the stored bronze into clean and investigation
silver tables with every failed reason, stores per-reason counts, and stores the
daily and vendor-payment gold tables from the stored clean table.

The report functions take a session and a table folder holding ``taxi_trips``
and return DataFrames; ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import quality, reports
from strata.operators.trip_rules import NOVICE_CODES
from strata.plans import trip_sql as q
from strata.plans.tables import taxi_trips, work_dir
from strata.schema import SOURCE_FILE, TRIP_COLUMNS, raw_trip_schema
from strata.sources import csv, files, parquet

# ------------------------------------------------------------------------- jobs


def layer_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {
        "bronze": f"{root}/bronze",
        "clean": f"{root}/silver/trips_clean",
        "investigation": f"{root}/silver/investigation_trips",
        "reason_counts": f"{root}/silver/invalid_reason_counts",
        "daily": f"{root}/gold/daily_summary",
        "vendor": f"{root}/gold/vendor_payment_summary",
    }


def _tagged_schema(spark: SparkSession) -> T.StructType:
    return quality.tag_novice(spark.createDataFrame([], raw_trip_schema())).schema


def investigation_schema(spark: SparkSession) -> T.StructType:
    return _tagged_schema(spark)


def clean_schema(spark: SparkSession) -> T.StructType:
    return T.StructType([f for f in _tagged_schema(spark).fields if f.name not in ("invalid_reasons", "is_valid")])


def bronze_load(spark: SparkSession, landing_dir: str, bronze_path: str) -> DataFrame:
    """Store every CSV directly in ``landing_dir`` unchanged as the bronze table.

    Raises ``FileNotFoundError`` when there is no such file, and fails on any
    record whose field count differs from its header, before writing.
    """
    raw = csv.read_strict(spark, files.csv_glob(landing_dir), TRIP_COLUMNS, validate=True)
    parquet.overwrite(raw, bronze_path)
    return parquet.read_layer(spark, bronze_path, raw_trip_schema())


def silver_split(spark: SparkSession, bronze: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Store clean and investigation tables and per-reason counts.

    Tagged rows are kept until both tables are written, so tagging runs once.
    Returns the stored investigation table.
    """
    tagged = quality.tag_novice(bronze).persist(StorageLevel.DISK_ONLY)
    try:
        clean, quarantine = quality.quarantine_split(tagged, stored=True)
        parquet.overwrite(quarantine, paths["investigation"])
        parquet.overwrite(clean, paths["clean"])
    finally:
        tagged.unpersist()
    stored = parquet.read_layer(spark, paths["investigation"], investigation_schema(spark))
    parquet.overwrite(reports.reason_counts(stored), paths["reason_counts"])
    return stored


def gold_load(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Store the daily and vendor-payment summaries of the stored clean table."""
    clean = parquet.read_layer(spark, paths["clean"], clean_schema(spark))
    parquet.overwrite(reports.daily_summary(clean), paths["daily"])
    parquet.overwrite(reports.vendor_payment_summary(clean), paths["vendor"])
    daily = spark.read.parquet(paths["daily"]).orderBy("trip_date")
    vendor = spark.read.parquet(paths["vendor"]).orderBy(
        F.col("total_revenue").desc(),
        F.col("VendorID").asc_nulls_first(),
        F.col("payment_type").asc_nulls_first(),
    )
    return daily, vendor


def full_run(spark: SparkSession, landing_dir: str, root: str) -> DataFrame:
    """Run bronze, silver and gold under ``root``; returns the stored daily table."""
    paths = layer_paths(root)
    bronze = bronze_load(spark, landing_dir, paths["bronze"])
    silver_split(spark, bronze, paths)
    daily, _ = gold_load(spark, paths)
    return daily


# ---------------------------------------------------------------------- reports


def tagged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Novice tagged rows over ``taxi_trips`` (not stored)."""
    return quality.tag_novice(taxi_trips(spark, tables_dir), lineage=SOURCE_FILE)


def quarantine_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) tables of the novice split over ``taxi_trips``."""
    return quality.quarantine_split(tagged_trips(spark, tables_dir))


def all_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed novice rule per trip, in rule order, and the validity flag."""
    return tagged_trips(spark, tables_dir).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "total_amount",
        "trip_duration_min", "invalid_reasons", "is_valid",
    )


ALL_FAILURE_REASONS_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE}
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount,
       trip_duration_min, invalid_reasons, is_valid
FROM novice_tagged
"""


def quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table of the novice split (the clean table is its side output)."""
    return quarantine_tables(spark, tables_dir)[1]


QUARANTINE_SPLIT_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE}
SELECT {q.NOVICE_COLUMNS}, invalid_reasons, is_valid FROM novice_tagged WHERE NOT is_valid
"""

CLEAN_SPLIT_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE}
SELECT {q.NOVICE_COLUMNS} FROM novice_tagged WHERE is_valid
"""


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded daily summary over novice clean trips."""
    return reports.daily_summary(tagged_trips(spark, tables_dir), valid="is_valid")


_SECONDS = "CAST(round(trip_duration_min * 60) AS BIGINT)"
DAILY_FROM_TAGGED_SQL = f"""
SELECT CAST(pickup_ts AS DATE) AS trip_date, count(*) AS trip_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(*) AS avg_trip_distance,
       CAST(sum({_SECONDS}) AS DOUBLE) / (60 * count(*)) AS avg_duration_min,
       CAST(sum(total_amount) AS DOUBLE) AS total_revenue
FROM novice_tagged WHERE is_valid
GROUP BY trip_date ORDER BY trip_date
"""
DAILY_SUMMARY_SQL = f"WITH {q.NOVICE_TAGGED_CTE} {DAILY_FROM_TAGGED_SQL}"


def vendor_payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor and payment type over novice clean trips."""
    return reports.vendor_payment_summary(tagged_trips(spark, tables_dir), valid="is_valid")


VENDOR_PAYMENT_SUMMARY_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE}
SELECT "VendorID", payment_type, count(*) AS trip_count,
       CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_total_amount,
       CAST(sum(trip_distance) AS DOUBLE) / count(*) AS avg_trip_distance,
       CAST(sum({_SECONDS}) AS DOUBLE) / (60 * count(*)) AS avg_duration_min
FROM novice_tagged WHERE is_valid
GROUP BY "VendorID", payment_type
ORDER BY total_revenue DESC, "VendorID" NULLS FIRST, payment_type NULLS FIRST
"""


def reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined novice trips per failure reason."""
    return reports.reason_counts(tagged_trips(spark, tables_dir))


REASON_COUNTS_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE}
SELECT invalid_reason, count(*) AS invalid_count
FROM (SELECT unnest(invalid_reasons) AS invalid_reason FROM novice_tagged WHERE NOT is_valid)
GROUP BY invalid_reason ORDER BY invalid_count DESC, invalid_reason
"""


def reason_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined novice trips per pickup date and failure reason."""
    return reports.reason_counts_by_date(tagged_trips(spark, tables_dir))


REASON_COUNTS_BY_DAY_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE}
SELECT trip_date, invalid_reason, count(*) AS invalid_count
FROM (SELECT CAST(pickup_ts AS DATE) AS trip_date, unnest(invalid_reasons) AS invalid_reason
      FROM novice_tagged WHERE NOT is_valid)
GROUP BY trip_date, invalid_reason ORDER BY trip_date NULLS FIRST, invalid_reason
"""


def reason_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of novice failure reasons firing on the same quarantined trip."""
    return reports.reason_pairs(tagged_trips(spark, tables_dir))


_PAIRS = ", ".join(
    f"('{a}', '{b}')" for i, a in enumerate(NOVICE_CODES) for b in NOVICE_CODES[i + 1:]
)
REASON_COOCCURRENCE_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE},
pairs(reason_a, reason_b) AS (VALUES {_PAIRS})
SELECT reason_a, reason_b, count(*) AS pair_count
FROM novice_tagged, pairs
WHERE NOT is_valid AND list_contains(invalid_reasons, reason_a) AND list_contains(invalid_reasons, reason_b)
GROUP BY reason_a, reason_b ORDER BY pair_count DESC, reason_a, reason_b
"""


def quality_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows received, clean, quarantined and quarantined share."""
    return reports.quality_by_source(tagged_trips(spark, tables_dir), SOURCE_FILE)


QUALITY_BY_SOURCE_FILE_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE}
SELECT source_file, count(*) AS total_rows,
       count(*) FILTER (WHERE is_valid) AS clean_rows,
       count(*) FILTER (WHERE NOT is_valid) AS quarantined_rows,
       CAST(count(*) FILTER (WHERE NOT is_valid) AS DOUBLE) / count(*) AS quarantined_share
FROM novice_tagged GROUP BY source_file ORDER BY source_file
"""


def split_balance(spark: SparkSession, bronze: DataFrame, paths: dict[str, str]) -> DataFrame:
    """One row comparing the stored silver tables with the records they were made from.

    Each figure comes from a table of its own, so rows missing from any of them, or
    written twice, show as ``balanced`` being false.
    """
    clean = parquet.read_layer(spark, paths["clean"], clean_schema(spark))
    investigation = parquet.read_layer(spark, paths["investigation"], investigation_schema(spark))
    row = reports.figures(
        bronze.agg(F.count(F.lit(1)).alias("input_rows")),
        clean.agg(F.count(F.lit(1)).alias("clean_rows")),
        investigation.agg(
            F.count(F.lit(1)).alias("quarantined_rows"), F.sum(F.size("invalid_reasons")).alias("reason_list_length")
        ),
        spark.read.parquet(paths["reason_counts"]).agg(F.sum("invalid_count").alias("reason_occurrences")),
    )
    return row.select(
        "input_rows", "clean_rows", "quarantined_rows", "reason_occurrences", "reason_list_length",
        (
            (F.col("input_rows") == F.col("clean_rows") + F.col("quarantined_rows"))
            & (F.col("reason_occurrences") == F.col("reason_list_length"))
        ).alias("balanced"),
    )


def split_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the novice silver tables and check that the split and reason counts add up."""
    bronze = taxi_trips(spark, tables_dir).select(*TRIP_COLUMNS)
    paths = layer_paths(work_dir(spark, "novice-balance"))
    silver_split(spark, bronze, paths)
    return split_balance(spark, bronze, paths)


SPLIT_RECONCILIATION_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE},
s AS (
  SELECT count(*) AS input_rows,
         count(*) FILTER (WHERE is_valid) AS clean_rows,
         count(*) FILTER (WHERE NOT is_valid) AS quarantined_rows,
         CAST(coalesce(sum(len(invalid_reasons)) FILTER (WHERE NOT is_valid), 0) AS BIGINT) AS reason_list_length
  FROM novice_tagged),
r AS (
  SELECT CAST(count(*) AS BIGINT) AS reason_occurrences
  FROM (SELECT unnest(invalid_reasons) FROM novice_tagged WHERE NOT is_valid))
SELECT input_rows, clean_rows, quarantined_rows, reason_occurrences, reason_list_length,
       input_rows = clean_rows + quarantined_rows AND reason_occurrences = reason_list_length AS balanced
FROM s, r
"""


def novice_silver_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the novice silver tables from the delivered records; returns the
    stored investigation table."""
    bronze = taxi_trips(spark, tables_dir).select(*TRIP_COLUMNS)
    return silver_split(spark, bronze, layer_paths(work_dir(spark, "novice-silver")))


NOVICE_SILVER_SPLIT_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE}
SELECT {", ".join(f'"{c}"' for c in TRIP_COLUMNS)}, pickup_ts, dropoff_ts, trip_duration_min,
       invalid_reasons, is_valid
FROM novice_tagged WHERE NOT is_valid
"""


def novice_gold_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the novice silver and gold tables; returns the stored vendor table."""
    bronze = taxi_trips(spark, tables_dir).select(*TRIP_COLUMNS)
    paths = layer_paths(work_dir(spark, "novice-gold"))
    silver_split(spark, bronze, paths)
    return gold_load(spark, paths)[1]


NOVICE_GOLD_LOAD_SQL = VENDOR_PAYMENT_SUMMARY_SQL
