"""Reports on the delivered files themselves.

The jobs never remove repeated records: a record delivered twice counts twice
in every table. ``duplicate_deliveries`` sizes that double counting per file
before anyone decides how to deduplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.timestamps import parse_lenient, utc_date
from strata.operators import reports
from strata.plans.tables import taxi_trips
from strata.schema import SOURCE_FILE, TRIP_COLUMNS


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows, repeats of a record within the file, and rows
    whose identical record also arrived in another file (such as a resend)."""
    return reports.record_copies(taxi_trips(spark, tables_dir), TRIP_COLUMNS, SOURCE_FILE)


_RECORD = ", ".join(f'"{c}"' for c in TRIP_COLUMNS)
DUPLICATE_DELIVERIES_SQL = f"""
WITH per AS (SELECT {_RECORD}, source_file, count(*) AS n FROM taxi_trips GROUP BY {_RECORD}, source_file),
f AS (SELECT source_file, n, count(*) OVER (PARTITION BY {_RECORD}) AS files FROM per)
SELECT source_file, CAST(sum(n) AS BIGINT) AS total_rows, CAST(sum(n - 1) AS BIGINT) AS repeated_in_file,
       CAST(sum(CASE WHEN files > 1 THEN n ELSE 0 END) AS BIGINT) AS delivered_elsewhere
FROM f GROUP BY source_file ORDER BY source_file
"""


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, its rows by how many days their pickup lies before the file's main date.

    The main date is the pickup date of most rows of the file, the latest of equally
    frequent ones. ``days_late`` is 0 from the main date on and NULL if the pickup names no time."""
    pickup = utc_date(parse_lenient("tpep_pickup_datetime")).alias("pickup_date")
    days = taxi_trips(spark, tables_dir).groupBy(SOURCE_FILE, pickup).agg(F.count("*").alias("n"))
    most = F.max(F.when(F.col("pickup_date").isNotNull(), F.struct("n", "pickup_date")))
    main = days.groupBy(SOURCE_FILE).agg(most["pickup_date"].alias("main_date"))
    days_late = F.when(F.col("pickup_date").isNotNull(), F.greatest(F.datediff("main_date", "pickup_date"), F.lit(0)))
    late = days.join(main, SOURCE_FILE).groupBy(SOURCE_FILE, days_late.alias("days_late"), "main_date")
    return late.agg(F.sum("n").alias("row_count")).select(SOURCE_FILE, "days_late", "main_date", "row_count")
