"""Releasing quarantined trips after a quality rule was retired.

The tables are those of ``plans.incremental``: clean trips, quarantined trips with their
reasons, and the daily summary, all partitioned by pickup date, every row with an id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import utc_date
from strata.operators import quality, reports
from strata.plans import trip_sql as q
from strata.plans.incremental import RECORD_ID, TRIP_DATE, append_new, on_dates, renew_daily, stored_daily, stored_schemas, table_paths
from strata.plans.novice import DAILY_FROM_TAGGED_SQL
from strata.plans.tables import taxi_trips, work_dir
from strata.schema import TRIP_COLUMNS
from strata.sources import parquet

# Without this rule refunds count in revenue.
RETIRED = ("total_amount_lt_0",)


def store_split(spark: SparkSession, records: DataFrame, root: str) -> None:
    """Store the clean and quarantined rows of raw ``records`` and their daily summary under ``root``.

    Existing tables there are replaced. Repeated records are all kept, each row with an id of its own."""
    paths, schemas = table_paths(root), stored_schemas(spark)
    numbered = records.select(*TRIP_COLUMNS, F.unhex(F.hex(F.monotonically_increasing_id())).alias(RECORD_ID))
    tagged = quality.tag_novice(numbered, carry=[RECORD_ID]).withColumn(TRIP_DATE, utc_date("pickup_ts"))
    parquet.overwrite(tagged, paths["incoming"])  # the ids are drawn once
    incoming = parquet.read_layer(spark, paths["incoming"], schemas["incoming"])
    clean, failing = quality.quarantine_split(incoming, stored=True)
    parquet.overwrite_partitioned(clean, paths["clean"], TRIP_DATE)
    parquet.overwrite_partitioned(failing, paths["quarantine"], TRIP_DATE)
    parquet.overwrite_one_file_per_key(reports.daily_summary(clean), paths["daily"], TRIP_DATE)


def retire_rules(spark: SparkSession, root: str, codes: Sequence[str]) -> None:
    """Take the reason ``codes`` out of the quarantine table; trips left without a reason become clean.

    Only dates that hold such trips are written. The quarantine table goes last: a run that
    failed is completed by running it again, and a further run changes nothing."""
    paths, schemas = table_paths(root), stored_schemas(spark)
    retired = F.array(*map(F.lit, codes))
    quarantine = parquet.read_layer(spark, paths["quarantine"], schemas["quarantine"])
    concerned = quarantine.where(F.arrays_overlap("invalid_reasons", retired))
    left = F.array_except("invalid_reasons", retired)
    days = concerned.groupBy(TRIP_DATE).agg(F.bool_or(F.size(left) == 0).alias("gains")).collect()
    if not days:
        return
    gaining = [d[TRIP_DATE] for d in days if d["gains"]]
    if gaining:
        append_new(spark, concerned.where(F.size(left) == 0), paths["clean"], schemas["clean"], gaining)
        renew_daily(spark, root, gaining)
    dates = [d[TRIP_DATE] for d in days]
    held = quarantine.where(on_dates(dates)).withColumn("invalid_reasons", left).where(F.size("invalid_reasons") > 0)
    parquet.replace_partitions(held, paths["quarantine"], schemas["quarantine"], TRIP_DATE, dates)


def quarantine_release(spark: SparkSession, tables_dir: str, codes: Sequence[str] = RETIRED) -> DataFrame:
    """The daily summary after the trips that only the rules ``codes`` held back were released."""
    root = work_dir(spark, "release")
    store_split(spark, taxi_trips(spark, tables_dir), root)
    retire_rules(spark, root, codes)
    return stored_daily(spark, root)


_LEFT = f"list_filter(invalid_reasons, lambda x: x NOT IN ({', '.join(map(repr, RETIRED))}))"
QUARANTINE_RELEASE_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE},
released AS (SELECT * REPLACE (len({_LEFT}) = 0 AS is_valid) FROM novice_tagged)
{DAILY_FROM_TAGGED_SQL.replace("novice_tagged", "released")}
"""
