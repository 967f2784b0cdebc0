"""Reports comparing the two quality variants and reconciling their outputs.

The comparisons take a session and a table folder holding ``taxi_trips``. Both
variants judge each row in the same pass (see ``operators.variants``), so none
joins the variants' results. The reconciliation reads the tables that the jobs stored.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import reports, variants
from strata.operators.trip_rules import BASIC_RULES, NOVICE_RULES
from strata.plans import basic, novice
from strata.plans import trip_sql as q
from strata.plans.tables import taxi_trips, work_dir
from strata.schema import LINEAGE_COLUMN, SOURCE_FILE, TRIP_COLUMNS
from strata.sources import parquet

DISAGREEMENT_COLUMNS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
    "source_file",
)


def both_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variants.tag_both(taxi_trips(spark, tables_dir))


def variant_verdict_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (basic verdict, novice validity) combination."""
    return variants.verdict_matrix(both_variants(spark, tables_dir))


def variant_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the variants judge differently, with both verdicts and reasons."""
    return variants.disagreements(both_variants(spark, tables_dir), DISAGREEMENT_COLUMNS)


def variant_daily_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date, clean count and revenue under each variant."""
    return variants.daily_comparison(both_variants(spark, tables_dir))


def gold_balance(spark: SparkSession, basic_paths: dict[str, str], novice_paths: dict[str, str]) -> DataFrame:
    """One row comparing the trips that the stored gold tables count with the rows of the stored clean tables."""
    rows, trips = F.count(F.lit(1)), F.sum("trip_count")
    basic_clean = parquet.read_layer(spark, basic_paths["clean"], basic.investigation_schema(spark))
    novice_clean = parquet.read_layer(spark, novice_paths["clean"], novice.clean_schema(spark))
    row = reports.figures(
        basic_clean.agg(rows.alias("basic_clean_rows")),
        parquet.read_layer(spark, basic_paths["gold"], basic.gold_schema()).agg(trips.alias("basic_daily_trips")),
        novice_clean.agg(rows.alias("novice_clean_rows")),
        spark.read.parquet(novice_paths["daily"]).agg(trips.alias("novice_daily_trips")),
        spark.read.parquet(novice_paths["vendor"]).agg(trips.alias("novice_vendor_trips")),
    )
    return row.withColumn(
        "consistent",
        (F.col("basic_clean_rows") == F.col("basic_daily_trips"))
        & (F.col("novice_clean_rows") == F.col("novice_daily_trips"))
        & (F.col("novice_daily_trips") == F.col("novice_vendor_trips")),
    )


def gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store both variants' silver and gold tables and check that their trip counts add up."""
    trips = taxi_trips(spark, tables_dir)
    root = work_dir(spark, "gold-balance")
    basic_paths, novice_paths = basic.layer_paths(f"{root}/basic"), novice.layer_paths(f"{root}/novice")
    parquet.overwrite(trips.withColumnRenamed(SOURCE_FILE, LINEAGE_COLUMN), basic_paths["bronze"])
    basic.silver_clean(spark, basic_paths["bronze"], basic_paths["investigation"], basic_paths["clean"])
    basic.gold_load(spark, basic_paths["clean"], basic_paths["gold"])
    novice.silver_split(spark, trips.select(*TRIP_COLUMNS), novice_paths)
    novice.gold_load(spark, novice_paths)
    return gold_balance(spark, basic_paths, novice_paths)


# ------------------------------------------------------------------ reference SQL

_B = {"pickup_ts": "b_pickup_ts", "dropoff_ts": "b_dropoff_ts", "trip_duration_min": "b_duration",
      "trip_distance": "b_distance", "total_amount": "b_total"}
_N = {"pickup_ts": "n_pickup_ts", "dropoff_ts": "n_dropoff_ts", "trip_duration_min": "n_duration",
      "trip_distance": "n_distance", "total_amount": "n_total"}


def _renamed(condition: str, names: dict[str, str]) -> str:
    return re.sub(r"\b(" + "|".join(names) + r")\b", lambda m: names[m.group(1)], condition)


_BASIC_FLAGS = ", ".join(f"({_renamed(r.condition, _B)}) AS b_{r.name}" for r in BASIC_RULES)
_BASIC_FIRST = " ".join(f"WHEN NOT b_{r.name} THEN '{r.code}'" for r in BASIC_RULES)
_BASIC_VERDICT = " AND ".join(f"b_{r.name}" for r in BASIC_RULES)
_NOVICE_LIST = ", ".join(
    f"CASE WHEN coalesce(({_renamed(r.condition, _N)}), false) THEN '{r.code}' END" for r in NOVICE_RULES
)

BOTH_TAGGED_CTE = f"""
both_base AS (
  SELECT *,
    {q.truncated_int_sql('"trip_distance"')} AS b_distance,
    {q.truncated_int_sql('"total_amount"')} AS b_total,
    {q.fixed_ts_sql('"tpep_pickup_datetime"')} AS b_pickup_ts,
    {q.fixed_ts_sql('"tpep_dropoff_datetime"')} AS b_dropoff_ts,
    {q.exact_cents_sql('"trip_distance"')} AS n_distance,
    {q.exact_cents_sql('"total_amount"')} AS n_total,
    {q.lenient_ts_sql('"tpep_pickup_datetime"')} AS n_pickup_ts,
    {q.lenient_ts_sql('"tpep_dropoff_datetime"')} AS n_dropoff_ts
  FROM taxi_trips),
both_timed AS (
  SELECT *, {q.duration_sql("b_pickup_ts", "b_dropoff_ts")} AS b_duration,
         {q.duration_sql("n_pickup_ts", "n_dropoff_ts")} AS n_duration
  FROM both_base),
both_flags AS (
  SELECT *, {_BASIC_FLAGS},
         list_filter([{_NOVICE_LIST}], lambda x: x IS NOT NULL) AS novice_reasons
  FROM both_timed),
both_tagged AS (
  SELECT *, ({_BASIC_VERDICT}) AS basic_verdict, CASE {_BASIC_FIRST} END AS basic_reason,
         len(novice_reasons) = 0 AS novice_valid,
         CAST(b_pickup_ts AS DATE) AS basic_date, CAST(n_pickup_ts AS DATE) AS novice_date
  FROM both_flags)"""

VARIANT_VERDICT_MATRIX_SQL = f"""
WITH {BOTH_TAGGED_CTE}
SELECT basic_verdict, novice_valid, count(*) AS row_count FROM both_tagged
GROUP BY basic_verdict, novice_valid ORDER BY basic_verdict NULLS FIRST, novice_valid
"""

VARIANT_DISAGREEMENTS_SQL = f"""
WITH {BOTH_TAGGED_CTE}
SELECT {", ".join(DISAGREEMENT_COLUMNS)}, basic_verdict, basic_reason, novice_reasons
FROM both_tagged WHERE coalesce(basic_verdict, false) <> novice_valid
"""

VARIANT_DAILY_COMPARISON_SQL = f"""
WITH {BOTH_TAGGED_CTE},
b AS (SELECT basic_date AS d, count(*) AS c, CAST(sum(b_total) AS BIGINT) AS r
      FROM both_tagged WHERE basic_verdict GROUP BY basic_date),
n AS (SELECT novice_date AS d, count(*) AS c, CAST(sum(n_total) AS DOUBLE) AS r
      FROM both_tagged WHERE novice_valid GROUP BY novice_date)
SELECT coalesce(b.d, n.d) AS pickup_date, coalesce(b.c, 0) AS basic_trip_count, b.r AS basic_revenue,
       coalesce(n.c, 0) AS novice_trip_count, n.r AS novice_revenue
FROM b FULL OUTER JOIN n ON b.d = n.d
ORDER BY pickup_date
"""

GOLD_RECONCILIATION_SQL = f"""
WITH {BOTH_TAGGED_CTE},
c AS (SELECT count(*) FILTER (WHERE basic_verdict) AS b, count(*) FILTER (WHERE novice_valid) AS n
      FROM both_tagged)
SELECT b AS basic_clean_rows, b AS basic_daily_trips, n AS novice_clean_rows, n AS novice_daily_trips,
       n AS novice_vendor_trips, true AS consistent
FROM c
"""
