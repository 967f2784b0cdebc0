"""Reports on traffic and deliveries over ``taxi_trips``: one function per report, with its reference SQL.

The clean trips are those that pass all rules of the quarantine split; repeated rows count each time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import exact_cents, exact_double, exact_int, parse_lenient, utc_date
from strata.functions.areas import map_area
from strata.operators import quality, traffic
from strata.operators.reports import record_fingerprint
from strata.plans import trip_sql as q
from strata.plans.tables import taxi_trips, work_dir
from strata.schema import CODE_COLUMNS, COORDINATE_COLUMNS, DISTANCE_COLUMN, DROPOFF_TEXT, MONEY_COLUMNS, PICKUP_TEXT, SOURCE_FILE, TRIP_COLUMNS
from strata.sources import parquet

AREAS = ("pickup_area_lon", "pickup_area_lat", "dropoff_area_lon", "dropoff_area_lat")
# A place is a position to three decimals, about 100 metres.
PLACE_PLACES = 3
RANGE_DAYS = 7
SMALLEST_GROUP = 10
# What published trips are grouped by, from fine to coarse.
RELEASE_LEVELS = [["trip_date", "pickup_hour", *AREAS], ["trip_date", *AREAS], ["trip_date", *AREAS[:2]], ["trip_date"]]
FORECAST_FROM = dt.date(2016, 3, 25)


def with_areas(raw: DataFrame, places: int = 2) -> DataFrame:
    """Raw trips with the areas of both ends, taken from the coordinates as written."""
    ends = [c for end in ("pickup", "dropoff") for c in map_area(F.col(f"{end}_longitude"), F.col(f"{end}_latitude"), places)]
    return raw.withColumns(dict(zip(AREAS, ends)))


def clean_trips(raw: DataFrame, *columns: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``columns`` of the clean trips; the others are not typed. ``carry`` names raw columns to keep."""
    tagged = quality.tag_novice(raw, carry=carry).select(*columns, *carry, "is_valid")
    return quality.valid_rows(tagged, "is_valid").drop("is_valid")


def pickup_dropoff_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and median duration for each pair of pickup and drop-off area; ends not located are NULL."""
    return traffic.area_flows(
        clean_trips(with_areas(taxi_trips(spark, tables_dir)), "trip_duration_min", "total_amount", carry=AREAS), list(AREAS)
    )


def _area_sql(end: str) -> str:
    lon, lat = (f"TRY_CAST(trim({end}_{c}) AS DECIMAL(38,20))" for c in ("longitude", "latitude"))
    located = f"{lon} <> 0 AND {lat} <> 0 AND abs({lon}) <= 180 AND abs({lat}) <= 90"
    corner = lambda c: f"CASE WHEN {located} THEN CAST(floor({c} * 100) AS DECIMAL(18,0)) / 100 END"
    return f"CAST({corner(lon)} AS DECIMAL(5,2)) AS {end}_area_lon, CAST({corner(lat)} AS DECIMAL(5,2)) AS {end}_area_lat"


# The tagged rows keep typed coordinates; their shortest decimal form is the text that was delivered.
_LOCATED_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE},
texts AS (SELECT * REPLACE ({", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in COORDINATE_COLUMNS)}) FROM novice_tagged WHERE is_valid),
located AS (SELECT *, {_area_sql("pickup")}, {_area_sql("dropoff")} FROM texts)"""
PICKUP_DROPOFF_FLOWS_SQL = f"""{_LOCATED_SQL}
SELECT {", ".join(AREAS)}, count(*) AS trip_count, CAST(sum(total_amount) AS DOUBLE) AS total_revenue,
       median(trip_duration_min) AS median_duration_min
FROM located GROUP BY {", ".join(AREAS)}
"""


def bronze_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each raw trip column holds before typing, and how many values exact typing would lose."""
    value = F.col("value")
    typed = {c: value for c in TRIP_COLUMNS}
    typed |= {c: exact_int(value) for c in CODE_COLUMNS}
    typed |= {c: exact_cents(value) for c in (*MONEY_COLUMNS, DISTANCE_COLUMN)}
    typed |= {c: exact_double(value) for c in COORDINATE_COLUMNS}
    typed |= {c: parse_lenient(value) for c in (PICKUP_TEXT, DROPOFF_TEXT)}
    return traffic.column_profile(taxi_trips(spark, tables_dir), typed)


def _profile_sql(c: str) -> str:
    name = f'"{c}"'
    typed = {PICKUP_TEXT: q.lenient_ts_sql, DROPOFF_TEXT: q.lenient_ts_sql, DISTANCE_COLUMN: q.exact_cents_sql}
    typed |= dict.fromkeys(CODE_COLUMNS, q.exact_int_sql) | dict.fromkeys(MONEY_COLUMNS, q.exact_cents_sql)
    typed |= dict.fromkeys(COORDINATE_COLUMNS, q.exact_double_sql)
    return f"""
SELECT '{c}' AS column_name, count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       CAST(max(length({name})) AS INTEGER) AS max_length,
       (SELECT {name} FROM taxi_trips WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, encode({name}) LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM taxi_trips WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY 1 DESC LIMIT 1), 0) AS top_count,
       count(*) FILTER (WHERE {name} IS NOT NULL AND {typed.get(c, str)(name)} IS NULL) AS lost_count
FROM taxi_trips"""


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(map(_profile_sql, TRIP_COLUMNS))


def daily_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's figures grew with every delivered file."""
    return traffic.restatements(clean_trips(taxi_trips(spark, tables_dir), "pickup_ts", SOURCE_FILE, "total_amount"))


DAILY_RESTATEMENTS_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE},
added AS (
  SELECT CAST(pickup_ts AS DATE) AS trip_date, source_file, count(*) AS n, sum(total_amount) AS revenue
  FROM novice_tagged WHERE is_valid GROUP BY 1, 2)
SELECT a.trip_date, a.source_file, a.n AS added_trips, CAST(a.revenue AS DOUBLE) AS added_revenue,
       CAST(sum(b.n) FILTER (WHERE b.source_file <= a.source_file) AS BIGINT) AS trips_so_far,
       CAST(sum(b.revenue) FILTER (WHERE b.source_file <= a.source_file) AS DOUBLE) AS revenue_so_far,
       CAST(sum(b.n) FILTER (WHERE b.source_file <= a.source_file) AS DOUBLE) / sum(b.n) AS share_so_far
FROM added a JOIN added b ON a.trip_date = b.trip_date GROUP BY a.trip_date, a.source_file, a.n, a.revenue
"""


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day the largest number of trips under way at once, and when it was first reached."""
    return traffic.peak_under_way(clean_trips(taxi_trips(spark, tables_dir), "pickup_ts", "dropoff_ts"))


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE},
trips AS (SELECT pickup_ts AS s, dropoff_ts AS e FROM novice_tagged WHERE is_valid),
days AS (SELECT DISTINCT unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 microsecond, INTERVAL 1 day)) AS day FROM trips),
moments AS (SELECT DISTINCT day, greatest(s, day) AS moment FROM trips JOIN days ON s < day + INTERVAL 1 day AND e > day),
counts AS (SELECT m.day, m.moment, count(*) AS n FROM moments m JOIN trips ON s <= m.moment AND e > m.moment GROUP BY m.day, m.moment)
SELECT CAST(day AS DATE) AS service_date, max(n) AS peak_count, first(moment ORDER BY n DESC, moment) AS peak_start FROM counts GROUP BY day
"""


def revenue_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue by day, vendor and payment type, with every subtotal and the grand total."""
    clean = clean_trips(taxi_trips(spark, tables_dir), "pickup_ts", "VendorID", "payment_type", "total_amount")
    clean = clean.withColumn("trip_date", utc_date("pickup_ts"))
    return traffic.subtotals(clean, {"trip_date": "all_dates", "VendorID": "all_vendors", "payment_type": "all_payment_types"})


REVENUE_SUBTOTALS_SQL = f"""
WITH {q.NOVICE_TAGGED_CTE},
clean AS (SELECT *, CAST(pickup_ts AS DATE) AS trip_date FROM novice_tagged WHERE is_valid)
SELECT trip_date, "VendorID", payment_type, grouping(trip_date) = 1 AS all_dates, grouping("VendorID") = 1 AS all_vendors,
       grouping(payment_type) = 1 AS all_payment_types, count(*) AS trip_count, CAST(sum(total_amount) AS DOUBLE) AS total_revenue
FROM clean GROUP BY CUBE (trip_date, "VendorID", payment_type) HAVING count(*) > 0
"""


def date_range_estimates(spark: SparkSession, tables_dir: str, days: int = RANGE_DAYS) -> DataFrame:
    """Trips, different pickup places and a typical fare for the week up to each date, from stored daily summaries."""
    clean = clean_trips(with_areas(taxi_trips(spark, tables_dir), PLACE_PLACES), "pickup_ts", "total_amount", carry=AREAS[:2])
    place = F.concat_ws(" ", *AREAS[:2])
    path = work_dir(spark, "day-sketches")
    parquet.overwrite(traffic.day_sketches(clean, F.when(F.col(AREAS[0]).isNotNull(), place)), path)
    return traffic.range_estimates(spark.read.parquet(path), days)


def public_trip_release(spark: SparkSession, tables_dir: str, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """Trip figures fit for publication: no row covers fewer than ``smallest`` different trips.

    Rare hours and places are made coarser first: without the hour, then without the drop-off
    area, then the date alone. A record delivered several times is one trip, so that copies
    cannot lift a single journey over the limit."""
    raw = with_areas(taxi_trips(spark, tables_dir)).withColumn("record_id", record_fingerprint(TRIP_COLUMNS))
    trips = clean_trips(raw, "pickup_ts", "total_amount", carry=(*AREAS, "record_id")).dropDuplicates(["record_id"])
    seconds = F.floor(F.unix_micros("pickup_ts") / 1_000_000)
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int")
    groups = trips.groupBy(utc_date("pickup_ts").alias("trip_date"), hour.alias("pickup_hour"), *AREAS).agg(
        F.count("*").alias("trip_count"), F.sum("total_amount").alias("revenue")
    )
    path = work_dir(spark, "trip-groups")  # each level reads them again
    parquet.overwrite(groups, path)
    return traffic.publish_groups(spark.read.parquet(path), RELEASE_LEVELS, smallest)


def _levels_sql() -> str:
    steps, shown, source = [], [], "located"
    for number, keys in enumerate(RELEASE_LEVELS, 1):
        counts = "count(*) AS n, sum(total_amount) AS revenue" if number == 1 else "sum(n) AS n, sum(revenue) AS revenue"
        named = {"trip_date": "CAST(pickup_ts AS DATE) AS trip_date", "pickup_hour": "hour(pickup_ts) AS pickup_hour"} if number == 1 else {}
        steps.append(f"level{number} AS (SELECT {', '.join(named.get(k, k) for k in keys)}, {counts} FROM {source} GROUP BY ALL)")
        columns = ", ".join(k if k in keys else f"NULL AS {k}" for k in RELEASE_LEVELS[0])
        shown.append(f"SELECT {number} AS level, {columns}, n AS trip_count, CAST(revenue AS DOUBLE) AS total_revenue FROM level{number} WHERE n >= {SMALLEST_GROUP}")
        source = f"level{number} WHERE n < {SMALLEST_GROUP}"
    return ",\n".join(steps) + "\n" + "\nUNION ALL ".join(shown)


PUBLIC_TRIP_RELEASE_SQL = f"{_LOCATED_SQL.replace('WITH ', f'WITH {q.DISTINCT_TRIPS_CTE}, ', 1)},\n{_levels_sql()}"


def hourly_demand_forecast(spark: SparkSession, tables_dir: str, first_date: dt.date = FORECAST_FROM) -> DataFrame:
    """Trips expected in each hour of the week from ``first_date`` on, learned from earlier ones, and those that came."""
    return traffic.hourly_forecast(clean_trips(taxi_trips(spark, tables_dir), "pickup_ts"), first_date)
