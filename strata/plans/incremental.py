"""Loading deliveries one at a time into stored tables.

A delivery may repeat trips that came before, within it or in another file. A trip is
known by all 19 columns of its raw record, so each one is stored once, whatever the
order of the files. The clean and quarantine tables are partitioned by pickup date:
a delivery is compared only with the dates that it holds trips of, its new trips are
appended there, and the daily summary is renewed for the dates whose figures changed.

Every step does only what is still missing. A load that failed half-way is completed by
running it again, and delivering a file again changes nothing.

When many deliveries wait, ``load_deliveries`` judges and compares their trips in one pass over
all of them. Each delivery is then stored in its turn, which costs only what it adds; the tables
are written side by side.

A delivery loaded under a name can be taken back: the tables then hold what a load of all
other deliveries would have left.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from strata.functions import utc_date
from strata.operators import quality, reports
from strata.operators.reports import record_fingerprint
from strata.plans import trip_sql as q
from strata.plans.novice import DAILY_FROM_TAGGED_SQL
from strata.plans.tables import taxi_trips, work_dir
from strata.schema import SOURCE_FILE, TRIP_COLUMNS, raw_trip_schema
from strata.sources import parquet

TRIP_DATE = "trip_date"
RECORD_ID = "record_id"
DELIVERY = "delivery"
_AUDIT = ("invalid_reasons", "is_valid")


def table_paths(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {name: f"{root}/{name}" for name in ("incoming", "known", "waiting", "sums", "clean", "quarantine", "daily", "brought", "outgoing")}


def _delivery_key(name: str) -> str:
    """A delivery's directory in the table of what each one brought; any name makes a safe one."""
    return sha256(name.encode()).hexdigest()


def _tagged(records: DataFrame) -> DataFrame:
    """Each different record once, typed and judged, with its id and pickup date."""
    rows = records.select(*TRIP_COLUMNS, record_fingerprint(TRIP_COLUMNS).alias(RECORD_ID)).dropDuplicates([RECORD_ID])
    return quality.tag_novice(rows, carry=[RECORD_ID]).withColumn(TRIP_DATE, utc_date("pickup_ts"))


@cache
def stored_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Columns of the stored tables, the partition column last."""
    tagged = _tagged(spark.createDataFrame([], raw_trip_schema())).schema
    clean = T.StructType([f for f in tagged if f.name not in _AUDIT])
    daily = reports.daily_summary(spark.createDataFrame([], clean)).schema
    last = lambda schema: T.StructType([f for f in schema if f.name != TRIP_DATE] + [schema[TRIP_DATE]])
    outgoing = T.StructType([tagged[c] for c in (RECORD_ID, "is_valid", TRIP_DATE)])
    brought = T.StructType([*outgoing, T.StructField(DELIVERY, T.StringType())])
    tables = {"incoming": tagged, "clean": last(clean), "quarantine": last(tagged), "daily": last(daily)}
    waiting = T.StructType([*tagged, T.StructField(SOURCE_FILE, T.StringType())])
    return tables | {"brought": brought, "outgoing": outgoing, "waiting": waiting.add(DELIVERY, T.StringType())}


def on_dates(dates: list) -> Column:
    """Whether a row lies on one of the dates; NULL is the date of trips whose pickup names no time."""
    known = F.col(TRIP_DATE).isin([d for d in dates if d is not None])
    return known | F.col(TRIP_DATE).isNull() if None in dates else known


def append_new(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType, dates: list) -> None:
    """Append the rows whose records the table does not hold yet; only partitions of ``dates`` are read."""
    held = parquet.read_layer(spark, path, schema).where(on_dates(dates)).select(RECORD_ID)
    new = rows.join(held, RECORD_ID, "left_anti").select(*schema.fieldNames())
    new.hint("rebalance", TRIP_DATE).write.mode("append").partitionBy(TRIP_DATE).parquet(path)


def _note_brought(spark: SparkSession, incoming: DataFrame, root: str, name: str) -> None:
    """Remember which records came under ``name``; those noted before are not written again."""
    path, schema = table_paths(root)["brought"], stored_schemas(spark)["brought"]
    noted = parquet.read_layer(spark, path, schema).where(F.col(DELIVERY) == _delivery_key(name))
    new = incoming.join(noted.select(RECORD_ID), RECORD_ID, "left_anti").withColumn(DELIVERY, F.lit(_delivery_key(name)))
    new.select(*schema.fieldNames()).write.mode("append").partitionBy(DELIVERY).parquet(path)


def _make_tables(spark: SparkSession, root: str) -> None:
    for table, key in (("clean", TRIP_DATE), ("quarantine", TRIP_DATE), ("daily", TRIP_DATE), ("brought", DELIVERY)):
        empty = spark.createDataFrame([], stored_schemas(spark)[table])
        empty.write.mode("ignore").partitionBy(key).parquet(table_paths(root)[table])


def load_delivery(spark: SparkSession, delivery: DataFrame, root: str, name: str | None = None) -> None:
    """Add the trips of one delivery that are not stored yet to the tables under ``root``.

    ``delivery`` holds raw records: the 19 trip columns as text. The tables are made on
    the first load. Loads into the same tables must run one after another. ``take_back`` needs
    the ``name`` of the delivery, and of every other one that may hold the same trips."""
    paths, schemas = table_paths(root), stored_schemas(spark)
    _make_tables(spark, root)
    parquet.overwrite(_tagged(delivery), paths["incoming"])
    incoming = parquet.read_layer(spark, paths["incoming"], schemas["incoming"])
    if name is not None:
        _note_brought(spark, incoming, root, name)
    # one row per calendar date, and one for trips without a pickup time
    days = incoming.groupBy(TRIP_DATE).agg(F.bool_or("is_valid").alias("clean")).collect()
    dates = [d[TRIP_DATE] for d in days]
    clean, quarantine = quality.quarantine_split(incoming, stored=True)
    append_new(spark, clean, paths["clean"], schemas["clean"], dates)
    append_new(spark, quarantine, paths["quarantine"], schemas["quarantine"], dates)
    renew_daily(spark, root, [d[TRIP_DATE] for d in days if d["clean"]])


def _store_waiting(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Store the trips that are new in the waiting deliveries, each with the first one that brings it, and note what
    every delivery brings; returned are all their records, judged."""
    paths, schemas = table_paths(root), stored_schemas(spark)
    read = lambda table: parquet.read_layer(spark, paths[table], schemas[table])
    rows = records.select(*TRIP_COLUMNS, SOURCE_FILE, record_fingerprint(TRIP_COLUMNS).alias(RECORD_ID))
    judged = quality.tag_novice(rows, lineage=SOURCE_FILE, carry=[RECORD_ID]).withColumn(TRIP_DATE, utc_date("pickup_ts"))
    numbered = judged.select("*", F.sha2(SOURCE_FILE, 256).alias(DELIVERY), F.monotonically_increasing_id().alias("row"))
    parquet.overwrite(numbered, paths["incoming"])
    incoming = spark.read.parquet(paths["incoming"])
    noted = incoming.select(*schemas["brought"].fieldNames()).distinct()
    brought = noted.join(read("brought"), [DELIVERY, RECORD_ID], "left_anti").select(*schemas["brought"].fieldNames())
    brought.hint("rebalance", DELIVERY).write.mode("append").partitionBy(DELIVERY).parquet(paths["brought"])

    # copies are found by their ids alone and stored, so that whole records are not shuffled to leave out a few
    turn = F.row_number().over(Window.partitionBy(RECORD_ID).orderBy(SOURCE_FILE, "row"))
    held = read("clean").select(RECORD_ID).union(read("quarantine").select(RECORD_ID)).withColumn("held", F.lit(True))
    turns = incoming.select(RECORD_ID, "row", turn.alias("turn")).join(held, RECORD_ID, "left")
    parquet.overwrite(turns.where("turn > 1 OR held").select("row"), paths["known"])
    new = incoming.join(spark.read.schema("row long").parquet(paths["known"]), "row", "left_anti").select(*schemas["waiting"].fieldNames())
    # in order of the dates and in files of moderate size, so that several tasks store a delivery, each a few dates
    ordered = new.hint("rebalance", DELIVERY).sortWithinPartitions(DELIVERY, TRIP_DATE)
    parquet.overwrite_partitioned(ordered, paths["waiting"], DELIVERY, max_records_per_file=20_000, cluster=False)
    return incoming


def _running_sums(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per delivery and date on which it adds clean trips: the date's sums once the delivery is stored."""
    before = reports.daily_summary_sums(stored).withColumn(SOURCE_FILE, F.lit(None).cast("string"))
    sums = reports.daily_summary_sums(new, by=(SOURCE_FILE,))
    so_far = Window.partitionBy(TRIP_DATE).orderBy(F.col(SOURCE_FILE).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    added = [F.sum(f.name).over(so_far).cast(f.dataType).alias(f.name) for f in sums.schema if f.name not in (TRIP_DATE, SOURCE_FILE)]
    return before.unionByName(sums).select(TRIP_DATE, SOURCE_FILE, *added).where(F.col(SOURCE_FILE).isNotNull())


def load_deliveries(spark: SparkSession, records: DataFrame, root: str) -> list[str]:
    """Load the deliveries that ``records`` holds one after another, by name; returns their names in that order.

    ``records`` has the 19 trip columns as text and ``source_file``, the name of the delivery. The
    tables are left as ``load_delivery`` leaves them after each one."""
    paths, schemas = table_paths(root), stored_schemas(spark)
    _make_tables(spark, root)
    incoming = _store_waiting(spark, records, root)
    names = [r[0] for r in incoming.select(SOURCE_FILE).distinct().orderBy(SOURCE_FILE).collect()]
    dates = [r[0] for r in incoming.where("is_valid").select(TRIP_DATE).distinct().collect()]
    renew_daily(spark, root, dates)  # completes a load that failed after it had stored trips
    waiting = parquet.read_layer(spark, paths["waiting"], schemas["waiting"])
    adding = {r[0] for r in waiting.select(SOURCE_FILE).distinct().collect()}
    stored = parquet.read_layer(spark, paths["clean"], schemas["clean"]).where(on_dates(dates))
    # stored, as the first delivery already changes the clean table that they are taken from
    parquet.overwrite(_running_sums(stored, waiting.where("is_valid")).repartition(1), paths["sums"])
    sums = spark.read.parquet(paths["sums"])
    files = T.StructType([f for f in schemas["waiting"] if f.name != DELIVERY])

    def append(table: str, rows: DataFrame) -> None:
        rows.select(*schemas[table].fieldNames()).write.mode("append").partitionBy(TRIP_DATE).parquet(paths[table])

    renewed: Future | None = None
    with ThreadPoolExecutor(2) as pool:
        for name in (n for n in names if n in adding):
            delivery = parquet.read_layer(spark, f"{paths['waiting']}/{DELIVERY}={_delivery_key(name)}", files)
            clean, quarantine = quality.quarantine_split(delivery, stored=True)
            set_aside = pool.submit(inheritable_thread_target(append), "quarantine", quarantine)
            append("clean", clean)
            set_aside.result()
            if renewed is not None:
                renewed.result()
            # the summary follows the clean trips, while those of the next delivery are written
            figures = reports.daily_summary_from_sums(sums.where(F.col(SOURCE_FILE) == name))
            renewed = pool.submit(inheritable_thread_target(_replace_daily), spark, root, figures)
        if renewed is not None:
            renewed.result()
    return names


def renew_daily(spark: SparkSession, root: str, dates: list) -> None:
    """Bring the daily summary of ``dates`` up to date with the clean table; unchanged dates are not written."""
    paths, schemas = table_paths(root), stored_schemas(spark)
    clean = parquet.read_layer(spark, paths["clean"], schemas["clean"]).where(on_dates(dates))
    before = parquet.read_layer(spark, paths["daily"], schemas["daily"]).where(on_dates(dates))
    changed = reports.daily_summary(clean).select(*schemas["daily"].fieldNames()).exceptAll(before)
    _replace_daily(spark, root, changed.repartition(TRIP_DATE))


def _replace_daily(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Let ``rows`` take the place of what the daily summary holds for their dates."""
    rows = rows.select(*stored_schemas(spark)["daily"].fieldNames())
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(TRIP_DATE).parquet(table_paths(root)["daily"])


def take_back(spark: SparkSession, name: str, root: str) -> None:
    """Remove the trips that only the delivery ``name`` brought, and renew the dates that lose clean trips.

    The note of what it brought goes last, so that a run that failed is completed by running it
    again. A delivery taken back before, or never loaded, changes nothing."""
    paths, schemas = table_paths(root), stored_schemas(spark)
    brought = parquet.read_layer(spark, paths["brought"], schemas["brought"])
    own = F.col(DELIVERY) == _delivery_key(name)
    dates = [r[0] for r in brought.where(own).select(TRIP_DATE).distinct().collect()]
    if not dates:
        return
    others = brought.where(~own & on_dates(dates)).select(RECORD_ID)
    parquet.overwrite(brought.where(own).drop(DELIVERY).join(others, RECORD_ID, "left_anti"), paths["outgoing"])
    outgoing = parquet.read_layer(spark, paths["outgoing"], schemas["outgoing"])
    touched = outgoing.select(TRIP_DATE, "is_valid").distinct().collect()

    for table, valid in (("clean", True), ("quarantine", False)):
        dates = [r[TRIP_DATE] for r in touched if r["is_valid"] == valid]
        if not dates:
            continue
        stored = parquet.read_layer(spark, paths[table], schemas[table]).where(on_dates(dates))
        kept = stored.join(outgoing.select(RECORD_ID), RECORD_ID, "left_anti")
        emptied = parquet.replace_partitions(kept, paths[table], schemas[table], TRIP_DATE, dates)
        if valid:
            renew_daily(spark, root, dates)
            for date in emptied:
                parquet.empty_partition(spark, paths["daily"], schemas["daily"], TRIP_DATE, date)
    parquet.empty_partition(spark, paths["brought"], schemas["brought"], DELIVERY, _delivery_key(name))


def stored_daily(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily summary, in order of the dates."""
    daily = parquet.read_layer(spark, table_paths(root)["daily"], stored_schemas(spark)["daily"])
    return reports.small_ordered(daily.select(TRIP_DATE, *[c for c in daily.columns if c != TRIP_DATE]), TRIP_DATE)


def _load_all(spark: SparkSession, tables_dir: str) -> tuple[str, list[str]]:
    """Load the files of ``taxi_trips`` one after another; the folder of the tables and the names in order."""
    root = work_dir(spark, "deliveries")
    return root, load_deliveries(spark, taxi_trips(spark, tables_dir), root)


def incremental_delivery_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary after all delivered files of ``taxi_trips`` were loaded, one after another."""
    root, _ = _load_all(spark, tables_dir)
    return stored_daily(spark, root)


INCREMENTAL_DELIVERY_LOAD_SQL = f"""
WITH {q.DISTINCT_TRIPS_CTE},
{q.NOVICE_TAGGED_CTE}
{DAILY_FROM_TAGGED_SQL}
"""


def delivery_rollback(spark: SparkSession, tables_dir: str, source_file: str | None = None) -> DataFrame:
    """The daily summary after all files were loaded and one, by default the first by name, was taken back."""
    root, names = _load_all(spark, tables_dir)
    for name in [source_file] if source_file is not None else names[:1]:
        take_back(spark, name, root)
    return stored_daily(spark, root)


_OTHER_FILES = "main.taxi_trips WHERE source_file <> (SELECT min(source_file) FROM main.taxi_trips)"
DELIVERY_ROLLBACK_SQL = INCREMENTAL_DELIVERY_LOAD_SQL.replace("main.taxi_trips", _OTHER_FILES, 1)
