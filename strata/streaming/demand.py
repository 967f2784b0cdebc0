"""Trips per hour and pickup area as they stream in.

Running counts are kept for open hours only. An hour closes once a trip was picked up more
than a day after its end; its counts are then final, and trips that still come for it are
stored one by one in a table of their own. A faulty meter clock must not close hours, so
only pickups within the expected period count for that.

Each batch reads what the one before has left and writes its own files, so a batch that is
repeated after a stop leaves the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.plans.traffic import AREAS, clean_trips, with_areas

HOUR = 3600
# Seconds after its end that an hour stays open.
GRACE = 24 * HOUR

_KEYS = ["hour", *AREAS[:2]]
_COUNTS = f"hour long, {AREAS[0]} decimal(5,2), {AREAS[1]} decimal(5,2), n long"


def _closed(latest: int | None) -> Column:
    """Whether the hour of a row is closed once a trip was picked up at ``latest`` (epoch seconds)."""
    return F.lit(False) if latest is None else (F.col("hour") + 1) * HOUR + GRACE < latest


def _last_batch(spark: SparkSession, root: str, before: int | None = None) -> tuple[int | None, int | None]:
    """Number and latest pickup of the last batch, or of the last one before batch ``before``."""
    done = spark.read.schema("number long, latest long").option("recursiveFileLookup", "true").parquet(f"{root}/progress")
    last = done.where(F.lit(True) if before is None else F.col("number") < before).agg(F.max(F.struct("number", "latest")).alias("last")).first()["last"]
    return (last["number"], last["latest"]) if last else (None, None)


def _open_counts(spark: SparkSession, root: str, number: int | None) -> DataFrame:
    """The running counts that batch ``number`` left."""
    return spark.createDataFrame([], _COUNTS) if number is None else spark.read.schema(_COUNTS).parquet(f"{root}/open/{number % 2}")


def start_hourly_demand(
    rows: DataFrame, root: str, checkpoint: str, first_day: dt.date, last_day: dt.date, *, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Count the clean trips of a stream of raw trips into tables under ``root``; see ``hourly_demand``.

    Only pickups from ``first_day`` to ``last_day`` close hours. ``root`` belongs to one checkpoint."""
    trips = clean_trips(with_areas(rows), "pickup_ts", carry=AREAS[:2])
    seconds = F.unix_seconds("pickup_ts")
    trips = trips.withColumn("hour", F.floor(seconds / HOUR))
    epoch = dt.date(1970, 1, 1)
    expected = seconds.between((first_day - epoch).days * 86400, (last_day - epoch).days * 86400 + 86399)
    spark = rows.sparkSession
    spark.createDataFrame([], "number long, latest long").write.mode("ignore").parquet(f"{root}/progress/start")

    def count(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        previous, latest = _last_batch(spark, root, number)
        save = lambda df, name: df.write.mode("overwrite").parquet(f"{root}/{name}")
        batch.persist()
        try:
            save(batch.where(_closed(latest)), f"late/{number}")
            new = batch.where(~_closed(latest)).groupBy(_KEYS).agg(F.count("*").alias("n"))
            newest = batch.agg(F.max(F.when(expected, seconds))).first()[0]
            now = max((x for x in (latest, newest) if x is not None), default=None)
            counts = _open_counts(spark, root, previous).union(new).groupBy(_KEYS).agg(F.sum("n").alias("n"))
            save(counts.where(_closed(now)), f"closed/{number}")
            save(counts.where(~_closed(now)), f"open/{number % 2}")
            save(spark.createDataFrame([(number, now)], "number long, latest long"), f"progress/{number}")
        finally:
            batch.unpersist()

    writer = trips.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def late_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trips that came after their hour had closed."""
    schema = f"pickup_ts timestamp, {AREAS[0]} decimal(5,2), {AREAS[1]} decimal(5,2), hour long"
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{root}/late")


def hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and pickup area (NULL if not located): all trips, those on time and those that came late."""
    closed = spark.read.schema(_COUNTS).option("recursiveFileLookup", "true").parquet(f"{root}/closed")
    on_time = closed.union(_open_counts(spark, root, _last_batch(spark, root)[0])).withColumn("late", F.lit(0).cast("long"))
    late = late_trips(spark, root).groupBy(_KEYS).agg(F.lit(0).cast("long").alias("n"), F.count("*").alias("late"))
    return on_time.unionByName(late).groupBy(_KEYS).agg(F.sum("n").alias("on_time_count"), F.sum("late").alias("late_count")).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("pickup_hour"),
        *AREAS[:2],
        (F.col("on_time_count") + F.col("late_count")).alias("trip_count"),
        "on_time_count",
        "late_count",
    )
