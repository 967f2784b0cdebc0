"""Replacing trips by corrected records that carry no key.

A corrected record names its trip only by what it measures: the same vendor, nearly the
same times and nearly the same places. Trips are put into blocks by the minutes and map
cells of both; a correction looks into its own blocks and the neighbouring ones, so that
only records that lie close together are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import utc_date
from strata.schema import COORDINATE_COLUMNS
from strata.sources import parquet

# How far a correction may lie from the record that it replaces; the distance in degrees itself is too far.
MOST_SECONDS = 60
DEGREES = 0.0005

_TIMES = ("pickup_ts", "dropoff_ts")
# Blocks are cut by both times and the pickup place; the other two coordinates are only compared.
_PLACES = COORDINATE_COLUMNS[:2]


def _cells() -> dict[str, Column]:
    """The block of a record along each axis; NULL without a value."""
    times = {t: F.floor(F.unix_micros(t) / (MOST_SECONDS * 1_000_000)) for t in _TIMES}
    return times | {p: F.floor(F.col(p) / DEGREES).cast("long") for p in _PLACES}


def find_replaced(originals: DataFrame, corrections: DataFrame) -> DataFrame:
    """``trip_id, correction_id`` for each original that some correction replaces; the smallest id if several do.

    Both have typed trip columns, parsed times and a unique ``trip_id``. A missing coordinate or
    vendor equals only a missing one."""
    cells = _cells()
    near = corrections.select(F.struct("*").alias("new"), *[c.alias(f"near_{name}") for name, c in cells.items()])
    for name in cells:
        cell = F.col(f"near_{name}")
        around = F.when(cell.isNull(), F.array(cell)).otherwise(F.sequence(cell - 1, cell + 1))
        near = near.withColumn(f"near_{name}", F.explode(around))
    old = originals.select(F.struct("*").alias("old"), *[c.alias(f"cell_{name}") for name, c in cells.items()])

    def close(name: str) -> Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if name in _TIMES:
            return F.abs(F.unix_micros(a) - F.unix_micros(b)) <= MOST_SECONDS * 1_000_000
        return F.coalesce(F.abs(a - b) < DEGREES, a.isNull() & b.isNull())

    same = [F.col("old.VendorID").eqNullSafe(F.col("new.VendorID"))]
    same += [F.col(f"cell_{name}").eqNullSafe(F.col(f"near_{name}")) for name in cells]
    pairs = old.join(near, reduce(Column.__and__, same + [close(n) for n in (*_TIMES, *COORDINATE_COLUMNS)]))
    return pairs.groupBy(F.col("old.trip_id").alias("trip_id")).agg(F.min("new.trip_id").alias("correction_id"))


def load_corrections(originals: DataFrame, corrections: DataFrame, root: str) -> DataFrame:
    """Store the trips as corrected, the replaced originals with their corrections, and the daily figures.

    Both inputs are clean trips with the same columns; repeated rows each count. Under ``root``
    the tables ``trips``, ``replaced`` and ``daily`` are made anew. Returned is the daily table:
    ``trip_date, trip_count, total_revenue, replaced_count``, also for dates that lost all their trips."""
    spark, root = originals.sparkSession, root.rstrip("/")
    both = originals.withColumn("corrects", F.lit(False)).unionByName(corrections.withColumn("corrects", F.lit(True)))
    # ids are drawn once and stored, as drawing them again could give others
    parquet.overwrite(both.withColumn("trip_id", F.monotonically_increasing_id()), f"{root}/incoming")
    incoming = spark.read.parquet(f"{root}/incoming")
    old, new = incoming.where("not corrects"), incoming.where("corrects")
    matched = old.join(find_replaced(old, new), "trip_id", "left")
    parquet.overwrite(matched.where("correction_id is not null"), f"{root}/replaced")
    replaced = spark.read.parquet(f"{root}/replaced")
    parquet.overwrite(incoming.join(replaced.select("trip_id"), "trip_id", "left_anti"), f"{root}/trips")

    day = utc_date("pickup_ts").alias("trip_date")
    kept = spark.read.parquet(f"{root}/trips").select(day, F.lit(1).alias("kept"), "total_amount")
    gone = replaced.select(day, F.lit(0).alias("kept"), F.lit(0).cast("decimal(18,2)").alias("total_amount"))
    daily = kept.union(gone).groupBy("trip_date").agg(
        F.sum("kept").alias("trip_count"),
        F.sum("total_amount").cast("double").alias("total_revenue"),
        F.sum(1 - F.col("kept")).alias("replaced_count"),
    )
    parquet.overwrite(daily, f"{root}/daily")
    return spark.read.parquet(f"{root}/daily")
