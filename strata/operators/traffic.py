"""Where and when trips run: flows between areas, trips under way at once, estimates for date ranges.

All take clean trips (or tagged ones with the name of their verdict column) and start with
an aggregation in each task, so that a busy day or area never meets in one task row by row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import utc_date
from strata.functions.timestamps import SECONDS_PER_DAY
from strata.operators.reports import whole_seconds

# Standard error of the number of places: 1.04 / sqrt(2**13), about 1.1 percent.
PLACE_SKETCH = 13
# Rank error of a typical fare: about 0.4 percent.
FARE_SKETCH = 800

_DAY = SECONDS_PER_DAY * 1_000_000
_HOUR = _DAY // 24
# Parts of a day whose moments are put in order together.
_SLICE = 60 * 1_000_000


def area_flows(clean: DataFrame, areas: list[str]) -> DataFrame:
    """Trips, revenue and exact median duration for each combination of ``areas`` columns that occurs.

    Durations are whole seconds of at most six hours, so counting trips per second leaves at most
    21,600 rows for a combination, however many trips it has."""
    seconds = clean.groupBy(*areas, whole_seconds().alias("seconds")).agg(
        F.count("*").alias("n"), F.sum("total_amount").alias("revenue")
    )
    pair = Window.partitionBy(*areas)
    ranked = seconds.withColumns({
        "total": F.sum("n").over(pair),
        "upto": F.sum("n").over(pair.orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0)),
    })
    # of an odd number both middles are the same trip
    middles = [F.floor((F.col("total") + i) / 2) for i in (1, 2)]
    holds = [F.max(F.when((F.col("upto") >= m) & (F.col("upto") - F.col("n") < m), F.col("seconds"))) for m in middles]
    return ranked.groupBy(*areas).agg(
        F.sum("n").alias("trip_count"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        ((holds[0] / 60.0 + holds[1] / 60.0) / 2).alias("median_duration_min"),
    )


def peak_under_way(clean: DataFrame) -> DataFrame:
    """Per UTC date the largest number of trips under way at one moment, and when it was first reached.

    A trip counts from its pickup up to, not including, its drop-off, on every date that it
    touches. Moments are ordered within each minute first; what is under way when a minute
    begins follows from the sums of at most 1,440 minutes a day, so no task orders a whole date."""
    start, end = F.unix_micros("pickup_ts"), F.unix_micros("dropoff_ts")
    first, last = F.floor(start / _DAY), F.floor((end - 1) / _DAY)
    on_day = clean.where(end > start).select(start.alias("start"), end.alias("end"), F.explode(F.sequence(first, last)).alias("day"))
    midnight = F.col("day") * _DAY
    events = F.array(
        F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("end", midnight + _DAY - 1).alias("at"), F.when(F.col("end") < midnight + _DAY, -1).otherwise(0).alias("change")),
    )
    moments = on_day.select("day", F.inline(events)).groupBy("day", "at").agg(F.sum("change").alias("change"))
    part = F.floor(F.col("at") / _SLICE)
    running = moments.withColumn("part", part).withColumn(
        "count", F.sum("change").over(Window.partitionBy("day", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    )
    # the largest count comes first, and of equal ones the earliest
    parts = running.groupBy("day", "part").agg(
        F.sum("change").alias("change"), F.max(F.struct("count", (-F.col("at")).alias("before"))).alias("top")
    )
    begun = F.coalesce(F.sum("change").over(Window.partitionBy("day").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tops = parts.select("day", F.struct((F.col("top.count") + begun).alias("count"), F.col("top.before").alias("before")).alias("top"))
    return tops.groupBy("day").agg(F.max("top").alias("top")).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("service_date"),
        F.col("top.count").alias("peak_count"),
        F.timestamp_micros(-F.col("top.before")).alias("peak_start"),
    )


def day_sketches(clean: DataFrame, place: Column) -> DataFrame:
    """One small summary per pickup date that can be merged with others: rows, places and fares."""
    return clean.groupBy(utc_date("pickup_ts").alias("trip_date")).agg(
        F.count("*").alias("trip_count"),
        F.hll_sketch_agg(place, PLACE_SKETCH).alias("places"),
        F.kll_sketch_agg_double(F.col("total_amount").cast("double"), FARE_SKETCH).alias("fares"),
    )


def range_estimates(sketches: DataFrame, days: int) -> DataFrame:
    """For each date of ``sketches``, the ``days`` dates up to it: exact number of trips, different places, typical fare.

    Only the summaries are read. A place used on several dates counts once."""
    ends = F.explode(F.sequence("trip_date", F.date_add("trip_date", days - 1))).alias("range_end")
    merged = sketches.select("*", ends).groupBy("range_end").agg(
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("places")).alias("place_count"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("fares"), F.lit(0.5)).alias("typical_total"),
    )
    return merged.join(sketches.select(F.col("trip_date").alias("range_end")), "range_end", "left_semi")


def subtotals(clean: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Trips and revenue for every combination of ``keys`` kept or left out.

    ``keys`` maps each key column to the name of its flag, which is true where the key is left
    out; so a NULL in the data can be told from a subtotal. The trips are added up by all keys
    once, and all further levels come from those sums."""
    sums = clean.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("total_amount").alias("revenue"))
    flags = [(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()]
    totals = [F.sum("n").alias("trip_count"), F.sum("revenue").cast("double").alias("total_revenue")]
    return sums.cube(*keys).agg(*flags, *totals).where("trip_count > 0")


def restatements(clean: DataFrame, delivery: str = "source_file") -> DataFrame:
    """How each date's trips and revenue grew with every delivery that brought trips of it, in order of their names."""
    day = utc_date("pickup_ts").alias("trip_date")
    added = clean.groupBy(day, delivery).agg(F.count("*").alias("added_trips"), F.sum("total_amount").alias("_added"))
    date = Window.partitionBy("trip_date")
    so_far = date.orderBy(delivery).rowsBetween(Window.unboundedPreceding, 0)
    trips = F.sum("added_trips").over(so_far)
    return added.select(
        "trip_date",
        delivery,
        "added_trips",
        F.col("_added").cast("double").alias("added_revenue"),
        trips.alias("trips_so_far"),
        F.sum("_added").over(so_far).cast("double").alias("revenue_so_far"),
        (trips / F.sum("added_trips").over(date)).alias("share_so_far"),
    )


def column_profile(raw: DataFrame, typed: dict[str, Column]) -> DataFrame:
    """Missing, distinct, longest and most frequent values of text columns, from one scan.

    ``typed`` gives for each column its value ``F.col("value")`` after typing; what is NULL then
    counts as lost. Equal values are counted in each task first, then per column."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in typed])
    values = raw.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    gone = reduce(lambda rest, c: F.when(F.col("column_name") == c, typed[c].isNull()).otherwise(rest), typed, F.lit(False))
    held = F.col("value").isNotNull()
    top = F.min(F.when(held, F.struct((-F.col("n")).alias("n"), "value")))
    total = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    return values.withColumn("gone", gone).groupBy("column_name").agg(
        total(~held).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        top["value"].alias("top_value"),
        F.coalesce(-top["n"], F.lit(0)).alias("top_count"),
        total(held & F.col("gone")).alias("lost_count"),
    )


def publish_groups(groups: DataFrame, levels: list[list[str]], smallest: int) -> DataFrame:
    """Counted groups of trips such that each published one covers at least ``smallest`` trips.

    ``groups`` has the columns of the first level, ``trip_count`` and ``revenue``. ``levels`` names
    the grouping columns from fine to coarse, each level a part of the one before. Groups that are
    too small are put together at the next level; what is too small at the last one is withheld.
    Columns that a level does not group by are NULL."""
    published = []
    for number, keys in enumerate(levels, 1):
        groups = groups.groupBy(*keys).agg(F.sum("trip_count").alias("trip_count"), F.sum("revenue").alias("revenue"))
        shown = groups.where(F.col("trip_count") >= smallest).withColumn("revenue", F.col("revenue").cast("double"))
        published.append(shown.select(F.lit(number).alias("level"), *keys, "trip_count", F.col("revenue").alias("total_revenue")))
        groups = groups.where(F.col("trip_count") < smallest)
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), published)
    return together.select("level", *levels[0], "trip_count", "total_revenue")


def hourly_forecast(clean: DataFrame, first_date: dt.date, weeks: int = 4) -> DataFrame:
    """Expected trips for each hour of the week from ``first_date`` on, beside those that came.

    A day is expected to have the median number of trips of its weekday in the ``weeks`` before,
    spread over its hours as in those weeks. Days busier than their weekday's median count only as
    much as the median day, so that a single event changes neither. Trips are counted per hour
    first; the rest works on the hours of these few weeks, whatever the number of trips."""
    start = (first_date - dt.date(1970, 1, 1)).days * 24
    counts = clean.groupBy(F.floor(F.unix_micros("pickup_ts") / _HOUR).alias("hour")).agg(F.count("*").alias("n"))
    hours = clean.sparkSession.range(start - weeks * 168, start + 168, numPartitions=1).withColumnRenamed("id", "hour")
    hours = hours.join(counts, "hour", "left").select(
        "hour", F.coalesce("n", F.lit(0)).alias("n"), F.floor(F.col("hour") / 24).alias("day"), (F.col("hour") % 24).alias("clock")
    ).withColumn("weekday", F.col("day") % 7)
    past = F.col("hour") < start
    only_past = lambda value: F.when(past, value)
    share = F.sum(only_past(F.col("n") * F.col("weight")))
    return (
        hours.withColumn("day_total", F.sum("n").over(Window.partitionBy("day")))
        .withColumn("typical", F.median(only_past(F.col("day_total"))).over(Window.partitionBy("weekday")))
        .withColumn("weight", F.least(F.lit(1.0), F.col("typical") / F.greatest("day_total", F.lit(1))))
        .withColumn("share", F.try_divide(share.over(Window.partitionBy("clock")), share.over(Window.partitionBy())))
        .withColumn("week_before_count", F.lag("n").over(Window.partitionBy("weekday", "clock").orderBy("day")))
        .where(~past)
        .select(
            F.timestamp_seconds(F.col("hour") * 3600).alias("pickup_hour"),
            F.coalesce(F.col("typical") * F.col("share"), F.lit(0.0)).alias("forecast_count"),
            F.col("n").alias("actual_count"),
            "week_before_count",
        )
        .sort("pickup_hour")
    )
