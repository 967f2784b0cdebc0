"""Reports over tagged trips: daily metrics, segment summaries, reason counts.

Every report is a grouped aggregate that Spark runs as a partial aggregate in
each task followed by a small final aggregate, so the shuffle carries at most
one row per group per task whatever the skew of the groups. Sums of money and
distance are exact decimals and durations are summed as whole seconds, so a
result does not depend on how rows are spread over tasks.

Reports take either rows already selected (a stored clean table) or tagged rows
plus the name of the verdict column: then the selection happens inside the
aggregate (``count(when(valid, 1))``) and groups left empty are dropped after
it. No filter is placed over the tagging, so Catalyst neither copies the parsing
into a pushed-down filter nor keeps columns the report does not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import ratio, rounded_ratio, utc_date
from strata.operators.once import evaluate_once


def whole_seconds(duration_min: str = "trip_duration_min") -> Column:
    """Whole seconds of a duration in minutes; durations come from whole seconds."""
    return F.round(F.col(duration_min) * F.lit(60.0)).cast("long")


def _only(condition: Column | None, value: Column) -> Column:
    """``value`` on selected rows and NULL elsewhere (all rows when no condition)."""
    return value if condition is None else F.when(condition, value)


def small_ordered(df: DataFrame, *order: Column | str) -> DataFrame:
    """Order a report that has one row per day, code or reason.

    Such a result is small by construction whatever the input size. The final
    aggregate runs in parallel; only its finished rows are gathered into one
    partition and sorted there, without the sampling job of a distributed sort.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def _is(valid: str | None) -> Column | None:
    return None if valid is None else F.col(valid)


def _is_not(verdict: str | None) -> Column | None:
    return None if verdict is None else ~F.col(verdict)


# ---------------------------------------------------------------- basic variant


def daily_metrics_rounded(
    clean: DataFrame, date: str = "pickup_date", valid: str | None = None
) -> DataFrame:
    """Per pickup date over clean rows of integer-typed trips.

    trip_count, total_revenue (sum of total_amount, bigint), and the means of
    total_amount (2 places), trip_distance and trip_duration_min (3 places), each
    the exact mean rounded half up once. Ordered by date.
    """
    v = _is(valid)
    sums = clean.groupBy(date).agg(
        F.count(_only(v, F.lit(1))).alias("trip_count"),
        F.sum(_only(v, F.col("total_amount").cast("long"))).alias("total_revenue"),
        F.sum(_only(v, F.col("trip_distance").cast("long"))).alias("_distance"),
        F.sum(_only(v, whole_seconds())).alias("_seconds"),
    )
    n = F.col("trip_count")
    return sums.where(n > 0).select(
        date,
        "trip_count",
        "total_revenue",
        rounded_ratio(F.col("total_revenue"), n, 2).alias("avg_total_amount"),
        rounded_ratio(F.col("_distance"), n, 3).alias("avg_trip_distance"),
        rounded_ratio(F.col("_seconds"), n * 60, 3).alias("avg_trip_duration"),
    ).transform(lambda df: small_ordered(df, date))


def reason_frequencies(
    invalid: DataFrame, reason: str = "invalid_reason", false_verdict: str | None = None
) -> DataFrame:
    """Rows per first failure reason, most frequent first, then by reason.

    With ``false_verdict`` only rows whose verdict is false are counted.
    """
    return (
        invalid.groupBy(reason)
        .agg(F.count(_only(_is_not(false_verdict), F.lit(1))).alias("count"))
        .where(F.col("count") > 0)
        .transform(lambda df: small_ordered(df, F.col("count").desc(), F.col(reason).asc_nulls_first()))
    )


def rows_by_date(df: DataFrame, date: str = "pickup_date", false_verdict: str | None = None) -> DataFrame:
    """Rows per date, a NULL date forming its own group; ordered NULL first.

    With ``false_verdict`` only rows whose verdict is false are counted.
    """
    return (
        df.groupBy(date)
        .agg(F.count(_only(_is_not(false_verdict), F.lit(1))).alias("count"))
        .where(F.col("count") > 0)
        .transform(lambda df: small_ordered(df, F.col(date).asc_nulls_first()))
    )


def figures(*parts: DataFrame) -> DataFrame:
    """One row of all the whole-number figures that one-row tables hold; a missing or NULL figure is 0."""
    names = [name for part in parts for name in part.columns]
    rows = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    return rows.agg(*(F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name) for name in names))


def row_count(df: DataFrame, name: str = "row_count", valid: str | None = None) -> DataFrame:
    """The row count (of rows whose ``valid`` is true, if given) as a one-row frame."""
    return df.agg(F.count(_only(_is(valid), F.lit(1))).alias(name))


INSPECTION_COLUMNS = (
    "pickup_ts",
    "dropoff_ts",
    "trip_duration_min",
    "trip_distance",
    "total_amount",
    "invalid_reason",
    "payment_type",
)


def inspection_sample(
    invalid: DataFrame, n: int = 30, columns=INSPECTION_COLUMNS, false_verdict: str | None = None
) -> DataFrame:
    """Up to ``n`` rows projected for inspection, the same rows on every run.

    Ordering on every shown column makes the choice repeatable; Spark runs it as
    a per-task top-n followed by a merge of the candidates, never a full sort.
    With ``false_verdict`` only rows whose verdict is false are shown: they sort
    first, and the other rows that fill up the top ``n`` are dropped after it.
    """
    order = [F.col(c).asc_nulls_first() for c in columns]
    if false_verdict is None:
        return invalid.select(*columns).orderBy(*order).limit(n)
    pick = F.coalesce(~F.col(false_verdict), F.lit(False)).alias("_pick")
    top = invalid.select(pick, *columns).orderBy(F.col("_pick").desc(), *order).limit(n)
    return top.where(F.col("_pick")).drop("_pick")


def verdict_counts(tagged: DataFrame, verdict: str = "is_valid_trip") -> DataFrame:
    """Rows per verdict value (true, false and NULL)."""
    return tagged.groupBy(verdict).agg(F.count(F.lit(1)).alias("row_count"))


def quality_by_date(tagged: DataFrame, date: str = "pickup_date", verdict: str = "is_valid_trip") -> DataFrame:
    """Per date: rows seen, valid, invalid and undecided, and the valid share."""
    v = F.col(verdict)
    out = tagged.groupBy(date).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(v, 1)).alias("valid_rows"),
        F.count(F.when(~v, 1)).alias("invalid_rows"),
        F.count(F.when(v.isNull(), 1)).alias("unknown_rows"),
    )
    return small_ordered(
        out.withColumn("valid_share", ratio(F.col("valid_rows"), F.col("total_rows"))),
        F.col(date).asc_nulls_first(),
    )


# --------------------------------------------------------------- novice variant


def daily_summary_sums(rows: DataFrame, ts: str = "pickup_ts", valid: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Per UTC pickup date (and value of ``by``): count and exact sums of the rows that are clean.

    With ``valid`` the rows are tagged and only those whose ``valid`` column is
    true count; the condition sits inside the aggregate, so no filter is pushed
    into the tagging. The sums are what a running (streaming) summary keeps as
    state; ``daily_summary_from_sums`` turns them into the report.
    """
    def clean(c: Column) -> Column:
        return c if valid is None else F.when(F.col(valid), c)

    return rows.groupBy(utc_date(F.col(ts)).alias("trip_date"), *by).agg(
        F.count(clean(F.lit(1))).alias("trip_count"),
        F.sum(clean(F.col("trip_distance"))).alias("_distance"),
        F.sum(clean(whole_seconds())).alias("_seconds"),
        F.sum(clean(F.col("total_amount"))).alias("_revenue"),
    )


def daily_summary_from_sums(sums: DataFrame) -> DataFrame:
    """The daily summary from per-date sums; dates without clean rows are dropped."""
    n = F.col("trip_count")
    return sums.where(n > 0).select(
        "trip_date",
        "trip_count",
        ratio(F.col("_distance"), n).alias("avg_trip_distance"),
        ratio(F.col("_seconds"), n * 60).alias("avg_duration_min"),
        F.col("_revenue").cast("double").alias("total_revenue"),
    ).transform(lambda df: small_ordered(df, "trip_date"))


def daily_summary(clean: DataFrame, ts: str = "pickup_ts", valid: str | None = None) -> DataFrame:
    """Per pickup date over clean exact-typed trips, unrounded.

    trip_count, avg_trip_distance, avg_duration_min and total_revenue, as
    doubles. Ordered by trip_date. Pass ``valid`` to count only the clean rows
    of a tagged frame.
    """
    return daily_summary_from_sums(daily_summary_sums(clean, ts, valid))


def vendor_payment_summary(clean: DataFrame, valid: str | None = None) -> DataFrame:
    """Per vendor and payment type over clean exact-typed trips.

    NULL keys form their own groups. Ordered by revenue descending, then by the
    keys ascending with NULL first.
    """
    keys = ["VendorID", "payment_type"]
    v = _is(valid)
    sums = clean.groupBy(*keys).agg(
        F.count(_only(v, F.lit(1))).alias("trip_count"),
        F.sum(_only(v, F.col("total_amount"))).alias("_revenue"),
        F.sum(_only(v, F.col("trip_distance"))).alias("_distance"),
        F.sum(_only(v, whole_seconds())).alias("_seconds"),
    )
    n = F.col("trip_count")
    return sums.where(n > 0).select(
        *keys,
        "trip_count",
        F.col("_revenue").cast("double").alias("total_revenue"),
        ratio(F.col("_revenue"), n).alias("avg_total_amount"),
        ratio(F.col("_distance"), n).alias("avg_trip_distance"),
        ratio(F.col("_seconds"), n * 60).alias("avg_duration_min"),
    ).transform(
        lambda df: small_ordered(
            df,
            F.col("total_revenue").desc(),
            F.col("VendorID").asc_nulls_first(),
            F.col("payment_type").asc_nulls_first(),
        )
    )


def reason_counts(quarantine: DataFrame, reasons: str = "invalid_reasons") -> DataFrame:
    """Quarantined rows per reason, a row counting once for each of its reasons.

    Reasons that never fire are absent. Ordered by count descending, then reason.
    Clean rows have empty lists and add nothing, so tagged rows may be passed
    without splitting them first.
    """
    # Exploding lets Catalyst infer a non-empty-list filter and push it into the
    # tagging; the lists are computed once first (see operators.once).
    lists = evaluate_once(quarantine.select(reasons))
    return (
        lists.select(F.explode(reasons).alias("invalid_reason"))
        .groupBy("invalid_reason")
        .agg(F.count(F.lit(1)).alias("invalid_count"))
        .transform(lambda df: small_ordered(df, F.col("invalid_count").desc(), F.col("invalid_reason")))
    )


def reason_counts_by_date(
    quarantine: DataFrame, ts: str = "pickup_ts", reasons: str = "invalid_reasons"
) -> DataFrame:
    """Quarantined rows per (trip_date, reason); unparsed pickups have a NULL date."""
    lists = evaluate_once(quarantine.select(utc_date(F.col(ts)).alias("trip_date"), reasons))
    return (
        lists.select("trip_date", F.explode(reasons).alias("invalid_reason"))
        .groupBy("trip_date", "invalid_reason")
        .agg(F.count(F.lit(1)).alias("invalid_count"))
        .transform(lambda df: small_ordered(df, F.col("trip_date").asc_nulls_first(), "invalid_reason"))
    )


def reason_pairs(quarantine: DataFrame, reasons: str = "invalid_reasons") -> DataFrame:
    """How often two reasons fire on the same row.

    A row's list is in rule order, so each pair is (earlier, later). The pairs
    are built inside each row (at most n*(n-1)/2 for n rules) and counted with
    a partial aggregate; no rows are paired with each other.
    """
    rows = evaluate_once(quarantine.select(reasons))
    lst = F.col(reasons)
    n = F.size(lst)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(
                F.slice(lst, i + 1, F.greatest(n - i, F.lit(0))),
                lambda b: F.struct(F.element_at(lst, i).alias("reason_a"), b.alias("reason_b")),
            ),
        )
    )
    # Lists of fewer than two reasons give no pairs, so no filter is needed.
    return (
        rows.select(F.inline(pairs))
        .groupBy("reason_a", "reason_b")
        .agg(F.count(F.lit(1)).alias("pair_count"))
        .transform(lambda df: small_ordered(df, F.col("pair_count").desc(), "reason_a", "reason_b"))
    )


def quality_by_source(
    tagged: DataFrame, source: str = "source_file", verdict: str = "is_valid"
) -> DataFrame:
    """Per delivered file: rows received, clean, quarantined and quarantined share."""
    v = F.col(verdict)
    out = tagged.groupBy(source).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(v, 1)).alias("clean_rows"),
        F.count(F.when(~v, 1)).alias("quarantined_rows"),
    )
    return out.withColumn(
        "quarantined_share", ratio(F.col("quarantined_rows"), F.col("total_rows"))
    ).orderBy(source)


def record_fingerprint(record_columns) -> Column:
    """SHA-256 of a record's text columns, NULL kept apart from any text."""
    return F.unhex(F.sha2(F.to_json(F.array(*[F.col(f"`{c}`") for c in record_columns])), 256))


def record_copies(rows: DataFrame, record_columns, source: str = "source_file") -> DataFrame:
    """Per delivered file: rows, extra copies of a record within the file, and
    rows whose record was also delivered in another file.

    A record is identified by a SHA-256 fingerprint of its columns (NULL kept
    apart from any text), so shuffles carry 32 bytes per row instead of the
    record. Copies are counted per (record, file) first, with a partial
    aggregate in each task, so a record repeated a million times in one file is
    one row after the first step. The number of files that hold a record is
    joined back, so a record that occurs in very many files is no hot task.
    """
    per_file = rows.groupBy(record_fingerprint(record_columns).alias("_record"), F.col(source)).agg(F.count(F.lit(1)).alias("_n"))
    with_files = per_file.join(per_file.groupBy("_record").agg(F.count(F.lit(1)).alias("_files")), "_record")
    return (
        with_files.groupBy(source)
        .agg(
            F.sum("_n").alias("total_rows"),
            F.sum(F.col("_n") - 1).alias("repeated_in_file"),
            F.sum(F.when(F.col("_files") > 1, F.col("_n")).otherwise(F.lit(0))).alias("delivered_elsewhere"),
        )
        .orderBy(source)
    )
