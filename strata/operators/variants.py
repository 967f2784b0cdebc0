"""Comparing the basic and novice quality variants on the same raw rows.

``tag_both`` judges each raw row both ways in one pass: the raw text is carried
in a struct while each variant types and tags its own copy, so the two verdicts
sit on the same row without a join. The comparisons below are single grouped
aggregates or filters over that frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import utc_date
from strata.operators.once import evaluate_once
from strata.operators.quality import tag_basic, tag_novice
from strata.operators.reports import small_ordered

_RAW = "_raw"


def tag_both(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Raw columns plus a ``basic`` and a ``novice`` struct of results.

    ``basic``: pickup_date, total_amount (truncated), is_valid_trip and
    invalid_reason. ``novice``: trip_date, total_amount (exact), is_valid and
    invalid_reasons.
    """
    packed = raw.withColumn(_RAW, F.struct(*[F.col(f"`{c}`") for c in raw.columns]))
    basic = tag_basic(packed, carry=[_RAW, *carry]).select(
        _RAW,
        *carry,
        F.struct("pickup_date", "total_amount", "is_valid_trip", "invalid_reason").alias("basic"),
    )
    novice_input = basic.select(f"{_RAW}.*", _RAW, "basic")
    novice = tag_novice(novice_input, carry=[_RAW, "basic", *carry])
    return novice.select(
        f"{_RAW}.*",
        "basic",
        F.struct(
            utc_date(F.col("pickup_ts")).alias("trip_date"),
            "total_amount",
            "is_valid",
            "invalid_reasons",
        ).alias("novice"),
    )


def verdict_matrix(both: DataFrame) -> DataFrame:
    """Rows per (basic verdict, novice validity) combination that occurs."""
    return (
        both.groupBy(
            F.col("basic.is_valid_trip").alias("basic_verdict"),
            F.col("novice.is_valid").alias("novice_valid"),
        )
        .agg(F.count(F.lit(1)).alias("row_count"))
        .transform(lambda df: small_ordered(df, F.col("basic_verdict").asc_nulls_first(), "novice_valid"))
    )


def disagreements(both: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Rows judged differently: basic valid (true) versus novice is_valid.

    An undecided (NULL) basic verdict counts as not valid.
    """
    basic_valid = F.coalesce(F.col("basic.is_valid_trip"), F.lit(False))
    return evaluate_once(both).where(basic_valid != F.col("novice.is_valid")).select(
        *raw_columns,
        F.col("basic.is_valid_trip").alias("basic_verdict"),
        F.col("basic.invalid_reason").alias("basic_reason"),
        F.col("novice.invalid_reasons").alias("novice_reasons"),
    )


def daily_comparison(both: DataFrame) -> DataFrame:
    """Per pickup date: clean count and revenue under each variant side by side.

    Each variant dates a row by its own parsed pickup. Every row contributes one
    entry per variant (its date and, when clean, its count and revenue); one
    grouped aggregate then lines the variants up. A date clean in only one
    variant has count 0 and revenue NULL on the other side.
    """
    b_clean = F.coalesce(F.col("basic.is_valid_trip"), F.lit(False))
    n_clean = F.col("novice.is_valid")
    no_long = F.lit(None).cast("long")
    no_money = F.lit(None).cast("decimal(18,2)")
    entries = F.array(
        F.struct(
            F.col("basic.pickup_date").alias("d"),
            F.when(b_clean, F.col("basic.total_amount").cast("long")).alias("b_rev"),
            b_clean.alias("b_hit"),
            no_money.alias("n_rev"),
            F.lit(False).alias("n_hit"),
        ),
        F.struct(
            F.col("novice.trip_date").alias("d"),
            no_long.alias("b_rev"),
            F.lit(False).alias("b_hit"),
            F.when(n_clean, F.col("novice.total_amount")).alias("n_rev"),
            n_clean.alias("n_hit"),
        ),
    )
    return (
        both.select(F.inline(entries))
        .where(F.col("b_hit") | F.col("n_hit"))
        .groupBy(F.col("d").alias("pickup_date"))
        .agg(
            F.count(F.when(F.col("b_hit"), 1)).alias("basic_trip_count"),
            F.sum("b_rev").alias("basic_revenue"),
            F.count(F.when(F.col("n_hit"), 1)).alias("novice_trip_count"),
            F.sum("n_rev").cast("double").alias("novice_revenue"),
        )
        .transform(lambda df: small_ordered(df, "pickup_date"))
    )
