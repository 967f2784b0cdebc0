"""Typing and derived time columns for raw trip rows.

Each function maps a DataFrame to a DataFrame and converts columns in place, so
the column order of the input is kept. Conversions are single projections of
built-in expressions; Catalyst prunes any that a later step does not read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from strata.functions import (
    duration_minutes,
    exact_cents,
    exact_double,
    exact_int,
    parse_fixed,
    parse_lenient,
    truncated_int,
    utc_date,
)
from strata.schema import (
    CODE_COLUMNS,
    COORDINATE_COLUMNS,
    DISTANCE_COLUMN,
    DROPOFF_TEXT,
    INTEGER_TYPED_COLUMNS,
    MONEY_COLUMNS,
    PICKUP_TEXT,
)


def convert_columns(df: DataFrame, conversions: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply ``conversions[name]`` to each named column, in place.

    Names match the DataFrame's columns ignoring letter case; the converted
    column takes the canonical name from ``conversions`` (so ``VendorId`` in the
    input becomes ``VendorID``). Columns not named are passed through.
    """
    wanted = {name.lower(): (name, fn) for name, fn in conversions.items()}
    out = []
    for c in df.columns:
        hit = wanted.get(c.lower())
        if hit is None:
            out.append(df[c])
        else:
            name, fn = hit
            out.append(fn(df[c]).alias(name))
    return df.select(out)


def standardize_truncating(df: DataFrame) -> DataFrame:
    """Codes, distance and amounts to int, fractions cut toward zero.

    This is the basic variant's typing: cents are lost, a distance under one
    mile becomes 0 and a refund between -1 and 0 becomes 0.
    """
    return convert_columns(df, {c: truncated_int for c in INTEGER_TYPED_COLUMNS})


def standardize_exact(df: DataFrame) -> DataFrame:
    """Codes to int, distance and amounts to decimal(18,2), coordinates to double."""
    conversions: dict[str, Callable[[Column], Column]] = {c: exact_int for c in CODE_COLUMNS}
    conversions.update({c: exact_cents for c in (DISTANCE_COLUMN, *MONEY_COLUMNS)})
    conversions.update({c: exact_double for c in COORDINATE_COLUMNS})
    return convert_columns(df, conversions)


def with_times(df: DataFrame, parser: Callable[[Column], Column]) -> DataFrame:
    """Add ``pickup_ts`` and ``dropoff_ts`` parsed from the raw meter times."""
    return df.withColumns(
        {"pickup_ts": parser(df[PICKUP_TEXT]), "dropoff_ts": parser(df[DROPOFF_TEXT])}
    )


def with_fixed_times(df: DataFrame) -> DataFrame:
    """Meter times parsed with the one pattern ``yyyy-MM-dd HH:mm:ss``."""
    return with_times(df, parse_fixed)


def with_lenient_times(df: DataFrame) -> DataFrame:
    """Meter times parsed leniently (ISO separator, fractions, bare dates)."""
    return with_times(df, parse_lenient)


def with_event_date(df: DataFrame, name: str = "pickup_date", ts: str = "pickup_ts") -> DataFrame:
    """Add the UTC calendar date of the pickup; a trip over midnight counts on its first day."""
    return df.withColumn(name, utc_date(df[ts]))


def with_duration(df: DataFrame, name: str = "trip_duration_min") -> DataFrame:
    """Add the signed trip duration in minutes from whole epoch seconds."""
    return df.withColumn(name, duration_minutes(df["pickup_ts"], df["dropoff_ts"]))
