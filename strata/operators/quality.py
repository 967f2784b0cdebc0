"""Tagging raw trips with the two quality variants, and the splits they feed.

* ``tag_basic``: truncating typing, fixed-pattern times, pickup date, duration,
  one flag per basic rule, a three-valued verdict ``is_valid_trip`` and the first
  failed reason ``invalid_reason``. This is the basic investigation table.
* ``tag_novice``: exact typing, lenient times, duration, every failed reason in
  ``invalid_reasons`` and ``is_valid``, true exactly when the list is empty.

Tagging is a chain of projections with no shuffle. The verdicts are computed
from the rule predicates, not from the reason array, so filters on them stay in
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.once import evaluate_once
from strata.operators.conform import (
    standardize_exact,
    standardize_truncating,
    with_duration,
    with_event_date,
    with_fixed_times,
    with_lenient_times,
)
from strata.operators.rules import Rule, apply_rules
from strata.operators.trip_rules import BASIC_RULES, NOVICE_RULES
from strata.schema import LINEAGE_COLUMN, SOURCE_FILE, TRIP_COLUMNS, resolve_column

BASIC_DERIVED = ("pickup_ts", "dropoff_ts", "pickup_date", "trip_duration_min")
NOVICE_DERIVED = ("pickup_ts", "dropoff_ts", "trip_duration_min")


def _trip_columns(df: DataFrame) -> list:
    """The 19 trip columns under their canonical names, matched ignoring case."""
    return [df[resolve_column(df.columns, c)].alias(c) for c in TRIP_COLUMNS]


def _lineage(df: DataFrame, lineage: str | None) -> str | None:
    """The lineage column to carry: the given one, or one found by name."""
    if lineage is not None:
        return resolve_column(df.columns, lineage)
    for candidate in (LINEAGE_COLUMN, SOURCE_FILE):
        try:
            return resolve_column(df.columns, candidate)
        except KeyError:
            continue
    return None


def tag_basic(
    raw: DataFrame,
    lineage: str | None = None,
    rules: Sequence[Rule] = BASIC_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Basic investigation table: every raw row typed, dated, flagged and judged.

    ``lineage`` names the raw column carrying the row's file (``_source_file``
    from a file read, or ``source_file`` in a delivered-trips table); it is
    carried as ``_source_file``. Columns: the 19 trip columns typed,
    ``_source_file``, pickup_ts, dropoff_ts, pickup_date, trip_duration_min, one
    flag per rule, ``is_valid_trip`` and ``invalid_reason``. Columns named in
    ``carry`` (such as a row id) are passed through at the end.
    """
    source = _lineage(raw, lineage)
    keep = _trip_columns(raw) + ([source] if source else []) + list(carry)
    df = raw.select(*keep)
    if source and source != LINEAGE_COLUMN:
        df = df.withColumnRenamed(source, LINEAGE_COLUMN)
    df = with_duration(with_event_date(with_fixed_times(standardize_truncating(df))))
    df = apply_rules(
        df, rules, flags=True, reasons=None, first="invalid_reason", verdict_name="is_valid_trip"
    )
    flags = [r.name for r in rules]
    lineage_out = [LINEAGE_COLUMN] if source else []
    return df.select(
        *TRIP_COLUMNS, *lineage_out, *BASIC_DERIVED, *flags, "is_valid_trip", "invalid_reason",
        *carry,
    )


def tag_novice(
    raw: DataFrame,
    lineage: str | None = None,
    rules: Sequence[Rule] = NOVICE_RULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Novice tagged table: every raw row typed exactly, with all failed reasons.

    Columns: the 19 trip columns typed, the lineage column if present (kept under
    its own name), pickup_ts, dropoff_ts, trip_duration_min, ``invalid_reasons``
    and ``is_valid``. Neither of the last two is ever NULL. Columns named in
    ``carry`` are passed through at the end.
    """
    source = _lineage(raw, lineage)
    keep = _trip_columns(raw) + ([source] if source else []) + list(carry)
    df = with_duration(with_lenient_times(standardize_exact(raw.select(*keep))))
    df = apply_rules(df, rules, reasons="invalid_reasons", first=None, verdict_name="is_valid")
    return df.select(
        *TRIP_COLUMNS, *([source] if source else []), *NOVICE_DERIVED, "invalid_reasons", "is_valid",
        *carry,
    )


def _settled(tagged: DataFrame, stored: bool) -> DataFrame:
    # A stored verdict is a plain column whose filter should reach the scan; a
    # computed one is evaluated once before filtering (see operators.once).
    return tagged if stored else evaluate_once(tagged)


def valid_rows(tagged: DataFrame, verdict: str = "is_valid_trip", stored: bool = False) -> DataFrame:
    """Rows whose verdict is true; false and undecided (NULL) rows are left out.

    Pass ``stored=True`` for a table read back from storage.
    """
    return _settled(tagged, stored).where(F.col(verdict))


def invalid_rows(tagged: DataFrame, verdict: str = "is_valid_trip", stored: bool = False) -> DataFrame:
    """Rows whose verdict is false; true and undecided (NULL) rows are left out."""
    return _settled(tagged, stored).where(~F.col(verdict))


def quarantine_split(
    tagged: DataFrame,
    verdict: str = "is_valid",
    reasons: str = "invalid_reasons",
    stored: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split tagged rows into (clean, quarantine).

    Clean rows drop both audit columns; quarantined rows keep them. The verdict
    is never NULL, so every row lands in exactly one of the two.
    """
    rows = _settled(tagged, stored)
    clean = rows.where(F.col(verdict)).drop(reasons, verdict)
    quarantine = rows.where(~F.col(verdict))
    return clean, quarantine
