"""Timestamp parsing, event dates and durations.

Meter times are wall-clock text with no zone and are read as UTC. A regular
expression first checks the exact shape a parser accepts; the text is then cast
to a timestamp with an explicit ``Z`` (UTC) suffix, so the result does not depend
on the session time zone, and values naming no real calendar time
(``2016-02-30``, month ``00``, hour ``24``, second ``60``) give NULL without
raising. Dates and durations are computed from epoch seconds for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly yyyy-MM-dd HH:mm:ss, two digits per field after the year.
FIXED_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A four-digit year, one- or two-digit month and day, optionally a space or 'T'
# and one- or two-digit hour, minute and second, optionally a fraction of up to
# six digits. White space around the value is allowed.
LENIENT_TEXT = (
    r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"([ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?)?\s*\z"
)

SECONDS_PER_DAY = 86400

# White space trimmed around a lenient time.
_SPACE = " \t\n\r\f\v"

# Longest bare date ("2016-03-26"); anything longer that passes the shape
# check carries a time of day.
_BARE_DATE_LENGTH = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc(text: Column) -> Column:
    """Instant of a date-time text read as UTC; NULL when it names no real time."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")


def parse_fixed(c: Column | str) -> Column:
    """Parse text of exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp.

    Anything else gives NULL: the ISO ``T`` separator, fractions, one-digit
    fields, bare dates, surrounding spaces, junk, and impossible dates.
    """
    c = _col(c)
    return F.when(c.rlike(FIXED_TEXT), _utc(c))


def parse_lenient(c: Column | str) -> Column:
    """Parse a date or date-time leniently as a UTC timestamp.

    Accepts a space or ``T`` separator, one- or two-digit fields, a fraction of
    up to six digits (kept to the microsecond) and bare dates (midnight). Text
    naming no real calendar time, other text and NULL give NULL.
    """
    c = _col(c)
    trimmed = F.btrim(c, F.lit(_SPACE))
    text = F.when(F.length(trimmed) <= _BARE_DATE_LENGTH, F.concat(trimmed, F.lit("T00:00:00"))).otherwise(trimmed)
    return F.when(c.rlike(LENIENT_TEXT), _utc(text))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole epoch seconds from ``start`` to ``end``; each fraction is
    dropped before subtracting. NULL when either end is NULL."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Trip duration in minutes as a double: whole seconds over 60."""
    return whole_seconds_between(start, end) / F.lit(60.0)
