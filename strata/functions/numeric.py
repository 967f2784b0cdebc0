"""Number parsing for delivered text.

Delivered numbers arrive as text such as ``12.35``, ``17``, ``.70`` or `` 9.50 ``,
next to junk such as a repeated header word. Every function here returns NULL
for text that is not a number of the expected shape and never raises, whatever
the session's ANSI setting: shapes are checked with a regular expression and
conversions go through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional point and digits; digits may be
# missing on one side of the point (".70", "17."). White space around is allowed.
# Patterns end with \z: in Java "$" would also accept a trailing line separator.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
# Optional sign and digits only.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
# Like DECIMAL_TEXT, with at most two digits after the point.
CENTS_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space and signs: what remains of an integer part once its digits are gone.
_SPACE_AND_SIGN = " \t\n\r\f\v+-"


def truncated_int(c: Column | str) -> Column:
    """Integer part of decimal text, cut toward zero (``2.50`` -> 2, ``-7.80`` -> -7,
    ``.70`` -> 0); NULL for other text, NULL, or a value outside the int range.

    Once the shape is checked, the integer part is the text before the point
    (the cast ignores surrounding white space). When it does not cast, it either
    has no digits (``.70``, ``-.5``: the value is 0) or is out of range (NULL).
    """
    c = _col(c)
    whole = F.substring_index(c, ".", 1)
    no_digits = F.translate(whole, _SPACE_AND_SIGN, "") == ""
    value = F.coalesce(whole.try_cast("int"), F.when(no_digits, F.lit(0)))
    return F.when(c.rlike(DECIMAL_TEXT), value)


def exact_int(c: Column | str) -> Column:
    """Whole-number text (optional sign, digits) as int; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))


def exact_cents(c: Column | str, precision: int = 18) -> Column:
    """Money or distance text with at most two decimals as ``decimal(precision, 2)``,
    keeping cents exactly (``.70`` -> 0.70, ``17`` -> 17.00); NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(CENTS_TEXT), F.trim(c).try_cast(f"decimal({precision},2)"))


def exact_double(c: Column | str) -> Column:
    """Plain decimal text (no exponent, no NaN) as double; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))
