"""Small map areas, named by their south-west corner."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.numeric import DECIMAL_TEXT

# Decimals that an area's corner keeps: 0.01 degrees.
AREA_PLACES = 2


def map_area(longitude: Column, latitude: Column, places: int = AREA_PLACES) -> tuple[Column, Column]:
    """South-west corner of the area that a position given as text lies in.

    Both are rounded down to ``places`` decimals as written, free of binary rounding: ``-73.98``
    stays, ``-73.981`` becomes -73.99. Both are NULL if the position is not located: a part is
    missing, no number, 0 or off the map."""
    exact = [F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("decimal(38,20)")) for c in (longitude, latitude)]
    located = (exact[0] != 0) & (exact[1] != 0) & (F.abs(exact[0]) <= 180) & (F.abs(exact[1]) <= 90)
    corner = lambda c: F.when(located, F.floor(c, F.lit(places))).cast(f"decimal({places + 3},{places})")
    return corner(exact[0]), corner(exact[1])
