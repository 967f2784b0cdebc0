"""Column layout of a yellow-taxi trip delivery.

A delivery is a CSV file whose header names these 19 columns; this is the order
in which the columns appear in a well-formed file.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 trip columns of a delivered file, in file order.
TRIP_COLUMNS: tuple[str, ...] = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "RatecodeID",
    "store_and_fwd_flag",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

PICKUP_TEXT = "tpep_pickup_datetime"
DROPOFF_TEXT = "tpep_dropoff_datetime"

# Whole-number code columns.
CODE_COLUMNS: tuple[str, ...] = ("VendorID", "passenger_count", "RatecodeID", "payment_type")

# Dollar amounts, in file order.
MONEY_COLUMNS: tuple[str, ...] = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

# Distance in miles; typed like money (two decimals) or cut to an integer.
DISTANCE_COLUMN = "trip_distance"

COORDINATE_COLUMNS: tuple[str, ...] = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# The twelve columns the truncating (integer) typing converts.
INTEGER_TYPED_COLUMNS: tuple[str, ...] = tuple(
    c for c in TRIP_COLUMNS if c in CODE_COLUMNS or c in MONEY_COLUMNS or c == DISTANCE_COLUMN
)

# Name of the column holding the delivered file name in a delivered-trips table.
SOURCE_FILE = "source_file"
# Name of the lineage column added when reading files: the file's location.
LINEAGE_COLUMN = "_source_file"


def raw_trip_schema(columns: tuple[str, ...] = TRIP_COLUMNS) -> T.StructType:
    """All-text schema for a delivery, as a header CSV read returns it."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def resolve_column(columns: list[str], name: str) -> str:
    """Return the actual column matching ``name`` ignoring letter case."""
    lowered = name.lower()
    for c in columns:
        if c.lower() == lowered:
            return c
    raise KeyError(f"column {name!r} not found among {columns}")
