"""Hand-made trip rows pinning rule boundaries and the differences between the
two quality variants. The trips are invented for the tests."""

from strata.schema import TRIP_COLUMNS

# trip_id, VendorID, pickup, dropoff, trip_distance, payment_type, total_amount
EDGE_ROWS = [
    (1, "1", "2016-03-01 08:00:00", "2016-03-01 08:10:00", "2.50", "1", "12.35"),
    (2, "2", "2016-03-01 09:00:00", "2016-03-01 09:20:30", "5.00", "2", "20.80"),
    (3, "1", "2016-03-01 23:50:00", "2016-03-02 00:05:00", "3.25", "1", "15.00"),
    (4, "2", "2016-03-02 06:00:00", "2016-03-02 12:00:00", "40.00", "1", "150.00"),
    (5, "2", "2016-03-02 06:00:00", "2016-03-02 12:00:01", "40.00", "1", "150.00"),
    (6, "1", "2016-03-02 10:00:00", "2016-03-02 10:00:00", "1.00", "2", "5.00"),
    (7, "1", "2016-03-02 10:00:00", "2016-03-02 09:55:00", "1.00", "2", "5.00"),
    (8, "1", "2016-03-02 11:00:00", "2016-03-02 11:05:00", ".70", "2", "6.30"),
    (9, "2", "2016-03-02 12:00:00", "2016-03-02 12:05:00", "0.00", "1", "4.00"),
    (10, "2", "2016-03-02 13:00:00", "2016-03-02 13:05:00", "1.20", "3", "0.00"),
    (11, "2", "2016-03-02 14:00:00", "2016-03-02 14:05:00", "1.20", "3", "-0.50"),
    (12, "2", "2016-03-02 15:00:00", "2016-03-02 15:05:00", "1.20", "4", "-7.80"),
    (13, "1", None, "2016-03-02 16:05:00", "1.20", "1", "8.00"),
    (14, "1", "not-a-time", "2016-03-02 17:05:00", "1.20", "1", "8.00"),
    (15, "1", "2016-03-03 08:00:00", None, "1.20", "1", "8.00"),
    (16, "1", "2016-03-03 09:00:00", "2016-02-30 09:05:00", "1.20", "1", "8.00"),
    (17, "1", "2016-03-03 10:00:00", "2016-03-03 10:05:00", None, "1", "8.00"),
    (18, "1", "2016-03-03 11:00:00", "2016-03-03 11:05:00", "1.20", "1", None),
    (19, "1", "2016-03-03 12:00:00", "2016-03-03 12:05:00", None, "1", "-3.00"),
    (20, "2", "2016-03-03 13:00:00", "2016-03-03 13:00:00", "0.00", "4", "-3.00"),
    (21, "2", "2016-03-03T14:00:00", "2016-03-03T14:12:00", "2.00", "1", "11.00"),
    (22, None, "2016-03-03 15:00:00", "2016-03-03 15:06:00", "1.50", None, "7.25"),
    (23, "1", "2016-03-13 01:55:00", "2016-03-13 03:05:00", "2.00", "1", "10.00"),
    (24, "1", "2016-03-01 08:00:00", "2016-03-01 08:10:00", "2.50", "1", "12.35"),
]

# Constant text for the 13 columns no rule or report reads.
FILLER = {
    "passenger_count": "1",
    "RatecodeID": "1",
    "fare_amount": "9.50",
    "extra": "0.50",
    "mta_tax": "0.50",
    "tip_amount": "1.75",
    "tolls_amount": "0.00",
    "improvement_surcharge": "0.30",
    "store_and_fwd_flag": "N",
    "pickup_longitude": "-73.98",
    "dropoff_longitude": "-73.98",
    "pickup_latitude": "40.75",
    "dropoff_latitude": "40.75",
}

# trip_id -> (basic verdict, basic reason, novice reasons)
EXPECTED = {
    1: (True, None, []),
    2: (True, None, []),
    3: (True, None, []),
    4: (True, None, []),
    5: (False, "duration_gt_6h", ["duration_gt_6hr"]),
    6: (False, "non_positive_duration", ["duration_le_0"]),
    7: (False, "non_positive_duration", ["duration_le_0"]),
    8: (False, "non_positive_distance", []),
    9: (False, "non_positive_distance", ["trip_distance_le_0"]),
    10: (True, None, []),
    11: (True, None, ["total_amount_lt_0"]),
    12: (False, "negative_amount", ["total_amount_lt_0"]),
    13: (False, "missing_timestamp", ["pickup_dt_null", "pickup_ts_parse_fail", "duration_null"]),
    14: (False, "missing_timestamp", ["pickup_ts_parse_fail", "duration_null"]),
    15: (False, "missing_timestamp", ["dropoff_dt_null", "dropoff_ts_parse_fail", "duration_null"]),
    16: (False, "missing_timestamp", ["dropoff_ts_parse_fail", "duration_null"]),
    17: (None, None, ["trip_distance_null"]),
    18: (None, None, ["total_amount_null"]),
    19: (False, "negative_amount", ["trip_distance_null", "total_amount_lt_0"]),
    20: (False, "non_positive_duration", ["duration_le_0", "trip_distance_le_0", "total_amount_lt_0"]),
    21: (False, "missing_timestamp", []),
    22: (True, None, []),
    23: (True, None, []),
    24: (True, None, []),
}


def edge_trips(spark):
    """The edge rows as a delivered-trips frame: 19 text columns, source_file, trip_id."""
    rows = []
    for trip_id, vendor, pickup, dropoff, distance, payment, total in EDGE_ROWS:
        values = dict(FILLER)
        values.update(
            VendorID=vendor,
            tpep_pickup_datetime=pickup,
            tpep_dropoff_datetime=dropoff,
            trip_distance=distance,
            payment_type=payment,
            total_amount=total,
        )
        rows.append(tuple(values[c] for c in TRIP_COLUMNS) + (f"edge_{trip_id % 2}.csv", trip_id))
    schema = ", ".join(f"`{c}` string" for c in TRIP_COLUMNS) + ", source_file string, trip_id int"
    return spark.createDataFrame(rows, schema)
