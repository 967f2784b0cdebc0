"""The two trip quality rule sets.

Conditions are SQL over the typed trip columns and the derived ``pickup_ts``,
``dropoff_ts`` and ``trip_duration_min``; they are the same text a rule table
would hold, so a table-driven run reproduces these presets exactly.
"""

from __future__ import annotations

from strata.operators.rules import REJECT, REQUIRE, Rule

# Basic variant: what a trip must satisfy, in reporting order. The flag column
# takes the rule name; a failure is reported with the reason code.
BASIC_RULES: tuple[Rule, ...] = (
    Rule("has_valid_timestamps", "pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL", REQUIRE,
         "missing_timestamp"),
    Rule("has_positive_duration", "trip_duration_min > 0", REQUIRE, "non_positive_duration"),
    Rule("duration_within_6h", "trip_duration_min <= 360", REQUIRE, "duration_gt_6h"),
    Rule("has_positive_distance", "trip_distance > 0", REQUIRE, "non_positive_distance"),
    Rule("has_non_negative_amount", "total_amount >= 0", REQUIRE, "negative_amount"),
)

# Novice variant: when a trip is bad, in reporting order; the name is the code.
NOVICE_RULES: tuple[Rule, ...] = (
    Rule("pickup_dt_null", "tpep_pickup_datetime IS NULL", REJECT),
    Rule("dropoff_dt_null", "tpep_dropoff_datetime IS NULL", REJECT),
    Rule("pickup_ts_parse_fail", "pickup_ts IS NULL", REJECT),
    Rule("dropoff_ts_parse_fail", "dropoff_ts IS NULL", REJECT),
    Rule("duration_null", "trip_duration_min IS NULL", REJECT),
    Rule("duration_le_0", "trip_duration_min <= 0", REJECT),
    Rule("duration_gt_6hr", "trip_duration_min > 360", REJECT),
    Rule("trip_distance_null", "trip_distance IS NULL", REJECT),
    Rule("trip_distance_le_0", "trip_distance <= 0", REJECT),
    Rule("total_amount_null", "total_amount IS NULL", REJECT),
    Rule("total_amount_lt_0", "total_amount < 0", REJECT),
)

BASIC_FLAGS: tuple[str, ...] = tuple(r.name for r in BASIC_RULES)
NOVICE_CODES: tuple[str, ...] = tuple(r.code for r in NOVICE_RULES)
