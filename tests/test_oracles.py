"""Each report against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest
from oracle import assert_matches

from strata.plans import basic, comparisons, conform, deliveries, incremental, novice, quarantine, rulesets, storage, traffic

CASES = [
    (conform, "standardize_types"),
    (conform, "standardize_types_exact"),
    (conform, "parse_timestamp_format"),
    (conform, "parse_timestamp_lenient"),
    (conform, "event_date"),
    (conform, "duration_minutes"),
    (basic, "rule_flags"),
    (basic, "row_validity"),
    (basic, "first_failure_reason"),
    (basic, "valid_rows"),
    (basic, "invalid_rows"),
    (basic, "daily_metrics_rounded"),
    (basic, "first_reason_counts"),
    (basic, "invalid_rows_by_day"),
    (basic, "clean_row_count"),
    (basic, "basic_verdict_counts"),
    (basic, "quality_by_day"),
    (novice, "all_failure_reasons"),
    (novice, "quarantine_split"),
    (novice, "daily_summary"),
    (novice, "vendor_payment_summary"),
    (novice, "reason_counts"),
    (novice, "reason_counts_by_day"),
    (novice, "reason_cooccurrence"),
    (novice, "quality_by_source_file"),
    (novice, "split_reconciliation"),
    (novice, "novice_silver_split"),
    (novice, "novice_gold_load"),
    (comparisons, "variant_verdict_matrix"),
    (comparisons, "variant_disagreements"),
    (comparisons, "variant_daily_comparison"),
    (comparisons, "gold_reconciliation"),
    (rulesets, "declarative_rules"),
    (rulesets, "coordinate_rule_counts"),
    (storage, "parquet_overwrite"),
    (storage, "parquet_scan"),
    (storage, "partitioned_write"),
    (storage, "compact_write"),
    (deliveries, "duplicate_deliveries"),
    (traffic, "pickup_dropoff_flows"),
    (traffic, "public_trip_release"),
    (incremental, "delivery_rollback"),
    (quarantine, "quarantine_release"),
    (traffic, "bronze_column_profile"),
    (traffic, "daily_restatements"),
    (traffic, "peak_trips_under_way"),
    (traffic, "revenue_subtotals"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_root, folder, module, name):
    tables = os.path.join(data_root, folder)
    sql = getattr(module, name.upper() + "_SQL")
    assert_matches(getattr(module, name)(spark, tables), tables, sql)


def test_clean_side_of_split(spark, odd_tables):
    clean, _ = novice.quarantine_tables(spark, odd_tables)
    assert_matches(clean, odd_tables, novice.CLEAN_SPLIT_SQL)


def test_ordered_reports_keep_their_order(spark, odd_tables):
    assert_matches(novice.vendor_payment_summary(spark, odd_tables), odd_tables,
                   novice.VENDOR_PAYMENT_SUMMARY_SQL, ordered=True)
    assert_matches(novice.reason_counts(spark, odd_tables), odd_tables, novice.REASON_COUNTS_SQL, ordered=True)
    assert_matches(basic.invalid_rows_by_day(spark, odd_tables), odd_tables, basic.INVALID_ROWS_BY_DAY_SQL,
                   ordered=True)
    assert_matches(basic.first_reason_counts(spark, odd_tables), odd_tables, basic.FIRST_REASON_COUNTS_SQL,
                   ordered=True)
