"""Plan shape: no Python in any plan, pruned scans, no shuffle in tagging, and
no parsing copied into pushed-down filters."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from strata.operators import quality
from strata.plans import basic, comparisons, novice, rulesets
from strata.schema import raw_trip_schema


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


REPORTS = [
    basic.rule_flags, basic.valid_rows, basic.daily_metrics_rounded, basic.first_reason_counts,
    basic.invalid_sample, basic.quality_by_day, novice.quarantine_split, novice.daily_summary,
    novice.vendor_payment_summary, novice.reason_counts, novice.reason_cooccurrence,
    novice.split_reconciliation, comparisons.variant_daily_comparison, comparisons.variant_disagreements,
    rulesets.declarative_rules,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_and_each_parse_once(spark, small_tables, report):
    df = report(spark, small_tables)
    physical = _physical(df)
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in physical
    optimized = _optimized(df)
    # Each report parses each meter time at most once per variant; a filter that
    # Catalyst had pushed into the tagging would repeat the parse many times.
    assert optimized.count("[0-9]{4}-") <= 4
    assert len(optimized) < 40_000


def test_tagging_needs_no_shuffle(spark, small_tables):
    raw = spark.read.parquet(f"{small_tables}/taxi_trips.parquet")
    for tagged in (quality.tag_basic(raw), quality.tag_novice(raw)):
        assert "Exchange" not in _physical(tagged)


def test_reports_read_only_the_columns_they_use(spark, small_tables):
    plan = _physical(novice.daily_summary(spark, small_tables))
    scanned = plan[plan.index("FileScan parquet [") + len("FileScan parquet ["):].split("]")[0]
    assert sorted(c.split("#")[0] for c in scanned.split(",")) == [
        "total_amount", "tpep_dropoff_datetime", "tpep_pickup_datetime", "trip_distance"
    ]


def test_stored_verdict_filter_reaches_the_scan(spark, small_tables, tmp_path):
    from strata.sources import parquet

    path = str(tmp_path / "investigation")
    parquet.overwrite_partitioned(basic.tagged_trips(spark, small_tables), path, basic.DATE_KEY)
    plan = _physical(quality.valid_rows(basic.stored_investigation(spark, path), stored=True))
    assert "PushedFilters: [IsNotNull(is_valid_trip), EqualTo(is_valid_trip,true)]" in plan


def test_trips_are_tagged_once_for_the_clean_and_the_investigation_table(spark, tmp_path, monkeypatch):
    kept, split = [], quality.quarantine_split
    monkeypatch.setattr(quality, "quarantine_split", lambda tagged, **kw: kept.append(tagged) or split(tagged, **kw))
    monkeypatch.setattr(DataFrame, "unpersist", lambda df, *args: kept.append(df.storageLevel.useDisk) or df)
    novice.silver_split(spark, spark.createDataFrame([("1",) * 19], raw_trip_schema()), novice.layer_paths(str(tmp_path)))
    assert len(kept) == 2 and kept[1]
