import pytest
from edge_rows import EXPECTED, edge_trips

from strata.operators import quality, reports


@pytest.fixture(scope="module")
def basic(spark):
    return {r["trip_id"]: r for r in quality.tag_basic(edge_trips(spark), carry=["trip_id"]).collect()}


@pytest.fixture(scope="module")
def novice(spark):
    return {r["trip_id"]: r for r in quality.tag_novice(edge_trips(spark), carry=["trip_id"]).collect()}


@pytest.mark.parametrize("trip_id", sorted(EXPECTED))
def test_basic_verdict_and_reason(basic, trip_id):
    verdict, reason, _ = EXPECTED[trip_id]
    assert basic[trip_id]["is_valid_trip"] == verdict
    assert basic[trip_id]["invalid_reason"] == reason


@pytest.mark.parametrize("trip_id", sorted(EXPECTED))
def test_novice_reasons(novice, trip_id):
    _, _, reasons = EXPECTED[trip_id]
    assert novice[trip_id]["invalid_reasons"] == reasons
    assert novice[trip_id]["is_valid"] == (not reasons)


def test_basic_totals(basic):
    verdicts = [r["is_valid_trip"] for r in basic.values()]
    assert (verdicts.count(True), verdicts.count(False), verdicts.count(None)) == (9, 13, 2)


def test_clock_change_is_utc(basic):
    # 01:55 to 03:05 on the US clock-change night is 70 minutes in UTC.
    assert basic[23]["trip_duration_min"] == 70.0


def test_midnight_trip_dated_by_pickup(basic):
    assert str(basic[3]["pickup_date"]) == "2016-03-01"


def test_daily_metrics_rounded(spark):
    tagged = quality.tag_basic(edge_trips(spark))
    rows = [tuple(r) for r in reports.daily_metrics_rounded(quality.valid_rows(tagged)).collect()]
    assert [(str(r[0]),) + r[1:] for r in rows] == [
        ("2016-03-01", 4, 59, 14.75, 3.0, 13.875),
        ("2016-03-02", 3, 150, 50.0, 14.0, 123.333),
        ("2016-03-03", 1, 7, 7.0, 1.0, 6.0),
        ("2016-03-13", 1, 10, 10.0, 2.0, 70.0),
    ]


def test_daily_summary(spark):
    clean, _ = quality.quarantine_split(quality.tag_novice(edge_trips(spark)))
    rows = reports.daily_summary(clean).collect()
    got = [(str(r[0]), r[1], round(r[2], 6), round(r[3], 6), round(r[4], 6)) for r in rows]
    assert got == [
        ("2016-03-01", 4, 3.3125, 13.875, 60.5),
        ("2016-03-02", 3, 13.966667, 123.333333, 156.3),
        ("2016-03-03", 2, 1.75, 9.0, 18.25),
        ("2016-03-13", 1, 2.0, 70.0, 10.0),
    ]


def test_vendor_payment_summary(spark):
    clean, _ = quality.quarantine_split(quality.tag_novice(edge_trips(spark)))
    rows = [tuple(r) for r in reports.vendor_payment_summary(clean).collect()]
    assert [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in rows] == [
        (2, 1, 2, 161.0, 80.5, 21.0, 186.0),
        (1, 1, 4, 49.7, 12.425, 2.5625, 26.25),
        (2, 2, 1, 20.8, 20.8, 5.0, 20.5),
        (None, None, 1, 7.25, 7.25, 1.5, 6.0),
        (1, 2, 1, 6.3, 6.3, 0.7, 5.0),
        (2, 3, 1, 0.0, 0.0, 1.2, 5.0),
    ]
