from strata.plans import deliveries
from strata.schema import TRIP_COLUMNS


def test_days_before_the_main_date(spark, tmp_path):
    times = ["2016-03-05 10:00:00", "2016-03-05T11:00:00", "2016-03-06 00:00:00", "2016-03-01 09:00:00", "junk", None]
    columns = ", ".join(f"'x' AS {c}" for c in TRIP_COLUMNS if c != "tpep_pickup_datetime")
    rows = spark.createDataFrame([(t,) for t in times], "tpep_pickup_datetime string")
    rows.selectExpr("*", columns.split(", ")[0], "'a.csv' AS source_file").write.parquet(str(tmp_path / "taxi_trips.parquet"))
    found = {(r.days_late, str(r.main_date), r.row_count) for r in deliveries.late_arrivals(spark, str(tmp_path)).collect()}
    assert found == {(0, "2016-03-05", 3), (4, "2016-03-05", 1), (None, "2016-03-05", 2)}
