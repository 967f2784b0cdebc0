"""Streams take every landed file, and several streams can fill one table."""

import os

from strata.operators import quality
from strata.plans import novice
from strata.streaming import jobs


def test_streams_with_own_checkpoints_share_tables_and_take_old_files(spark, small_tables, tmp_path):
    raw = spark.read.parquet(f"{small_tables}/taxi_trips.parquet")
    paths = []
    for name, part in zip("ab", raw.randomSplit([0.4, 0.6], seed=1)):
        part.coalesce(1).write.parquet(str(tmp_path / name))
        for file in (tmp_path / name).glob("*.parquet"):
            os.utime(file, (1_000_000_000, 1_000_000_000))  # far older than Spark's default age limit
        os.utime(next((tmp_path / name).glob("*.parquet")))
        next((tmp_path / name).glob("*.parquet")).with_name("later.parquet").write_bytes(
            next((tmp_path / name).glob("*.parquet")).read_bytes()
        )
        os.utime(tmp_path / name / "later.parquet", (1_000_000_000, 1_000_000_000))
        paths.append(str(tmp_path / name))
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    for i, path in enumerate(paths):
        rows = jobs.trip_row_stream(spark, path)
        jobs.start_quarantine_split(rows, clean, quarantine, str(tmp_path / f"checkpoint{i}")).awaitTermination()
    expected_clean, expected_quarantine = quality.quarantine_split(novice.tagged_trips(spark, small_tables))
    assert jobs.read_batched(spark, clean, expected_clean.schema).count() == 2 * expected_clean.count()
    assert jobs.read_batched(spark, quarantine, expected_quarantine.schema).count() == 2 * expected_quarantine.count()


def test_csv_stream_ignores_subfolders(spark, tmp_path):
    (tmp_path / "in" / "sub").mkdir(parents=True)
    header = ",".join(jobs.raw_trip_schema().fieldNames())
    for name in ("a.csv", "sub/b.csv", "notes.txt"):
        (tmp_path / "in" / name).write_text(f"{header}\n1{',' * header.count(',')}\n")
    stream = jobs.start_bronze_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    stream.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
