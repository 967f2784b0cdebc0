"""Streaming jobs survive restarts and replayed batches without loss or repeats."""

import os
import shutil
from collections import Counter

from oracle import rows_of

from strata.operators import quality, reports
from strata.plans import novice
from strata.streaming import jobs


def _chunks(spark, tables, out, n=4):
    """Trip rows cut into n Parquet files, named in delivery order."""
    raw = spark.read.parquet(f"{tables}/taxi_trips.parquet")
    raw.repartition(n).write.parquet(str(out))
    return sorted(p for p in out.iterdir() if p.name.endswith(".parquet"))


def _arrive(files, incoming):
    incoming.mkdir(exist_ok=True)
    for f in files:
        shutil.copy(f, incoming / f.name)


def test_split_is_exactly_once_across_restarts_and_replays(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    files = _chunks(spark, tables, tmp_path / "chunks")
    incoming, ckpt = tmp_path / "incoming", tmp_path / "ckpt"
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")

    def run():
        jobs.start_quarantine_split(jobs.trip_row_stream(spark, str(incoming)), clean, quarantine,
                                    str(ckpt)).awaitTermination()

    _arrive(files[:2], incoming)
    run()
    # Forget the last committed batch, as if the job had stopped after writing
    # its output but before recording the commit: the restart replays it.
    commits = sorted((ckpt / "commits").iterdir(), key=lambda p: int(p.name) if p.name.isdigit() else -1)
    last = [p for p in commits if p.name.isdigit()][-1]
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    _arrive(files[2:], incoming)
    run()

    schema = novice.tagged_trips(spark, tables).schema
    got_q = Counter(rows_of(jobs.read_batched(spark, quarantine, schema)))
    want_clean, want_q = quality.quarantine_split(novice.tagged_trips(spark, tables))
    assert got_q == Counter(rows_of(want_q))
    clean_schema = want_clean.schema
    assert Counter(rows_of(jobs.read_batched(spark, clean, clean_schema))) == Counter(rows_of(want_clean))


def test_running_summaries_count_late_rows_once(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    files = _chunks(spark, tables, tmp_path / "chunks", n=3)
    incoming = tmp_path / "incoming"
    daily, reasons = str(tmp_path / "daily"), str(tmp_path / "reasons")
    for batch in (files[:1], files[1:]):
        _arrive(batch, incoming)
        jobs.start_daily_summary(jobs.trip_row_stream(spark, str(incoming)), daily,
                                 str(tmp_path / "ck1")).awaitTermination()
        jobs.start_reason_counts(jobs.trip_row_stream(spark, str(incoming)), reasons,
                                 str(tmp_path / "ck2")).awaitTermination()
    tagged = novice.tagged_trips(spark, tables)
    assert rows_of(spark.read.parquet(daily).orderBy("trip_date")) == rows_of(
        reports.daily_summary(tagged, valid="is_valid"))
    assert Counter(rows_of(spark.read.parquet(reasons))) == Counter(rows_of(reports.reason_counts(tagged)))
