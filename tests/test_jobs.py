"""Job-level behaviour on small made-up deliveries written by the tests."""

import pytest

from strata.plans import basic, comparisons, novice
from strata.schema import TRIP_COLUMNS

HEADER = ",".join(TRIP_COLUMNS)
# A made-up but well-formed trip record (19 fields).
GOOD = "1,2016-03-01 08:00:00,2016-03-01 08:10:00,1,2.50,-73.98,40.75,1,N,-73.98,40.75,1,9.50,0.50,0.50,1.75,0.00,0.30,12.35"


def _deliver(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(line + "\n" for line in lines))


def test_novice_full_run_replaces_every_table_on_rerun(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "lake")
    _deliver(landing, "a.csv", [HEADER, GOOD, GOOD, GOOD.replace("12.35", "-1.00")])
    first = [tuple(r) for r in novice.full_run(spark, str(landing), root).collect()]
    again = [tuple(r) for r in novice.full_run(spark, str(landing), root).collect()]
    assert first == again and first[0][1] == 2
    paths = novice.layer_paths(root)
    counts = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    assert counts == {"bronze": 3, "clean": 2, "investigation": 1, "reason_counts": 1, "daily": 1, "vendor": 1}


def test_reconciliations_notice_damaged_tables(spark, tmp_path):
    landing = tmp_path / "landing"
    _deliver(landing, "a.csv", [HEADER, GOOD, GOOD, GOOD.replace("12.35", "-1.00")])
    basic_paths, novice_paths = basic.layer_paths(str(tmp_path / "basic")), novice.layer_paths(str(tmp_path / "novice"))
    basic.staged_run(spark, str(landing), str(tmp_path / "basic"))
    novice.full_run(spark, str(landing), str(tmp_path / "novice"))

    def split():
        return tuple(novice.split_balance(spark, spark.read.parquet(novice_paths["bronze"]), novice_paths).first())

    def gold():
        return tuple(comparisons.gold_balance(spark, basic_paths, novice_paths).first())

    assert split() == (3, 2, 1, 1, 1, True)
    assert gold() == (2, 2, 2, 2, 2, True)
    # the clean table receives its rows a second time
    spark.read.parquet(novice_paths["clean"]).write.mode("append").parquet(novice_paths["clean"])
    assert split() == (3, 4, 1, 1, 1, False)
    assert gold() == (2, 2, 4, 2, 2, False)
