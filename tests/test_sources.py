"""File behaviour of the readers and writers, on small files the tests write.

The files, including their deliberately malformed records, are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import types as T

from strata.sources import  parquet

ABC = ("a", "b", "c")


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return str(path)


DATED = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("day", T.DateType())])


def test_partitioned_overwrite_replaces_every_date(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, dt.date(2016, 3, 1)), (2, dt.date(2016, 3, 2)), (3, None)], DATED)
    parquet.overwrite_partitioned(first, path, "day")
    names = sorted(p.name for p in (tmp_path / "t").iterdir() if p.is_dir())
    assert names == ["day=2016-03-01", "day=2016-03-02", "day=__HIVE_DEFAULT_PARTITION__"]
    back = parquet.read_layer(spark, path, DATED)
    assert sorted((r.v, r.day) for r in back.collect()) == [
        (1, dt.date(2016, 3, 1)), (2, dt.date(2016, 3, 2)), (3, None)
    ]
    parquet.overwrite_partitioned(spark.createDataFrame([(9, dt.date(2016, 3, 9))], DATED), path, "day")
    assert [(r.v, r.day) for r in parquet.read_layer(spark, path, DATED).collect()] == [(9, dt.date(2016, 3, 9))]


def test_empty_layer_reads_back_with_its_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    parquet.overwrite_partitioned(spark.createDataFrame([], DATED), path, "day")
    back = parquet.read_layer(spark, path, DATED)
    assert back.count() == 0 and back.schema == DATED


def test_one_file_per_date_directory(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = [(i, dt.date(2016, 3, 1 + i % 3)) for i in range(30)]
    parquet.overwrite_one_file_per_key(spark.createDataFrame(rows, DATED).repartition(6), path, "day")
    inventory = parquet.partition_inventory(parquet.read_layer(spark, path, DATED), "day").collect()
    assert sorted((r.file_count, r.row_count) for r in inventory) == [(1, 10), (1, 10), (1, 10)]


def test_overwrite_twice_keeps_one_copy(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, None), (1, None)], DATED)
    parquet.overwrite(df, path)
    parquet.overwrite(df, path)
    assert parquet.read_layer(spark, path, DATED).count() == 2
