"""Parquet layers: whole-table overwrite, date-partitioned writes and reads.

Every write sets its mode and partition-overwrite mode explicitly, so a session
setting cannot turn a full replacement into a partial one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``; rerunning never duplicates rows."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def overwrite_partitioned(
    df: DataFrame,
    path: str,
    key: str,
    *,
    max_records_per_file: int | None = None,
    cluster: bool = True,
) -> None:
    """Replace the table at ``path`` with one directory per value of ``key``.

    NULL keys go to the default partition directory, and every existing
    directory is replaced, not only those written. Rows are clustered by the
    key with a rebalance, which adaptive execution splits when one value holds
    a large share of the rows, so a busy day is written by several tasks
    instead of one. Pass ``cluster=False`` when the input is read from a table
    stored by the same key: each of its files holds one key, so the write needs
    only a sort within each task, not another shuffle.
    """
    source = df.hint("rebalance", key) if cluster else df
    writer = source.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(key).parquet(path)


def overwrite_one_file_per_key(df: DataFrame, path: str, key: str) -> None:
    """Replace the table at ``path`` with exactly one file per ``key`` directory.

    For small aggregates (one row per key): each key is hashed to one task and
    rows arrive sorted by key, so each directory gets a single file; different
    keys are still written in parallel.
    """
    (
        df.repartition(key)
        .sortWithinPartitions(key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(key)
        .parquet(path)
    )


def replace_partitions(rows: DataFrame, path: str, schema: T.StructType, key: str, values: list) -> list:
    """Let ``rows`` take the place of all rows stored for ``values`` of ``key``; the other directories stay.

    ``rows`` may be read from the table itself. Returned are the values that ``rows`` holds
    nothing of; their directories are left without rows."""
    held = {r[0] for r in rows.select(key).distinct().collect()}
    (
        rows.select(*schema.fieldNames())
        .hint("rebalance", key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path)
    )
    emptied = [v for v in values if v not in held]
    for value in emptied:
        empty_partition(rows.sparkSession, path, schema, key, value)
    return emptied


def empty_partition(spark: SparkSession, path: str, schema: T.StructType, key: str, value) -> None:
    """Leave the directory of one date or plain name without rows."""
    none = spark.createDataFrame([], T.StructType([f for f in schema if f.name != key]))
    overwrite(none, f"{path}/{key}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}")


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored layer with the schema it was written with.

    The partition column is recovered from directory names with its written
    type (NULL for the default partition). An empty stored table reads as zero
    rows with the same columns instead of failing schema inference.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def partitioned_schema(df: DataFrame, key: str) -> T.StructType:
    """Schema of ``df`` as stored partitioned by ``key``: the key moves last."""
    fields = [f for f in df.schema.fields if f.name != key]
    return T.StructType(fields + [df.schema[key]])


def partition_inventory(stored: DataFrame, key: str) -> DataFrame:
    """Per partition directory: the key, data files holding rows, and rows."""
    return stored.groupBy(key).agg(
        F.count_distinct(F.col("_metadata.file_path")).cast("long").alias("file_count"),
        F.count(F.lit(1)).alias("row_count"),
    )
