"""Structured Streaming versions of ingest, quarantine split and summaries.

Every job keeps its progress in a checkpoint folder, so it can be stopped at any
point and restarted; on restart Spark replays at most the unfinished micro-batch,
and each sink below is written so that a replay leaves the same result:

* bronze ingest appends through Spark's file sink, which commits each batch's
  files in its own log (readers see committed files only, each exactly once);
* the quarantine split writes each batch into a ``batch_id`` partition with
  dynamic partition overwrite, so a replayed batch replaces its own output;
* the daily summary and reason counts keep running per-key state in the state
  store (one row per date or reason, whatever the row count) and publish the
  complete result on every batch, replacing the previous copy.

Sources are folders of arriving files: CSV deliveries for ingest and Parquet
trip rows for the rest. With ``available_now`` a run processes what has arrived
in batches of ``max_files_per_trigger`` files and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators import quality, reports
from strata.operators.once import evaluate_once
from strata.schema import LINEAGE_COLUMN, SOURCE_FILE, raw_trip_schema
from strata.sources.files import csv_glob

BATCH_ID = "batch_id"
STREAM_ID = "stream_id"
# Files count as new however old their modification time is; a file that lands late is never skipped.
ANY_AGE = "36500d"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def csv_delivery_stream(spark: SparkSession, incoming: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files in ``incoming`` as text rows with ``_source_file`` lineage.

    Read like the batch bronze ingest: header, all text, malformed records kept.
    """
    reader = (
        spark.readStream.schema(raw_trip_schema())
        .option("header", "true")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(csv_glob(incoming)).withColumn(LINEAGE_COLUMN, F.col("_metadata.file_path"))


def trip_row_stream(
    spark: SparkSession, incoming: str, max_files_per_trigger: int | None = None, with_source: bool = True
) -> DataFrame:
    """New Parquet files of delivered trip rows (19 text columns, source_file)."""
    schema = raw_trip_schema()
    if with_source:
        schema = schema.add(SOURCE_FILE, T.StringType(), True)
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(incoming)


def start_bronze_ingest(
    spark: SparkSession,
    incoming: str,
    bronze_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append each newly landed CSV file to the bronze table exactly once."""
    stream = csv_delivery_stream(spark, incoming, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(bronze_path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch under the id that its checkpoint keeps over restarts and its own number.

    A replayed batch replaces its own output only; streams with other checkpoints can share the table."""
    stream_id = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    (
        df.withColumn(STREAM_ID, F.lit(stream_id))
        .withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(STREAM_ID, BATCH_ID)
        .parquet(path)
    )


def read_batched(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written batch by batch, without the columns that name stream and batch."""
    with_batch = T.StructType([*schema.fields]).add(STREAM_ID, T.StringType()).add(BATCH_ID, T.LongType())
    stored = spark.read.schema(with_batch).parquet(path)
    return stored.drop(STREAM_ID, BATCH_ID)


def start_quarantine_split(
    rows: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Tag streaming trip rows (novice rules) and append them to clean and
    quarantine tables, each input row to exactly one, exactly once."""
    tagged = quality.tag_novice(rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            clean, quarantine = quality.quarantine_split(batch, stored=True)
            _write_batch(quarantine, quarantine_path, batch_id)
            _write_batch(clean, clean_path, batch_id)
        finally:
            batch.unpersist()

    writer = tagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def _publish_complete(result_of, path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        result_of(batch).write.mode("overwrite").parquet(path)

    return publish


def start_daily_summary(
    rows: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the novice daily summary of clean rows up to date.

    Late rows (days behind what was already seen, or outside the month) still
    count in their own date: no watermark drops them, and the state holds one
    row of sums per date.
    """
    sums = reports.daily_summary_sums(quality.tag_novice(rows), valid="is_valid")
    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(_publish_complete(reports.daily_summary_from_sums, out_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def start_reason_counts(
    rows: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep per-reason counts of quarantined rows up to date.

    Clean rows have an empty reason list and add nothing, so no filter is needed.
    """
    counts = (
        evaluate_once(quality.tag_novice(rows).select("invalid_reasons"))
        .select(F.explode("invalid_reasons").alias("invalid_reason"))
        .groupBy("invalid_reason")
        .agg(F.count(F.lit(1)).alias("invalid_count"))
    )

    def ordered(batch: DataFrame) -> DataFrame:
        return batch.orderBy(F.col("invalid_count").desc(), F.col("invalid_reason"))

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_publish_complete(ordered, out_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()
