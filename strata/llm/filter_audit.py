"""How text filters overlap: what each removes, in every order in which they can run.

Documents arrive as a stream of files. Four of the filters look at one text alone. The
fifth removes copies, all but the one with the smallest id, and which one that is can
change with every file. So the stream keeps, for each distinct text, the smallest id seen
so far and what was counted for it; when a smaller one arrives, the earlier count is
taken back and entered anew as a copy. What remains at the end is one small table of
counts by part and failed filters, from which every order follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text_arrays import RangeHash, byte_blocks, runs
from strata.plans.tables import read_table, work_dir
from strata.streaming.jobs import ANY_AGE

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
FILES_PER_BATCH = 1_000
# Groups of texts that keep their state together, for each shuffle partition.
GROUPS_PER_PARTITION = 16

_SPACE, _SPECIAL = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_SPECIAL[list(b"#$%&*|")] = True

_CELL = ["part", "fails", "good", "toxic"]
_CELL_SCHEMA = "part string, fails int, good boolean, toxic boolean, n long"


def text_failures(texts: pa.Array) -> np.ndarray:
    """For each text the filters among A to D that it fails, as bits from the lowest; a null text is an empty one.

    A: under 100 words. B: fewer than 80 in 100 words are distinct. C: more than 10 in 100
    characters are capitals A to Z. D: holds any of ``#$%&*|``. Words are parted by white space."""
    failed = [np.empty(0, np.int32)]
    for _, data, offsets in byte_blocks(texts):
        rows = len(offsets) - 1
        starts, ends = runs(~_SPACE[data], offsets)
        row = np.searchsorted(offsets, starts, "right") - 1
        words = np.bincount(row, minlength=rows)
        bits = rows.bit_length()
        keys = np.sort((row.astype(np.uint64) << np.uint64(64 - bits)) | (RangeHash(data)(starts, ends) >> np.uint64(bits)))
        new = np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1]))
        distinct = np.bincount((keys[new] >> np.uint64(64 - bits)).astype(np.int64), minlength=rows)
        capitals, special = (_count(mask, offsets) for mask in ((data >= 65) & (data <= 90), _SPECIAL[data]))
        points = _count((data & 0xC0) != 0x80, offsets)
        tests = (words < 100, 100 * distinct < 80 * words, 100 * capitals > 10 * points, special > 0)
        failed.append(sum(t.astype(np.int32) << i for i, t in enumerate(tests)))
    return np.concatenate(failed)


def _count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often ``mask`` holds in each row."""
    return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])


def _settle(new: pd.DataFrame, known: pd.DataFrame | None = None) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The rows with the smallest id of their text, and what the counts change by.

    ``known`` rows are counted already as the first of their text. Those that are no longer
    first are taken back and counted as copies. Rows of one id are all first."""
    rows = new if known is None else pd.concat([known, new], ignore_index=True)
    first = rows["doc_id"] == rows.groupby("text")["doc_id"].transform("min")
    counted = pd.Series(False, rows.index) if known is None else rows.index < len(known)
    copies = rows[~first].assign(fails=rows["fails"][~first] | COPY)
    back = rows[~first & counted].assign(n=lambda x: -x["n"])
    return rows[first], pd.concat([rows[first & ~counted], copies, back])


def _summed(changes: pd.DataFrame) -> pd.DataFrame:
    return changes.groupby(_CELL, as_index=False)["n"].sum()


def _copies_within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count rows that are copies of others in their batch at once, so that a text with very many copies is never gathered."""
    for rows in batches:
        first, changes = _settle(rows)
        yield first
        copies = _summed(changes[changes["fails"] & COPY > 0])
        if len(copies):
            yield copies.assign(text=None, doc_id=0)[rows.columns]


def _update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Bring the first ids of a group of texts up to date, and return how the counts change."""
    new = pd.concat(batches, ignore_index=True).drop(columns="texts")
    counted = new["text"].isna()
    known = None
    if state.exists:
        known = pa.ipc.open_stream(state.get[0]).read_pandas()
    first, changes = _settle(new[~counted].reset_index(drop=True), known)
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pandas(first, preserve_index=False)
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    yield _summed(pd.concat([changes, new[counted]]))


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of a stream by language (``part``), failed filters (bits), and the labels ``good`` and ``toxic``.

    ``documents`` is a streaming frame of ``doc_id, text, lang``; all that has arrived is
    processed, then the counts are returned as a stored table. ``labels`` (``doc_id, quality,
    toxic``) may lack documents. Progress, state and counts lie in the shared checkpoint
    folder; a repeated batch replaces its own counts. The state holds one row for each
    distinct text: for very many, let the session keep it in RocksDB.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "filter-audit")
    spark.createDataFrame([], _CELL_SCHEMA).write.parquet(f"{folder}/changes/batch=-1")
    groups = GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def judge(batches):
        for batch in batches:
            fails = pa.array(text_failures(batch.column("whole")))
            yield batch.drop_columns(["whole"]).append_column("fails", fails)

    judged = documents.select(
        F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text"),
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"),
        F.coalesce("lang", F.lit("")).alias("part"),
        F.col("text").alias("whole"),
    ).mapInArrow(judge, "text binary, doc_id long, part string, fails int")
    flags = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    rows = judged.join(flags, F.col("doc_id") == F.col("labelled"), "left").select(
        "text", "doc_id", "part", "fails", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"),
        F.lit(1).cast("long").alias("n"),
    )
    firsts = rows.mapInPandas(_copies_within, f"text binary, doc_id long, {_CELL_SCHEMA}")
    changes = (
        firsts.withColumn("texts", F.pmod(F.when(F.col("text").isNull(), F.xxhash64(*_CELL)).otherwise(F.xxhash64("text")), F.lit(groups)))
        .groupBy("texts")
        .applyInPandasWithState(_update, _CELL_SCHEMA, "first binary", "update", "NoTimeout")
    )

    def store(batch: DataFrame, number: int) -> None:
        batch.groupBy(_CELL).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    stream = changes.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
    stream.foreachBatch(store).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(_CELL_SCHEMA).parquet(f"{folder}/changes").groupBy(_CELL).agg(F.sum("n").alias("n")).where("n <> 0")


def filter_orders(counts: DataFrame) -> DataFrame:
    """What each step of each order of the filters does to each part, from counts by failed filters.

    ``kept``: documents left after the step. ``removed``: taken out by it. ``redundant``: fail its
    filter but went earlier. ``unique_fails``: fail no other filter. ``good_lost`` and
    ``toxic_lost``: removed ones with that label. ``shapley``: what the filter removes, summed
    over all orders. Every order and step has a row for each part, also without removals."""
    steps = ", ".join(
        f"struct('{''.join(order)}', {i + 1}, {1 << FILTERS.index(order[i])}, {sum(1 << FILTERS.index(f) for f in order[:i])})"
        for order in permutations(FILTERS)
        for i in range(len(FILTERS))
    )
    steps = F.expr(f"array({steps})").cast("array<struct<filter_order:string, step:int, own:int, before:int>>")
    fails, own, before = F.col("fails"), F.col("own"), F.col("before")
    hit, gone = fails.bitwiseAND(own) > 0, fails.bitwiseAND(before) > 0
    counted = {
        "kept": ~hit & ~gone,
        "removed": hit & ~gone,
        "redundant": hit & gone,
        "unique_fails": fails == own,
        "good_lost": hit & ~gone & F.col("good"),
        "toxic_lost": hit & ~gone & F.col("toxic"),
    }
    by_step = (
        counts.select("*", F.inline(steps))
        .groupBy("part", "filter_order", "step", "own")
        .agg(*[F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name) for name, which in counted.items()])
    )
    shapley = by_step.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return by_step.join(shapley, ["part", "own"]).select("part", "filter_order", "step", *counted, "shapley")


def audit_filters(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The overlap of the five filters over all documents, for each language.

    A null text is an empty one, and a null id comes after all others."""
    reader = spark.readStream.schema(read_table(spark, tables_dir, "documents").schema)
    reader = reader.option("maxFileAge", ANY_AGE).option("maxFilesPerTrigger", files_per_batch)
    # written as a pattern, the path may also name a single file
    documents = reader.parquet(f"{tables_dir.rstrip('/')}/{{documents.parquet}}")
    return filter_orders(count_failures(documents, read_table(spark, tables_dir, "labels")))
