"""Reading corpus tables and storing intermediate ones in the shared folder."""

from __future__ import annotations

import ctypes
import gc
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.plans.tables import read_table, work_dir

# Texts and sets differ a thousandfold in size, so rows alone do not bound what a Python worker holds.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DROP_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_batches(spark: SparkSession) -> None:
    """Let this session send at most ``BATCH_BYTES`` to a Python worker at a time; a row is never cut.

    A lower limit that the session already has stays."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)i?b?", spark.conf.get(BATCH_SETTING).strip().lower()).groups()
    if int(number) * 1024 ** " kmgtp".index(unit) > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, f"{BATCH_BYTES}b")


def returning_memory(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``task`` for ``mapInArrow``, which at its end gives the memory that it has freed back to the system.

    Spark keeps Python workers for later tasks. Without this, each holds on to the most that any task
    has used, also while the executor's JVM needs the room."""

    def tidied(batches):
        yield from task(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only the GNU C library has it
            trim(0)

    return tidied


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    This cuts the lineage: later jobs read the files, also after an executor is lost.
    What the write has shuffled is of no more use and leaves the disks at once."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, label)
    before = spark.conf.get(DROP_SHUFFLED)
    spark.conf.set(DROP_SHUFFLED, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(path)
