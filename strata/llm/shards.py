"""Shards of near-equal size by a histogram sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.similar_sets import small
from strata.llm.tables import documents, stored

# Key bits that one histogram resolves, so at most 4096 counts a boundary come back to the driver.
PROBE_BITS = 12
KEY_BITS = 120
# Distance from the ideal boundary, as a share of a shard, at which refining stops.
TOLERANCE = 0.01
# Bytes of text that one task numbers.
PART_BYTES = 128 << 20


def _digit(key: Column, level: int) -> Column:
    """The ``level``-th group of bits of a key of two 60-bit halves."""
    half = key.getItem(level * PROBE_BITS // 60)
    return F.shiftrightunsigned(half, 48 - level * PROBE_BITS % 60).bitwiseAND((1 << PROBE_BITS) - 1)


def find_splitters(sizes: DataFrame, pieces: int, slack: float) -> list[tuple[int, ...]]:
    """Key prefixes that cut rows of ``key, size`` into ``pieces`` of near-equal total size.

    Sizes below evenly spaced candidate keys are counted exactly; the interval that holds an ideal boundary
    is probed again with finer keys until one of its ends is within ``slack`` bytes, or it holds a single key."""
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    done: dict[int, tuple[int, ...]] = {}
    open_at: dict[int, tuple[tuple[int, ...], int]] = {i: ((), 0) for i in range(1, pieces)} if total else {}
    for level in range(KEY_BITS // PROBE_BITS):
        if not open_at:
            break
        prefixes = sorted({at[0] for at in open_at.values()})
        digits = [_digit(F.col("key"), i) for i in range(level + 1)]
        prefix = F.array(*digits[:-1]).cast("array<long>")
        inside = F.lit(True) if not level else prefix.isin([F.array(*map(F.lit, p)).cast("array<long>") for p in prefixes])
        counted = sizes.where(inside).groupBy(prefix.alias("prefix"), digits[-1].alias("digit"))
        histogram: dict[tuple[int, ...], list] = {}
        for row in counted.agg(F.sum("size").alias("bytes")).orderBy("digit").collect():
            histogram.setdefault(tuple(row.prefix), []).append((row.digit, row.bytes))
        for i, (at, size) in list(open_at.items()):
            ideal = total * i / pieces
            for digit, wider in histogram[at]:
                if size + wider >= ideal or digit == histogram[at][-1][0]:
                    break
                size += wider
            low, high = ideal - size, size + wider - ideal
            if min(low, high) <= slack or level == KEY_BITS // PROBE_BITS - 1:
                done[i] = (*at, digit if low <= high else digit + 1)
                del open_at[i]
            else:
                open_at[i] = (*at, digit), size
    return [done[i] for i in sorted(done)]


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus one (a null text counts as empty); all
    shards have nearly the same total, and ``slot`` numbers the rows of a shard from 0.
    Rows are ordered by a hash of the text, then of the id, so equal texts lie together; a
    boundary cuts a group of them only where the sizes would else differ by more than the
    tolerance. Rows equal in text and id cannot be told apart and stay together. Every row
    is returned, also with a null id; columns with one of the four names are replaced.

    Boundaries come from exact counts below candidate keys, so the rows are exchanged once."""
    added = ["size", "text_crc32", "shard", "slot"]
    text = F.coalesce("text", F.lit(""))
    # two halves of 60 bits: equal texts share the first one
    key = F.array(*(F.shiftrightunsigned(F.xxhash64(*columns), 4) for columns in ([text], [text, F.col("doc_id")])))
    size = (F.octet_length(text) + 1).cast("long")
    sizes = stored(docs.select(key.alias("key"), size.alias("size")), "sizes")
    total, largest = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    # each boundary as one comparable key: its digits joined to two halves
    bounds = []
    for prefix in find_splitters(sizes, shards, max(TOLERANCE * total / shards, largest / 2)):
        value = sum(d << (KEY_BITS - PROBE_BITS * (i + 1)) for i, d in enumerate(prefix))
        bounds.append(F.array(F.lit(value >> 60).cast("long"), F.lit(value & ((1 << 60) - 1)).cast("long")))
    limits = F.array(*bounds).cast("array<array<long>>")
    shard = F.size(F.filter(limits, lambda limit: limit <= F.col("key"))).alias("shard")

    # a shard is numbered in parts that fit a task; the second half of the key also spreads copies of one text
    parts = max(1, round(total / shards / PART_BYTES))
    part = F.pmod(F.col("key").getItem(1), F.lit(parts)).alias("part")
    counts = sizes.groupBy(shard, part).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "shard-parts")

    packed = docs.select(F.struct("*").alias("doc"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key"))
    order = Window.partitionBy("shard", "part").orderBy("key", "size")
    placed = packed.select("*", shard, part).withColumn("place", F.row_number().over(order) - 1)
    others = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in added]
    return placed.join(small(before), ["shard", "part"]).select(
        *others, "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = assign_shards(documents(spark, tables_dir).select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
