"""Removal of repeated and nearly repeated lines across a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.similar_sets import link_clusters, small, sorted_groups
from strata.llm.tables import documents, limit_batches, returning_memory, stored
from strata.llm.text_arrays import byte_blocks, code_points, mix

SHINGLE = 6
# Two lines with a similarity of 0.8 share a band with probability 1 - (1 - 0.8**4)**12 = 0.998.
BANDS, BAND_ROWS = 12, 4
# Band keys that one task sorts at a time.
BUCKET_KEYS = 500_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 31, BANDS, np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _random.integers(0, 1 << 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
# Of 48 sketch bits, two lines with a similarity of 0.8 share 43 on average, with a deviation of 2; unlike lines share 25.
LIKELY_BITS = 34
_ENTRY = np.dtype([("key", "<u4"), ("node", "<i8"), ("sketch", "<u8")])


def line_shingles(lines: pa.Array):
    """For each block of lines, its character-shingle hashes and the place of each line's first one.

    A line shorter than a shingle is one shingle; an empty line has none."""
    for _, data, offsets in byte_blocks(lines):
        points, offsets = code_points(data, offsets)
        padded = np.concatenate((points, np.zeros(SHINGLE, np.uint32))).astype(np.uint64)
        hashes = padded[: len(points)] * _PLACES[0]
        for i in range(1, SHINGLE):
            hashes += padded[i : len(points) + i] * _PLACES[i]
        sizes = np.diff(offsets)
        short = np.flatnonzero((sizes < SHINGLE) & (sizes > 0))
        for i in range(1, SHINGLE):  # what follows a short line is no part of it
            beyond = offsets[short[sizes[short] <= i]]
            hashes[beyond] -= padded[beyond + i] * _PLACES[i]
        complete = np.ones(len(points), bool)
        for i in range(1, SHINGLE):
            complete[offsets[1:][sizes > i] - i] = False
        count = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
        hashes = hashes[complete]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        yield hashes, np.concatenate(([0], np.cumsum(count)))


def line_sets(lines: pa.Array):
    """For each line its distinct character shingles as 64-bit hashes."""
    for hashes, firsts in line_shingles(lines):
        for start, end in zip(firsts, firsts[1:]):
            yield np.unique(hashes[start:end])


def sign_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each line one row of LSH keys and a sketch of as many bits as there are MinHash values; no line is empty.

    Shingles fall into as many classes as a band has values, and each value is the
    minimum over its own class, which takes a fraction of the work of a minimum over
    all. Where a line has none of a class, the next class stands in."""
    all_keys, sketches = [np.empty((0, BANDS), np.uint64)], [np.empty(0, np.uint64)]
    for hashes, firsts in line_shingles(lines):
        kind, values = hashes.astype(np.uint8) % np.uint8(BAND_ROWS), (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.empty((BAND_ROWS, BANDS, len(firsts) - 1), np.uint32)
        empty = np.ones((BAND_ROWS, len(firsts) - 1), bool)
        before = np.zeros(len(values) + 1, np.int32)
        for k in range(BAND_ROWS):
            own = kind == k
            np.cumsum(own, out=before[1:])
            borders = before[firsts]
            empty[k] = borders[1:] == borders[:-1]
            chosen = values[own]
            spread = np.full(len(chosen) + 1, 0xFFFFFFFF, np.uint32)
            for i in range(BANDS):
                np.multiply(chosen, _FACTORS[i], out=spread[:-1])
                least[k, i] = np.minimum.reduceat(spread, borders[:-1])
        filled = least.copy()
        for k in range(BAND_ROWS):
            missing = empty[k].copy()
            for step in range(1, BAND_ROWS):
                other = (k + step) % BAND_ROWS
                use = missing & ~empty[other]
                filled[k][:, use] = least[other][:, use] + np.uint32(step)
                missing &= ~use
        keys = np.zeros((len(firsts) - 1, BANDS), np.uint64)
        sketch = np.zeros(len(firsts) - 1, np.uint64)
        for k in range(BAND_ROWS):
            keys = keys * np.uint64(0x9FB21C651E98DF25) + filled[k].T + np.uint64(1)
            for i in range(BANDS):
                bit = (filled[k, i] * np.uint32(0x9E3779B1)) >> np.uint32(31)
                sketch |= bit.astype(np.uint64) << np.uint64(k * BANDS + i)
        all_keys.append(mix(keys + np.arange(BANDS, dtype=np.uint64)))
        sketches.append(sketch)
    return np.concatenate(all_keys), np.concatenate(sketches)


def _lines(docs: DataFrame, *columns: Column) -> DataFrame:
    """The lines of each text that hold more than white space, numbered from 0."""
    lines = docs.select(*columns, F.posexplode(F.split("text", "\n")).alias("position", "line")).where(F.col("line").rlike(r"\S"))
    return lines.withColumn("node", F.xxhash64("line"))


def _candidates(lines: DataFrame, n_lines: int) -> DataFrame:
    """Groups ``(component, node)`` of lines that share a band key and most bits of their sketches."""
    buckets = max(1, -(-n_lines * BANDS // BUCKET_KEYS), int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def packed(batches):
        for batch in batches:
            nodes, firsts = np.unique(batch.column("node").to_numpy(), return_index=True)
            if not len(nodes):
                continue
            keys, sketches = sign_lines(batch.column("line").take(pa.array(firsts)))
            keys = keys.ravel()
            entries = np.empty(len(keys), _ENTRY)
            entries["key"], entries["node"], entries["sketch"] = keys >> np.uint64(32), np.repeat(nodes, BANDS), np.repeat(sketches, BANDS)
            bucket = (keys.astype(np.uint32) % np.uint32(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            names, starts = np.unique(bucket[order], return_index=True)
            parts = np.split(entries[order], starts[1:])
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([p.tobytes() for p in parts], pa.binary())], ["bucket", "pairs"])

    def linked(batches):
        for table in sorted_groups(batches, "bucket"):
            entries = np.frombuffer(b"".join(table["pairs"].to_pylist()), _ENTRY)
            entries = entries[np.lexsort((entries["node"], entries["key"]))]
            new = np.ones(len(entries), bool)  # a line that several tasks have signed counts once
            new[1:] = (entries["key"][1:] != entries["key"][:-1]) | (entries["node"][1:] != entries["node"][:-1])
            entries = entries[new]
            names, nodes = alike_groups(entries["key"], entries["node"], entries["sketch"])
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(nodes)], ["component", "node"])

    pairs = lines.select("node", "line").mapInArrow(returning_memory(packed), "bucket long, pairs binary")
    return pairs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(returning_memory(linked), "component long, node long").distinct()


def alike_groups(keys: np.ndarray, nodes: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines of each key that likely pairs connect, as names of groups and their nodes; keys are sorted.

    Equal groups of several keys get one name. A group never reaches beyond its key, so
    lines that are only half alike do not chain a growing corpus together."""
    shared = np.concatenate(([False], keys[1:] == keys[:-1], [False]))
    rows = np.flatnonzero(shared[1:] | shared[:-1])
    label = np.arange(len(keys))
    waiting = np.ones(len(rows), bool)
    while len(rows):  # in all keys at once, a line that was reached, else the next one left, meets those that wait
        starts = np.flatnonzero(np.concatenate(([True], keys[rows[1:]] != keys[rows[:-1]])))
        sizes = np.diff(np.append(starts, len(rows)))
        place = np.arange(len(rows))
        pivot = np.minimum.reduceat(place + waiting * len(rows), starts) % len(rows)
        waiting[pivot] = False
        lead = np.repeat(pivot, sizes)
        like = np.bitwise_count(~(sketches[rows] ^ sketches[rows[lead]]) & np.uint64((1 << BANDS * BAND_ROWS) - 1)) >= LIKELY_BITS
        like &= waiting
        label[rows[like]] = label[rows[lead[like]]]
        waiting &= ~like
        left = np.repeat(np.logical_or.reduceat(waiting, starts), sizes)
        left[pivot] = False
        rows, waiting = rows[left], waiting[left]
    order = np.argsort(label, kind="stable")
    _, starts, sizes = np.unique(label[order], return_index=True, return_counts=True)
    names = np.add.reduceat(mix(nodes[order].view(np.uint64)), starts) if len(order) else np.empty(0, np.uint64)
    grouped = np.repeat(sizes > 1, sizes)
    return np.repeat(names, sizes)[grouped].view(np.int64), nodes[order][grouped]


def drop_similar_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one line kept of each group of similar lines, plus ``n_lines`` and ``n_dropped``.

    Lines are linked if their sets of six-character shingles have a Jaccard
    similarity of ``percent`` or more; equal lines always are. MinHash bands give the
    candidates, the full sets confirm them. Of each connected group the first line
    stays, by ``doc_id`` and position; every other one is taken out of its text.

    Lines of white space only are linked with nothing and stay. A null text stays null
    and has no lines. Rows equal in ``doc_id`` and text count as one document and are
    changed alike; a null id comes before all others. All columns of ``docs`` are
    returned, with ``text`` replaced; columns named ``n_lines`` or ``n_dropped`` are too.
    """
    row = F.xxhash64("doc_id", "text")
    lines = _lines(docs, "doc_id", row.alias("row"))
    places = stored(lines.select("doc_id", "row", "position", "node", F.length("line").alias("n_items")), "lines")
    place = F.struct("doc_id", "row", "position")
    firsts = stored(places.groupBy("node").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.max("n_items").alias("n_items")), "distinct-lines")
    candidates = stored(_candidates(lines, firsts.count()), "candidates")
    clusters = stored(candidates.join(firsts.select("node", "n_items"), "node"), "clusters")

    def texts_of(nodes: DataFrame) -> DataFrame:  # each line is taken from its first place only, however often it occurs
        wanted = nodes.join(firsts.select("node", "first.row", "first.position"), "node")
        texts = lines.select("row", "position", F.col("line").alias("text"))
        return texts.join(small(stored(wanted, "wanted")), ["row", "position"])

    components = connected_components(link_clusters(clusters, texts_of, line_sets, percent))
    grouped = firsts.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("copies")).where("copies > 1")
    repeated = stored(grouped.join(kept, "component").select("node", "kept"), "repeated-lines")
    dropped = places.join(small(repeated), "node").where(~place.eqNullSafe(F.col("kept")))
    drops = stored(dropped.groupBy("row").agg(F.collect_set("position").alias("dropped")), "dropped-lines")

    whole = docs.select(F.struct("*").alias("doc"), row.alias("row")).join(small(drops), "row", "left")
    split = F.split("doc.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(F.array_join(F.transform(left, lambda i: F.get(split, i)), "\n"))
    others = [F.col("doc").getField(c).alias(c) if c != "text" else text.alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return whole.select(*others, F.greatest(F.size(split), F.lit(0)).alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated and similar lines, and how many it had and lost."""
    limit_batches(spark)
    return drop_similar_lines(documents(spark, tables_dir)).select("doc_id", "text", "n_lines", "n_dropped")
