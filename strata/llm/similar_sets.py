"""Exact Jaccard links inside clusters of candidate sets.

Candidate search names clusters that hold every pair worth checking; here the
full sets of a cluster meet in one task and are linked exactly. A pivot is
compared with all others at once; two sets that are known to be connected need
no comparison, so a large group of near copies takes a few pivots, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.tables import returning_memory, stored

# Largest size of the sets that meet in one task; a larger cluster is cut into parts.
PART_ITEMS = 4_000_000
# Members of a cut cluster that are added to each of its parts, to tie the parts together.
BRIDGES = 16
# Up to so many sets are compared with each other at once.
FEW = 32
# Up to so many bytes, the smaller side of a join is sent to all executors.
SMALL_BYTES = 32 << 20


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table for a broadcast join if its values take few bytes; else Spark chooses how to join.

    Arrays count with all their entries and other values as eight bytes or their own length."""

    def size(column: str, kind: str):
        if kind.startswith("array"):
            return 8 + 8 * F.greatest(F.size(column), F.lit(0))
        return F.coalesce(F.octet_length(column), F.lit(0)) + 8 if kind in ("string", "binary") else F.lit(8)

    total = df.agg(F.sum(sum((size(*c) for c in df.dtypes), F.lit(0)).cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= SMALL_BYTES else df


def link_clusters(clusters: DataFrame, texts_of, sets, percent: int, part_items: int = PART_ITEMS) -> DataFrame:
    """Edges ``(a, b)`` that connect the sets with ``100 * intersection >= percent * union``.

    ``clusters`` is a stored table of ``node, component, n_items``, where a node may belong to
    several components; ``texts_of(nodes)`` returns ``text`` and the columns of its argument,
    and ``sets(texts)`` yields the distinct 64-bit items of each text. Texts take a fraction
    of the room of their sets, so these are made where they are compared. Every link within a cluster is kept up to connectivity. A cluster of
    more than ``part_items`` items is cut into parts that share a few members; its sets
    that stay outside the largest connected piece then meet every part.
    """
    parts = _cut(clusters, "parts", part_items).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cut = parts.where("parts > 1")
    bridges = (
        cut.groupBy("component", "parts", F.pmod(F.xxhash64("node", "parts"), F.lit(BRIDGES)))
        .agg(F.min("node").alias("node"))
        .select("component", "node", every_part.alias("part"))
    )
    first = parts.select("component", "node", "part").union(bridges).distinct()
    edges = stored(_linked(texts_of(_grouped(first, True)), sets, percent), "links")
    if cut.isEmpty():
        return edges

    found = connected_components(edges).withColumnRenamed("component", "piece")
    pieces = cut.join(found, "node", "left").withColumn("piece", F.coalesce("piece", "node"))
    sizes = pieces.groupBy("component", "piece").count()
    largest = sizes.groupBy("component").agg(F.max_by("piece", "count").alias("main"))
    strays = _cut(
        pieces.join(largest, "component").where("piece <> main").select("component", "node", "n_items", "parts"),
        "batches",
        part_items,
    ).withColumn("batch", F.pmod(F.xxhash64("node", "batches"), F.col("batches")).cast("int"))
    guests = strays.select("component", "node", every_part.alias("part"), "batch")
    hosts = strays.select("component", "batch").distinct().join(cut, "component")
    second = _grouped(guests, True).union(_grouped(hosts.select("component", "node", "part", "batch"), False))
    return edges.union(_linked(texts_of(second), sets, percent))


def _cut(clusters: DataFrame, name: str, part_items: int) -> DataFrame:
    """Add the number of parts of at most about ``part_items`` items that each cluster makes."""
    totals = clusters.groupBy("component").agg(F.ceil(F.sum("n_items") / part_items).cast("int").alias(name))
    return clusters.join(totals, "component")


def _grouped(rows: DataFrame, pivot: bool) -> DataFrame:
    """Rows with the key of the task group that they go to."""
    key = F.xxhash64(*[c for c in rows.columns if c != "node"])
    return rows.select("node", key.alias("group"), F.lit(pivot).alias("pivot"))


def _linked(rows: DataFrame, sets, percent: int) -> DataFrame:
    def with_items(batches):
        for batch in batches:
            items = pa.array([x.astype("<u8").tobytes() for x in sets(batch.column("text"))], pa.binary())
            yield batch.drop_columns(["text"]).append_column("items", items)

    def link(batches):
        for table in sorted_groups(with_items(batches), "group"):
            if table.num_rows > 1:
                nodes = table["node"].to_numpy()
                items = [np.frombuffer(x, "<u8") for x in table["items"].to_pylist()]
                a, b = link_sets(nodes, items, table["pivot"].to_numpy(), percent)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    columns = rows.select("group", "node", "pivot", "text")
    return columns.repartition("group").sortWithinPartitions("group").mapInArrow(returning_memory(link), "a long, b long")


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key as a table of their own; the batches are sorted by that 64-bit column."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        borders = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else [0]
        for start, end in zip(borders, borders[1:]):
            if held and keys[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of several ranges, one range after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def link_sets(nodes: np.ndarray, sets: list[np.ndarray], may_lead: np.ndarray, percent: int):
    """Edges between similar sets, enough to connect whatever is linked.

    Every pair of sets of which one may lead is either compared or already known to be connected.
    """
    empty = np.empty(0, np.int64)
    if len(sets) == 2:  # most groups are pairs
        shared = len(np.intersect1d(*sets, assume_unique=True))
        similar = may_lead.any() and 100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared)
        return (nodes[:1], nodes[1:]) if similar else (empty, empty)
    order = np.argsort([len(s) for s in sets], kind="stable")
    nodes, may_lead, sets = nodes[order], may_lead[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets], np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    distinct, items = np.unique(np.concatenate(sets), return_inverse=True)
    if len(sets) <= FEW and len(sets) * len(distinct) <= 1 << 20:
        holds = np.zeros((len(sets), len(distinct)), np.float32)
        holds[np.repeat(np.arange(len(sets)), sizes), items] = 1
        shared = holds @ holds.T
        similar = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        a, b = np.nonzero(np.triu(similar & (may_lead[:, None] | may_lead), 1))
        return nodes[a], nodes[b]
    count = np.bincount(items)
    typical = np.add.reduceat(count[items], starts[:-1]) / sizes
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(items, kind="stable")]
    held_from = np.cumsum(count) - count
    piece = np.arange(len(sets))
    waiting = np.array(may_lead, bool)
    marked = np.zeros(len(distinct), bool)
    found_a, found_b = [], []
    while waiting.any():
        if (piece == piece[0]).all():
            break
        if may_lead.all():  # two sets that both wait in one piece need no comparison
            left = piece[waiting]
            if (left == left[0]).all():
                break
            outside = waiting & (piece != np.bincount(left).argmax())
        else:
            outside = waiting
        pivot = int(np.flatnonzero(outside)[typical[outside].argmax()])
        waiting[pivot] = False
        own = items[starts[pivot] : starts[pivot + 1]]
        # a similar set lacks few of the pivot's items, so it holds one of any larger choice of them, also of the rarest
        choice = len(own) + 1 - -(-len(own) * percent // 100)
        rare = own[np.argsort(count[own], kind="stable")[:choice]]
        near = np.zeros(len(sets), bool)
        near[holders[_ranges(held_from[rare], count[rare])]] = True
        near = np.flatnonzero(near & (piece != piece[pivot]))
        if not len(near):
            continue
        marked[own] = True
        hits = marked[items[_ranges(starts[near], sizes[near])]]
        marked[own] = False
        shared = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        linked = near[100 * shared >= percent * (sizes[near] + sizes[pivot] - shared)]
        if len(linked):
            _, firsts = np.unique(piece[linked], return_index=True)
            found_a.append(np.full(len(firsts), nodes[pivot]))
            found_b.append(nodes[linked[firsts]])
            piece[np.isin(piece, piece[linked])] = piece[pivot]
    return np.concatenate([empty, *found_a]), np.concatenate([empty, *found_b])
