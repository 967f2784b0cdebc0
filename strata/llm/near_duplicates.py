"""Near-duplicate documents by an LSH forest over MinHash signatures."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.similar_sets import link_clusters, small
from strata.llm.tables import documents, returning_memory, stored
from strata.llm.text_arrays import RangeHash, byte_blocks, mix, runs

# Hash values that all neighbours in a tree share.
TREES, DEPTH, SHARED = 12, 6, 3
# Share of equal signature bytes from which a pair is worth an exact check.
LIKELY = 0.6

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 31, TREES * DEPTH, np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _random.integers(0, 1 << 32, TREES * DEPTH, np.uint32)


def shingle_sets(texts: pa.Array, words: int):
    """For each text its distinct word shingles as 64-bit hashes.

    Letters A-Z count as lower case; words are what ASCII white space separates.
    Fewer words than a shingle holds make one shingle; no words make none."""
    for _, data, offsets in byte_blocks(texts):
        data = _LOWER[data]
        starts, ends = runs(~_SPACE[data], offsets)
        hashes = RangeHash(data)(starts, ends)
        first = np.searchsorted(starts, offsets)  # each row's first word
        count = np.diff(first)
        row_end = np.repeat(first[1:], count)
        position = np.arange(len(starts))
        keep = (position + words <= row_end) | (position == np.repeat(first[:-1], count))
        position, row_end = position[keep], row_end[keep]
        shingles = np.minimum(row_end - position, words).astype(np.uint64)
        padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
        for k in range(words):
            shingles = shingles * np.uint64(0x9FB21C651E98DF25) + np.where(position + k < row_end, padded[position + k], np.uint64(0))
        shingles = mix(shingles)
        borders = np.searchsorted(position, first)
        for start, end in zip(borders, borders[1:]):
            yield np.unique(shingles[start:end])


def signature(items: np.ndarray) -> np.ndarray:
    """MinHash values of a set that is not empty."""
    values = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 4096):
        part = values[None, start : start + 4096] * _FACTORS[:, None]
        part += _TERMS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def find_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; a component is named by its smallest id, and
    that document is kept. Equal sets are merged first. The rest is ordered by
    several MinHash signatures in turn; neighbours that share a long enough prefix
    are candidates, however many share it. Candidates are confirmed on their full sets.

    A text that is null or has no words has no shingles and is linked with nothing.
    Rows that share an id count as one document. A row without an id is linked with
    nothing, has no component and is kept. Columns besides ``doc_id`` and ``text``
    are ignored.
    """
    docs = docs.select("doc_id", "text")
    prints = stored(docs.mapInArrow(returning_memory(_fingerprints(words)), "doc_id long, n_shingles long, print_a long, print_b long, signature binary"), "prints")
    known = prints.where("doc_id is not null and n_shingles > 0")
    same = ["n_shingles", "print_a", "print_b"]
    groups = stored(known.groupBy(*same).agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "sets")
    copies = known.join(groups.drop("signature"), same).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))

    clusters = connected_components(forest_neighbours(groups))
    sizes = groups.groupBy("node").agg(F.max("n_shingles").alias("n_items"))
    clusters = stored(clusters.join(sizes, "node"), "clusters")

    def texts_of(nodes: DataFrame) -> DataFrame:
        wanted = small(stored(nodes, "wanted"))
        return docs.join(wanted, docs.doc_id == wanted.node).drop("doc_id")

    links = link_clusters(clusters, texts_of, partial(shingle_sets, words=words), percent)
    components = connected_components(copies.union(links)).withColumnRenamed("node", "doc_id")
    found = prints.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def _fingerprints(words: int):
    def fingerprints(batches):
        for batch in batches:
            sizes, first, second, signatures = [], [], [], []
            for items in shingle_sets(batch.column("text"), words):
                sizes.append(len(items))
                first.append(items.sum(dtype=np.uint64))
                second.append(mix(items, 1).sum(dtype=np.uint64))
                signatures.append(signature(items).astype(">u4").tobytes() if len(items) else None)
            longs = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sizes, first, second)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *longs, pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "print_a", "print_b", "signature"],
            )

    return fingerprints


def forest_neighbours(groups: DataFrame) -> DataFrame:
    """Candidate edges ``(a, b)`` from rows of ``node, signature``; a branch holds the sets that share a prefix in one tree."""

    def branches(batches):
        for batch in batches:
            n = batch.num_rows
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), ">u4").reshape(n, TREES, DEPTH)
            sketch = [x.tobytes() for x in values.astype(np.uint8).reshape(n, -1)]
            for tree in range(TREES):
                branch = np.full(n, tree, np.uint64)
                for k in range(SHARED):
                    branch = mix(branch ^ values[:, tree, k].astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(branch.view(np.int64)), batch.column("node"), pa.array(sketch, pa.binary())], ["branch", "node", "sketch"]
                )

    rows = groups.select("node", "signature").mapInArrow(returning_memory(branches), "branch long, node long, sketch binary")
    ordered = rows.repartition("branch").sortWithinPartitions("branch", "node")
    return ordered.mapInArrow(returning_memory(_neighbours), "a long, b long").distinct()


def _neighbours(batches):
    branches, nodes, sketches = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, TREES * DEPTH), np.uint8)
    for batch in batches:
        branches = np.concatenate((branches, batch.column("branch").to_numpy()))
        nodes = np.concatenate((nodes, batch.column("node").to_numpy()))
        own = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, TREES * DEPTH)
        sketches = np.concatenate((sketches, own))
        borders = np.concatenate(([0], np.flatnonzero(branches[1:] != branches[:-1]) + 1))
        yield _likely_edges(nodes, sketches, np.column_stack((borders[:-1], borders[1:])))
        rest = borders[-1]  # the last branch may go on in the next batch
        branches, nodes, sketches = branches[rest:], nodes[rest:], sketches[rest:]
    yield _likely_edges(nodes, sketches, np.array([[0, len(nodes)]]))


def _likely_edges(nodes, sketches, bounds) -> pa.RecordBatch:
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    pairs = bounds[bounds[:, 1] - bounds[:, 0] == 2, 0]
    alike = (sketches[pairs] == sketches[pairs + 1]).mean(axis=1) >= LIKELY
    a.append(nodes[pairs[alike]])
    b.append(nodes[pairs[alike] + 1])
    for low, high in bounds[bounds[:, 1] - bounds[:, 0] > 2]:
        own = sketches[low:high]
        waiting = np.arange(high - low)
        while len(waiting):
            front, waiting = [int(waiting[0])], waiting[1:]
            while front and len(waiting):  # everything that is reachable over likely pairs
                i = front.pop()
                like = (own[waiting] == own[i]).mean(axis=1) >= LIKELY
                near, waiting = waiting[like], waiting[~like]
                front += near.tolist()
                a.append(np.full(len(near), nodes[low + i]))
                b.append(nodes[low + near])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, on shingles of four words."""
    return find_near_duplicates(documents(spark, tables_dir), words=4)
