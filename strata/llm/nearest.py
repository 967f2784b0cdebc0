"""Exact top-k search by inner product over one KD-tree per shard."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.similar_sets import sorted_groups
from strata.llm.tables import stored
from strata.plans.tables import read_table

SHARD_ROWS = 8192
LEAF_ROWS = 128
# About how many queries a task answers at a time.
BLOCK_QUERIES = 1024


class KdTree:
    """Median splits of integer vectors, with the tight bounding box of every node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.nodes = [], []  # nodes: (first row, end row, left child or -1)
        boxes_low, boxes_high, least = [], [], []
        waiting, child = [np.argsort(ids)], 1
        while waiting:  # breadth first, so the two children of a node follow each other
            following = []
            for rows in waiting:
                own = vectors[rows]
                low, high = own.min(axis=0), own.max(axis=0)
                boxes_low.append(low)
                boxes_high.append(high)
                least.append(ids[rows].min())
                if len(rows) <= LEAF_ROWS:
                    start = sum(map(len, order))
                    order.append(rows)
                    self.nodes.append((start, start + len(rows), -1))
                else:
                    widest = int((high - low).argmax())
                    middle = len(rows) // 2
                    # a stable order keeps equal vectors in the order of their ids
                    rows = rows[np.argsort(own[:, widest], kind="stable")]
                    self.nodes.append((0, 0, child))
                    child += 2
                    following += [rows[:middle], rows[middle:]]
            waiting = following
        rows = np.concatenate(order)
        self.ids, self.vectors = ids[rows], vectors[rows]
        self.low, self.high, self.least = np.array(boxes_low), np.array(boxes_high), np.array(least)

    def search(self, vectors: np.ndarray, query: np.ndarray, bounds: np.ndarray, k: int, own_id: int, known: int | None) -> list[tuple[int, int]]:
        """The best ``(score, id)`` pairs; a score below ``known`` is of no use.

        ``vectors`` are the tree's own, in the number type of the query; ``bounds`` holds the highest
        score that each node's box allows. Nodes are opened from the
        best bound on; the search ends when no bound reaches the k-th score found so far."""
        found: list[tuple[int, int]] = []  # heap of (score, -id), the worst first
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            bound = -bound
            if known is not None and bound < known:
                break
            if len(found) == k:
                if bound < found[0][0]:
                    break
                if bound == found[0][0] and self.least[node] > -found[0][1]:
                    continue
            start, end, left = self.nodes[node]
            if left >= 0:
                for child in (left, left + 1):
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            scores, ids = vectors[start:end] @ query, self.ids[start:end]
            best = np.lexsort((ids, -scores))[: k + 1]
            for score, name in zip(scores[best].tolist(), ids[best].tolist()):
                entry = (int(score), -name)
                if name == own_id or known is not None and score < known:
                    continue
                if len(found) < k:
                    heapq.heappush(found, entry)
                elif entry > found[0]:
                    heapq.heapreplace(found, entry)
        return [(score, -name) for score, name in found]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Packed rows of whole numbers as a matrix; short rows end in zeros."""
    rows = [np.frombuffer(x, "<i8") for x in column.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows))), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def nearest_vectors(vectors: DataFrame, queries, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products for each query.

    ``vectors`` has rows of ``vec_id, embedding``; ``queries`` is a condition that picks the
    query rows. Each component x counts as ``floor(scale * x)``. A query is compared with all other ids, and
    ties go to the smaller id. Null vectors, vectors with a null or non-finite component and rows without an id take no
    part; of rows that share an id, one vector is used; missing components of a shorter vector count as zero.

    Each shard's KD-tree first answers the queries that lie in it. The k-th score found there goes
    with the query, in blocks, to all other shards, which only return what reaches it."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    count = usable.count()
    shards = max(1, -(-count // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    rows = stored(
        usable.select("vec_id", whole.alias("vector"), queries.alias("asks"), shard.alias("shard")).dropDuplicates(["vec_id"]), "vectors"
    )

    asked = rows.where("asks").count()

    def pack(batches):
        for batch in batches:
            column = batch.column("vector")
            packed = pa.array([x.values.to_numpy().astype("<i8").tobytes() for x in column], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("vector"), "vector", packed)

    packed = rows.mapInArrow(pack, "vec_id long, vector binary, asks boolean, shard long")
    shared = packed.select("shard", "vec_id", "vector", F.lit(None).cast("long").alias("known"), F.lit(False).alias("asks"))
    home = packed.where("asks").select("shard", "vec_id", "vector", F.lit(None).cast("long").alias("known"), "asks")
    first = stored(_searched(shared.union(home), k, asked), "home-scores")
    known = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("known"))
    away = (
        packed.where("asks").join(known, F.col("vec_id") == F.col("query_id"), "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
        .where("other <> shard")
        .select(F.col("other").alias("shard"), "vec_id", "vector", "known", "asks")
    )
    found = first.union(_searched(shared.union(away), k, asked)) if shards > 1 else first
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _in_steps(rows: DataFrame, queries: int) -> DataFrame:
    """Rows in the order in which a task takes them: the vectors of a shard, then its queries in blocks.

    ``queries`` is the number of all queries. ``step`` numbers the groups that are held at a time."""
    blocks = -(-queries // BLOCK_QUERIES) or 1
    block = F.when(F.col("asks"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) + 1).otherwise(0)
    return rows.withColumn("step", F.col("shard") * (blocks + 1) + block).repartition("shard").sortWithinPartitions("step")


def _searched(rows: DataFrame, k: int, queries: int) -> DataFrame:
    """Answers of each shard's tree to the queries that follow its vectors; queries are held a block at a time."""

    def searched(batches):
        tree = shard = None
        for table in sorted_groups(batches, "step"):
            if not table["asks"][0].as_py():
                tree, shard = KdTree(table["vec_id"].to_numpy(), _matrix(table["vector"])), table["shard"][0]
                continue
            if tree is None or table["shard"][0] != shard:
                continue
            yield _answers(tree, table, k)

    return _in_steps(rows, queries).mapInArrow(searched, "query_id long, vec_id long, score long")


def _answers(tree: KdTree, block: pa.Table, k: int) -> pa.RecordBatch:
    queries = _matrix(block["vector"])
    width = max(queries.shape[1], tree.vectors.shape[1])
    wide = lambda x: np.pad(x, ((0, 0), (0, width - x.shape[1])))
    queries, vectors, low, high = map(wide, (queries, tree.vectors, tree.low, tree.high))
    # float64 is faster and exact as long as no sum can leave its whole numbers
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    kind = np.float64 if largest < 2**53 else np.int64
    positive, negative = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    bounds = positive @ high.T.astype(kind) + negative @ low.T.astype(kind)
    vectors = vectors.astype(kind)
    out = []
    for i, (name, known) in enumerate(zip(block["vec_id"].to_pylist(), block["known"].to_pylist())):
        out += [(name, other, score) for score, other in tree.search(vectors, queries[i].astype(kind), bounds[i], k, name, known)]
    columns = list(zip(*out)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
