"""Exact nearest vectors by inner product, for many queries at once.

Vectors are packed into shards. Each shard is a KD-tree: median splits along the widest side, down to
leaves of a few hundred vectors, every node with the tight box around its vectors. A task first takes in
some blocks of queries and then reads its shards as a stream, so no row ever holds a block with a shard.
The search takes the most promising node first, skips nodes whose box cannot reach the k-th score found so
far, and carries that score on to the next shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
LEAF_ROWS = 256
QUERY_ROWS = 2048
#: Blocks of queries that a task holds in memory.
TASK_BLOCKS = 16

PACKED = "size int, ids binary, vectors binary"


def kd_order(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """The order of rows in which every node of the tree is a run of rows (see ``halves``)."""
    order = np.arange(len(vectors))
    spans = [(0, len(vectors))]
    while spans:
        start, end = spans.pop()
        if end - start > leaf_rows:
            rows = order[start:end]
            sides = np.ptp(vectors[rows], axis=0)
            middle = (end - start) // 2
            order[start:end] = rows[np.argpartition(vectors[rows, np.argmax(sides)], middle)]
            spans += [(start, start + middle), (start + middle, end)]
    return order


class Best:
    """The ``k`` highest scores of each query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.query, self.found, self.scores = (np.empty(0, np.int64) for _ in range(3))
        self.least = np.full(len(ids), -np.inf)

    def add(self, query: np.ndarray, found: np.ndarray, scores: np.ndarray) -> None:
        query, found, scores = (np.concatenate(x) for x in (
            (self.query, query), (self.found, found), (self.scores, scores.astype(np.int64))))
        order = np.lexsort((found, -scores, query))
        query, found, scores = query[order], found[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top, last = rank < self.k, rank == self.k - 1
        self.query, self.found, self.scores = query[top], found[top], scores[top]
        self.least[query[last]] = scores[last]

    def search(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        """Look through a shard whose rows are in ``kd_order``."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)

        def node(start: int, end: int) -> tuple:
            part = vectors[start:end]
            bound = up @ part.max(axis=0) + down @ part.min(axis=0)
            return -float((bound - np.maximum(self.least, -1e300)).max()), start, end, bound

        heap = [node(0, len(ids))]
        while heap:
            _, start, end, bound = heapq.heappop(heap)
            open_queries = np.flatnonzero(bound >= self.least)
            if not len(open_queries):
                continue
            if end - start > leaf_rows:
                middle = start + (end - start) // 2
                heapq.heappush(heap, node(start, middle))
                heapq.heappush(heap, node(middle, end))
                continue
            scores = self.vectors[open_queries] @ vectors[start:end].T
            row, column = np.nonzero(scores >= self.least[open_queries, None])
            query, found = open_queries[row], ids[start:end][column]
            other = self.ids[query] != found
            self.add(query[other], found[other], scores[row, column][other])


def _pack(batches: Iterator[pa.RecordBatch], rows: int, tree: bool) -> Iterator[pa.RecordBatch]:
    """Rows of ``ids`` and ``vectors`` as bytes, each with at most ``rows`` vectors of one size."""
    waiting: dict[int, list] = {}

    def packed(size: int, parts: list) -> pa.RecordBatch:
        ids, vectors = (np.concatenate(x) for x in zip(*parts))
        order = kd_order(vectors) if tree else np.arange(len(ids))
        return pa.RecordBatch.from_pylist(
            [{"size": size, "ids": ids[order].tobytes(), "vectors": vectors[order].tobytes()}],
            pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            ids, vectors = part.column(0).to_numpy(), part.column(1)
            sizes = vectors.value_lengths().to_numpy()
            values, bounds = vectors.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                found = values[(bounds[own][:, None] + np.arange(size))]
                parts = waiting.setdefault(int(size), [])
                if sum(len(p[0]) for p in parts) + len(own) > rows:
                    yield packed(size, waiting.pop(int(size)))
                    parts = waiting.setdefault(int(size), [])
                parts.append((ids[own], found))
    for size, parts in waiting.items():
        yield packed(size, parts)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best of each query among the shards of its task. Rows come sorted by task, queries before shards."""
    def found(blocks: list[Best]) -> Iterator[pa.RecordBatch]:
        for best in blocks:
            yield pa.RecordBatch.from_arrays(
                [pa.array(best.ids[best.query]), pa.array(best.found), pa.array(best.scores)],
                names=["query_id", "vec_id", "score"])

    task, blocks = None, []
    for batch in batches:
        for place in range(batch.num_rows):
            row = {name: batch.column(i)[place].as_py() for i, name in enumerate(batch.schema.names)}
            if row["task"] != task:
                yield from found(blocks)
                task, blocks = row["task"], []
            ids = np.frombuffer(row["ids"], np.int64)
            vectors = np.frombuffer(row["vectors"], np.float64).reshape(len(ids), row["size"])
            if row["asks"]:
                blocks.append(Best(ids, vectors, k))
                continue
            for best in blocks:
                if best.vectors.shape[1] == row["size"]:
                    best.search(ids, vectors)
    yield from found(blocks)


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; NULL for vectors with missing or non-finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20,
                    task_blocks: int = TASK_BLOCKS) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every row that ``is_query`` marks.

    Components count as floor(64 * x), and scores are exact up to 2**53. Rows are compared with rows of
    the same vector length and another vec_id; fewer than ``k`` such rows give fewer results. Rows
    without a vec_id, and vectors that are NULL, empty or hold NULL or non-finite components, take no
    part. A query id that comes twice is asked once.
    """
    spark = vectors.sparkSession
    sound = vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"), is_query.alias("asks")).where(
        "vec_id IS NOT NULL AND vector IS NOT NULL").checkpoint()
    asked = sound.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "vector")
    n_blocks = asked.count() // QUERY_ROWS + 1
    blocks = asked.repartition(n_blocks, F.xxhash64("vec_id")).mapInArrow(
        lambda batches: _pack(batches, QUERY_ROWS, tree=False), PACKED)
    shards = sound.select("vec_id", "vector").mapInArrow(
        lambda batches: _pack(batches, SHARD_ROWS, tree=True), PACKED)

    # A task is one group of query blocks and one slice of the shards: every group meets every slice.
    groups = -(-n_blocks // task_blocks)
    slices = -(-2 * spark.sparkContext.defaultParallelism // groups)
    blocks = blocks.select(
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
        F.floor(F.spark_partition_id() / task_blocks).cast("int").alias("group"), F.lit(True).alias("asks"), "*")
    shards = shards.select(
        F.pmod(F.xxhash64("ids"), F.lit(slices)).cast("int").alias("slice"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(False).alias("asks"), "*")
    task = (F.col("group") * slices + F.col("slice")).alias("task")
    found = (blocks.union(shards).select(task, "asks", "size", "ids", "vectors")
             .repartition(groups * slices, "task").sortWithinPartitions("task", F.desc("asks"))
             .mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
