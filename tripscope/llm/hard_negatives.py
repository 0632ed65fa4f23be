"""Hard negatives: for an anchor and one of its positives, rows of other labels that score almost as high.

Both searches, for positives and for negatives, walk shared lists. Anchors that point in similar
directions form a cluster. For each cluster the candidates are sorted once, by the highest score that
any anchor within the cluster's angle can reach with them. Every anchor of the cluster walks that list
from the top and stops for good at the first candidate whose bound is below the worst score it still
needs, so results are exact.

Anchors come in groups small enough for a task. Each task gets a group first and then streams its part of
all candidates past it; anchors and candidates are never paired as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.nearest import whole_numbers

#: Anchors that a task holds, and those that share a list.
GROUP_ROWS = 65_536
CLUSTER_ROWS = 512
#: Candidates of a list that are scored at once.
STEP = 512
#: Added to cosines, so that rounding never lowers a bound.
SLACK = 1e-6

FOUND = "anchor_id long, goal long, vec_id long, score long"


def units(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def clusters(vectors: np.ndarray, most: int = CLUSTER_ROWS, rounds: int = 4) -> Iterator[np.ndarray]:
    """Rows that point in similar directions, at most ``most`` at a time."""
    directions = units(vectors)
    centres = directions[::most]
    for _ in range(rounds):
        own = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, directions)
        centres = units(sums)
    order = np.argsort(own, kind="stable")
    for run in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
        yield from (run[i:i + most] for i in range(0, len(run), most))


class Cluster:
    """Anchors with a common list, and the ``k`` best rows so far for each of their goals.

    A goal is an anchor with the scores from ``low`` to ``high`` that count for it.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, owner: np.ndarray, low: np.ndarray,
                 high: np.ndarray, k: int, same_label: bool):
        self.ids, self.labels, self.vectors, self.owner = ids, labels, vectors, owner
        self.least, self.high, self.k, self.same_label = low.astype(float), high.astype(float), k, same_label
        self.lengths = np.linalg.norm(vectors, axis=1)
        directions = units(vectors)
        self.centre = units(directions.sum(axis=0, keepdims=True))[0]
        self.angle = np.arccos(np.clip(directions @ self.centre, -1, 1)).max()
        self.goal, self.found, self.scores = (np.empty(0, np.int64) for _ in range(3))

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """The highest score that an anchor of length 1 within the cluster's angle can have with each vector."""
        lengths = np.linalg.norm(vectors, axis=1)
        apart = np.arccos(np.clip(units(vectors) @ self.centre, -1, 1))
        return lengths * (np.cos(np.maximum(apart - self.angle, 0)) + SLACK)

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        bounds = self.bounds(vectors)
        order = np.argsort(-bounds)
        for start in range(0, len(order), STEP):
            part = order[start:start + STEP]
            goals = np.flatnonzero(self.lengths[self.owner] * bounds[part[0]] >= self.least)
            if not len(goals):
                break
            anchors, row = np.unique(self.owner[goals], return_inverse=True)
            fits = (self.labels[anchors, None] == labels[part]) == self.same_label
            fits &= self.ids[anchors, None] != ids[part]
            scores = np.where(fits, self.vectors[anchors] @ vectors[part].T, -np.inf)[row]
            row, column = np.nonzero((scores >= self.least[goals, None]) & (scores <= self.high[goals, None])
                                     & (scores > -np.inf))
            self.keep(goals[row], ids[part][column], scores[row, column].astype(np.int64))

    def keep(self, goal: np.ndarray, found: np.ndarray, scores: np.ndarray) -> None:
        goal, found, scores = (np.concatenate(pair) for pair in (
            (self.goal, goal), (self.found, found), (self.scores, scores)))
        order = np.lexsort((found, -scores, goal))
        goal, found, scores = goal[order], found[order], scores[order]
        rank = np.arange(len(goal)) - np.searchsorted(goal, goal)
        best, last = rank < self.k, rank == self.k - 1
        self.goal, self.found, self.scores = goal[best], found[best], scores[best]
        self.least[goal[last]] = scores[last]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _clusters(anchors: pa.Table, k: int, same_label: bool, share: tuple[int, int] | None) -> Iterator[tuple[Cluster, np.ndarray]]:
    """Clusters of the anchors of a task, each with the goal column of its goals."""
    anchors = anchors.combine_chunks()
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    vectors = _matrix(anchors["vector"].combine_chunks())
    goals = anchors["goals"].to_pylist()
    for rows in clusters(vectors):
        owner = np.repeat(np.arange(len(rows)), [len(goals[row]) for row in rows])
        goal = np.array([goal for row in rows for goal in goals[row]], np.int64)
        low, high = (np.full(len(goal), -np.inf), np.full(len(goal), np.inf)) if share is None else (
            -(-share[0] * goal // 100), share[1] * goal // 100)
        yield Cluster(ids[rows], labels[rows], vectors[rows], owner, low, high, k, same_label), goal


def _search(batches: Iterator[pa.RecordBatch], k: int, same_label: bool,
            share: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
    """Rows sorted by cell, in each the anchors before the candidates."""
    cell, waiting, lists = None, [], []

    def results() -> Iterator[pa.RecordBatch]:
        for cluster, goal in lists:
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (cluster.ids[cluster.owner[cluster.goal]], goal[cluster.goal], cluster.found, cluster.scores)],
                names=["anchor_id", "goal", "vec_id", "score"])

    for batch in batches:
        keys = np.stack([batch[name].to_numpy(zero_copy_only=False) for name in ("cell", "size", "is_candidate")])
        edges = [0, *(np.flatnonzero(np.any(np.diff(keys, axis=1) != 0, axis=0)) + 1), batch.num_rows]
        for start, end in pairwise(edges):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            *here, is_candidate = keys[:, start]
            if here != cell:
                yield from results()
                cell, waiting, lists = here, [], []
            if not is_candidate:
                waiting.append(part)
                continue
            if waiting:
                lists, waiting = list(_clusters(pa.Table.from_batches(waiting), k, same_label, share)), []
            ids, labels, vectors = part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"])
            for cluster, _ in lists:
                cluster.walk(ids, labels, vectors)
    yield from results()


def _best(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, share: tuple[int, int] | None = None) -> DataFrame:
    """For each of the ``goals`` of each anchor, the ``k`` rows with the highest scores, ranked."""
    parts = 2 * rows.sparkSession.sparkContext.defaultParallelism
    groups = anchors.count() // GROUP_ROWS + 1
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    common = ["vec_id", "label", "vector", F.size("vector").alias("size")]
    asked = anchors.select(*common, "goals", F.lit(0).alias("is_candidate"), group.alias("group"), every_part.alias("part"))
    offered = rows.select(*common, F.lit(None).cast("array<long>").alias("goals"), F.lit(1).alias("is_candidate"),
                          every_group.alias("group"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
    cells = asked.unionByName(offered).withColumn("cell", (F.col("group") * parts + F.col("part")).cast("long"))
    found = (cells.drop("group", "part").repartition(groups * parts, "cell")
             .sortWithinPartitions("cell", "size", "is_candidate")
             .mapInArrow(lambda batches: _search(batches, k, same_label, share), FOUND))
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   share: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its ``positives`` best rows.

    ``vectors`` has vec_id, label (a whole number) and embedding. Components count as floor(scale * x), and
    a score is the inner product with the anchor, exact up to 2**53. Positives are the highest-scoring other
    rows with the anchor's label. Negatives are the highest-scoring rows of other labels whose score is
    between ``share[0]`` and ``share[1]`` per cent of the positive's. Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. An anchor
    without positives, or a positive without such negatives (as all with a score below 0), has no rows.

    Rows with a NULL vec_id or label, and vectors that are NULL, empty or hold NULL or non-finite components,
    take no part. Vectors of different lengths don't meet. Of anchors with the same vec_id one counts, by the
    smallest label and vector; other repeated rows count each time. Other columns play no part.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), is_anchor.alias("asks"),
                          whole_numbers(F.col("embedding"), scale).alias("vector")).where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").checkpoint()
    anchors = (rows.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
               .select("vec_id", "first.label", "first.vector").checkpoint())

    near = _best(anchors.withColumn("goals", F.array(F.lit(0).cast("long"))), rows, positives, same_label=True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).where(
        "positive_score >= 0").checkpoint()
    goals = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("goals"))
    found = _best(anchors.join(goals, "vec_id").checkpoint(), rows, negatives, same_label=False, share=share).select(
        "anchor_id", F.col("goal").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    return near.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
