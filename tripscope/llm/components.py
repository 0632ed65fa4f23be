"""Connected components of a graph that only the cluster can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that a task takes, and tasks for the smallest graphs.
TASK_LINKS, LEAST_TASKS = 100_000, 8


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that has a link.

    ``links`` has the columns ``a`` and ``b``. Two steps take turns until nothing changes: every node
    hands its larger neighbours to its smallest one, then its smaller neighbours. Each step keeps
    components connected and ends, after a logarithmic number of turns, in stars around the smallest
    ids. Links are written to the checkpoint folder after each turn, so a lost executor costs one turn.
    The number of tasks follows the number of links: graphs are often far smaller than the tables they
    come from, and every task of a shuffle leaves files behind.
    """
    tasks = links.count() // TASK_LINKS + LEAST_TASKS
    links = _oriented(links.select("a", "b"), tasks)
    state = None
    while True:
        links = _smaller(_larger(links, tasks), tasks).checkpoint()
        new = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _oriented(links: DataFrame, tasks: int) -> DataFrame:
    """Distinct links from the larger id ``a`` to the smaller id ``b``."""
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.coalesce(tasks).distinct().coalesce(tasks)


def _larger(links: DataFrame, tasks: int) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = both.join(least, both.a == least.node).where("b > a")
    return _oriented(joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b")), tasks)


def _smaller(links: DataFrame, tasks: int) -> DataFrame:
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    joined = links.join(least, links.a == least.node)
    return _oriented(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("node", "least")), tasks)
