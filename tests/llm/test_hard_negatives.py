"""Hard negatives against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripscope.llm.hard_negatives import Cluster, clusters, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score long, cell string"


def expected(rows: list, is_anchor, positives: int = 5, negatives: int = 3) -> list[tuple]:
    sound = [(i, label, [int(np.floor(256 * x)) for x in vector]) for i, label, vector in rows
             if None not in (i, label, vector) and vector and all(x is not None and np.isfinite(x) for x in vector)]
    found = []
    for anchor, label, vector in {row[0]: row for row in sorted(sound, reverse=True) if is_anchor(row[0])}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, own, other in sound
                        if i != anchor and len(other) == len(vector))
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            near = [(i, -s) for s, i, own in scored if own != label and -50 * score <= -100 * s <= -95 * score]
            found += [(anchor, positive, rank + 1, i, -score, s) for rank, (i, s) in enumerate(near[:negatives])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list:
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    found = [(i, i % 4, (centres[i % 6] + draw.normal(size=8) / 3).round(2).tolist()) for i in range(600)]
    found += [(1000 + i, i % 3, [0.5, 0.25] * 4) for i in range(300)]  # copies, whose scores tie
    found += [(2000, 1, None), (2001, 1, []), (2002, 1, [None] * 8), (2003, 1, [float("nan")] * 8), (2004, None, [1.0] * 8),
              (2010, 1, [0.0] * 8), (2020, 1, [1.0, 2.0]), (2021, 1, [1.0, 1.0]), (2022, 2, [0.5, 1.0]), (None, 1, [1.0] * 8),
              (2030, 1, [3.0] * 8), (2030, 1, [3.0] * 8), (2031, 2, [float("inf")] * 8)]
    return found


def test_matches_brute_force(spark, rows):
    table = spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA).repartition(5)
    found = sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert found == expected(rows, lambda i: i % 10 == 0) and len(found) > 500
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0


def test_bounds_hold_and_walks_find_the_best():
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(8, 16)) * 50
    vectors = np.floor(np.repeat(centres, 500, axis=0) + draw.normal(size=(4000, 16)))
    ids, labels = np.arange(4000), np.zeros(4000, int)
    groups = list(clusters(vectors[::10], most=64))
    assert sorted(np.concatenate(groups)) == list(range(400)) and max(map(len, groups)) <= 64
    for rows in groups:
        own = vectors[::10][rows]
        cluster = Cluster(ids[rows] + 10_000, labels[rows], own, np.arange(len(rows)), np.full(len(rows), -np.inf),
                          np.full(len(rows), np.inf), 5, True)
        bounds = cluster.bounds(vectors)
        assert (np.linalg.norm(own, axis=1)[:, None] * bounds >= own @ vectors.T).all()
        cluster.walk(ids, labels, vectors)
        assert (np.sort(own @ vectors.T, axis=1)[:, -5] == cluster.least).all()
