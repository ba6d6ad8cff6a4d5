"""Clustering against a plain search over all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from podium.llm.centroid_clustering import Bisectors, cluster

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows: list[tuple[int, list[float]]], k: int, rounds: int, seed: int) -> tuple[dict, list]:
    points = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows]
    centres = [v for _, v in sorted(points, key=lambda p: hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in points:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    return {i: nearest(v)[::-1] for i, v in points}, centres


@pytest.mark.parametrize("clusters", [1, 7, 400])
def test_equals_a_plain_search(spark, clusters):
    rng = random.Random(clusters)
    # Few different values, so that many vectors lie half-way between centroids.
    good = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(4)]) for i in range(300)]
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf"), 0.0, 0.0, 0.0]), (905, [])]
    df = spark.createDataFrame([(i, v, "extra") for i, v in good + odd], SCHEMA)
    out = cluster(df, clusters, 3, 4, seed=5).collect()
    expected, centres = plain_clusters(good, clusters, 3, 5)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in out} == expected
    assert all(r["centroid"] == centres[r["cluster"]] for r in out)
    assert {r["inertia"] for r in out} == {sum(d for _, d in expected.values())}
    for r in out:
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])


def test_half_way_goes_to_the_smaller_number():
    planes = Bisectors(np.array([[4, 0], [0, 0], [4, 0], [2, 2]]))
    best, distance = planes.nearest(np.array([[2, 0], [4, 0], [3, 1], [0, 1]]))
    assert best.tolist() == [0, 0, 0, 1] and distance.tolist() == [4, 0, 2, 1]


def test_repeated_null_and_very_large_rows(spark):
    rows = [(1, [0.5, 0.5], ""), (1, [0.5, 0.5], ""), (None, [0.1, 0.2], ""), (3, [3e38, 0.0], "")]
    out = cluster(spark.createDataFrame(rows, SCHEMA), 2, 2, 2).collect()
    assert len(out) == 4
    assert [r["cluster"] for r in out if r["vec_id"] == 3] == [None]
    assert len({r["cluster"] for r in out if r["vec_id"] == 1}) == 1


def test_nothing_to_cluster(spark):
    assert cluster(spark.createDataFrame([], SCHEMA)).count() == 0
    assert cluster(spark.createDataFrame([(1, None, "")], SCHEMA)).count() == 0
