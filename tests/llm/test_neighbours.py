"""Recall, scores and ties of the permutation index against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.neighbours import PivotFiles, nearest, search_block

SCHEMA = "vec_id long, embedding array<float>, rank int"


def run(spark, rows, **settings):
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    return nearest(df, "vec_id", "embedding", F.col("vec_id") % 20 == 0, **settings).collect()


def test_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 48))
    data = (centres[rng.integers(0, 12, 6000)] + 1.2 * rng.normal(size=(6000, 48))).astype(np.float32)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    data[500:900] = data[40]  # a common vector
    got = run(spark, [(i, v.tolist()) for i, v in enumerate(data)])
    exact = data.astype(np.float64)
    hits = 0
    for q in range(0, 6000, 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21)) and q not in {r.vec_id for r in mine}
        scores = (exact * exact[q]).sum(axis=1)
        assert all(math.isclose(r.score, scores[r.vec_id], rel_tol=1e-12) for r in mine)
        order = [i for i in np.lexsort((np.arange(6000), -scores)) if i != q][:20]
        hits += len({r.vec_id for r in mine} & set(order))
        if q in (40, 500):
            assert [r.vec_id for r in mine] == order
    assert hits >= 0.9 * 300 * 20


@pytest.mark.parametrize("n", [2_000, 12_000, 30_000])
@pytest.mark.parametrize("equal", [0, 3])
@pytest.mark.parametrize("exact", [False, True])
def test_neighbours_at_any_size(spark, n, equal, exact):
    rng = np.random.default_rng(n)
    data = rng.normal(size=(n, 32)).astype(np.float32)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    if equal:  # a third of the rows are copies of one vector, and some queries lie near it
        data[::equal] = data[0]
        data[20:n:60] = data[0] + 0.1 * rng.normal(size=data[20:n:60].shape)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(data)], SCHEMA)
    got = {}
    for r in nearest(df, "vec_id", "embedding", F.col("vec_id") % 400 == 20, exact=exact).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    precise = data.astype(np.float64)
    assert len(got) == len(range(20, n, 400))
    hits = 0
    for q, mine in got.items():
        scores = (precise * precise[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(n), -scores)) if i != q][:20]
        hits += len(set(mine.values()) & set(order))
        assert len(mine) == 20 and (not exact or [mine[i] for i in range(1, 21)] == order)
    assert hits >= 0.9 * 20 * len(got)


def test_candidates_have_the_smallest_footrule_distance():
    rng = np.random.default_rng(2)
    data, pivots = rng.normal(size=(3000, 24)), rng.normal(size=(100, 24))
    rows = np.arange(3000)
    files = PivotFiles(rows, rows, data, pivots, 20)
    places = np.full((3000, 100), files.places)  # where each row has each pivot, the rest behind all
    np.put_along_axis(places, files.nearest_pivots(data), np.arange(files.places)[None], axis=1)
    for q in range(20):
        distance = np.abs(places - places[q]).sum(axis=1)
        found = files.candidates(files.nearest_pivots(data[q:q + 1])[0])
        assert len(found) >= files.compared
        assert set(found) == set(np.flatnonzero(distance <= np.sort(distance)[files.compared - 1]))


def test_files_out_of_reach_hold_no_neighbour():
    rng = np.random.default_rng(8)
    centres = 5 * rng.normal(size=(30, 16))
    data = centres[rng.integers(0, 30, 3000)] + 0.1 * rng.normal(size=(3000, 16))
    data *= rng.uniform(0.2, 3, size=(3000, 1))
    pivots = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    rows = np.arange(3000)
    for q, (found, _) in enumerate(search_block(rows, rows, data, rows[:200], data[:200], pivots, 20)):
        scores = (data * data[q]).sum(axis=1)
        assert found.tolist() == [i for i in np.lexsort((rows, -scores)) if i != q][:20]


def test_small_clusters_are_filled_up_from_others(spark):
    rng = np.random.default_rng(5)
    data = np.repeat(np.eye(6), 17, axis=0) + 0.01 * rng.normal(size=(102, 6))
    got = run(spark, [(i, v.tolist()) for i, v in enumerate(data)])
    assert sorted((r.query_id, r["rank"]) for r in got) == [(q, i) for q in range(0, 102, 20) for i in range(1, 21)]


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (None, [1.0, 1.0]), (6, [-1.0, 3.0]), (7, [1.0, 3.0]), (8, [1.0]), (20, [0.0, 2.0])]
    got = sorted(tuple(r) for r in run(spark, rows))
    to0 = [(1, 0, 1.0), (2, 7, 1.0), (3, 20, 0.0), (4, 6, -1.0)]
    assert got == sorted([(0, *r) for r in to0] * 2 + [(20, 1, 6, 6.0), (20, 2, 7, 6.0), (20, 3, 0, 0.0), (20, 4, 0, 0.0)])
    assert run(spark, []) == [] and run(spark, [(20, [1.0])]) == []
