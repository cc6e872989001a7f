"""Demand levels against all possible cuts, and shares against reference SQL."""

from itertools import combinations

import duckdb
import numpy as np
import pytest

from shelfwise.plans import level_shifts as ls


def every_cut(series, shortest):
    """The best period starts among all there are."""
    n = len(series)
    penalty = 2 * (np.mean(np.diff(series) ** 2) / 2) * np.log(n)
    found = []
    for k in range(n // shortest):
        for cuts in combinations(range(shortest, n), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) >= shortest:
                parts = [series[a:b] for a, b in zip(edges, edges[1:])]
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k
                found.append((round(cost, 9), k, edges[:-1]))
    return min(found)[2]


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(1)
    several = 0
    for n in (6, 9, 12, 17):
        for _ in range(25):
            series = rng.integers(0, 3, n) + np.repeat(rng.integers(0, 8, n), 4)[:n].astype(float)
            got = ls.best_cuts(series, 3)
            several += len(got) > 1
            assert got == every_cut(series, 3)
    assert several > 20


def test_plain_series():
    assert ls.best_cuts(np.full(40, 0.1)) == [0]
    assert ls.best_cuts(np.r_[np.zeros(7), np.ones(8)]) == [0]
    assert ls.best_cuts(np.r_[np.zeros(20), np.ones(20)]) == [0, 20]
    assert ls.best_cuts(np.r_[np.zeros(20), 1, np.zeros(20)]) == [0]


def test_levels_of_small_tables(spark):
    steady = [("a", w, 10 * (w + 1)) for w in range(-5, 40) if w != 7]
    shifted = [("b", w, (w + 1) * (30 if w >= 20 else 10)) for w in range(-5, 40) if w != 7]
    rows = [r for r in steady + shifted if r[2] > 0] + [("c", 60, 0)]
    for factor in (1, 7):
        df = spark.createDataFrame([(p, w, u * factor) for p, w, u in rows], "product string, week long, units long")
        got = sorted(map(tuple, ls.demand_levels(df).collect()))
        assert got == [("a", 0, 19, 0.5), ("a", 20, 20, 0.25), ("b", 0, 19, 0.5), ("b", 20, 20, 0.75), ("c", 0, 39, 0.0)]
    assert ls.demand_levels(df.limit(0)).count() == 0
    assert ls.demand_levels(df.where("units = 0")).count() == 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_periods_cover_all_shares(spark, request, which):
    root = request.getfixturevalue(which)
    want = duckdb.connect().execute(f"""
        WITH s AS (SELECT DISTINCT 0, ss_ticket_number, ss_item_sk AS i, ss_sold_date_sk AS d, ss_quantity AS q
                   FROM '{root}/store_sales.parquet'
                   UNION ALL SELECT DISTINCT 1, ws_order_number, ws_item_sk, ws_sold_date_sk, ws_quantity
                   FROM '{root}/web_sales.parquet'),
        w AS (SELECT i_item_id AS p, CAST(floor((d - 2450815) / 7) AS BIGINT) AS w, SUM(q) AS u
              FROM s JOIN '{root}/item.parquet' ON i = i_item_sk WHERE d IS NOT NULL AND q IS NOT NULL GROUP BY 1, 2),
        t AS (SELECT w, SUM(u) AS n FROM w GROUP BY 1 HAVING SUM(u) > 0)
        SELECT p, SUM(u / n), (SELECT COUNT(*) FROM t) FROM w JOIN t USING (w) GROUP BY 1""").fetchall()
    got = {}
    for r in ls.run_demand_level_shifts(spark, root).collect():
        share, points = got.get(r.i_item_id, (0, 0))
        got[r.i_item_id] = share + r.level * r.points, points + r.points
    assert got.keys() == {p for p, *_ in want}
    assert all(got[p] == (pytest.approx(share), points) for p, share, points in want)
