"""Next-purchase curves against reference SQL, and estimates of distinct shoppers against exact counts."""

import duckdb
import pytest

from shelfwise.plans import retention as rt
from tests.compare import check_against_sql


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_next_purchase_curve_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    check_against_sql(rt.run_time_to_next_purchase(spark, root), rt.TIME_TO_NEXT_PURCHASE_SQL, root)


def test_every_period_is_within_five_percent(spark, sf01):
    exact = duckdb.connect().execute(f"""
        WITH s AS (SELECT ss_store_sk AS s, ss_customer_sk AS c, CAST(date_trunc('month', DATE '1970-01-01'
                          + CAST(ss_sold_date_sk - 2440588 AS INTEGER)) AS DATE) AS m
                   FROM '{sf01}/store_sales.parquet'
                   WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_customer_sk IS NOT NULL),
        d AS (SELECT DISTINCT m FROM s)
        SELECT s, a.m, b.m, COUNT(DISTINCT c) FROM d a JOIN d b ON a.m <= b.m JOIN s ON s.m BETWEEN a.m AND b.m
        GROUP BY GROUPING SETS ((s, a.m, b.m), (a.m, b.m))""").fetchall()
    want = {tuple(r[:3]): r[3] for r in exact}
    got = {tuple(r)[:3]: r.shoppers for r in rt.run_shoppers_in_any_period(spark, sf01).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_summaries_merge_for_any_stores_and_days(spark):
    sales = spark.createDataFrame([(1, 10, c) for c in range(100)] + [(2, 11, c) for c in range(50, 150)] * 2
                                  + [(1, None, 7), (None, 10, 8), (2, 12, None), (3, 20, 5)],
                                  "ss_store_sk long, ss_sold_date_sk long, ss_customer_sk long")
    sketches = rt.store_day_sketches(sales)
    assert sketches.count() == 3
    assert round(rt.distinct_shoppers(sketches, None, 10, 11)) == 150
    assert round(rt.distinct_shoppers(sketches, [2, 3], 10, 20)) == 101
    assert rt.distinct_shoppers(sketches, [1], 12, 20) == 0
