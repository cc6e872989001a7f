"""Approximate summaries stay within their stated error; sampling is repeatable."""

import math


from shelfwise.plans import approximate as ap
from tests.compare import duck


def test_distinct_shoppers_within_five_percent(spark, sf01):
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in ap.run_approx_distinct_shoppers(spark, sf01).collect()}
    exact = duck(sf01).execute("""
        SELECT ss_store_sk, year(DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)),
               month(DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)),
               COUNT(*), COUNT(DISTINCT ss_customer_sk)
        FROM (SELECT DISTINCT * FROM store_sales)
        WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_customer_sk IS NOT NULL
        GROUP BY 1, 2, 3""").fetchall()
    assert len(got) == len(exact)
    for s, y, m, lines, shoppers in exact:
        g_lines, g_shoppers = got[(s, y, m)]
        assert g_lines == lines
        assert abs(g_shoppers - shoppers) <= 0.05 * shoppers


def test_quantiles_are_group_values_near_their_rank(spark, odd):
    got = {r[0]: r for r in ap.run_approx_net_paid_quantiles(spark, odd).collect()}
    rows = duck(odd).execute("""
        SELECT i_category, ss_net_paid FROM (SELECT DISTINCT * FROM store_sales) s
        LEFT JOIN item i ON s.ss_item_sk = i.i_item_sk WHERE ss_net_paid IS NOT NULL""").fetchall()
    groups = {}
    for cat, v in rows:
        groups.setdefault(cat, []).append(v)
    assert set(groups) == set(got)
    for cat, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[cat][1] == n
        for q, v in ((0.5, got[cat][2]), (0.9, got[cat][3])):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sample_is_repeatable_and_sized(spark, sf01):
    ss = spark.read.parquet(f"{sf01}/store_sales.parquet").dropDuplicates(["ss_item_sk", "ss_ticket_number"])
    a = ap.sample_store_sales(ss, 0.01, 7)
    b = ap.sample_store_sales(ss.repartition(13), 0.01, 7)
    c = ap.sample_store_sales(ss, 0.01, 8)
    key = ["ss_ticket_number", "ss_item_sk"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))
    assert sorted(map(tuple, a.select(key).collect())) != sorted(map(tuple, c.select(key).collect()))
    n, f = ss.count(), 0.01
    assert abs(a.count() - f * n) <= 4 * math.sqrt(n * f * (1 - f))
    per_store = dict(ss.groupBy("ss_store_sk").count().collect())
    got = dict(a.groupBy("ss_store_sk").count().collect())
    for store, total in per_store.items():
        assert abs(got.get(store, 0) - f * total) <= 4 * math.sqrt(total * f * (1 - f)) + 1e-9
