"""Each analytic report equals its reference SQL run by DuckDB on the same tables."""

import pytest

from shelfwise.plans import baskets as bk
from shelfwise.plans import inventory_reports as inv
from shelfwise.plans import item_history as ih
from shelfwise.plans import returns_reports as rr
from shelfwise.plans import sales_reports as sr
from tests.compare import check_against_sql

CASES = [
    (sr.run_top_items_per_store, sr.TOP_ITEMS_PER_STORE_SQL),
    (sr.run_cross_channel_customers, sr.CROSS_CHANNEL_CUSTOMERS_SQL),
    (sr.run_channel_growth_customers, sr.CHANNEL_GROWTH_CUSTOMERS_SQL),
    (sr.run_web_ship_delay_buckets, sr.WEB_SHIP_DELAY_BUCKETS_SQL),
    (sr.run_category_brand_revenue_by_year, sr.CATEGORY_BRAND_REVENUE_BY_YEAR_SQL),
    (sr.run_category_class_rollup, sr.CATEGORY_CLASS_ROLLUP_SQL),
    (sr.run_item_revenue_share_in_class, sr.ITEM_REVENUE_SHARE_IN_CLASS_SQL),
    (sr.run_monthly_store_sales_deviation, sr.MONTHLY_STORE_SALES_DEVIATION_SQL),
    (sr.run_channel_location_profit, sr.CHANNEL_LOCATION_PROFIT_SQL),
    (rr.run_store_return_lag_buckets, rr.STORE_RETURN_LAG_BUCKETS_SQL),
    (rr.run_returned_item_ranks, rr.RETURNED_ITEM_RANKS_SQL),
    (rr.run_customers_returning_above_store_average,
     rr.CUSTOMERS_RETURNING_ABOVE_STORE_AVERAGE_SQL),
    (inv.run_inventory_monthly_variation, inv.INVENTORY_MONTHLY_VARIATION_SQL),
    (inv.run_inventory_around_date, inv.INVENTORY_AROUND_DATE_SQL),
    (bk.run_frequent_item_pairs, bk.FREQUENT_ITEM_PAIRS_SQL),
    (ih.run_current_item_versions, ih.CURRENT_ITEM_VERSIONS_SQL),
    (sr.run_weekly_store_sales_trend, sr.WEEKLY_STORE_SALES_TREND_SQL),
    (inv.run_inventory_stockouts, inv.INVENTORY_STOCKOUTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    check_against_sql(fn(spark, root), sql, root)


def test_filters_reach_the_scan(spark, sf01):
    plan = sr.run_top_items_per_store(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ss_sold_date_sk" in plan


def test_pairs_of_a_large_ticket_meet_once_in_blocks(spark):
    from itertools import combinations

    from shelfwise.plans.baskets import ticket_pairs
    # Made-up tickets: one with 60 items, cut into blocks of 7, and small ones.
    tickets = {1: range(60), 2: [3, 5], 3: [5], 4: range(8)}
    rows = spark.createDataFrame([(t, i) for t, items in tickets.items() for i in items], "ticket long, item long")
    got = sorted(map(tuple, ticket_pairs(rows, 7).collect()))
    assert got == sorted(p for items in tickets.values() for p in combinations(items, 2))
